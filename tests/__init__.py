"""Tests for the tallywatch library."""
