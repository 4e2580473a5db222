"""Sketch-based and sampling jobs for metrics that are too expensive to compute exactly."""
