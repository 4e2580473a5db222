"""Jobs that build and maintain persisted tables."""
