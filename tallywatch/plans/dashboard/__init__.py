"""The monitoring dashboard: six reports, the sections derived from them, and publishing."""
