"""Data quality audits for missing, late, duplicate and malformed source records."""
