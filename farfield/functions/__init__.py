"""Building blocks for query plans: SQL expression builders and small DataFrame helpers."""
