"""Data quality checks: the quality gate that decides which feeds are published, and diagnostic reports."""
