"""Reports on usage, spend, blocked requests and PII."""
