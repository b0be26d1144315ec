"""Data quality checks. Each returns the failing rows, so valid data yields an empty result."""
