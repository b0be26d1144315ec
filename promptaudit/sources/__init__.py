"""Table definitions, Parquet and CSV I/O, and SQLite log import."""
