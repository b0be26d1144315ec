"""Raw log maintenance: day-partitioned archiving, text retention and redacted exports."""
