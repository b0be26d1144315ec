"""Audit LLM traffic with Spark: scan, log, load, validate and report."""

__version__ = "0.1.0"
