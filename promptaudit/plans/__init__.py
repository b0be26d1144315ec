"""Pipelines that run several jobs or reports from a single entry point."""
