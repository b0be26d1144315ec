"""Scanning, routing, pricing and logging of incoming requests."""
