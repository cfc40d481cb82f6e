"""Incremental updates to stored results and point-in-time queries."""
