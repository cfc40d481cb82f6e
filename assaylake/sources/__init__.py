"""Readers and writers for landing tables, CSV files, JSON responses, SQL tables and remote services."""
