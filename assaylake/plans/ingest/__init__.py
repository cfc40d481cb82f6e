"""Ingestion from remote services: fetching, validating and flattening responses."""
