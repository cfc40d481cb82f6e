"""Streaming jobs that process all available data, stop, and resume from their checkpoint on the next run."""
