"""Individual steps of the two pipelines, each runnable on its own to inspect its output."""
