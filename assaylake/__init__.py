"""Drug-discovery analytics on Spark: bioactivity layers, target evidence and downstream analyses of both."""

__version__ = "0.1.0"
