"""Road-traffic counts and travel demand on Spark: volume reports, route sampling and scenario files."""

__version__ = "0.1.0"
