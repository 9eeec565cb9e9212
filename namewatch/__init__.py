"""Dictionary-based entity analytics over feeds of posts, on Apache Spark."""

__version__ = "0.1.0"
