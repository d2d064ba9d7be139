"""Analytics for code-hosting activity on Apache Spark."""

__version__ = "0.2.0"
