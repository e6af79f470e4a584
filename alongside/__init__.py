"""Detect and analyse vessel encounters at sea from position reports using Apache Spark."""

__version__ = "0.1.0"
