"""Detect and explain anomalous payment transactions with Spark."""

__version__ = "0.1.0"
