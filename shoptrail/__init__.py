"""Spark jobs for e-commerce clickstream analytics: ingestion, validation, sessionization, attribution, monitoring."""

__version__ = "0.1.0"
