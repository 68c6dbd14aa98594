"""Batch and streaming enrichment and analysis of taxi-ride events on Apache Spark."""

__version__ = "0.1.0"
