"""Batch and streaming e-commerce clickstream KPIs on Apache Spark."""

__version__ = "0.1.0"
