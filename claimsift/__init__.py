"""Ingest, clean, profile and screen insurance claims on Apache Spark."""

__version__ = "0.1.0"
