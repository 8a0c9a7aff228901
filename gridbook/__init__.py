"""Motorsport championship analytics on Apache Spark: ingestion, marts, analyses, live tables and models."""

__version__ = "0.1.0"
