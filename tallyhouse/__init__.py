"""Warehouse loads, stream ingestion and business reports as PySpark jobs."""

__version__ = "0.1.0"
