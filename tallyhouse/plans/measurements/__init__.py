"""Ingest body measurements in imperial units from CSV, JSON-lines and XML files."""
