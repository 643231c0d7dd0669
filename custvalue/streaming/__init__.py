"""Structured Streaming ingestion of arriving invoice CSV files."""
