"""Electricity-meter telemetry on Spark: ingestion, chunked storage, rollups and reports."""

__version__ = "0.2.0"
