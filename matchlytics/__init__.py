"""Ingest and analytics for ranked ladder, player and match data on Apache Spark."""

__version__ = "0.2.0"
