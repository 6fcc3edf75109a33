"""Structured Streaming queries for ingestion and live statistics over landing zone files.

These results must include arbitrarily late data, so none of the queries uses a watermark.
"""
