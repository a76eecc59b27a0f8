"""Structured Streaming ingest: export files to silver and the daily app mart as they land."""
