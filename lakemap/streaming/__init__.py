"""Structured Streaming jobs that keep the script table and lineage current."""
