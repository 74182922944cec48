"""Structured Streaming ingest that converges to the batch results."""
