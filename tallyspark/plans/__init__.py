"""Whole jobs: named queries over the input tables and end-to-end pipelines."""
