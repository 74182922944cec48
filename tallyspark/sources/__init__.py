"""Readers for the ledger's inputs and the partitioned ledger store."""

from tallyspark.sources.tables import InputTables

__all__ = ["InputTables"]
