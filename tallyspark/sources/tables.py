"""The input tables, one Parquet dataset per name in a folder.

``InputTables`` only declares scans; nothing is read until an action runs, and
Catalyst prunes columns and pushes filters into each Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "statement_files", "statement_rows", "cash_responses", "categories",
    "merchant_labels", "classifier_answers", "label_overrides", "ledger_history",
)


class InputTables:
    """Lazy access to ``<folder>/<name>.parquet`` tables.

    Individual tables can be replaced, for example with the output of the CSV
    inbox reader or with a stream's micro-batch, by passing ``overrides``.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def path(self, name: str) -> str:
        if self.folder is None:
            raise KeyError(f"table {name!r} was not supplied and no folder is set")
        return os.path.join(self.folder, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.spark.read.parquet(self.path(name))
        return self._frames[name]

    def with_tables(self, **frames: DataFrame) -> "InputTables":
        merged = dict(self._frames)
        merged.update(frames)
        return InputTables(self.spark, self.folder, merged)

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return self.table(name)
        raise AttributeError(name)
