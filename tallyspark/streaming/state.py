"""Tables that a stream carries from one micro-batch to the next.

Every micro-batch writes its own version and reads the latest one before it, so a
micro-batch that is repeated after a failure starts from the same rows again. Work
between two runs of a stream adds steps to the last micro-batch's version.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, types as T

Version = tuple[int, int]


class StateTable:
    """A table in versions (micro-batch, step), each in a folder of its own."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark, self.root, self.schema = spark, root, schema

    def _folder(self, version: Version) -> str:
        return os.path.join(self.root, f"{version[0]:012d}-{version[1]:06d}")

    def versions(self) -> list[Version]:
        """All complete versions, oldest first."""
        done = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(self.root, "*", "_SUCCESS"))
        found = done.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done) or []
        return sorted(tuple(map(int, f.getPath().getParent().getName().split("-"))) for f in found)

    def next_step(self) -> Version:
        """The version for work after the last micro-batch."""
        epoch, step = max(self.versions(), default=(-1, 0))
        return max(epoch, 0), step + 1

    def latest(self, before: Version | None = None) -> DataFrame:
        """The latest version, or the latest one before the given one; empty if there is none."""
        known = [v for v in self.versions() if before is None or v < before]
        if not known:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._folder(known[-1]))

    def all(self, until: Version | None = None) -> DataFrame:
        """The rows of all versions up to the given one together, for tables that only grow."""
        known = [self._folder(v) for v in self.versions() if until is None or v <= until]
        if not known:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*known)

    def write(self, version: Version, rows: DataFrame) -> DataFrame:
        """Write a version, replacing an earlier attempt at it, and return it as stored."""
        rows.select(*self.schema.names).write.mode("overwrite").parquet(self._folder(version))
        return self.spark.read.schema(self.schema).parquet(self._folder(version))
