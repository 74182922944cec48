"""A global 1..n position for a sorted DataFrame without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the frame is range-partitioned by the sort, each partition counts its
rows, the (small, one row per partition) counts become offsets, and each row's
position is its partition offset plus its index inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tallyspark.session import checkpoint_dir


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` sorted by ``order`` with a bigint ``name`` column numbering rows from 1.

    The sorted, tagged frame is checkpointed to the shared checkpoint folder
    so the counting pass and the numbering pass see the same partitions.
    """
    checkpoint_dir(df.sparkSession)
    tagged = df.sort(*order).select(
        "*", F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"))
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = counts.select(
        "_pid", "_first",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    # One row per partition: a size set by the partition count, safe to broadcast.
    numbered = tagged.join(F.broadcast(offsets), "_pid")
    position = F.coalesce(F.col("_offset"), F.lit(0)) + (F.col("_mid") - F.col("_first")) + 1
    return numbered.select(*df.columns, position.cast("bigint").alias(name))
