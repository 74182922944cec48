r"""Ledger export to CSV, sorted newest first, text preserved exactly.

The CSV options keep leading and trailing spaces (merchant keys end in one)
and tell an empty string (written quoted) from a null (written as \N), so the
file reads back to the same values with ``read_ledger_csv``.

One file needs no single writer or reader: on a mounted file system every task
copies its rows to their place in the file, and readers share the file's lines.
"""

from __future__ import annotations

import os
import shutil
import uuid
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tallyspark.operators.ordering import with_position
from tallyspark.schemas import LEDGER_COLUMNS, LEDGER_SCHEMA

CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
}
# An empty string is written as a quoted "" field.
WRITE_OPTIONS = {**CSV_OPTIONS, "emptyValue": '""'}
# Quoted text may hold line breaks.
READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true"}

EXPORT_SCHEMA = T.StructType(LEDGER_SCHEMA.fields + [T.StructField("position", T.LongType())])
HEADER = ",".join(EXPORT_SCHEMA.names)


def export_order() -> list:
    """Newest date first (as text), then category, merchant, description, debit, sequence."""
    return [
        F.col("date").desc(), F.col("category").asc(), F.col("business_or_person").asc(),
        F.col("business_or_person_original").asc(), F.col("debit").asc_nulls_first(),
        F.col("sequence").asc(),
    ]


def sorted_ledger(ledger: DataFrame) -> DataFrame:
    """Ledger rows with their 1-based export position."""
    return with_position(ledger.select(*LEDGER_COLUMNS), export_order())


def _copy_into(whole: str, part: str, start: int) -> None:
    """Copy the file ``part`` into the file ``whole`` from byte ``start`` on."""
    with open(part, "rb") as rows, open(whole, "r+b") as out:
        out.seek(start)
        shutil.copyfileobj(rows, out, 1 << 20)


def _join_parts(spark: SparkSession, parts: list[tuple[str, int]], whole: str) -> None:
    """Make the file ``whole`` of a header and the parts (path, bytes) in order, each copied by its own task."""
    header = f"{HEADER}\n".encode()
    *starts, end = accumulate([size for _, size in parts], initial=len(header))
    with open(whole, "xb") as out:
        out.write(header)
        out.truncate(end)
    pieces = [(part, start) for (part, _), start in zip(parts, starts)]
    if pieces:
        spark.sparkContext.parallelize(pieces, len(pieces)).foreach(lambda piece: _copy_into(whole, *piece))


def write_ledger_csv(spark: SparkSession, ledger: DataFrame, target: str,
                     single_file: bool = True) -> str:
    """Write the sorted ledger as CSV at ``target``, through a staging folder.

    With ``single_file`` the target is one file. On a file system that driver and
    executors have mounted, its parts are written in parallel and copied into place
    in parallel; other stores can't fill a file from several places, so one task
    writes it there. Otherwise ``target`` becomes a folder of ordered parts, each
    with a header, written in parallel.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    staging = f"{target}._staging-{uuid.uuid4().hex[:8]}"
    stage_path, target_path = jvm.org.apache.hadoop.fs.Path(staging), jvm.org.apache.hadoop.fs.Path(target)
    fs = stage_path.getFileSystem(conf)
    in_place = single_file and fs.getUri().getScheme() == "file"

    out = sorted_ledger(ledger).sort("position")
    if single_file and not in_place:
        out = out.coalesce(1)
    out.write.options(**{**WRITE_OPTIONS, "header": not in_place}).mode("errorifexists").csv(staging)

    written = stage_path
    if single_file:
        parts = sorted((s.getPath().toUri().getPath(), s.getLen()) for s in fs.listStatus(stage_path)
                       if s.getPath().getName().startswith("part-"))
        if in_place:
            whole = os.path.join(stage_path.toUri().getPath(), "whole.csv")
            _join_parts(spark, parts, whole)
        elif len(parts) == 1:
            whole = parts[0][0]
        else:
            raise RuntimeError(f"expected one CSV part in {staging}, found {len(parts)}")
        written = jvm.org.apache.hadoop.fs.Path(stage_path, os.path.basename(whole))
    if not fs.rename(written, target_path):
        raise RuntimeError(f"could not move the export to {target}")
    if single_file:
        fs.delete(stage_path, True)
    return target


def _records(spark: SparkSession, path: str) -> DataFrame:
    """The records without headers, as text in ``value``; quoted text may hold line breaks."""
    lines = spark.read.text(path, lineSep="\n")
    unpaired = F.regexp_count("value", F.lit('"')) % 2 == 1
    if lines.where(unpaired).isEmpty():
        return lines.where(F.col("value") != HEADER)
    # Text with line breaks starts on a line with an unpaired quote and ends on the next such line.
    placed = lines.select("value", F.col("_metadata.file_path").alias("file"),
                          F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("id"))
    lines = with_position(placed, [F.col("file"), F.col("block"), F.col("id")], "line").select("line", "value")
    ends = with_position(lines.where(unpaired).select("line"), [F.col("line")], "nth")
    broken = ends.groupBy(F.ceil(F.col("nth") / 2)).agg(F.min("line").alias("first"), F.max("line").alias("last"))
    inside = broken.select("first", F.explode(F.sequence("first", "last")).alias("line"))
    marked = lines.join(inside, "line", "left")
    mended = marked.where(F.col("first").isNotNull()).groupBy("first").agg(
        F.array_sort(F.collect_list(F.struct("line", "value"))).alias("lines"))
    whole = marked.where(F.col("first").isNull() & (F.col("value") != HEADER)).select("value")
    return whole.unionByName(mended.select(F.array_join("lines.value", "\n").alias("value")))


def read_ledger_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported ledger back with its position column."""
    fields = F.from_csv("value", EXPORT_SCHEMA.toDDL(), CSV_OPTIONS)
    return _records(spark, path).select(fields.alias("row")).select("row.*")
