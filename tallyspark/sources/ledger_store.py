"""The stored ledger: Parquet partitioned by month, rewritten a month at a time.

Layout: ``<root>/txn_month=yyyy-MM/part-*.parquet``. Every row keeps the
ledger columns plus its merge rank (``_src``, ``_file``, ``_k1``..``_k3``), so
a later merge can decide winners by provenance rather than by arrival.

A merge only touches the months its incoming rows fall in: the history key
contains the date, so a key never spans two months. Those months are literals in
the filter on the store, which prunes its folders. The merged months are written
to a staging folder first and only then published over the live partitions with
dynamic partition overwrite. A failed validation or a crash before publishing
leaves the live ledger as it was, and because the merge is a deterministic
keep-first, replaying it after a partial publish gives the same result.

Rows are shuffled once on their way into the store: they are dealt out by month and
part of a month, which brings the copies of a key together and the rows of a file too.
Publishing copies the staged files without another shuffle.

The ledger contract is checked while rows are written: the writing job itself
counts broken rules (``CheckedRows``), so neither a batch nor a merge result is
read again just to validate it.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F, types as T

from tallyspark.functions import month_text
from tallyspark.operators.ledger import keep_first, ledger_violations, ranked_stored_rows, with_broken_rules
from tallyspark.schemas import HISTORY_KEY, LEDGER_COLUMNS, LEDGER_SCHEMA

RANK_COLUMNS = ["_src", "_file", "_k1", "_k2", "_k3"]
MONTH = "txn_month"

STORE_SCHEMA = T.StructType(LEDGER_SCHEMA.fields + [
    T.StructField("_src", T.IntegerType()),
    T.StructField("_file", T.StringType()),
    T.StructField("_k1", T.LongType()),
    T.StructField("_k2", T.LongType()),
    T.StructField("_k3", T.LongType()),
    T.StructField(MONTH, T.StringType()),
])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


class LedgerValidationError(ValueError):
    """Raised when a batch or a merge result breaks the ledger contract.

    ``violations`` is the DataFrame of all of them, ``counts`` their number by column and rule.
    """

    def __init__(self, violations: DataFrame, counts: dict[tuple[str, str], int]):
        self.violations, self.counts = violations, counts
        super().__init__(f"{sum(counts.values())} ledger contract violations: {counts}")


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote in this run."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def require_valid(rows: DataFrame, categories: DataFrame) -> None:
    """Raise ``LedgerValidationError`` if any row breaks a rule."""
    violations = ledger_violations(rows.select(*LEDGER_COLUMNS), categories)
    counts = {(r["column"], r["rule"]): r["n"]
              for r in violations.groupBy("column", "rule").agg(F.count(F.lit(1)).alias("n")).collect()}
    if counts:
        raise LedgerValidationError(violations, counts)


class CheckedRows:
    """Rows whose broken contract rules are counted by the job that reads them.

    Use ``rows`` in exactly one action, then call ``require_valid``. Only if a rule
    was broken are rows read again, to say which.
    """

    def __init__(self, rows: DataFrame, categories: DataFrame):
        self._plain, self._categories, self._seen = rows, categories, Observation()
        self.rows = with_broken_rules(rows, categories).observe(
            self._seen, F.count(F.lit(1)).alias("rows"),
            F.count_if(F.size("broken") > 0).alias("broken")).drop("broken")

    @property
    def count(self) -> int:
        """Number of rows the action read."""
        return self._seen.get["rows"]

    def require_valid(self) -> None:
        """Raise ``LedgerValidationError`` if any row broke a rule."""
        if self._seen.get["broken"]:
            require_valid(self._plain, self._categories)


def write_checked(rows: DataFrame, categories: DataFrame, path: str) -> DataFrame:
    """Write ledger rows to a new folder and return them, or raise and leave nothing there."""
    checked = CheckedRows(rows, categories)
    checked.rows.write.parquet(path)
    try:
        checked.require_valid()
    except LedgerValidationError:
        delete_path(rows.sparkSession, path)
        raise
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class LedgerStore:
    """A month-partitioned Parquet ledger with staged, month-scoped upserts."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.staging = os.path.join(root, "_staging")

    # ------------------------------------------------------------ reading
    def exists(self) -> bool:
        return path_exists(self.spark, self.root)

    def read_ranked(self) -> DataFrame:
        """All stored rows with their merge ranks and month."""
        return self.spark.read.schema(STORE_SCHEMA).parquet(self.root)

    def read(self) -> DataFrame:
        """The ledger, ledger columns only."""
        return self.read_ranked().select(*LEDGER_COLUMNS)

    # ------------------------------------------------------------ writing
    def create(self, history: DataFrame, rank: int = 1) -> None:
        """Initialize the store from a ledger; its rows rank after any incoming row."""
        rows = ranked_stored_rows(history, rank).withColumn("_src", F.col("_src").cast("int")).withColumn(
            MONTH, month_text("date"))
        n_months = history.select(month_text("date")).distinct().count()
        self._write(self._first_of_each_key(rows, n_months), self.root, dynamic=False)

    def _first_of_each_key(self, rows: DataFrame, n_months: int) -> DataFrame:
        """One row per history key, the rows of a month in few tasks.

        A month has as many parts as keep all shuffle partitions busy, so a store of few
        months is not merged by few tasks.
        """
        parts = int(self.spark.conf.get("spark.sql.shuffle.partitions")) // max(n_months, 1) + 1
        dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*HISTORY_KEY), F.lit(parts))).repartition(MONTH, "_part")
        return keep_first(dealt, [F.col(c) for c in RANK_COLUMNS], key=[MONTH, "_part", *HISTORY_KEY],
                          keep=LEDGER_COLUMNS + RANK_COLUMNS).select(*LEDGER_COLUMNS, *RANK_COLUMNS, MONTH)

    @staticmethod
    def _write(df: DataFrame, path: str, dynamic: bool) -> None:
        """Overwrite ``path``: only the months in ``df`` when dynamic, else all of it."""
        (df.write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
           .partitionBy(MONTH)
           .parquet(path))

    def merge(self, incoming: DataFrame, demote_to: int | None, categories: DataFrame | None = None) -> list[str]:
        """Upsert ranked incoming rows; return the months that were rewritten, in order.

        ``incoming`` holds ledger columns plus ``RANK_COLUMNS`` (lower wins).
        With ``demote_to`` every stored row takes that rank, below every
        incoming row (newest import wins); with None stored rows keep their
        ranks, so the result does not depend on the order batches arrive in.
        When ``categories`` is given, the incoming rows and the merged months
        are checked against the ledger contract before anything is published.
        """
        incoming = incoming.select(*LEDGER_COLUMNS, *RANK_COLUMNS).withColumn(
            MONTH, month_text("date"))
        # Months are bounded by the calendar; as literals they prune the store's folders.
        months = sorted((row[0] for row in incoming.select(MONTH).distinct().collect()), key=lambda m: m or "")
        if not months:
            return []
        existing = self.read_ranked().where(F.col(MONTH).isin(months))
        if demote_to is not None:
            existing = existing.select(
                *LEDGER_COLUMNS, F.lit(demote_to).alias("_src"), F.lit(None).cast("string").alias("_file"),
                *[F.lit(None).cast("bigint").alias(k) for k in ("_k1", "_k2", "_k3")], MONTH)
        checks = []

        def checked(rows: DataFrame) -> DataFrame:
            if categories is None:
                return rows
            checks.append(CheckedRows(rows, categories))
            return checks[-1].rows

        union = existing.select(*LEDGER_COLUMNS, *RANK_COLUMNS, MONTH).unionByName(checked(incoming))
        merged = checked(self._first_of_each_key(union, len(months)))
        stage = os.path.join(self.staging, uuid.uuid4().hex)
        self._write(merged, stage, dynamic=False)
        try:
            for check in checks:
                check.require_valid()
            self._write(self.spark.read.schema(STORE_SCHEMA).parquet(stage), self.root, dynamic=True)
        finally:
            delete_path(self.spark, stage)
        return months

    # ------------------------------------------------------------ auditing
    def month_counts(self, rank: int = 0) -> DataFrame:
        """(month, n_rows, n_ranked): each month's rows, and those of them with the given merge rank."""
        return self.read_ranked().groupBy(month_text("date").alias("month")).agg(
            F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("_src") == rank).alias("n_ranked"))

    def month_digests(self) -> DataFrame:
        """(month, digest): one checksum over the names and bytes of each month's files.

        Every file is read by one task and reduced to a checksum there.
        """
        files = (self.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(self.root)
                 .select(F.substring(F.col(MONTH).cast("string"), 1, 7).alias("month"),
                         F.concat_ws(":", F.col("_metadata.file_name"), F.sha2("content", 256)).alias("file")))
        return files.groupBy("month").agg(
            F.sha2(F.array_join(F.array_sort(F.collect_list("file")), "\n"), 256).alias("digest"))
