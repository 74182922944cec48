"""Continuous ingest of statement files and cash responses.

Arrivals are read with the Structured Streaming file source from a landing
folder: each landed Parquet file holds rows of ``statement_files`` (one per
statement that arrived) or of ``cash_responses``. The source's checkpoint
records which landed files were processed, so after a restart only new
arrivals are read and a rerun without new files does nothing.

The lines of statements lie in a second folder, in one partition for each arrival
(``arrival=...``), which the landed file rows name. A micro-batch reads the
partitions of its own files and no older lines.

Each micro-batch runs the same batch operators as the one-shot jobs and then
upserts into a ``LedgerStore`` *without* demoting stored rows: card rows keep
their (source_file, line_no) rank and cash rows their (fetched_at,
response_id, pos) rank. Since the winner of a history key depends only on
those ranks, the final ledger is the batch result whatever the arrival order,
micro-batch grouping or number of restarts, and replaying a micro-batch after
a failure changes nothing. No watermark is used: a statement of any age must
still deduplicate against everything before it.

Card rows whose merchant has no label yet wait in a state table and are tried again
with every micro-batch and at the end of every run, so a label that comes after its
statement still brings the rows into the ledger.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tallyspark.operators import cash, labels, ledger, reports, statements
from tallyspark.operators.components import cut_lineage
from tallyspark.schemas import (
    CASH_RESPONSES_SCHEMA, LEDGER_COLUMNS, LEDGER_SCHEMA, STATEMENT_FILES_SCHEMA, STATEMENT_ROWS_SCHEMA,
)
from tallyspark.sources.ledger_store import MONTH, LedgerStore, path_exists
from tallyspark.sources.tables import InputTables
from tallyspark.streaming.state import StateTable, Version

ARRIVAL = T.StructField("arrival", T.StringType())
#: Landed rows of statement files name the arrival whose partition holds their lines.
LANDED_FILES_SCHEMA = T.StructType([*STATEMENT_FILES_SCHEMA, ARRIVAL])
WAITING_SCHEMA = T.StructType([
    *(f for f in LEDGER_SCHEMA if f.name != "category"),
    T.StructField("source_file", T.StringType()), T.StructField("line_no", T.IntegerType())])


def arrived_lines(spark: SparkSession, lines: str, arrived: DataFrame) -> DataFrame:
    """The statement lines of the landed files, from the partitions of their arrivals alone."""
    arrivals = [row[0] for row in arrived.select("arrival").distinct().collect()]
    names = arrived.select(F.col("file_name").alias("source_file"))
    return (spark.read.schema(T.StructType([*STATEMENT_ROWS_SCHEMA, ARRIVAL])).parquet(lines)
            .where(F.col("arrival").isin(arrivals)).drop("arrival").join(names, "source_file", "left_semi"))


def _write_epoch(df: DataFrame, root: str, kind: str, epoch_id: int) -> DataFrame:
    """Write a micro-batch's table once and return what was written."""
    folder = os.path.join(root, kind, f"epoch={epoch_id}")
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


class _StreamIngest:
    """Shared driver of a landing-folder stream into a ledger store."""

    schema = None

    def __init__(self, spark: SparkSession, landing: str, content: InputTables, work: str,
                 max_files_per_trigger: int = 1, seed_from_history: bool = True):
        self.spark = spark
        self.landing = landing
        self.content = content
        self.work = work
        self.max_files = max_files_per_trigger
        self.store = LedgerStore(spark, os.path.join(work, "ledger"))
        self.checkpoint = os.path.join(work, "checkpoint")
        self.reports = os.path.join(work, "reports")
        self.seed_from_history = seed_from_history

    def _ensure_store(self) -> None:
        if not self.store.exists():
            history = self.content.ledger_history if self.seed_from_history else \
                self.spark.createDataFrame([], self.content.ledger_history.schema)
            self.store.create(history)

    def arrivals(self) -> DataFrame:
        return (self.spark.readStream.schema(self.schema)
                .option("maxFilesPerTrigger", self.max_files)
                .parquet(self.landing))

    def process(self, arrived: DataFrame, epoch_id: int) -> None:
        raise NotImplementedError

    def run_available(self, timeout_s: float | None = None) -> None:
        """Process every landed file not yet seen, then stop (restart-safe)."""
        self._ensure_store()
        query = (self.arrivals().writeStream
                 .foreachBatch(self.process)
                 .option("checkpointLocation", self.checkpoint)
                 .trigger(availableNow=True)
                 .start())
        query.awaitTermination(timeout_s)
        if query.exception() is not None:
            raise query.exception()
        self.settle()

    def settle(self) -> None:
        """Work that is left when no more files have landed."""

    def ledger(self) -> DataFrame:
        return self.store.read()


class StatementStreamIngest(_StreamIngest):
    """Statement files as they land -> validated card rows -> stored ledger.

    ``lines`` is the folder of statement lines by arrival.
    """

    schema = LANDED_FILES_SCHEMA

    def __init__(self, spark: SparkSession, landing: str, lines: str, content: InputTables, work: str, **settings):
        super().__init__(spark, landing, content, work, **settings)
        self.lines = lines
        self.waiting = StateTable(spark, os.path.join(work, "waiting"), WAITING_SCHEMA)

    def process(self, arrived: DataFrame, epoch_id: int) -> None:
        rows = arrived_lines(self.spark, self.lines, arrived)
        # Headers are checked before lines; a rejected file is quarantined whole.
        rejected = _write_epoch(statements.rejected_files(arrived, rows), self.reports, "quarantine", epoch_id)
        clean = statements.with_sequence(statements.clean_statements(arrived, rows, rejected))
        self._take_in(clean.select(*WAITING_SCHEMA.names), (epoch_id, 0))

    def settle(self) -> None:
        """Take in waiting rows whose merchants got a label since their micro-batch."""
        waiting = self.waiting.latest()
        if not waiting.isEmpty():
            self._take_in(waiting.limit(0), self.waiting.next_step())

    def _take_in(self, new: DataFrame, version: Version) -> list[str]:
        """Merge new and waiting rows that have a label, keep the others; returns the months merged."""
        t = self.content
        resolved = labels.resolve_labels(t.merchant_labels, t.classifier_answers, t.label_overrides, t.categories)
        rows = cut_lineage(labels.label_card_rows(
            self.waiting.latest(before=version).unionByName(new), resolved.select("business_or_person", "category")))
        months = self.store.merge(ledger.ranked_card_rows(rows.where("category is not null"), 0), demote_to=None)
        self.waiting.write(version, rows.where("category is null"))
        return months


class SpendStream(StatementStreamIngest):
    """Spend per month and category kept current as statement files land.

    The store holds the deduplicated card batch only (no stored ledger). After
    each micro-batch the months it touched are re-aggregated from the store
    and published, and those updated rows are also appended to an update log.
    """

    def __init__(self, *args, **kwargs):
        kwargs.setdefault("seed_from_history", False)
        super().__init__(*args, **kwargs)
        self.results = os.path.join(self.work, "spend")

    def _take_in(self, new: DataFrame, version: Version) -> list[str]:
        months = super()._take_in(new, version)
        if not months:
            return months
        touched = self.store.read_ranked().where(F.col(MONTH).isin(months))
        spend = reports.spend_by_category_month(touched.select(*LEDGER_COLUMNS))
        updates = os.path.join(self.reports, "updates", f"epoch={version[0]}-{version[1]}")
        spend.write.mode("overwrite").parquet(updates)
        (self.spark.read.schema(spend.schema).parquet(updates)
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("month").parquet(self.results))
        return months

    def _ensure_store(self) -> None:
        super()._ensure_store()
        if not path_exists(self.spark, self.results):
            empty = reports.spend_by_category_month(self.store.read().limit(0))
            empty.write.mode("overwrite").partitionBy("month").parquet(self.results)

    def spend(self) -> DataFrame:
        """Current spend per month and category."""
        schema = reports.spend_by_category_month(self.store.read().limit(0)).schema
        return self.spark.read.schema(schema).parquet(self.results).select(
            "month", "category", "spend", "n_debits")


class CashStreamIngest(_StreamIngest):
    """Saved cash responses as they are fetched -> clean cash rows -> stored ledger."""

    schema = CASH_RESPONSES_SCHEMA

    def process(self, arrived: DataFrame, epoch_id: int) -> None:
        _write_epoch(cash.response_summary(arrived).where(~F.col("valid")),
                     self.reports, "unreadable", epoch_id)
        # Documents are parsed once; every later step reads the flat records.
        flat = _write_epoch(cash.flatten_records(arrived), self.reports, "records", epoch_id)
        _write_epoch(cash.cash_violations(flat, self.content.categories),
                     self.reports, "violations", epoch_id)
        clean = cash.clean_cash(flat, self.content.categories)
        self.store.merge(ledger.ranked_cash_rows(clean, 0), demote_to=None)
