"""End-to-end ingest runs with their sinks.

* ``run_card_ingest``  - statement inbox -> validated, categorized card batch ->
  violation report, quarantine list, review queue, rebuilt merchant map,
  dated backup, merge into the stored ledger.
* ``run_cash_ingest``  - saved cash responses -> readability report, record
  violations, clean rows -> merge into the stored ledger.
* ``run_consolidation`` - cash and cards into the stored ledger in one publish.
* ``run_cash_sync``    - edited cash records replace their former rows.
* ``run_reissue``      - corrected statement exports replace what their files had put in.

All outputs go under folders the caller names in ``OutputPaths``. Reports are
written per batch id, so reruns replace their own output and never another
batch's. The card batch is written once, as the backup, and the merge reads it
back from there: the classifier-dependent lineage is cut by a written table,
and every later action sees the same rows.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tallyspark.operators import cash, labels, ledger, statements
from tallyspark.operators.classify import classify_merchants
from tallyspark.plans import export, jobs
from tallyspark.schemas import LEDGER_COLUMNS, LEDGER_SCHEMA
from tallyspark.sources.files import read_statement_inbox
from tallyspark.sources.ledger_store import LedgerStore, delete_path, path_exists, require_valid, write_checked
from tallyspark.sources.tables import InputTables


@dataclass(frozen=True)
class OutputPaths:
    """Where a run writes; every folder is owned by the ledger application."""

    ledger: str
    reports: str
    merchant_map: str
    backups: str

    def report(self, kind: str, batch_id: str) -> str:
        return os.path.join(self.reports, kind, f"batch_id={batch_id}")


@dataclass
class CardIngestResult:
    batch: DataFrame | None
    n_batch_rows: int
    months_rewritten: list[str]


def _ensure_store(spark: SparkSession, t: InputTables, paths: OutputPaths,
                  create_if_missing: bool) -> LedgerStore:
    store = LedgerStore(spark, paths.ledger)
    if not store.exists():
        if not create_if_missing:
            raise FileNotFoundError(
                f"no stored ledger at {paths.ledger}; pass create_if_missing=True to start one")
        store.create(t.ledger_history)
    return store


def _write_report(df: DataFrame, path: str) -> DataFrame:
    """Write a table once and return what was written."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_merchant_map(spark: SparkSession, new_map: DataFrame, root: str, batch_id: str) -> str:
    """Write the rebuilt map as a new version beside the earlier ones.

    Readers take the latest complete version, so a failed write leaves the map as
    it was. ``label_id`` lets the next run use the map as its ``merchant_labels``.
    """
    version = os.path.join(root, f"batch_id={batch_id}")
    new_map.withColumn("label_id", F.xxhash64("business_or_person")).write.mode("overwrite").parquet(version)
    return version


def read_merchant_map(spark: SparkSession, root: str) -> DataFrame | None:
    """The latest complete map under ``root``, as a ``merchant_labels`` table; None without one."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(root, "*", "_SUCCESS"))
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
    if not found:
        return None
    latest = max(found, key=lambda status: (status.getModificationTime(), status.getPath().toString()))
    return spark.read.parquet(latest.getPath().getParent().toString())


def write_card_backup(batch: DataFrame, backups: str, run_date: str, batch_id: str,
                      categories: DataFrame) -> str:
    """Validate the card batch and write it under import_date=/batch_id= folders.

    The rows are checked on their way into a staging folder, so an invalid batch never
    becomes a backup. Dynamic partition overwrite keeps every other backup, including
    earlier runs of the same day.
    """
    stage = os.path.join(backups, f"_staging-{uuid.uuid4().hex}")
    stamped = write_checked(batch, categories, stage) \
        .withColumn("import_date", F.date_format(F.to_date(F.lit(run_date)), "yyyy-MM-dd")) \
        .withColumn("batch_id", F.lit(batch_id))
    (stamped.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("import_date", "batch_id").parquet(backups))
    delete_path(batch.sparkSession, stage)
    return os.path.join(backups, f"import_date={run_date}", f"batch_id={batch_id}")


BACKUP_SCHEMA = T.StructType(LEDGER_SCHEMA.fields + [
    T.StructField("source_file", T.StringType()), T.StructField("line_no", T.IntegerType())])


def write_dated_backups(batch: DataFrame, backups: str, categories: DataFrame) -> None:
    """Write card rows with an ``import_date`` column as one CSV backup for each date.

    Text is kept exactly: spaces and line breaks stay, and an empty text differs from
    a null. Each row carries its file and line, which decide between copies of a charge.
    """
    stage = os.path.join(backups, f"_staging-{uuid.uuid4().hex}")
    columns = [f.name for f in BACKUP_SCHEMA]
    staged = write_checked(batch.select(*columns, "import_date"), categories, stage)
    (staged.hint("rebalance", "import_date").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").options(**export.WRITE_OPTIONS)
        .partitionBy("import_date").csv(backups))
    delete_path(batch.sparkSession, stage)


def restore_ledger(spark: SparkSession, backups: str) -> DataFrame:
    """The card ledger from dated backups alone, with the ``import_date`` each row came from.

    The latest backup that holds a history key gives its row; within one backup the
    smallest file name, then the first line. Without any backup the ledger is empty.
    """
    schema = T.StructType(BACKUP_SCHEMA.fields + [T.StructField("import_date", T.StringType())])
    if path_exists(spark, backups):
        rows = spark.read.options(**export.READ_OPTIONS).schema(schema).csv(backups)
    else:
        rows = spark.createDataFrame([], schema)
    latest_first = -F.unix_date(F.to_date("import_date"))
    return ledger.keep_first(rows, [latest_first, F.col("source_file"), F.col("line_no")],
                             keep=[*LEDGER_COLUMNS, "import_date"]).select(*LEDGER_COLUMNS, "import_date")


def run_card_ingest(spark: SparkSession, t: InputTables, paths: OutputPaths, run_date: str,
                    batch_id: str, create_if_missing: bool = False) -> CardIngestResult:
    """Ingest every statement of the inbox tables and merge the batch into the ledger."""
    store = _ensure_store(spark, t, paths, create_if_missing)
    files, rows = t.statement_files, t.statement_rows

    # All violations of the inbox in one report; rejected files are quarantined whole.
    violations = _write_report(statements.statement_violations(files, rows), paths.report("violations", batch_id))
    rejected = _write_report(violations.select("source_file").distinct(), paths.report("quarantine", batch_id))

    # Every later step reads the clean rows from here instead of the inbox.
    clean = _write_report(statements.with_sequence(statements.clean_statements(files, rows, rejected)),
                          paths.report("clean", batch_id))
    _write_report(
        labels.review_queue(clean, t.merchant_labels, t.classifier_answers, t.label_overrides,
                            t.categories),
        paths.report("review_queue", batch_id))
    save_merchant_map(
        spark, labels.merchant_map_update(t.merchant_labels, t.classifier_answers,
                                          t.label_overrides, t.categories),
        paths.merchant_map, batch_id)

    batch = jobs.card_batch(t, clean)
    if batch.isEmpty():
        return CardIngestResult(None, 0, [])
    backup = write_card_backup(batch, paths.backups, run_date, batch_id, t.categories)
    written = spark.read.parquet(backup)
    months = store.merge(ledger.ranked_card_rows(written, 0), demote_to=1, categories=t.categories)
    return CardIngestResult(written, written.count(), months)


@dataclass
class CashIngestResult:
    n_clean_rows: int
    months_rewritten: list[str]


def run_cash_ingest(spark: SparkSession, t: InputTables, paths: OutputPaths, batch_id: str,
                    create_if_missing: bool = False, keep_origin: bool = False) -> CashIngestResult:
    """Read every saved response, report what is unreadable or invalid, merge the rest.

    With ``keep_origin`` the stored rows of earlier cash ingests keep their response and
    place, so the latest fetch of a charge wins over all runs and ``cash_ledger`` can tell
    where each row came from. Without it, every row of this run beats every stored one.
    """
    store = _ensure_store(spark, t, paths, create_if_missing)
    _write_report(cash.response_summary(t.cash_responses).where(~F.col("valid")),
                  paths.report("cash_unreadable", batch_id))
    flat = _write_report(cash.flatten_records(t.cash_responses), paths.report("cash_records", batch_id))
    _write_report(cash.cash_violations(flat, t.categories), paths.report("cash_violations", batch_id))
    clean_path = paths.report("cash_clean", batch_id)
    _write_report(cash.clean_cash(flat, t.categories), clean_path)
    clean = spark.read.parquet(clean_path)
    if clean.isEmpty():
        return CashIngestResult(0, [])
    months = store.merge(ledger.ranked_cash_rows(clean, 0), demote_to=None if keep_origin else 1,
                         categories=t.categories)
    return CashIngestResult(clean.count(), months)


def cash_ledger(store: LedgerStore) -> DataFrame:
    """The stored ledger with the response and place that each cash row was ingested from.

    Both are null for rows that were there before the cash ingests.
    """
    fetched = F.col("_k2").isNotNull()
    return store.read_ranked().select(
        *LEDGER_COLUMNS, F.when(fetched, -F.col("_k2")).alias("response_id"),
        F.when(fetched, F.col("_k3")).cast("int").alias("pos"))


def corrected_store(spark: SparkSession, paths: OutputPaths, batch_id: str) -> LedgerStore:
    """The ledger that a correction writes: a store of its own beside the one it started from."""
    return LedgerStore(spark, f"{paths.ledger}-corrected-{batch_id}")


def _write_correction(spark: SparkSession, corrected: DataFrame, categories: DataFrame, paths: OutputPaths,
                      batch_id: str) -> DataFrame:
    """Store the report of changes, then the validated ledger after them; the report as it reads back.

    The ledger goes to a new store, since a month may lose its last row, and so that
    nobody reads half of a correction.
    """
    changes = _write_report(corrected, paths.report("ledger_changes", batch_id))
    rows = changes.where(F.col("change") != "removed").drop("change")
    require_valid(rows, categories)
    corrected_store(spark, paths, batch_id).create(rows)
    return changes


def run_cash_sync(spark: SparkSession, t: InputTables, paths: OutputPaths, batch_id: str,
                  create_if_missing: bool = False) -> DataFrame:
    """Ingest the saved responses, then leave only the current version of each record in the ledger.

    An edit of a record's date, name or amount changes its history key, so a plain merge
    keeps the row before the edit beside the new one. Returns the ledger's rows with their ``change``.
    """
    run_cash_ingest(spark, t, paths, batch_id, create_if_missing)
    versions = spark.read.parquet(paths.report("cash_clean", batch_id))
    current = _write_report(cash.current_versions(versions), paths.report("cash_current", batch_id))
    corrected = ledger.correct(LedgerStore(spark, paths.ledger).read(), ledger.ranked_cash_rows(current),
                               former=versions, current=current, cash=True)
    return _write_correction(spark, corrected, t.categories, paths, batch_id)


def run_reissue(spark: SparkSession, t: InputTables, inbox: str, paths: OutputPaths, batch_id: str) -> DataFrame:
    """Take in statement exports that were delivered again, and correct the stored ledger.

    An export counts if its header is valid and no line breaks a rule. It then replaces all
    lines that were loaded from a file of its name; one that was never loaded adds its lines.
    Charges that no file backs any longer leave the ledger. Returns its rows with their ``change``.
    """
    files, rows = [_write_report(table, paths.report(f"reissued_{name}", batch_id))
                   for name, table in zip(("files", "rows"), read_statement_inbox(spark, inbox))]
    violations = _write_report(statements.statement_violations(files, rows), paths.report("violations", batch_id))
    found = statements.header_verdict(files).join(
        violations.select("source_file").distinct().select(F.col("source_file").alias("file_name"), F.lit(True).alias("broken")),
        "file_name", "left").select("file_name", (F.col("valid") & F.col("broken").isNull()).alias("accepted"))
    found = _write_report(found, paths.report("reissued_verdicts", batch_id))
    names = found.where("accepted").select("file_name")
    sources = names.withColumnRenamed("file_name", "source_file")

    now = t.with_tables(
        statement_files=t.statement_files.join(names, "file_name", "left_anti").unionByName(
            files.join(names, "file_name", "left_semi")),
        statement_rows=t.statement_rows.join(sources, "source_file", "left_anti").unionByName(
            rows.join(sources, "source_file", "left_semi")))
    clean = _write_report(statements.with_sequence(statements.clean_statements(now.statement_files, now.statement_rows)),
                          paths.report("clean", batch_id))
    _write_report(labels.review_queue(clean, t.merchant_labels, t.classifier_answers, t.label_overrides, t.categories),
                  paths.report("review_queue", batch_id))
    # Lines of files that were not replaced are among the current ones anyway.
    replaced = t.statement_rows.join(sources, "source_file", "left_semi")
    former = statements.with_sequence(statements.clean_statements(t.statement_files, replaced))
    corrected = ledger.correct(LedgerStore(spark, paths.ledger).read(), ledger.ranked_card_rows(jobs.card_batch(now, clean)),
                               former=former, current=clean, cash=False)
    return _write_correction(spark, corrected, t.categories, paths, batch_id)


def run_consolidation(spark: SparkSession, t: InputTables, paths: OutputPaths, run_date: str,
                      batch_id: str, create_if_missing: bool = False) -> list[str]:
    """Cash and card rows into the stored ledger as one publish; card rows win collisions."""
    store = _ensure_store(spark, t, paths, create_if_missing)
    flat = cash.flatten_records(t.cash_responses)
    clean_path = paths.report("cash_clean", batch_id)
    _write_report(cash.clean_cash(flat, t.categories), clean_path)
    incoming = ledger.ranked_cash_rows(spark.read.parquet(clean_path), 1, last_record_wins=True)
    clean = _write_report(statements.with_sequence(statements.clean_statements(t.statement_files, t.statement_rows)),
                          paths.report("clean", batch_id))
    batch = jobs.card_batch(t, clean)
    if not batch.isEmpty():
        backup = write_card_backup(batch, paths.backups, run_date, batch_id, t.categories)
        incoming = ledger.ranked_card_rows(spark.read.parquet(backup), 0).unionByName(incoming)
    return store.merge(incoming, demote_to=2, categories=t.categories)


def run_classifier(spark: SparkSession, requests: DataFrame, categories: DataFrame,
                   classify: Callable[[str, str, str], str | None], folder: str) -> DataFrame:
    """Ask the classifier once about every requested merchant; the stored replies with their category.

    Replies are logged and stored under ``folder``. A run that was broken off goes on where
    it stopped when it is started again with the same folder. ``category`` is null where
    the reply is not a category.
    """
    replies = os.path.join(folder, "replies")
    if not path_exists(spark, os.path.join(replies, "_SUCCESS")):
        (classify_merchants(requests, categories, classify, log_folder=os.path.join(folder, "log"))
         .write.mode("overwrite").parquet(replies))
    return labels.match_category(spark.read.parquet(replies), "answer", categories).select(
        "business_or_person", "description", "answer", "error", F.col("valid_category").alias("category"))
