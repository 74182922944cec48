"""Whole runs over a folder of tables: write every output, return what was written.

Each function takes ``(spark, tables_dir)``, starts a stored ledger from
``ledger_history`` in a fresh folder under the checkpoint folder, and runs a
pipeline there with all its reports, backups and merges.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tallyspark.operators import labels, ledger, statements
from tallyspark.plans import export, jobs, pipelines
from tallyspark.schemas import LEDGER_COLUMNS
from tallyspark.session import scratch_path
from tallyspark.sources.ledger_store import LedgerStore, path_exists, write_checked
from tallyspark.sources.tables import InputTables

RUN_DATE, BATCH_ID = "2025-01-01", "batch-0001"


def _fresh_paths(spark: SparkSession) -> pipelines.OutputPaths:
    root = scratch_path(spark, "ledger-run")
    return pipelines.OutputPaths(*(os.path.join(root, part) for part in ("ledger", "reports", "map", "backups")))


def card_statement_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every statement of the inbox; the card batch as backed up and merged."""
    t = InputTables(spark, tables_dir)
    run = pipelines.run_card_ingest(spark, t, _fresh_paths(spark), RUN_DATE, BATCH_ID, create_if_missing=True)
    return jobs.card_batch(t).limit(0) if run.batch is None else run.batch


def card_batch_backup(spark: SparkSession, tables_dir: str, run_date: str = RUN_DATE,
                      batch_id: str = BATCH_ID) -> DataFrame:
    """Validate and back up the card batch; the backup as it reads back."""
    t = InputTables(spark, tables_dir)
    batch = jobs.card_batch(t)
    if not batch.isEmpty():
        folder = pipelines.write_card_backup(batch, _fresh_paths(spark).backups, run_date, batch_id, t.categories)
        batch = spark.read.parquet(folder)
    return batch.select(*LEDGER_COLUMNS, F.lit(run_date).alias("import_date"), F.lit(batch_id).alias("batch_id"))


def history_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the card batch into the stored ledger; the ledger after it."""
    paths = _fresh_paths(spark)
    pipelines.run_card_ingest(spark, InputTables(spark, tables_dir), paths, RUN_DATE, BATCH_ID, create_if_missing=True)
    return LedgerStore(spark, paths.ledger).read()


def cash_record_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the saved cash responses into the stored ledger; the ledger after it."""
    paths = _fresh_paths(spark)
    pipelines.run_cash_ingest(spark, InputTables(spark, tables_dir), paths, BATCH_ID, create_if_missing=True)
    return LedgerStore(spark, paths.ledger).read()


def cash_record_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Let edited cash records replace their former rows; every ledger row and what became of it."""
    return pipelines.run_cash_sync(spark, InputTables(spark, tables_dir), _fresh_paths(spark), BATCH_ID,
                                   create_if_missing=True)


def consolidated_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge cash and cards into the stored ledger in one publish; the ledger after it."""
    paths = _fresh_paths(spark)
    pipelines.run_consolidation(spark, InputTables(spark, tables_dir), paths, RUN_DATE, BATCH_ID, create_if_missing=True)
    return LedgerStore(spark, paths.ledger).read()


def merchant_map_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the rebuilt merchant map; the map as the next run reads it."""
    root = _fresh_paths(spark).merchant_map
    pipelines.save_merchant_map(spark, jobs.merchant_map_update(spark, tables_dir), root, BATCH_ID)
    return pipelines.read_merchant_map(spark, root).select("business_or_person", "category", "source")


def ledger_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the stored ledger as one sorted CSV; the file as it reads back."""
    target = scratch_path(spark, "ledger") + ".csv"
    export.write_ledger_csv(spark, InputTables(spark, tables_dir).ledger_history, target)
    return export.read_ledger_csv(spark, target)


def ledger_relabel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Give stored card rows today's labels; the ledger as validated and written."""
    t = InputTables(spark, tables_dir)
    relabelled = ledger.relabel(t.ledger_history, jobs.merchant_map_update(spark, tables_dir))
    return write_checked(relabelled, t.categories, scratch_path(spark, "relabelled-ledger"))


def _dated_card_batch(t: InputTables) -> DataFrame:
    """The card batch with the UTC date on which each row's statement arrived."""
    arrived = t.statement_files.select(
        F.col("file_name").alias("source_file"), F.date_format("received_at", "yyyy-MM-dd").alias("import_date"))
    return jobs.card_batch(t).join(arrived, "source_file")


def ledger_restore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Back up the card batch of every arrival date, then rebuild the ledger from the backups alone.

    Shows that the backups suffice to recover from a lost ledger. The rebuilt ledger is
    validated while it is written.
    """
    t, backups = InputTables(spark, tables_dir), _fresh_paths(spark).backups
    pipelines.write_dated_backups(_dated_card_batch(t), backups, t.categories)
    return write_checked(pipelines.restore_ledger(spark, backups), t.categories,
                         scratch_path(spark, "restored-ledger"))


def ledger_month_rewrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the card batch year by year of arrival; what each merge did to each month of the store.

    ``identical`` compares the names and bytes of a month's files before and after a merge
    that did not touch it. The number of merges and months is bounded by the calendar.
    """
    t, store = InputTables(spark, tables_dir), LedgerStore(spark, _fresh_paths(spark).ledger)
    store.create(t.ledger_history)
    batch, report = scratch_path(spark, "card-batch"), scratch_path(spark, "month-report")
    (_dated_card_batch(t).withColumn("import_year", F.substring("import_date", 1, 4).cast("int"))
     .write.partitionBy("import_year").parquet(batch))
    schema = ("month string, rewritten boolean, identical boolean, n_added bigint, n_replaced bigint, "
              "n_rows bigint, import_year int")
    years = t.statement_files.select(F.year("received_at")).distinct().collect()
    parts = spark.read.schema(jobs.card_batch(t).schema.add("import_year", "integer")).parquet(batch)
    digests = counts = None
    for year in sorted(row[0] for row in years if row[0] is not None):
        part = parts.where(F.col("import_year") == year)
        folder = os.path.join(report, f"import_year={year}")
        if digests is None:
            digests, counts = store.month_digests().collect(), store.month_counts().collect()
        months = store.merge(ledger.ranked_card_rows(part, 0), demote_to=1, categories=t.categories)
        if not months:
            continue
        before = spark.createDataFrame(digests, "month string, before string").join(
            spark.createDataFrame(counts, "month string, n_before bigint, n_ranked bigint").drop("n_ranked"), "month")
        digests, counts = store.month_digests().collect(), store.month_counts().collect()
        after = spark.createDataFrame(digests, "month string, after string")
        rows = spark.createDataFrame(counts, "month string, n_rows bigint, n_new bigint")
        # In a rewritten month, the rows of rank 0 are this part's: one for each of its keys.
        rewritten = F.col("month").isin(months)
        n_added = F.when(rewritten, F.col("n_rows") - F.coalesce("n_before", F.lit(0))).otherwise(0)
        (rows.join(before, "month", "left").join(after, "month", "left").select(
            "month", rewritten.alias("rewritten"),
            F.when(~rewritten, F.col("before").eqNullSafe(F.col("after"))).alias("identical"),
            n_added.alias("n_added"), F.when(rewritten, F.col("n_new") - n_added).otherwise(0).alias("n_replaced"),
            "n_rows").coalesce(1).write.parquet(folder))
    if digests is None or not path_exists(spark, report):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(report).select(
        "import_year", "month", "rewritten", "identical", "n_added", "n_replaced", "n_rows")


def label_memory_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import the statements year by year, each run starting from the map the last one saved.

    Runs follow the UTC year in which a statement arrived, so their number is
    bounded by the calendar. A run saves the labels of its own merchants.
    """
    t = InputTables(spark, tables_dir)
    root, report = _fresh_paths(spark).merchant_map, scratch_path(spark, "label-runs")
    arrived = t.statement_files.select(F.col("file_name").alias("source_file"), F.year("received_at").alias("run_year"))
    merchants = scratch_path(spark, "run-merchants")
    (statements.clean_statements(t.statement_files, t.statement_rows).join(arrived, "source_file")
     .groupBy("run_year", "business_or_person").agg(F.count(F.lit(1)).alias("n_rows")).write.parquet(merchants))
    merchants = spark.read.parquet(merchants)
    fresh = jobs.merchant_map_update(spark, tables_dir)
    saved = fresh.limit(0)
    schema = "business_or_person string, category string, source string, n_rows bigint, run_year int"
    for (year,) in merchants.select("run_year").distinct().orderBy("run_year").collect():
        known = saved.select("business_or_person", F.col("category").alias("saved"))
        run = (merchants.where(F.col("run_year") == year).join(fresh, "business_or_person", "left")
               .join(known, "business_or_person", "left"))
        source = F.when(F.col("saved").isNotNull(), labels.SOURCE_MAP).otherwise(
            F.coalesce("source", F.lit(labels.SOURCE_PENDING)))
        folder = os.path.join(report, f"run_year={year}")
        run.select("business_or_person", F.coalesce("saved", "category").alias("category"),
                   source.alias("source"), "n_rows").write.parquet(folder)
        learned = spark.read.parquet(folder).where(F.col("category").isNotNull()).select(
            "business_or_person", "category", "source")
        earlier = saved.select("business_or_person", "category", "source").join(learned, "business_or_person", "left_anti")
        pipelines.save_merchant_map(spark, earlier.unionByName(learned), root, f"{year:04d}")
        saved = pipelines.read_merchant_map(spark, root)
    if not path_exists(spark, report):
        return spark.createDataFrame([], schema).select("run_year", "business_or_person", "category", "source", "n_rows")
    return spark.read.schema(schema).parquet(report).select(
        "run_year", "business_or_person", "category", "source", "n_rows")
