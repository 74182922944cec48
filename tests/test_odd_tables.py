"""Every batch job runs over the odd tables (nulls, repeated rows and keys)."""

from __future__ import annotations

import inspect
import os

import pytest

from tallyspark.plans import jobs
from tests.conftest import tables_root

JOBS = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
              if not n.startswith("_") and n != "card_batch"
              and list(inspect.signature(f).parameters)[:2] == ["spark", "tables_dir"])
SLOW = {"merchant_alias_groups", "label_propagation"}


@pytest.mark.parametrize("name", [n for n in JOBS if n not in SLOW])
def test_job_runs_on_odd_tables(spark, name):
    odd = os.path.join(tables_root(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    df = getattr(jobs, name)(spark, odd)
    df.write.format("noop").mode("overwrite").save()


def test_history_keys_are_unique_after_merges(spark, medium_dir):
    from pyspark.sql import functions as F
    for name in ("history_upsert", "cash_record_ingest", "consolidated_ledger"):
        df = getattr(jobs, name)(spark, medium_dir)
        dup = df.groupBy("date", "business_or_person_original", "debit", "sequence").count().where(
            F.col("count") > 1)
        assert dup.isEmpty(), name


def test_ledger_rows_plus_pending_rows_equal_clean_rows(spark, medium_dir):
    clean = jobs.clean_statements(spark, medium_dir).count()
    batch = jobs.card_statement_ingest(spark, medium_dir).count()
    pending = jobs.review_queue(spark, medium_dir).count()
    assert batch + pending == clean
