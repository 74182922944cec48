"""Streams end with the batch result, whenever labels come and however arrivals are grouped."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tallyspark.operators import labels, statements
from tallyspark.streaming.ingest import SpendStream, StatementStreamIngest, arrived_lines
from tallyspark.streaming.release import PendingRowStream
from tests.builders import (
    HEADER, T0, answers, categories, files, ledger as ledger_rows, lines, merchant_labels, overrides, tables,
)


def _inbox(spark, workdir):
    """Made-up statements: two files, three merchants."""
    f = files(spark, [("a.csv", HEADER, T0), ("b.csv", HEADER, T0 + dt.timedelta(minutes=30))])
    rows = lines(spark, [
        ("a.csv", 2, "2024-05-01", "1", "CAFE", "x", "1.00", None), ("a.csv", 3, "2024-05-01", "1", "SHOP", "x", "2.00", None),
        ("b.csv", 2, "2024-05-02", "1", "CAFE", "x", "3.00", None), ("b.csv", 3, "2024-05-02", "1", "GYM", "x", "4.00", None)])
    folder = os.path.join(workdir, "lines")
    rows.withColumn("arrival", F.substring("source_file", 1, 1)).write.partitionBy("arrival").parquet(folder)
    return f.withColumn("arrival", F.substring("file_name", 1, 1)), rows, folder


def _land(table, folder):
    table.coalesce(1).write.mode("append").parquet(folder)


def test_a_label_that_comes_later_brings_waiting_rows_in(spark, workdir):
    f, _, folder = _inbox(spark, workdir)
    landing = os.path.join(workdir, "landing")
    content = tables(spark, merchant_labels=merchant_labels(spark, [(1, "shop", "home")]))
    stream = StatementStreamIngest(spark, landing, folder, content, workdir)
    _land(f, landing)
    stream.run_available()
    assert {r.business_or_person for r in stream.ledger().collect()} == {"shop"}
    later = content.with_tables(label_overrides=overrides(spark, [(1, "cafe", "dining", 5)]))
    for _ in range(2):
        again = StatementStreamIngest(spark, landing, folder, later, workdir)
        again.run_available()
        assert sorted(r.business_or_person for r in again.ledger().collect()) == ["cafe", "cafe", "shop"]
    assert {r.business_or_person for r in again.waiting.latest().collect()} == {"gym"}


def test_a_micro_batch_reads_the_lines_of_its_own_arrival(spark, workdir):
    f, _, folder = _inbox(spark, workdir)
    read = arrived_lines(spark, folder, f.where("file_name = 'b.csv'"))
    assert {os.path.basename(os.path.dirname(path)) for path in read.inputFiles()} >= {"arrival=b"}
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(arrival" in plan or "PartitionFilters: [(arrival" in plan
    assert {r.source_file for r in read.collect()} == {"b.csv"}


def test_rows_are_released_once_at_the_first_labelled_moment(spark, workdir):
    f, rows, folder = _inbox(spark, workdir)
    t = tables(spark, merchant_labels=merchant_labels(spark, [(1, "shop", "home")]))
    asked = answers(spark, [(1, "cafe", "Dining", None, 10), (2, "cafe", "home", None, 5), (3, "gym", "junk", None, 1)])
    typed = overrides(spark, [(1, "cafe", "travel", 20), (2, "shop", "dining", 90), (3, "cafe", "exercise", 20)])
    clean = statements.clean_statements(f, rows).join(
        f.select(F.col("file_name").alias("source_file"), "received_at"), "source_file").select(
        "source_file", "line_no", "business_or_person", "received_at")
    want = {tuple(r) for r in labels.release_rows(
        clean, labels.label_periods(t.merchant_labels, asked, typed, categories(spark))).collect()}

    def after(minutes):
        return T0 + dt.timedelta(minutes=minutes)

    assert want == {
        ("a.csv", 2, "cafe", T0, after(5), "home", "classifier"), ("a.csv", 3, "shop", T0, T0, "home", "map"),
        ("b.csv", 2, "cafe", after(30), after(30), "exercise", "override"), ("b.csv", 3, "gym", after(30), None, None, None)}

    # Once everything at a time, once each stream alone and the typed labels first.
    for name, steps in {"together": [("files", f), ("answers", asked), ("overrides", typed)],
                        "apart": [("overrides", typed), None, ("files", f), None, ("answers", asked)]}.items():
        work, landing = os.path.join(workdir, name), os.path.join(workdir, name, "landing")
        for kind in ("files", "answers", "overrides"):
            os.makedirs(os.path.join(landing, kind))
        for step in [*steps, None]:
            if step is None:
                PendingRowStream(spark, landing, folder, t, work).run_available()
            else:
                _land(step[1], os.path.join(landing, step[0]))
        stream = PendingRowStream(spark, landing, folder, t, work)
        early = {tuple(r) for r in stream.released.all().collect()}
        assert early <= want
        stream.finish()
        got = [tuple(r) for r in stream.rows().collect()]
        assert len(got) == 4 and set(got) == want


def test_a_run_without_new_charges_leaves_the_spend_alone(spark, workdir):
    f, _, folder = _inbox(spark, workdir)
    landing = os.path.join(workdir, "landing")
    content = tables(spark, merchant_labels=merchant_labels(spark, [(1, "shop", "home")]))
    stream = SpendStream(spark, landing, folder, content, workdir)
    _land(f, landing)
    stream.run_available()
    # The rows of two merchants wait for a label, so the end of a run brings in nothing.
    assert os.listdir(os.path.join(stream.reports, "updates")) == ["epoch=0-0"]
    assert [(r.month, r.category, r.n_debits) for r in stream.spend().collect()] == [("2024-05", "home", 1)]
