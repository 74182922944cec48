"""Runs that write their outputs: what is written reads back right, and labels carry over."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from tallyspark.operators import labels, ledger
from tallyspark.plans import export, jobs, pipelines, runs
from tallyspark.sources.ledger_store import LedgerStore, LedgerValidationError, write_checked
from tallyspark.sources.tables import InputTables
from tests.builders import answers, categories, merchant_labels, overrides
from tests.builders import ledger as ledger_rows


def _row(description, debit="1.00", card=1, merchant="shop", category="dining", sequence=1):
    return ("2024-05-01", card, description, "x", debit and Decimal(debit), None, merchant, category, sequence)


def test_csv_keeps_nulls_empty_text_and_line_breaks(spark, workdir):
    rows = ledger_rows(spark, [_row("two\nlines", merchant=None), _row("b", None, merchant=""), _row("NA ")])
    target = os.path.join(workdir, "ledger.csv")
    export.write_ledger_csv(spark, rows, target)
    back = export.read_ledger_csv(spark, target)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, export.sorted_ledger(rows).collect()))


def test_one_csv_is_written_and_read_by_many_tasks(spark, workdir, monkeypatch):
    """Made-up texts with line breaks, quotes and a header line, cut by the readers at any line."""
    texts = ["plain", "two\nlines", '"a\n\n"b', "\n", "x\r\ny\r", f"\n{export.HEADER}\n", '5" pipe']
    rows = ledger_rows(spark, [_row(texts[n % 7], merchant=texts[n % 5], sequence=n) for n in range(300)]
                       ).repartition(4)
    join, written = export._join_parts, []
    monkeypatch.setattr(export, "_join_parts", lambda s, parts, whole: (written.extend(parts), join(s, parts, whole)))
    settings = {"spark.sql.files.maxPartitionBytes": "2000", "spark.sql.files.openCostInBytes": "0",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        for kept in (rows, rows.where("business_or_person_original = 'plain' and business_or_person not like '%\n%'")):
            target = os.path.join(workdir, f"ledger-{len(written)}.csv")
            written.clear()
            export.write_ledger_csv(spark, kept, target)
            back = export.read_ledger_csv(spark, target)
            assert os.path.isfile(target) and len(written) > 1 and back.rdd.getNumPartitions() > 1
            assert sorted(map(repr, back.collect())) == sorted(map(repr, export.sorted_ledger(kept).collect()))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_a_learned_label_is_in_the_next_runs_map(spark, workdir):
    assert pipelines.read_merchant_map(spark, workdir) is None
    cats, no_overrides, no_answers = categories(spark), overrides(spark, []), answers(spark, [])
    learned = labels.merchant_map_update(
        merchant_labels(spark, []), answers(spark, [(1, "cafe ", "Dining", None, 0)]), no_overrides, cats)
    pipelines.save_merchant_map(spark, learned, workdir, "run-1")
    saved = pipelines.read_merchant_map(spark, workdir)
    again = labels.merchant_map_update(saved, no_answers, no_overrides, cats)
    assert [tuple(r) for r in again.collect()] == [("cafe ", "dining", "map")]


def test_relabel_changes_card_rows_only(spark):
    stored = ledger_rows(spark, [_row("a"), _row("b", card=-1), _row("c", merchant=None)])
    today = spark.createDataFrame([("shop", "travel")], "business_or_person string, category string")
    got = {r.business_or_person_original: (r.business_or_person, r.category, r.previous_category)
           for r in ledger.relabel(stored, today).collect()}
    assert got == {"a": ("shop", "travel", "dining"), "b": ("shop", "dining", "dining"), "c": ("", "dining", "dining")}


def test_reconciliation_names_each_difference(spark):
    statement = spark.createDataFrame(
        [(*_row("same"), "f.csv", 2), (*_row("other card", None, card=2), "f.csv", 3), (*_row("new"), "f.csv", 4)],
        ledger_rows(spark, []).schema.add("source_file", "string").add("line_no", "integer"))
    stored = ledger_rows(spark, [_row("same"), _row("other card", None), _row("old"), _row("cash", card=-1)])
    got = {r.business_or_person_original: (r.status, r.differences) for r in ledger.reconcile(statement, stored).collect()}
    assert got == {"same": ("match", []), "other card": ("differs", ["card_number"]),
                   "new": ("unimported", []), "old": ("unbacked", [])}


def test_runs_return_the_rows_their_plans_state(spark, small_dir):
    for name in ("card_statement_ingest", "history_upsert", "cash_record_ingest"):
        got = getattr(runs, name)(spark, small_dir)
        want = getattr(jobs, name)(spark, small_dir).select(*got.columns)
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty(), name


def test_a_restored_ledger_keeps_text_and_takes_the_latest_backup(spark, workdir):
    schema = ledger_rows(spark, []).schema.add("source_file", "string").add("line_no", "integer").add("import_date", "string")
    batch = spark.createDataFrame([
        (*_row(' two\r\nlines, "quoted" ', merchant="", category="home"), "b.csv", 2, "2024-06-02"),
        (*_row("NA", merchant="NA"), "b.csv", 3, "2024-06-01"), (*_row("NA", merchant="NA", card=2), "a.csv", 9, "2024-06-01"),
        (*_row("late", category="home"), "a.csv", 4, "2024-06-01"), (*_row("late"), "z.csv", 5, "2024-06-02")], schema)
    backups = os.path.join(workdir, "backups")
    assert pipelines.restore_ledger(spark, backups).count() == 0
    pipelines.write_dated_backups(batch, backups, categories(spark))
    assert sorted(n for n in os.listdir(backups) if n.startswith("import")) == ["import_date=2024-06-01", "import_date=2024-06-02"]
    got = {(r.business_or_person_original, r.business_or_person, r.card_number, r.credit, r.category, r.import_date)
           for r in pipelines.restore_ledger(spark, backups).collect()}
    assert got == {(' two\r\nlines, "quoted" ', "", 1, None, "home", "2024-06-02"),
                   ("NA", "NA", 2, None, "dining", "2024-06-01"), ("late", "shop", 1, None, "dining", "2024-06-02")}


def test_an_invalid_batch_is_refused_while_it_is_written(spark, workdir):
    target = os.path.join(workdir, "rows")
    bad = ledger_rows(spark, [_row("a", category="Snacks"), _row("b"), _row("c", sequence=0)])
    with pytest.raises(LedgerValidationError) as refused:
        write_checked(bad, categories(spark), target)
    assert refused.value.counts == {("category", "category"): 1, ("sequence", "range"): 1}
    assert not os.path.exists(target)


def test_a_merge_leaves_the_files_of_other_months_and_no_staging_copy(spark, workdir):
    store = LedgerStore(spark, workdir)
    store.create(ledger_rows(spark, [("2024-04-01", *_row("old")[1:]), _row("a")]))
    before = dict(store.month_digests().collect())
    incoming = ledger.ranked_stored_rows(ledger_rows(spark, [_row("b")]), 0)
    assert store.merge(incoming, demote_to=1, categories=categories(spark)) == ["2024-05"]
    after = dict(store.month_digests().collect())
    assert before["2024-04"] == after["2024-04"] and before["2024-05"] != after["2024-05"]
    assert not os.path.exists(store.staging) or not os.listdir(store.staging)


def test_a_merge_shuffles_rows_once_and_marks_the_new_ones(spark, workdir):
    store = LedgerStore(spark, workdir)
    store.create(ledger_rows(spark, [("2024-04-01", *_row("old")[1:]), _row("a"), _row("b")]))
    merged = store._first_of_each_key(store.read_ranked(), 2)
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    incoming = ledger.ranked_stored_rows(ledger_rows(spark, [_row("b"), _row("c")]), 0)
    store.merge(incoming, demote_to=1, categories=categories(spark))
    assert {tuple(r) for r in store.month_counts().collect()} == {("2024-04", 1, 0), ("2024-05", 3, 2)}


def test_a_consolidation_stores_clean_charges_before_it_uses_them(spark, small_dir, workdir):
    t = InputTables(spark, small_dir)
    paths = pipelines.OutputPaths(*(os.path.join(workdir, part) for part in ("ledger", "reports", "map", "backups")))
    pipelines.run_consolidation(spark, t, paths, "2025-01-01", "b", create_if_missing=True)
    assert spark.read.parquet(paths.report("clean", "b")).count() == jobs.clean_statements(spark, small_dir).count()


def test_every_run_of_imports_starts_from_the_saved_labels(spark, small_dir):
    seen = {}
    for r in sorted(runs.label_memory_runs(spark, small_dir).collect(), key=lambda r: r.run_year):
        if r.business_or_person in seen:
            assert (r.category, r.source) == (seen[r.business_or_person], "map")
        if r.category is not None:
            seen[r.business_or_person] = r.category
    assert seen
