"""Merging into the stored ledger, the ledger contract, the store and the CSV export."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from tallyspark.operators import ledger
from tallyspark.plans import export
from tallyspark.plans.pipelines import OutputPaths, run_card_ingest
from tallyspark.sources.ledger_store import LedgerStore, LedgerValidationError
from tests.builders import HEADER, categories, files, ledger as ledger_rows, lines, merchant_labels, tables


def _row(date, bpo, debit, seq=1, cat="dining", bp=None, card=1234, credit=None):
    return (date, card, bpo, "restaurants", None if debit is None else Decimal(debit),
            None if credit is None else Decimal(credit), bp if bp is not None else bpo, cat, seq)


def _batch(spark, rows):
    """Ledger rows plus provenance, shaped like a card batch."""
    schema = ledger_rows(spark, []).schema.add("source_file", "string").add("line_no", "integer")
    return spark.createDataFrame([(*r, "a.csv", i + 2) for i, r in enumerate(rows)], schema)


def test_incoming_row_replaces_stored_category_and_merge_is_idempotent(spark):
    stored = ledger_rows(spark, [_row("2024-05-01", "shop", "5.00", cat="home"),
                                 _row("2024-05-02", "old", "1.00")])
    batch = _batch(spark, [_row("2024-05-01", "shop", "5.00", cat="travel")])
    once = ledger.upsert_card_batch(batch, stored)
    got = {r.business_or_person_original: r.category for r in once.collect()}
    assert got == {"shop": "travel", "old": "dining"}
    twice = ledger.upsert_card_batch(batch, once)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_null_debits_compare_equal_in_the_key(spark):
    stored = ledger_rows(spark, [_row("2024-05-01", "pal", None, card=-1, credit="5.00")])
    incoming = _batch(spark, [_row("2024-05-01", "pal", None, card=-1, credit="5.00")])
    assert ledger.upsert_card_batch(incoming, stored).count() == 1


def test_ledger_contract_rejects_raw_statement_shapes(spark):
    bad = ledger_rows(spark, [
        ("05/09/2024", 1, "x", "y", Decimal("1.00"), None, "x", "Dining", 0),
        ("2024-05-09", None, "x", "y", Decimal("1.00"), None, "x", "dining", 1),
    ])
    got = {(r.column, r.rule) for r in ledger.ledger_violations(bad, categories(spark)).collect()}
    assert got == {("date", "format"), ("category", "category"), ("sequence", "range"),
                   ("card_number", "null")}


def _inbox(spark, category="dining"):
    f = files(spark, [("a.csv", HEADER)])
    r = lines(spark, [("a.csv", 2, "2024-05-09", "1", "SHOP", "Dining", "4.00", None),
                      ("a.csv", 3, "2024-06-01", "1", "SHOP", "Dining", "6.00", None)])
    m = merchant_labels(spark, [(1, "shop", category)])
    return f, r, m


def test_card_ingest_needs_a_ledger_unless_asked_and_rewrites_touched_months(spark, workdir):
    f, r, m = _inbox(spark)
    stored = ledger_rows(spark, [_row("2023-01-15", "keep", "2.00")])
    t = tables(spark, statement_files=f, statement_rows=r, merchant_labels=m, ledger_history=stored)
    paths = OutputPaths(*(os.path.join(workdir, p) for p in ("ledger", "reports", "map", "backups")))
    with pytest.raises(FileNotFoundError):
        run_card_ingest(spark, t, paths, "2025-01-01", "b1")
    result = run_card_ingest(spark, t, paths, "2025-01-01", "b1", create_if_missing=True)
    assert result.n_batch_rows == 2 and result.months_rewritten == ["2024-05", "2024-06"]
    store = LedgerStore(spark, paths.ledger)
    assert store.read().count() == 3
    run_card_ingest(spark, t, paths, "2025-01-01", "b2")
    assert store.read().count() == 3
    assert sorted(os.listdir(os.path.join(paths.backups, "import_date=2025-01-01"))) == [
        "batch_id=b1", "batch_id=b2"]


def test_failed_validation_leaves_the_store_untouched(spark, workdir):
    store = LedgerStore(spark, os.path.join(workdir, "ledger"))
    store.create(ledger_rows(spark, [_row("2024-05-01", "keep", "2.00")]))
    before = sorted(map(tuple, store.read().collect()))
    bad = _batch(spark, [_row("2024-05-01", "x", "1.00", cat="Snacks")])
    with pytest.raises(LedgerValidationError):
        store.merge(ledger.ranked_card_rows(bad, 0), demote_to=1, categories=categories(spark))
    assert sorted(map(tuple, store.read().collect())) == before


def test_empty_batch_skips_backup_and_merge(spark, workdir):
    f = files(spark, [("a.csv", HEADER)])
    r = lines(spark, [("a.csv", 2, "2024-05-09", "1", "PAY", "Payment", None, "9.00")])
    t = tables(spark, statement_files=f, statement_rows=r)
    paths = OutputPaths(*(os.path.join(workdir, p) for p in ("ledger", "reports", "map", "backups")))
    result = run_card_ingest(spark, t, paths, "2025-01-01", "b1", create_if_missing=True)
    assert result.n_batch_rows == 0 and not os.path.exists(paths.backups)


def test_csv_export_round_trip_keeps_text_exactly(spark, workdir):
    rows = ledger_rows(spark, [
        _row("2024-05-02", "corner mart 12", "1.00", bp="corner mart "),
        _row("2024-05-02", "12345", "2.00", bp=""),
        _row("2024-05-01", "na", None, bp="na", credit="3.00"),
        _row("2024-05-03", '"quoted", comma', "4.50", bp='"quoted", comma'),
        _row("2024-05-03", "café  étoile ", "4.50", bp="café  étoile "),
    ])
    target = os.path.join(workdir, "ledger.csv")
    export.write_ledger_csv(spark, rows, target)
    assert os.path.isfile(target)
    back = export.read_ledger_csv(spark, target).orderBy("position").collect()
    assert [r.position for r in back] == [1, 2, 3, 4, 5]
    assert [r.date for r in back] == ["2024-05-03", "2024-05-03", "2024-05-02", "2024-05-02", "2024-05-01"]
    want = sorted(map(tuple, export.sorted_ledger(rows).collect()))
    assert sorted(map(tuple, back)) == want
    assert {r.business_or_person for r in back} >= {"", "corner mart ", "na"}
