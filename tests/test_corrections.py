"""Corrections of the ledger: edited cash records, exports delivered again, and the trace of each line."""

from __future__ import annotations

import json
import os
from collections import Counter
from decimal import Decimal

import pytest
from tallyspark.plans import pipelines
from tallyspark.sources.ledger_store import LedgerStore
from tests import builders


def _paths(workdir):
    return pipelines.OutputPaths(*(os.path.join(workdir, part) for part in ("ledger", "reports", "map", "backups")))


def _record(record_id, edited, name, debit, category="Dining"):
    """A made-up cash record."""
    return {"id": record_id, "last_edited_time": edited, "properties": {
        "person_or_business": {"title": [{"plain_text": name}]}, "date": {"date": {"start": "2024-05-01"}},
        "category": {"select": {"name": category}}, "debit": {"number": debit}, "credit": {"number": None}}}


def test_an_edit_replaces_the_row_before_it(spark, workdir):
    first = [_record("a", "2024-05-02", "Ann", 5), _record("b", "2024-05-02", "Bob", 7),
             _record("c", "2024-05-02", "Cem", 9), _record(None, None, "Dan", 3)]
    # Ann's amount is corrected, Bob's label too, and the edit of Cem's record is invalid.
    second = [_record("a", "2024-05-03", "Ann", 6), _record("b", "2024-05-03", "Bob", 7, "Travel"),
              _record("c", "2024-05-03", "Cem", 8, "Snacks")]
    # The older version of Bob's record is fetched again last.
    bodies = [json.dumps({"results": r}) for r in (first, second, [first[1]])]
    stored = [("2024-04-01", 1, "shop", "x", None, None, "shop", "dining", 1)]
    t = builders.tables(spark, cash_responses=builders.responses(spark, [(i, i, b) for i, b in enumerate(bodies)]),
                        ledger_history=builders.ledger(spark, stored))
    paths = _paths(workdir)
    got = {(r.business_or_person, r.debit and int(r.debit)): (r.category, r.change)
           for r in pipelines.run_cash_sync(spark, t, paths, "one", create_if_missing=True).collect()}
    assert got == {("ann", 5): ("dining", "removed"), ("ann", 6): ("dining", "unchanged"), ("bob", 7): ("travel", "updated"),
                   ("cem", 9): ("dining", "unchanged"), ("dan", 3): ("dining", "unchanged"), ("shop", None): ("dining", "unchanged")}
    corrected = pipelines.corrected_store(spark, paths, "one").read()
    assert Counter(r.business_or_person for r in corrected.collect()) == Counter(["ann", "bob", "cem", "dan", "shop"])


def _line(name, number, day, description, debit, credit=None):
    return name, number, f"2024-05-{day:02d}", "12", description, "Bank", debit, credit


def _write_export(folder, name, rows):
    """A made-up bank export."""
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="latin-1") as out:
        out.write(builders.HEADER + "\n")
        for _, _, day, card, description, category, debit, credit in rows:
            out.write(f'{day},2024-06-30,{card},"{description}",{category},{debit or ""},{credit or ""}\n')


@pytest.fixture()
def loaded(spark):
    names = ("a.csv", "b.csv", "bad.csv", "notes.txt")
    rows = [_line("a.csv", 2, 1, "shop", "1.00"), _line("a.csv", 3, 2, "shop", "2.00"), _line("a.csv", 4, 3, "shop", "3.00"),
            _line("b.csv", 2, 3, "shop", "3.00"), _line("b.csv", 3, 4, "shop", None, "9.00"), _line("b.csv", 4, 5, "new", "5.00"),
            _line("bad.csv", 2, 6, "shop", "6.00"), _line("bad.csv", 3, 7, "shop", "1.005"), _line("notes.txt", 2, 8, "shop", "8.00")]
    stored = [("2024-05-02", 12, "shop", "bank", Decimal("2.00"), None, "shop", "home", 1),
              ("2024-01-01", 12, "old", "bank", Decimal("4.00"), None, "old", "home", 1)]
    return builders.tables(
        spark, statement_files=builders.files(spark, [(n, builders.HEADER) for n in names]), statement_rows=builders.lines(spark, rows),
        merchant_labels=builders.merchant_labels(spark, [(1, "shop", "dining")]),
        ledger_history=builders.ledger(spark, stored))


def test_an_export_delivered_again_replaces_its_charges(spark, loaded, workdir):
    inbox, paths = os.path.join(workdir, "inbox"), _paths(workdir)
    pipelines.run_card_ingest(spark, loaded, paths, "2024-06-01", "first", create_if_missing=True)
    # a.csv lost the charges of 1 and 3 May, the latter still stands in b.csv; c.csv is new; b.csv is now broken.
    _write_export(inbox, "a.csv", [_line("", 0, 2, "shop", "2.00"), _line("", 0, 9, "shop", "9.50")])
    _write_export(inbox, "b.csv", [_line("", 0, 3, "shop", "n/a")])
    _write_export(inbox, "c.csv", [_line("", 0, 10, "shop", "10.00")])

    def changes(batch_id, paths):
        return {(r.date, str(r.debit)): r.change for r in pipelines.run_reissue(spark, loaded, inbox, paths, batch_id).collect()}

    assert changes("again", paths) == {
        ("2024-01-01", "4.00"): "unchanged", ("2024-05-01", "1.00"): "removed", ("2024-05-02", "2.00"): "unchanged",
        ("2024-05-03", "3.00"): "unchanged", ("2024-05-09", "9.50"): "added", ("2024-05-10", "10.00"): "added"}
    store: LedgerStore = pipelines.corrected_store(spark, paths, "again")
    next_run = pipelines.OutputPaths(store.root, paths.reports, paths.merchant_map, paths.backups)
    assert set(changes("repeated", next_run).values()) == {"unchanged"}
