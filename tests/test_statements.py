"""Statement discovery, header and line checks, cleaning and numbering."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from tallyspark.functions import merchant_key
from tallyspark.operators import ledger, statements
from tests.builders import HEADER, T0, files, lines


def test_merchant_key_removes_digits_and_hash_and_keeps_spaces(spark):
    df = spark.createDataFrame([("CORNER MART #12",), ("7 Seas 24h",), ("12345",), ("NA",),
                                ("CAFÉ NO²",)], "d string")
    got = [r[0] for r in df.select(merchant_key(F.lower("d"))).collect()]
    assert got == ["corner mart ", " seas h", "", "na", "café no²"]


def test_discovery_accepts_any_case_and_no_dot(spark):
    f = files(spark, [("a.csv", HEADER), ("b.CSV", HEADER), ("c.Csv", HEADER), ("dcsv", HEADER),
                      ("e.txt", HEADER), ("f.csv.bak", HEADER)])
    got = sorted(r.file_name for r in statements.discover_statement_files(f).collect())
    assert got == ["a.csv", "b.CSV", "c.Csv", "dcsv"]


def test_header_verdicts(spark):
    f = files(spark, [
        ("ok.csv", HEADER),
        ("reordered.csv", "Credit,Debit,Category,Description,Card No.,Posted Date,Transaction Date"),
        ("memo.csv", HEADER + ",Memo"),
        ("typo.csv", HEADER.replace("Description", "Descriptionn")),
        ("twice.csv", HEADER + ",Debit"),
        ("case.csv", HEADER.replace("Debit", "debit")),
    ])
    got = {r.file_name: (r.valid, r.missing, r.extra) for r in statements.header_verdict(f).collect()}
    assert got["ok.csv"] == (True, [], [])
    assert got["reordered.csv"] == (True, [], [])
    assert got["memo.csv"] == (True, [], ["Memo"])
    assert got["typo.csv"] == (False, ["Description"], ["Descriptionn"])
    assert got["twice.csv"] == (False, [], [])
    assert got["case.csv"] == (False, ["Debit"], ["debit"])


def test_violations_reported_together_and_file_rejected_whole(spark):
    f = files(spark, [("a.csv", HEADER), ("b.csv", HEADER), ("bad.csv", HEADER.replace("Card No.", "Card"))])
    r = lines(spark, [
        ("a.csv", 2, "05/09/2024", "1234", "SHOP", "Dining", "1.00", None),
        ("a.csv", 3, "2024-02-30", "1234", "SHOP", "Dining", "1.005", "abc"),
        ("a.csv", 4, "2024-05-09", "12a4", None, "Dining", "2.00", None),
        ("b.csv", 2, "2024-05-09", "1234", "SHOP", "Dining", "3.00", None),
        ("bad.csv", 2, "2024-05-09", "1234", "SHOP", "Dining", "3.00", None),
    ])
    v = {(x.source_file, x.line_no, x.column, x.rule, x.value)
         for x in statements.statement_violations(f, r).collect()}
    assert v == {
        ("a.csv", 2, "transaction_date", "format", "05/09/2024"),
        ("a.csv", 3, "transaction_date", "format", "2024-02-30"),
        ("a.csv", 3, "debit", "format", "1.005"),
        ("a.csv", 3, "credit", "format", "abc"),
        ("a.csv", 4, "card_no", "format", "12a4"),
        ("a.csv", 4, "description", "null", None),
        ("bad.csv", 2, "*", "header", None),
    }
    clean = statements.clean_statements(f, r).collect()
    assert [(c.source_file, c.line_no) for c in clean] == [("b.csv", 2)]


def test_scan_never_rounds_amounts(spark):
    f = files(spark, [("a.csv", HEADER)])
    r = lines(spark, [("a.csv", 2, "2024-05-09", "+12", "X", "Y", "1.005", "12.5"),
                      ("a.csv", 3, "2024-05-09", "12", "X", "Y", "-3", "n/a")])
    got = sorted((x.line_no, x.card_number, x.debit, x.credit)
                 for x in statements.scan_statement_lines(f, r).collect())
    assert got == [(2, 12, None, Decimal("12.50")), (3, 12, Decimal("-3.00"), None)]


def test_payments_dropped_zero_and_negative_debits_kept(spark):
    f = files(spark, [("a.csv", HEADER)])
    r = lines(spark, [("a.csv", 2, "2024-05-09", "1", "PAY", "Payment/Credit", None, "50.00"),
                      ("a.csv", 3, "2024-05-09", "1", "ZERO", "Other", "0.00", None),
                      ("a.csv", 4, "2024-05-09", "1", "NEG", "Other", "-4.00", None),
                      ("a.csv", 5, "2024-05-09", "1", "BOTH", "Other", "2.00", "1.00")])
    got = sorted(x.line_no for x in statements.clean_statements(f, r).collect())
    assert got == [3, 4, 5]


def _sequenced(spark, items, names=("A.csv", "B.csv")):
    f = files(spark, [(n, HEADER) for n in names])
    return statements.with_sequence(statements.clean_statements(f, lines(spark, items)))


def test_repeats_survive_overlapping_exports_collapse(spark):
    charge = ("2024-05-09", "1234", "SHOP #1", "Dining", "9.99", None)
    seq = _sequenced(spark, [("A.csv", 2, *charge), ("A.csv", 3, *charge), ("B.csv", 2, *charge)])
    got = sorted((x.source_file, x.line_no, x.sequence) for x in seq.collect())
    assert got == [("A.csv", 2, 1), ("A.csv", 3, 2), ("B.csv", 2, 1)]
    kept = ledger.dedup_card_rows(seq).collect()
    assert sorted((k.source_file, k.line_no, k.sequence) for k in kept) == [("A.csv", 2, 1), ("A.csv", 3, 2)]


def test_same_charge_on_two_cards_collapses(spark):
    seq = _sequenced(spark, [("A.csv", 2, "2024-05-09", "1111", "SHOP", "Dining", "5.00", None),
                             ("A.csv", 3, "2024-05-09", "2222", "SHOP", "Dining", "5.00", None)])
    assert ledger.dedup_card_rows(seq).count() == 1
    with_card = ledger.keep_first(seq, [F.col("source_file"), F.col("line_no")],
                                  key=["date", "card_number", "business_or_person_original", "debit", "sequence"])
    assert with_card.count() == 2


def test_first_file_wins_whatever_its_bank_label(spark):
    seq = _sequenced(spark, [("b.csv", 2, "2024-05-09", "1", "SHOP", "Shopping", "5.00", None),
                             ("a.csv", 7, "2024-05-09", "1", "SHOP", "Dining", "5.00", None)],
                     names=("a.csv", "b.csv"))
    kept = ledger.dedup_card_rows(seq).collect()
    assert [(k.source_file, k.category_original) for k in kept] == [("a.csv", "dining")]


def test_results_do_not_depend_on_partitioning(spark):
    charge = ("2024-05-09", "1234", "SHOP #1", "Dining", "9.99", None)
    items = [("A.csv", i, *charge) for i in range(2, 40)] + [("B.csv", i, *charge) for i in range(2, 20)]
    f = files(spark, [("A.csv", HEADER), ("B.csv", HEADER)])
    base = lines(spark, items)
    outs = []
    for n in (1, 7):
        seq = statements.with_sequence(statements.clean_statements(f, base.repartition(n)))
        outs.append(sorted(tuple(r) for r in ledger.dedup_card_rows(seq).collect()))
    assert outs[0] == outs[1] and len(outs[0]) == 38


def test_known_rejected_files_spare_a_second_check_of_all_lines(spark):
    f = files(spark, [("a.csv", HEADER, T0), ("b.csv", HEADER, T0)])
    rows = lines(spark, [("a.csv", 2, "2024-05-01", "1", "CAFE", "x", "1.00", None), ("b.csv", 2, "2024-05", "1", "SHOP", "x", "2.00", None)])
    rejected = spark.createDataFrame([("b.csv",)], "source_file string")
    clean = statements.clean_statements(f, rows, rejected)
    assert "Generate" not in clean._jdf.queryExecution().executedPlan().toString()
    assert clean.collect() == statements.clean_statements(f, rows).collect() != []
