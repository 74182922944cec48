"""Reports checked against brute-force Python over small made-up ledgers."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

from tallyspark.operators import reports, sketches
from tests.builders import ledger as ledger_rows


def _r(date, debit, cat="dining", bp="shop", card=1, credit=None):
    return (date, card, bp, "x", None if debit is None else Decimal(debit),
            None if credit is None else Decimal(credit), bp, cat, 1)


def test_rollup_has_month_year_and_total_rows(spark):
    df = ledger_rows(spark, [_r("2023-01-05", "1.00"), _r("2023-02-05", "2.00"),
                             _r("2024-01-05T10:00", "4.00"), _r("2024-01-06", None, credit="9")])
    got = {(r.year, r.month_no): (r.spend, r.n_debits) for r in reports.spend_by_period(df).collect()}
    assert got == {(2023, 1): (Decimal("1.00"), 1), (2023, 2): (Decimal("2.00"), 1),
                   (2024, 1): (Decimal("4.00"), 1), (2023, None): (Decimal("3.00"), 2),
                   (2024, None): (Decimal("4.00"), 1), (None, None): (Decimal("7.00"), 3)}


def test_year_over_year_does_not_skip_missing_years(spark):
    df = ledger_rows(spark, [_r("2021-03-01", "10.00"), _r("2023-03-01", "30.00"), _r("2024-03-01", "15.00")])
    got = {r.year: (r.prev_spend, r.change) for r in reports.spend_year_over_year(df).collect()}
    assert got == {2021: (None, None), 2023: (None, None), 2024: (Decimal("30.00"), -0.5)}


def test_rolling_30_days_matches_brute_force(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=k) for k in (0, 3, 3, 17, 29, 30, 31, 70)]
    rows = [_r(d.isoformat(), f"{i + 1}.00") for i, d in enumerate(days)]
    got = {r.day: r.spend_30d for r in reports.rolling_30_day_spend(ledger_rows(spark, rows)).collect()}
    lo, hi = min(days), max(days)
    assert len(got) == (hi - lo).days + 1
    for k in range((hi - lo).days + 1):
        day = lo + dt.timedelta(days=k)
        want = sum(Decimal(f"{i + 1}.00") for i, d in enumerate(days) if 0 <= (day - d).days <= 29)
        assert got[day] == want


def test_exact_quantiles_match_brute_force(spark):
    values = [Decimal(f"{v}.00") for v in (5, 1, 9, 9, 3, 7, 2, 8, 8, 8, 4)]
    rows = [_r("2024-01-01", str(v), cat="a") for v in values] + [_r("2024-01-01", "50.00", cat="b")]
    got = {r.category: r for r in reports.spend_quantiles_by_category(ledger_rows(spark, rows)).collect()}
    s = sorted(values)
    for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
        assert getattr(got["a"], name) == s[math.ceil(q * len(s)) - 1]
    assert got["b"].n == 1 and got["b"].p50 == Decimal("50.00")
    approx = {r.category: r for r in sketches.approx_spend_quantiles_by_category(ledger_rows(spark, rows)).collect()}
    assert approx["a"].p50 in [float(v) for v in values]


def test_quantiles_are_right_across_bands_of_amounts(spark):
    pick = random.Random(3)
    values = {c: [Decimal(pick.randint(-300_000, 900_000)) / 100 for _ in range(n)] + [Decimal("1000.00")] * n
              for c, n in (("a", 150), ("b", 7), (None, 4))}
    rows = [_r("2024-01-01", str(v), cat=c) for c, of_category in values.items() for v in of_category]
    got = {r.category: r for r in reports.spend_quantiles_by_category(ledger_rows(spark, rows)).collect()}
    for category, of_category in values.items():
        want = [sorted(of_category)[math.ceil(q * len(of_category)) - 1] for q in (0.5, 0.9, 0.99)]
        row = got[category]
        assert [row.n, row.p50, row.p90, row.p99] == [len(of_category), *want]


def test_recurring_charges_finds_the_longest_run(spark):
    rows = [_r(f"2024-{m:02d}-03", "9.99", bp="stream ") for m in (1, 2, 4, 5, 6)] + \
           [_r("2024-12-03", "9.99", bp="stream "), _r("2025-01-03", "9.99", bp="stream ")] + \
           [_r(f"2024-{m:02d}-03", "5.00", bp="gym") for m in (1, 2)] + \
           [_r(f"2024-{m:02d}-03", "5.00", bp="gym", card=-1) for m in (3, 4, 5)]
    got = [(r.business_or_person, r.first_month, r.last_month, r.run_months)
           for r in reports.recurring_charges(ledger_rows(spark, rows)).collect()]
    assert got == [("stream ", "2024-04", "2024-06", 3)]


def test_top_merchants_ranks_ties_by_name(spark):
    rows = [_r("2024-01-01", "5.00", bp=f"m{i:02d}") for i in range(12)] + [_r("2024-02-01", "1.00", bp="m11")]
    got = [(r.rank, r.merchant) for r in reports.top_merchants_per_year(ledger_rows(spark, rows)).orderBy("rank").collect()]
    assert got[0] == (1, "m11") and [m for _, m in got[1:]] == [f"m{i:02d}" for i in range(9)]
