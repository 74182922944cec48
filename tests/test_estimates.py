"""Estimates and predictions stay within their stated distance of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyspark.functions import merchant_key, unicode_lower
from tallyspark.operators.labels import map_labels
from tallyspark.plans import jobs
from tallyspark.sources.tables import InputTables


def test_distinct_merchants_are_within_five_percent(spark, medium_dir):
    exact = {r.month: r for r in InputTables(spark, medium_dir).ledger_history.groupBy(
        F.substring("date", 1, 7).alias("month")).agg(
        F.countDistinct("business_or_person_original").alias("merchants"), F.count("*").alias("n")).collect()}
    rows = jobs.approx_distinct_merchants_by_month(spark, medium_dir).collect()
    assert {r.month for r in rows} == set(exact)
    for r in rows:
        assert r.n_rows == exact[r.month].n
        assert abs(r.est_merchants - exact[r.month].merchants) <= 0.05 * exact[r.month].merchants


def test_frequent_merchants_hold_one_percent_of_lines(spark, medium_dir):
    lines = [r.m for r in InputTables(spark, medium_dir).statement_rows.where("description is not null").select(
        merchant_key(unicode_lower(F.col("description"))).alias("m")).collect()]
    counts = {m: lines.count(m) for m in set(lines)}
    found = {r.merchant: r.est_lines for r in jobs.frequent_merchants_approx(spark, medium_dir).collect()}
    assert found == {m: n for m, n in counts.items() if 100 * n >= len(lines)}


def test_predicted_categories_of_held_out_merchants(spark, medium_dir):
    t = InputTables(spark, medium_dir)
    labels = {r.business_or_person: r.category for r in map_labels(t.merchant_labels, t.categories).collect()}
    rows = jobs.merchant_category_model(spark, medium_dir).collect()
    assert len({r.business_or_person for r in rows}) == len(rows)
    assert all(0 <= r.score <= 1 for r in rows)
    held_out = [r.category == labels[r.business_or_person] for r in rows if r.holdout]
    assert len(held_out) > 50 and sum(held_out) >= 0.7 * len(held_out)
