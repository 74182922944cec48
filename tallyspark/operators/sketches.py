"""Cheap estimates: distinct merchants, quantiles and frequent merchants.

These use Spark's mergeable sketches (HyperLogLog++ and the Greenwald-Khanna
quantile summary), which are built per partition and merged, so their memory
is bounded whatever the group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tallyspark.functions import merchant_key, month_text, unicode_lower


def approx_distinct_merchants_by_month(ledger: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct merchants per month (HyperLogLog++, ``rsd`` relative error)."""
    return ledger.groupBy(month_text("date").alias("month")).agg(
        F.approx_count_distinct("business_or_person_original", rsd).cast("double")
        .alias("est_merchants"),
        F.count(F.lit(1)).alias("n_rows"))


def approx_spend_quantiles_by_category(ledger: DataFrame, accuracy: int = 1000) -> DataFrame:
    """p50, p90, p99 of debits per category; each an actual debit within 1/accuracy rank error."""
    debits = ledger.where(F.col("debit").isNotNull())
    qs = F.percentile_approx(F.col("debit").cast("double"), [0.5, 0.9, 0.99], accuracy)
    per = debits.groupBy("category").agg(F.count(F.lit(1)).alias("n"), qs.alias("q"))
    return per.select("category", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def frequent_merchants(rows: DataFrame, share: float = 0.01) -> DataFrame:
    """Merchants holding at least ``share`` of all statement lines with a description.

    Counts are aggregated with map-side combining; the threshold is a scalar
    subquery over the same lines, so no total row is joined to every merchant.
    """
    lines = rows.where(F.col("description").isNotNull()).select(
        merchant_key(unicode_lower(F.col("description"))).alias("merchant"))
    total = lines.agg(F.count(F.lit(1))).scalar()
    counts = lines.groupBy("merchant").agg(F.count(F.lit(1)).alias("est_lines"))
    return counts.where(F.col("est_lines") >= F.lit(share) * total)
