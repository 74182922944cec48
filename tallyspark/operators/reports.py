"""Spending reports over the ledger.

Spend is ``sum(debit)`` over rows with a debit; cash and card rows count
alike, and repeated purchases count each time. Every report is a grouped
aggregation (partial aggregation before the shuffle). Windows only run over
already-aggregated tables: a year's days, a month's categories, a
merchant's months - never over raw ledger rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tallyspark.functions import day_text, iso_day, is_iso_date_prefix, month_index, month_text
from tallyspark.schemas import HISTORY_KEY, SUM_AMOUNT


#: Width of the bands that quantiles are looked up in; one holds at most 100,000 different amounts.
AMOUNT_BAND = 1000


def _spend():
    return F.sum("debit").cast(SUM_AMOUNT)


def _n_debits():
    return F.count("debit")


def _debits(ledger: DataFrame) -> DataFrame:
    return ledger.where(F.col("debit").isNotNull())


def _year():
    return F.substring("date", 1, 4).try_cast("int")


def _merchant():
    return F.coalesce("business_or_person", F.lit(""))


def spend_by_period(ledger: DataFrame) -> DataFrame:
    """Spend per (year, month), per year (month null) and overall (both null)."""
    debits = _debits(ledger).select(
        _year().alias("year"), F.substring("date", 6, 2).try_cast("int").alias("month_no"),
        "debit")
    return debits.rollup("year", "month_no").agg(
        _spend().alias("spend"), _n_debits().alias("n_debits"))


def spend_by_category_month(ledger: DataFrame) -> DataFrame:
    """Spend per month and category, as data for charts."""
    return _debits(ledger).groupBy(month_text("date").alias("month"), "category").agg(
        _spend().alias("spend"), _n_debits().alias("n_debits"))


def yearly_category_spend(ledger: DataFrame) -> DataFrame:
    return _debits(ledger).groupBy("category", _year().alias("year")).agg(
        _spend().alias("spend"))


def spend_year_over_year(ledger: DataFrame) -> DataFrame:
    """Each category's yearly spend against the same category's previous calendar year.

    A self-join on ``year - 1`` of the yearly aggregate: unlike ``lag`` it
    cannot skip over a missing year.
    """
    yearly = yearly_category_spend(ledger)
    prev = yearly.select(
        "category", (F.col("year") + 1).alias("year"), F.col("spend").alias("prev_spend"))
    joined = yearly.join(prev, ["category", "year"], "left")
    change = F.when(F.col("prev_spend").isNotNull() & (F.col("prev_spend") != 0),
                    (F.col("spend") - F.col("prev_spend")).cast("double") / F.col("prev_spend").cast("double"))
    return joined.select("category", "year", "spend", "prev_spend", change.alias("change"))


def monthly_spend_per_card(ledger: DataFrame) -> DataFrame:
    """Spend per card and month; cash is card -1."""
    return _debits(ledger).groupBy("card_number", month_text("date").alias("month")).agg(
        _spend().alias("spend"), _n_debits().alias("n_debits"))


def top_merchants_per_year(ledger: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` merchants with the highest spend in each year.

    Ranking runs over the (year, merchant) aggregate; Spark plans the
    ``rank <= k`` filter as a group limit applied before the window shuffle.
    """
    per = _debits(ledger).groupBy(_year().alias("year"), _merchant().alias("merchant")).agg(
        _spend().alias("spend"), _n_debits().alias("n_debits"))
    w = Window.partitionBy("year").orderBy(F.col("spend").desc(), F.col("merchant").asc())
    ranked = per.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("year", "rank", "merchant", "spend", "n_debits")


def category_share_of_month(ledger: DataFrame) -> DataFrame:
    """Each category's share of the month's spend (null when the month totals zero)."""
    per = spend_by_category_month(ledger)
    month_total = F.sum("spend").over(Window.partitionBy("month"))
    share = F.when(month_total != 0, F.col("spend").cast("double") / month_total.cast("double"))
    return per.select("month", "category", "spend", share.alias("share"))


def cumulative_spend_by_year(ledger: DataFrame) -> DataFrame:
    """Daily spend and its running total within the year."""
    daily = _debits(ledger).groupBy(day_text("date").alias("day")).agg(_spend().alias("spend"))
    w = (Window.partitionBy(F.substring("day", 1, 4)).orderBy("day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("day", "spend", F.sum("spend").over(w).cast(SUM_AMOUNT).alias("cumulative"))


def net_spend_by_month(ledger: DataFrame) -> DataFrame:
    """Debits minus credits per month of the stored ledger."""
    per = ledger.groupBy(month_text("date").alias("month")).agg(
        F.coalesce(F.sum("debit"), F.lit(0)).cast(SUM_AMOUNT).alias("debits"),
        F.coalesce(F.sum("credit"), F.lit(0)).cast(SUM_AMOUNT).alias("credits"))
    return per.withColumn("net", (F.col("debits") - F.col("credits")).cast(SUM_AMOUNT))


def _daily_debits(ledger: DataFrame) -> DataFrame:
    """Spend per real calendar day (first ten characters of the date)."""
    dated = ledger.where(is_iso_date_prefix("date")).select(
        iso_day(day_text("date")).alias("day"), "debit")
    return dated.groupBy("day").agg(_spend().alias("spend"), _n_debits().alias("n_debits"))


def _calendar(daily: DataFrame) -> DataFrame:
    """Every day from the first to the last dated day.

    The span comes from a one-row aggregate and is exploded into at most one
    row per calendar day, a size set by the calendar, not by the data volume.
    """
    bounds = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("day"))


def daily_spend_calendar(ledger: DataFrame) -> DataFrame:
    """Spend on every calendar day of the ledger's span; zero on days without charges."""
    daily = _daily_debits(ledger)
    out = _calendar(daily).join(daily, "day", "left")
    return out.select(
        "day",
        F.coalesce("spend", F.lit(0)).cast(SUM_AMOUNT).alias("spend"),
        F.coalesce("n_debits", F.lit(0)).cast("bigint").alias("n_debits"))


def rolling_30_day_spend(ledger: DataFrame, days: int = 30) -> DataFrame:
    """For every calendar day, the spend of the ``days`` days ending that day.

    Each day's spend is spread to the ``days`` days whose window contains it
    and summed there: a bounded fan-out of the daily aggregate, aggregated in
    parallel, instead of a single-partition sliding window.
    """
    daily = _daily_debits(ledger).where(F.col("spend").isNotNull())
    spread = daily.select(
        F.explode(F.sequence(F.col("day"), F.date_add(F.col("day"), days - 1))).alias("day"),
        "spend")
    window_sums = spread.groupBy("day").agg(F.sum("spend").alias("spend_30d"))
    out = _calendar(_daily_debits(ledger)).join(window_sums, "day", "left")
    return out.select(
        "day", F.coalesce("spend_30d", F.lit(0)).cast(SUM_AMOUNT).alias("spend_30d"))


def weekday_spend_profile(ledger: DataFrame) -> DataFrame:
    """Spend per category and ISO day of week (1 Monday .. 7 Sunday)."""
    dated = _debits(ledger).where(is_iso_date_prefix("date")).select(
        "category", (F.weekday(iso_day(day_text("date"))) + 1).alias("weekday"), "debit")
    per = dated.groupBy("category", "weekday").agg(
        _spend().alias("spend"), _n_debits().alias("n_debits"))
    return per.withColumn("avg_debit", F.col("spend").cast("double") / F.col("n_debits"))


def new_merchants_by_month(ledger: DataFrame) -> DataFrame:
    """Merchants seen for the first time, per month."""
    first = ledger.groupBy(_merchant().alias("m")).agg(F.min(month_text("date")).alias("month"))
    return first.groupBy("month").agg(F.count(F.lit(1)).alias("n_new"))


def person_cash_balances(ledger: DataFrame) -> DataFrame:
    """What was paid to and received from each person or business in cash."""
    cash = ledger.where(F.col("card_number") == -1)
    per = cash.groupBy(_merchant().alias("business_or_person")).agg(
        F.coalesce(F.sum("debit"), F.lit(0)).cast(SUM_AMOUNT).alias("paid"),
        F.coalesce(F.sum("credit"), F.lit(0)).cast(SUM_AMOUNT).alias("received"),
        F.count(F.lit(1)).alias("n_rows"))
    return per.select("business_or_person", "paid", "received",
                      (F.col("received") - F.col("paid")).cast(SUM_AMOUNT).alias("net"), "n_rows")


def card_activity_summary(ledger: DataFrame) -> DataFrame:
    """Per card: first and last day, rows, spend and distinct merchants."""
    cards = ledger.where(F.col("card_number") != -1)
    return cards.groupBy("card_number").agg(
        F.min(day_text("date")).alias("first_day"),
        F.max(day_text("date")).alias("last_day"),
        F.count(F.lit(1)).alias("n_rows"),
        _spend().alias("spend"),
        F.countDistinct(_merchant()).alias("n_merchants"))


def bank_vs_ledger_category(ledger: DataFrame) -> DataFrame:
    """Cross-tabulation of the bank's label against the assigned category (card rows)."""
    cards = ledger.where(F.col("card_number") != -1)
    return cards.groupBy("category_original", "category").agg(
        F.count(F.lit(1)).alias("n_rows"), _spend().alias("spend"))


def exact_quantiles(ledger: DataFrame, qs: dict[str, float], group: str = "category") -> DataFrame:
    """Per group, the value at 1-based position ceil(q * n) of its sorted debits.

    Debits are counted by value, and counts are added up by bands of amounts. These
    tell which band holds each position, and only that band's values are put in order,
    so no task ever holds all the amounts of a group.
    """
    counts = (_debits(ledger).groupBy(group, "debit").agg(F.count(F.lit(1)).alias("c"))
              .withColumn("band", F.floor(F.col("debit") / AMOUNT_BAND)))
    whole = Window.partitionBy("of")
    bands = (counts.groupBy(F.col(group).alias("of"), F.col("band").alias("at")).agg(F.sum("c").alias("held"))
             .select("of", "at", "held", F.sum("held").over(whole).alias("n"),
                     F.sum("held").over(whole.orderBy("at")).alias("upto")))
    positions = F.array(*[F.struct(F.lit(name).alias("name"), F.ceil(F.lit(q) * F.col("n")).alias("position"))
                          for name, q in qs.items()])
    wanted = (bands.withColumn("q", F.explode(positions))
              .select("of", "at", "n", "q.*", (F.col("upto") - F.col("held")).alias("below"), "upto")
              .where((F.col("position") > F.col("below")) & (F.col("position") <= F.col("upto"))))
    values = counts.join(wanted, F.col(group).eqNullSafe(F.col("of")) & (F.col("band") == F.col("at")))
    reached = F.col("below") + F.sum("c").over(Window.partitionBy("of", "name").orderBy("debit"))
    hits = values.withColumn("reached", reached).where(F.col("reached") >= F.col("position"))
    return hits.groupBy(group).agg(
        F.max("n").cast("bigint").alias("n"),
        *[F.min(F.when(F.col("name") == name, F.col("debit"))).alias(name) for name in qs])


def spend_quantiles_by_category(ledger: DataFrame) -> DataFrame:
    """Exact p50, p90 and p99 of debits per category."""
    return exact_quantiles(ledger, {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def unusual_charges(ledger: DataFrame, factor: int = 5) -> DataFrame:
    """Debits above ``factor`` times their category's lower median."""
    medians = exact_quantiles(ledger, {"median": 0.5}).select("category", "median")
    joined = _debits(ledger).join(medians, "category", "inner")
    flagged = joined.where((F.col("median") > 0) & (F.col("debit") > F.col("median") * factor))
    return flagged.select(
        *HISTORY_KEY, "category", "median",
        (F.col("debit") / F.col("median")).cast("double").alias("ratio"))


def recurring_charges(ledger: DataFrame, min_months: int = 3) -> DataFrame:
    """Same amount, merchant and card in ``min_months`` or more consecutive months.

    Gaps-and-islands over the distinct months of each (card, merchant, amount):
    month index minus its rank is constant along a run of consecutive months.
    """
    cards = ledger.where((F.col("card_number") != -1) & F.col("debit").isNotNull())
    months = cards.select(
        "card_number", _merchant().alias("business_or_person"), "debit",
        month_index("date").alias("m")).where(F.col("m").isNotNull()).distinct()
    group = ["card_number", "business_or_person", "debit"]
    w = Window.partitionBy(*group).orderBy("m")
    islands = months.withColumn("island", F.col("m") - F.row_number().over(w))
    runs = islands.groupBy(*group, "island").agg(
        F.count(F.lit(1)).alias("len"), F.min("m").alias("lo"), F.max("m").alias("hi"))
    best = runs.groupBy(*group).agg(
        F.max_by(F.struct("len", "lo", "hi"), F.struct("len", -F.col("lo"))).alias("b"))
    long_runs = best.where(F.col("b.len") >= min_months)

    def month_label(m):
        year = F.floor(m / 12).cast("int")
        month = (m % 12 + 1).cast("int")
        return F.format_string("%04d-%02d", year, month)

    return long_runs.select(
        *group, month_label(F.col("b.lo")).alias("first_month"),
        month_label(F.col("b.hi")).alias("last_month"),
        F.col("b.len").cast("int").alias("run_months"))
