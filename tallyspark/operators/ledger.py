"""The ledger: keep-first deduplication, merges and the ledger contract.

One ledger row exists per history key ``(date, business_or_person_original,
debit, sequence)``; a null debit counts as one value (grouping treats nulls as
equal, unlike an equi-join). Merging is a union of ranked inputs followed by a
keep-first aggregation: ``min(struct(rank..., row))`` per key. Unlike a
``row_number`` window it combines map-side, so a key repeated across a huge
number of files or imports is reduced before the shuffle instead of arriving
whole at one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from tallyspark.functions import is_iso_date_prefix
from tallyspark.operators.labels import category_list, category_set
from tallyspark.schemas import CASH_CARD_NUMBER, HISTORY_KEY, LEDGER_COLUMNS


def keep_first(df: DataFrame, order: Sequence[Column], key: Sequence[str] = HISTORY_KEY,
               keep: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the smallest ``order`` tuple.

    ``order`` expressions compare ascending with nulls first; negate a column
    to prefer large values. ``keep`` lists the non-key columns returned
    (default: all of them).
    """
    key = list(key)
    keep = [c for c in (keep or df.columns) if c not in key]
    ranks = [o.alias(f"_rank{i}") for i, o in enumerate(order)]
    best = F.min(F.struct(*ranks, *[F.col(c) for c in keep])).alias("_best")
    out = df.groupBy(*key).agg(best)
    return out.select(*key, *[F.col(f"_best.{c}").alias(c) for c in keep])


def stored_rows(history: DataFrame) -> DataFrame:
    """Stored ledger rows as merge input; a null merchant key reads as ''."""
    return history.select(
        *[F.coalesce("business_or_person", F.lit("")).alias(c) if c == "business_or_person"
          else F.col(c) for c in LEDGER_COLUMNS])


def _typed_null(dtype: str) -> Column:
    return F.lit(None).cast(dtype)


def ranked_card_rows(card_batch: DataFrame, rank: int = 0) -> DataFrame:
    """Card batch rows ready for a merge: among them, smallest file then line wins."""
    return card_batch.select(
        *LEDGER_COLUMNS,
        F.lit(rank).cast("int").alias("_src"),
        F.col("source_file").alias("_file"),
        F.col("line_no").cast("bigint").alias("_k1"),
        _typed_null("bigint").alias("_k2"),
        _typed_null("bigint").alias("_k3"),
    )


def ranked_cash_rows(cash_rows: DataFrame, rank: int = 0, last_record_wins: bool = False) -> DataFrame:
    """Cash rows ready for a merge: the latest fetch, then the higher response wins.

    Within one response the first record wins, or the last with ``last_record_wins``.
    """
    pos = F.col("pos").cast("bigint")
    return cash_rows.select(
        *LEDGER_COLUMNS,
        F.lit(rank).cast("int").alias("_src"),
        _typed_null("string").alias("_file"),
        (-F.unix_micros("fetched_at")).alias("_k1"),
        (-F.col("response_id")).alias("_k2"),
        (-pos if last_record_wins else pos).alias("_k3"),
    )


def ranked_stored_rows(history: DataFrame, rank: int) -> DataFrame:
    """Stored rows rank after every incoming row; stored copies of a key are equal."""
    return stored_rows(history).select(
        *LEDGER_COLUMNS,
        F.lit(rank).cast("int").alias("_src"),
        _typed_null("string").alias("_file"),
        _typed_null("bigint").alias("_k1"),
        _typed_null("bigint").alias("_k2"),
        _typed_null("bigint").alias("_k3"),
    )


def merge_ranked(*ranked: DataFrame) -> DataFrame:
    """One ledger row per history key over ranked inputs (lower ``_src`` wins)."""
    union = ranked[0]
    for more in ranked[1:]:
        union = union.unionByName(more)
    order = [F.col("_src"), F.col("_file"), F.col("_k1"), F.col("_k2"), F.col("_k3")]
    merged = keep_first(union, order, keep=LEDGER_COLUMNS)
    return merged.select(*LEDGER_COLUMNS)


def upsert_card_batch(card_batch: DataFrame, history: DataFrame) -> DataFrame:
    """Merge a card batch into the stored ledger; incoming rows replace stored ones."""
    return merge_ranked(ranked_card_rows(card_batch, 0), ranked_stored_rows(history, 1))


def upsert_cash(cash_rows: DataFrame, history: DataFrame) -> DataFrame:
    """Merge clean cash rows into the stored ledger."""
    return merge_ranked(ranked_cash_rows(cash_rows, 0), ranked_stored_rows(history, 1))


def consolidate(card_batch: DataFrame, cash_rows: DataFrame, history: DataFrame) -> DataFrame:
    """Cash then cards into the stored ledger: card rows win, then cash, then stored."""
    return merge_ranked(
        ranked_card_rows(card_batch, 0), ranked_cash_rows(cash_rows, 1, last_record_wins=True),
        ranked_stored_rows(history, 2))


def correct(stored: DataFrame, incoming: DataFrame, former: DataFrame, current: DataFrame, cash: bool) -> DataFrame:
    """The ledger after a correction of its sources, with what ``change`` did to each row.

    Ranked ``incoming`` rows replace stored ones. A stored row leaves if its key is among
    the ``former`` source rows but no longer among the ``current`` ones; only cash rows can
    leave if ``cash`` is set, and only card rows if not. ``change`` is 'added', 'removed' (with
    the values it had), 'updated' or 'unchanged'. One aggregation over all four inputs.
    """
    values = [c for c in LEDGER_COLUMNS if c not in HISTORY_KEY]
    ranks = ["_src", "_file", "_k1", "_k2", "_k3"]
    parts = stored.select(*HISTORY_KEY, F.struct(*values).alias("before"))
    for part in (incoming.select(*HISTORY_KEY, F.struct(*ranks, *values).alias("new")),
                 former.select(*HISTORY_KEY, F.lit(True).alias("former")),
                 current.select(*HISTORY_KEY, F.lit(True).alias("current"))):
        parts = parts.unionByName(part, allowMissingColumns=True)
    met = parts.groupBy(*HISTORY_KEY).agg(*[F.min(c).alias(c) for c in ("before", "new", "former", "current")])

    new = F.when(F.col("new").isNotNull(), F.struct(*[F.col(f"new.{c}").alias(c) for c in values]))
    withdrawn = (F.col("new").isNull() & F.col("former").isNotNull() & F.col("current").isNull()
                 & ((F.col("before.card_number") == CASH_CARD_NUMBER) == F.lit(cash)))
    change = (F.when(F.col("before").isNull(), "added").when(withdrawn, "removed")
              .when(F.col("after").eqNullSafe(F.col("before")), "unchanged").otherwise("updated"))
    return (met.withColumn("after", F.coalesce(new, F.col("before"))).where(F.col("after").isNotNull())
            .select(*HISTORY_KEY, "after.*", change.alias("change")).select(*LEDGER_COLUMNS, "change"))


def dedup_card_rows(card_rows: DataFrame) -> DataFrame:
    """One card row per history key: smallest source_file, then line_no."""
    order = [F.col("source_file"), F.col("line_no")]
    keep = [c for c in card_rows.columns if c not in HISTORY_KEY]
    return keep_first(card_rows, order, keep=keep)


def reconcile(card_rows: DataFrame, history: DataFrame) -> DataFrame:
    """Charges of card statements against the card rows of the stored ledger, by history key.

    ``status`` is 'unimported' (statements only), 'unbacked' (ledger only), 'differs'
    or 'match'; ``differences`` names the columns that differ. One aggregation over
    both sides, since it treats null debits as equal.
    """
    compared = ["card_number", "category_original", "credit"]
    sides = [dedup_card_rows(card_rows).withColumn("side", F.lit("statement")),
             history.where(F.col("card_number") != CASH_CARD_NUMBER).withColumn("side", F.lit("ledger"))]
    both = sides[0].select(*HISTORY_KEY, *compared, "side").unionByName(
        sides[1].select(*HISTORY_KEY, *compared, "side"))

    def row_of(side: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.struct(*compared))).alias(side)

    paired = both.groupBy(*HISTORY_KEY).agg(row_of("statement"), row_of("ledger"))
    in_both = F.col("statement").isNotNull() & F.col("ledger").isNotNull()
    differences = F.array_compact(F.array(*[
        F.when(in_both & ~F.col(f"statement.{c}").eqNullSafe(F.col(f"ledger.{c}")), F.lit(c)) for c in compared]))
    status = (F.when(F.col("ledger").isNull(), "unimported").when(F.col("statement").isNull(), "unbacked")
              .when(F.size("differences") > 0, "differs").otherwise("match"))
    return paired.withColumn("differences", differences).select(
        *HISTORY_KEY, status.alias("status"), "differences")


def relabel(history: DataFrame, labels: DataFrame) -> DataFrame:
    """Stored rows with today's label on card rows that have one, and the category before."""
    today = labels.select("business_or_person", F.col("category").alias("label"))
    joined = stored_rows(history).withColumnRenamed("category", "previous_category").join(
        today, "business_or_person", "left")
    is_card = F.col("card_number") != CASH_CARD_NUMBER
    return joined.withColumn(
        "category", F.coalesce(F.when(is_card, F.col("label")), F.col("previous_category"))).select(
        *LEDGER_COLUMNS, "previous_category")


def with_broken_rules(ledger: DataFrame, categories: DataFrame) -> DataFrame:
    """Ledger rows with ``broken``, the array of contract rules that each one breaks.

    Rules: required columns non-null, the date starts with a real yyyy-MM-dd,
    the category is exactly a listed category, and sequence is at least 1.
    """
    cats = category_set(categories)
    checked = ledger.join(cats, F.col("category") == F.col("valid_category"), "left")

    def check(column: str, rule: str, bad: Column, value: Column | None = None) -> Column:
        value = F.col(column).cast("string") if value is None else value
        return F.when(bad, F.struct(
            F.lit(column).alias("column"), F.lit(rule).alias("rule"),
            value.alias("value")))

    required = ["date", "card_number", "business_or_person_original", "category_original",
                "business_or_person", "category", "sequence"]
    checks = [check(c, "null", F.col(c).isNull(), F.lit(None).cast("string")) for c in required]
    checks += [
        check("date", "format", F.col("date").isNotNull() & ~is_iso_date_prefix("date")),
        check("category", "category",
              F.col("category").isNotNull() & F.col("valid_category").isNull()),
        check("sequence", "range", F.col("sequence") < 1),
    ]
    return checked.withColumn("broken", F.array_compact(F.array(*checks))).drop("valid_category")


def ledger_violations(ledger: DataFrame, categories: DataFrame) -> DataFrame:
    """Every ledger-contract rule a ledger row breaks, one row per broken rule.

    Rows are identified by their history key.
    """
    return with_broken_rules(ledger, categories).select(*HISTORY_KEY, F.inline("broken"))


def category_enrich(ledger: DataFrame, categories: DataFrame) -> DataFrame:
    """Ledger rows with their category's note; a label listed twice never doubles a row."""
    notes = category_list(categories)
    return ledger.join(notes, "category", "left").select(*LEDGER_COLUMNS, "note")
