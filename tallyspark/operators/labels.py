"""Categorization: the category list, label sources and their resolution.

A merchant key gets its category from the first of three sources:

1. the latest valid label typed by a person (``label_overrides``),
2. the stored merchant map (``merchant_labels``, lowest ``label_id`` wins),
3. the earliest accepted classifier answer (``classifier_answers``).

A label is valid when, trimmed and lower-cased, it equals a category. Merchants
with no label wait in the review queue. All per-merchant choices are
aggregations with map-side combining (``min_by``/``max_by``), so a merchant with
a huge number of rows or labels never lands whole in one task. The category
list has a fixed, small size and is broadcast; the per-merchant tables grow
with the data and are left to adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tallyspark.functions import normalize_label

SOURCE_OVERRIDE = "override"
SOURCE_MAP = "map"
SOURCE_CLASSIFIER = "classifier"
SOURCE_PENDING = "pending"


def category_list(categories: DataFrame) -> DataFrame:
    """Distinct categories exactly as stored, with their smallest non-null note."""
    return categories.groupBy("category").agg(F.min("note").alias("note"))


def category_set(categories: DataFrame) -> DataFrame:
    """Valid labels as a one-column table, broadcast to every check.

    The list is short, so Spark broadcasts it by its measured size.
    """
    return categories.select(F.col("category").alias("valid_category")).distinct()


def match_category(df: DataFrame, label_col: str, categories: DataFrame) -> DataFrame:
    """Add ``valid_category``: the category a raw label normalizes to, else null."""
    return df.join(
        category_set(categories),
        normalize_label(F.col(label_col)) == F.col("valid_category"), "left")


def map_labels(merchant_labels: DataFrame, categories: DataFrame) -> DataFrame:
    """One valid label per merchant key from the stored map.

    The label of the lowest ``label_id`` among the key's valid rows wins;
    invalid rows are ignored and a null key reads as ''. ``n_labels`` counts the
    distinct valid labels, ``label_id`` is the chosen row.
    """
    labels = match_category(
        merchant_labels.withColumn(
            "business_or_person", F.coalesce("business_or_person", F.lit(""))),
        "category", categories).where(F.col("valid_category").isNotNull())
    return labels.groupBy("business_or_person").agg(
        F.min_by("valid_category", "label_id").alias("category"),
        F.countDistinct("valid_category").alias("n_labels"),
        F.min("label_id").alias("label_id"),
    )


def override_labels(overrides: DataFrame, categories: DataFrame) -> DataFrame:
    """Each merchant's latest valid typed label (tie: higher override_id)."""
    typed = match_category(overrides, "category", categories).where(
        F.col("valid_category").isNotNull())
    order = F.struct("entered_at", "override_id")
    best = F.max_by(F.struct(F.col("valid_category").alias("category"), "entered_at"), order)
    return typed.groupBy("business_or_person").agg(best.alias("b")).select(
        "business_or_person", "b.category", "b.entered_at")


def answer_summary(answers: DataFrame, categories: DataFrame) -> DataFrame:
    """Per merchant: the accepted classifier answer, call and failure counts.

    An answer is accepted when the call did not fail and the reply, trimmed and
    lower-cased, is a category. The earliest accepted answer wins (tie: lower
    answer_id); ``category`` is null when none was accepted.
    """
    matched = match_category(answers, "answer", categories)
    accepted = F.col("error").isNull() & F.col("valid_category").isNotNull()
    pick = F.min_by(
        F.struct(F.col("valid_category").alias("category"), "answer_id", "answered_at"),
        F.when(accepted, F.struct("answered_at", "answer_id")))
    return matched.groupBy("business_or_person").agg(
        pick.alias("a"),
        F.count(F.lit(1)).alias("n_calls"),
        F.count("error").alias("n_failed"),
    ).select(
        "business_or_person", "a.category", "a.answer_id", "a.answered_at",
        "n_calls", "n_failed")


def accepted_answers(answers: DataFrame, categories: DataFrame) -> DataFrame:
    """One accepted classifier label per merchant, with the number of calls."""
    return answer_summary(answers, categories).where(F.col("category").isNotNull()).select(
        "business_or_person", "category", "answer_id", "answered_at", "n_calls")


def resolve_labels(merchant_labels: DataFrame, answers: DataFrame, overrides: DataFrame,
                   categories: DataFrame) -> DataFrame:
    """The winning label and its source for every merchant that has one.

    The three sources are stacked and reduced with one aggregation, rather than
    chained outer joins: one shuffle, combined map-side.
    """
    ranked = (
        override_labels(overrides, categories).select(
            "business_or_person", "category", F.lit(0).alias("rank"),
            F.lit(SOURCE_OVERRIDE).alias("source"))
        .unionByName(map_labels(merchant_labels, categories).select(
            "business_or_person", "category", F.lit(1).alias("rank"),
            F.lit(SOURCE_MAP).alias("source")))
        .unionByName(accepted_answers(answers, categories).select(
            "business_or_person", "category", F.lit(2).alias("rank"),
            F.lit(SOURCE_CLASSIFIER).alias("source")))
    )
    best = F.min_by(F.struct("category", "source"), "rank")
    return ranked.groupBy("business_or_person").agg(best.alias("b")).select(
        "business_or_person", "b.category", "b.source")


def label_periods(merchant_labels: DataFrame, answers: DataFrame, overrides: DataFrame,
                  categories: DataFrame) -> DataFrame:
    """Which label each merchant has from when until when, as answers and typed labels come in.

    Returns (business_or_person, first, starts, ends, category, source): ``first`` is the
    merchant's first labelled moment, ``ends`` is exclusive and null for the last period.
    The stored map counts from the beginning of time, an answer until a person types a
    label. A merchant has a period for each label that people typed, so the window over
    them stays small however many rows the merchant has.
    """
    typed = match_category(overrides, "category", categories).where(F.col("valid_category").isNotNull()) \
        .groupBy("business_or_person", F.col("entered_at").alias("starts")) \
        .agg(F.max_by("valid_category", "override_id").alias("category"))
    first_typed = typed.groupBy("business_or_person").agg(F.min("starts").alias("typed_from"))
    mapped = map_labels(merchant_labels, categories).select(
        "business_or_person", F.lit("0001-01-01").cast("timestamp").alias("starts"), "category",
        F.lit(SOURCE_MAP).alias("source"))
    answered = (accepted_answers(answers, categories)
                .join(mapped, "business_or_person", "left_anti").join(first_typed, "business_or_person", "left")
                .where(F.col("typed_from").isNull() | (F.col("answered_at") < F.col("typed_from")))
                .select("business_or_person", F.col("answered_at").alias("starts"), "category",
                        F.lit(SOURCE_CLASSIFIER).alias("source")))
    own = Window.partitionBy("business_or_person").orderBy("starts")
    return (mapped.unionByName(answered).unionByName(typed.withColumn("source", F.lit(SOURCE_OVERRIDE)))
            .select("business_or_person", F.first("starts").over(own).alias("first"), "starts",
                    F.lead("starts").over(own).alias("ends"), "category", "source"))


def release_rows(rows: DataFrame, periods: DataFrame) -> DataFrame:
    """Rows with the moment from which their merchant has a label, and the label at that moment.

    ``rows`` have ``business_or_person`` and ``received_at``; ``released_at``, ``category``
    and ``source`` are added and null for merchants that never get a label. Exactly one
    period holds a row's moment, so the row count is kept.
    """
    merchant = F.col("p.business_or_person")
    moment = F.greatest("received_at", "p.first")
    met = ((F.col("r.business_or_person") == merchant) & (moment >= F.col("p.starts"))
           & (F.col("p.ends").isNull() | (moment < F.col("p.ends"))))
    return rows.alias("r").join(periods.alias("p"), met, "left").select(
        "r.*", F.when(merchant.isNotNull(), moment).alias("released_at"), "p.category", "p.source")


def label_card_rows(card_rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Attach the resolved label and its source to card rows (row count kept).

    ``labels`` has one row per merchant key, so the left join cannot multiply
    rows; a hot merchant is handled by adaptive skew-join splitting or by a
    broadcast of the label table when it is small.
    """
    return card_rows.join(labels, "business_or_person", "left")


def classifier_requests(card_rows: DataFrame, merchant_labels: DataFrame,
                        overrides: DataFrame, categories: DataFrame) -> DataFrame:
    """Unlabelled merchants of clean card rows, once each, to send to the classifier.

    The request text is the merchant's smallest lower-cased description. Rows
    are aggregated per merchant before the anti-joins, so the join inputs have
    merchant count size.
    """
    per_merchant = card_rows.groupBy("business_or_person").agg(
        F.min("business_or_person_original").alias("description"),
        F.count(F.lit(1)).alias("n_rows"))
    known = (map_labels(merchant_labels, categories).select("business_or_person")
             .unionByName(override_labels(overrides, categories).select("business_or_person")))
    return per_merchant.join(known, "business_or_person", "left_anti")


def review_reason(n_calls, n_failed):
    """Why a merchant without a label waits for a person."""
    return (F.when(F.coalesce(n_calls, F.lit(0)) == 0, F.lit("unasked"))
            .when(n_failed == n_calls, F.lit("failed"))
            .otherwise(F.lit("invalid")))


def merchant_categorization(card_rows: DataFrame, merchant_labels: DataFrame,
                            answers: DataFrame, overrides: DataFrame,
                            categories: DataFrame) -> DataFrame:
    """Per merchant key of the card rows: category, source and row count.

    Merchants without a label get source 'pending' and a review reason.
    """
    per_merchant = card_rows.groupBy("business_or_person").agg(
        F.count(F.lit(1)).alias("n_rows"))
    labels = resolve_labels(merchant_labels, answers, overrides, categories)
    stats = answer_summary(answers, categories).select("business_or_person", "n_calls", "n_failed")
    out = per_merchant.join(labels, "business_or_person", "left").join(
        stats, "business_or_person", "left")
    return out.select(
        "business_or_person", "category",
        F.coalesce("source", F.lit(SOURCE_PENDING)).alias("source"),
        "n_rows",
        F.when(F.col("source").isNull(), review_reason(F.col("n_calls"), F.col("n_failed")))
        .alias("reason"),
    )


def review_queue(card_rows: DataFrame, merchant_labels: DataFrame, answers: DataFrame,
                 overrides: DataFrame, categories: DataFrame) -> DataFrame:
    """Clean card rows whose merchant has no usable label, with the reason."""
    labelled = resolve_labels(merchant_labels, answers, overrides, categories)
    calls = answer_summary(answers, categories).select("business_or_person", "n_calls", "n_failed")
    return (card_rows.join(labelled, "business_or_person", "left_anti")
            .join(calls, "business_or_person", "left")
            .withColumn("reason", review_reason(F.col("n_calls"), F.col("n_failed")))
            .drop("n_calls", "n_failed"))


def merchant_map_update(merchant_labels: DataFrame, answers: DataFrame, overrides: DataFrame,
                        categories: DataFrame) -> DataFrame:
    """The rebuilt map: one label per merchant that has one, with its source."""
    return resolve_labels(merchant_labels, answers, overrides, categories)


def label_membership(merchant_labels: DataFrame, categories: DataFrame) -> DataFrame:
    """Map rows whose label is not exactly a category, and whether it is fixable."""
    exact = merchant_labels.join(
        category_set(categories), F.col("category") == F.col("valid_category"), "left_anti")
    fixable = match_category(exact, "category", categories)
    return fixable.select(
        "label_id", "business_or_person", "category",
        F.col("valid_category").isNotNull().alias("fixable"))


def label_conflicts(merchant_labels: DataFrame, categories: DataFrame) -> DataFrame:
    """Merchants whose map holds two or more distinct valid labels."""
    labels = match_category(merchant_labels, "category", categories).where(
        F.col("valid_category").isNotNull())
    grouped = labels.groupBy("business_or_person").agg(
        F.array_sort(F.collect_set("valid_category")).alias("labels"),
        F.min_by("valid_category", "label_id").alias("chosen"))
    return grouped.where(F.size("labels") >= 2)
