"""Named ledger jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding the input tables as ``<name>.parquet``
(see ``tallyspark.sources.tables``). The functions only declare plans; the
caller decides when to run them (``collect``, ``write``, ...).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tallyspark.operators import (
    audits, cash, labels, ledger, model, reports, similarity, sketches, statements,
)
from tallyspark.operators.components import cut_lineage
from tallyspark.schemas import LEDGER_COLUMNS
from tallyspark.sources.tables import InputTables


def _t(spark: SparkSession, tables_dir: str) -> InputTables:
    return InputTables(spark, tables_dir)


# ---------------------------------------------------------------- statements

def statement_file_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inbox files that count as card statements."""
    t = _t(spark, tables_dir)
    return statements.discover_statement_files(t.statement_files).select("file_name", "received_at")


def statement_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header verdict of every discovered statement file."""
    return statements.header_verdict(_t(spark, tables_dir).statement_files)


def statement_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed lines of discovered files with valid headers."""
    t = _t(spark, tables_dir)
    return statements.scan_statement_lines(t.statement_files, t.statement_rows)


def statement_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rule violations of statement lines, one row per broken rule."""
    t = _t(spark, tables_dir)
    return statements.statement_violations(t.statement_files, t.statement_rows)


def clean_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted debit lines as ledger-shaped card rows with merchant keys."""
    t = _t(spark, tables_dir)
    return statements.clean_statements(t.statement_files, t.statement_rows)


def _sequenced(t: InputTables) -> DataFrame:
    return statements.with_sequence(statements.clean_statements(t.statement_files, t.statement_rows))


def occurrence_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrence number of every clean card row inside its file."""
    return _sequenced(_t(spark, tables_dir)).select("source_file", "line_no", "sequence")


def merchant_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean card rows with their stored map label (null when the map has none)."""
    t = _t(spark, tables_dir)
    rows = statements.clean_statements(t.statement_files, t.statement_rows)
    mapped = labels.map_labels(t.merchant_labels, t.categories).select(
        "business_or_person", "category")
    return rows.join(mapped, "business_or_person", "left").select(
        "source_file", "line_no", "business_or_person", "category_original", "category")


def ledger_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean card row per history key, labelled from the map where possible."""
    t = _t(spark, tables_dir)
    kept = ledger.dedup_card_rows(_sequenced(t))
    mapped = labels.map_labels(t.merchant_labels, t.categories).select(
        "business_or_person", "category")
    out = kept.join(mapped, "business_or_person", "left")
    return out.select(*LEDGER_COLUMNS, "source_file", "line_no")


def statement_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, debits, credits, violations and acceptance per discovered file."""
    t = _t(spark, tables_dir)
    return audits.file_summary(t.statement_files, t.statement_rows)


def late_statement_files(spark: SparkSession, tables_dir: str, days: int = 60) -> DataFrame:
    """Discovered files that arrived long after their latest charge."""
    t = _t(spark, tables_dir)
    return audits.late_files(t.statement_files, t.statement_rows, days)


def posting_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from charge to posting, per bank category."""
    t = _t(spark, tables_dir)
    return audits.posting_lag(t.statement_files, t.statement_rows)


def credits_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments and refunds left out of the ledger, per month and bank category."""
    t = _t(spark, tables_dir)
    return audits.credits_by_month(t.statement_files, t.statement_rows)


def overlap_import_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charges imported by several files and the file whose row is kept."""
    return audits.overlap_imports(_sequenced(_t(spark, tables_dir)))


def repeat_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identical charges repeated inside one statement file."""
    return audits.repeat_purchases(_sequenced(_t(spark, tables_dir)))


def cross_card_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charges on two or more cards that collapse into one ledger row."""
    return audits.cross_card_collisions(_sequenced(_t(spark, tables_dir)))


def file_overlap_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of statement files that share charges."""
    return audits.file_overlap_pairs(_sequenced(_t(spark, tables_dir)))


def frequent_merchants_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchants holding at least one percent of all statement lines."""
    return sketches.frequent_merchants(_t(spark, tables_dir).statement_rows)


def statement_line_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every statement line with its row in the ledger, or the reason why it has none."""
    t = _t(spark, tables_dir)
    resolved = labels.resolve_labels(t.merchant_labels, t.classifier_answers, t.label_overrides, t.categories)
    return audits.trace_lines(t.statement_files, t.statement_rows, resolved, t.ledger_history)


# ---------------------------------------------------------------- labels

def category_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The valid spending categories, once each, with a note."""
    return labels.category_list(_t(spark, tables_dir).categories)


def merchant_map_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One valid label per merchant key of the stored map."""
    t = _t(spark, tables_dir)
    return labels.map_labels(t.merchant_labels, t.categories).select(
        "business_or_person", "category", "n_labels")


def category_membership_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map labels that are not exactly a category, and whether they are fixable."""
    t = _t(spark, tables_dir)
    return labels.label_membership(t.merchant_labels, t.categories)


def merchant_label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchants with two or more distinct valid map labels, and the one used."""
    t = _t(spark, tables_dir)
    return labels.label_conflicts(t.merchant_labels, t.categories)


def apply_overrides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each merchant's latest valid label typed by a person."""
    t = _t(spark, tables_dir)
    return labels.override_labels(t.label_overrides, t.categories)


def accepted_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One accepted classifier label per merchant."""
    t = _t(spark, tables_dir)
    return labels.accepted_answers(t.classifier_answers, t.categories)


def classifier_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unlabelled merchants of clean card rows, once each."""
    t = _t(spark, tables_dir)
    rows = statements.clean_statements(t.statement_files, t.statement_rows)
    return labels.classifier_requests(rows, t.merchant_labels, t.label_overrides, t.categories)


def _review_queue(t: InputTables) -> DataFrame:
    rows = statements.clean_statements(t.statement_files, t.statement_rows)
    return labels.review_queue(rows, t.merchant_labels, t.classifier_answers,
                               t.label_overrides, t.categories)


def review_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean card rows whose merchant has no usable label, with the reason."""
    return _review_queue(_t(spark, tables_dir)).select(
        "source_file", "line_no", "business_or_person", "business_or_person_original",
        "category_original", "debit", "reason")


def pending_by_merchant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The review queue per merchant, to label the costliest first."""
    q = _review_queue(_t(spark, tables_dir))
    return q.groupBy("business_or_person").agg(
        F.min("reason").alias("reason"),
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("debit").cast("decimal(28,2)").alias("spend"),
        F.min(F.substring("date", 1, 10)).alias("first_date"),
        F.max(F.substring("date", 1, 10)).alias("last_date"))


def categorization_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category and source of every merchant of accepted statements."""
    t = _t(spark, tables_dir)
    rows = statements.clean_statements(t.statement_files, t.statement_rows)
    return labels.merchant_categorization(
        rows, t.merchant_labels, t.classifier_answers, t.label_overrides, t.categories).select(
        "business_or_person", "category", "source", "n_rows")


def label_coverage_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, how many clean card rows get a label and from which source."""
    t = _t(spark, tables_dir)
    rows = statements.clean_statements(t.statement_files, t.statement_rows)
    merchants = labels.resolve_labels(
        t.merchant_labels, t.classifier_answers, t.label_overrides, t.categories).select(
        "business_or_person", "source")
    joined = rows.join(merchants, "business_or_person", "left").fillna(labels.SOURCE_PENDING, "source")

    def n(source):
        return F.count(F.when(F.col("source") == source, 1))

    per = joined.groupBy(F.substring("date", 1, 7).alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        n(labels.SOURCE_OVERRIDE).alias("n_override"),
        n(labels.SOURCE_MAP).alias("n_map"),
        n(labels.SOURCE_CLASSIFIER).alias("n_classifier"),
        n(labels.SOURCE_PENDING).alias("n_pending"))
    return per.withColumn(
        "share_labelled", (F.lit(1.0) - F.col("n_pending") / F.col("n_rows")).cast("double"))


def merchant_map_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rebuilt merchant map, one label per merchant with its source."""
    t = _t(spark, tables_dir)
    return labels.merchant_map_update(
        t.merchant_labels, t.classifier_answers, t.label_overrides, t.categories)


def pending_row_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each clean card row got a label, as statements, answers and typed labels came in."""
    t = _t(spark, tables_dir)
    arrived = t.statement_files.select(F.col("file_name").alias("source_file"), "received_at")
    rows = statements.clean_statements(t.statement_files, t.statement_rows).join(arrived, "source_file").select(
        "source_file", "line_no", "business_or_person", "received_at")
    return labels.release_rows(rows, labels.label_periods(
        t.merchant_labels, t.classifier_answers, t.label_overrides, t.categories))


def card_batch(t: InputTables, clean: DataFrame | None = None) -> DataFrame:
    """Labelled clean card rows with their occurrence numbers, before any dedup.

    ``clean`` gives numbered clean rows that are already at hand.
    """
    rows = _sequenced(t) if clean is None else clean
    resolved = labels.resolve_labels(
        t.merchant_labels, t.classifier_answers, t.label_overrides, t.categories).select(
        "business_or_person", "category")
    return rows.join(resolved, "business_or_person", "inner").select(
        *LEDGER_COLUMNS, "source_file", "line_no")


def card_statement_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The validated, categorized card batch of every statement in the inbox."""
    return card_batch(_t(spark, tables_dir))


def card_batch_backup(spark: SparkSession, tables_dir: str, run_date: str = "2025-01-01",
                      batch_id: str = "batch-0001") -> DataFrame:
    """The card batch stamped with the run date and batch id, as it is backed up."""
    return card_batch(_t(spark, tables_dir)).select(
        *LEDGER_COLUMNS,
        F.date_format(F.to_date(F.lit(run_date)), "yyyy-MM-dd").alias("import_date"),
        F.lit(batch_id).alias("batch_id"))


def history_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored ledger after merging the card batch."""
    t = _t(spark, tables_dir)
    return ledger.upsert_card_batch(card_batch(t), t.ledger_history)


# ---------------------------------------------------------------- cash

def _flat(t: InputTables) -> DataFrame:
    return cash.flatten_records(t.cash_responses)


def cash_response_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readability and record count of each saved cash response."""
    return cash.response_summary(_t(spark, tables_dir).cash_responses)


def cash_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every readable response, with the five ledger fields."""
    return _flat(_t(spark, tables_dir)).drop("fetched_at")


def cash_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rule violations of flattened cash records."""
    t = _t(spark, tables_dir)
    return cash.cash_violations(_flat(t), t.categories)


def clean_cash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid cash records as ledger rows."""
    t = _t(spark, tables_dir)
    return cash.clean_cash(_flat(t), t.categories).drop("fetched_at", "last_edited")


def cash_record_latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest fetched version of each cash record."""
    return cash.latest_record_versions(_flat(_t(spark, tables_dir)))


def cash_edit_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cash records edited after entry and the fields that changed."""
    return cash.record_edits(_flat(_t(spark, tables_dir)))


def cash_record_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored ledger after merging the clean cash records."""
    t = _t(spark, tables_dir)
    return ledger.upsert_cash(cash.clean_cash(_flat(t), t.categories), t.ledger_history)


def consolidated_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ledger from cash, cards and the stored ledger; card rows win collisions."""
    t = _t(spark, tables_dir)
    return ledger.consolidate(
        card_batch(t), cash.clean_cash(_flat(t), t.categories), t.ledger_history)


# ---------------------------------------------------------------- stored ledger

def ledger_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored ledger checked against the ledger contract."""
    t = _t(spark, tables_dir)
    return ledger.ledger_violations(t.ledger_history, t.categories)


def ledger_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charges that statements and the stored ledger agree on, differ on, or lack."""
    t = _t(spark, tables_dir)
    return ledger.reconcile(_sequenced(t), t.ledger_history)


def category_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored ledger rows with their category's attributes."""
    t = _t(spark, tables_dir)
    return ledger.category_enrich(t.ledger_history, t.categories)


def ledger_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored ledger in export order, with its 1-based position."""
    from tallyspark.plans.export import sorted_ledger
    return sorted_ledger(_t(spark, tables_dir).ledger_history)


def _report(fn):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(_t(spark, tables_dir).ledger_history)
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


spend_by_period = _report(reports.spend_by_period)
spend_by_category_month = _report(reports.spend_by_category_month)
spend_year_over_year = _report(reports.spend_year_over_year)
monthly_spend_per_card = _report(reports.monthly_spend_per_card)
top_merchants_per_year = _report(reports.top_merchants_per_year)
category_share_of_month = _report(reports.category_share_of_month)
cumulative_spend_by_year = _report(reports.cumulative_spend_by_year)
net_spend_by_month = _report(reports.net_spend_by_month)
spend_quantiles_by_category = _report(reports.spend_quantiles_by_category)
unusual_charges = _report(reports.unusual_charges)
recurring_charges = _report(reports.recurring_charges)
daily_spend_calendar = _report(reports.daily_spend_calendar)
rolling_30_day_spend = _report(reports.rolling_30_day_spend)
weekday_spend_profile = _report(reports.weekday_spend_profile)
new_merchants_by_month = _report(reports.new_merchants_by_month)
person_cash_balances = _report(reports.person_cash_balances)
card_activity_summary = _report(reports.card_activity_summary)
bank_vs_ledger_category = _report(reports.bank_vs_ledger_category)
approx_distinct_merchants_by_month = _report(sketches.approx_distinct_merchants_by_month)
approx_spend_quantiles_by_category = _report(sketches.approx_spend_quantiles_by_category)


def consolidated_spend_by_category_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend per month and category of the consolidated ledger.

    Answers "how much was spent per category each month, given overlapping
    statements and cash records": cards, cash and the stored ledger are merged
    on the history key first, so overlapping exports count once and real
    repeats count each time.
    """
    return reports.spend_by_category_month(consolidated_ledger(spark, tables_dir))


# ---------------------------------------------------------------- similarity and model

def merchant_alias_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of merchant keys that are spelling variants of each other."""
    return similarity.merchant_alias_groups(_t(spark, tables_dir).ledger_history)


def label_propagation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map labels spread to unlabelled merchants with similar names."""
    t = _t(spark, tables_dir)
    return similarity.label_propagation(t.ledger_history, t.merchant_labels, t.categories)


def merchant_category_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories predicted from descriptions by a model trained on the merchant map.

    Merchants whose chosen map row has a label_id divisible by 5 are held out
    of training, so their predictions measure the model's accuracy.
    """
    t = _t(spark, tables_dir)
    rows = statements.clean_statements(t.statement_files, t.statement_rows)
    merchants = rows.groupBy("business_or_person").agg(
        F.min("business_or_person_original").alias("text"))
    mapped = labels.map_labels(t.merchant_labels, t.categories).select(
        "business_or_person", F.col("category").alias("map_category"), "label_id")
    # Fitting reads the merchants several times, so the statements are reduced to them once.
    keyed = cut_lineage(merchants.join(mapped, "business_or_person", "left").withColumn(
        "holdout", F.coalesce(F.col("label_id") % 5 == 0, F.lit(False))))
    examples = keyed.where(F.col("map_category").isNotNull() & ~F.col("holdout")).select(
        "text", F.col("map_category").alias("category"))
    scored = model.train_and_predict(
        examples, keyed.select(F.col("business_or_person").alias("key"), "text"))
    return scored.join(keyed.select(F.col("business_or_person").alias("key"), "holdout"), "key") \
        .select(F.col("key").alias("business_or_person"), "category", "score", "holdout")
