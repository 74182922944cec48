"""Small input tables built in the tests. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from tallyspark.schemas import (
    CASH_RESPONSES_SCHEMA, LEDGER_SCHEMA, STATEMENT_FILES_SCHEMA, STATEMENT_ROWS_SCHEMA,
)
from tallyspark.sources.tables import InputTables

HEADER = "Transaction Date,Posted Date,Card No.,Description,Category,Debit,Credit"
CATEGORIES = ["groceries", "home", "learning", "dining", "entertainment", "exercise",
              "car/bike/metro", "travel", "utilities", "health care", "insurance", "pet care",
              "donation", "merchandise"]
T0 = dt.datetime(2024, 6, 1, 12, 0, 0)


def files(spark: SparkSession, items):
    """items: (file_name, header_line) or (file_name, header_line, received_at)."""
    rows = [(i[0], i[1], i[2] if len(i) > 2 else T0) for i in items]
    return spark.createDataFrame(rows, STATEMENT_FILES_SCHEMA)


def lines(spark: SparkSession, items):
    """items: (source_file, line_no, date, card, description, category, debit, credit)."""
    rows = []
    for n, (f, ln, d, card, desc, cat, debit, credit) in enumerate(items, start=1):
        rows.append((n, f, ln, d, "2024-06-30" if d else None, card, desc, cat, debit, credit))
    return spark.createDataFrame(rows, STATEMENT_ROWS_SCHEMA)


def categories(spark: SparkSession):
    return spark.createDataFrame([(c, None) for c in CATEGORIES], "category string, note string")


def merchant_labels(spark, items):
    return spark.createDataFrame(items, "label_id bigint, business_or_person string, category string")


def answers(spark, items):
    """items: (answer_id, merchant, answer, error, minutes after T0)."""
    rows = [(i, m, m, T0 + dt.timedelta(minutes=k), a, e) for i, m, a, e, k in items]
    return spark.createDataFrame(
        rows, "answer_id bigint, business_or_person string, description string, "
              "answered_at timestamp, answer string, error string")


def overrides(spark, items):
    """items: (override_id, merchant, typed label, minutes after T0)."""
    rows = [(i, m, c, T0 + dt.timedelta(minutes=k)) for i, m, c, k in items]
    return spark.createDataFrame(
        rows, "override_id bigint, business_or_person string, category string, entered_at timestamp")


def ledger(spark, items):
    return spark.createDataFrame(items, LEDGER_SCHEMA)


def responses(spark, items):
    """items: (response_id, minutes after T0, body)."""
    return spark.createDataFrame(
        [(r, T0 + dt.timedelta(minutes=k), b) for r, k, b in items], CASH_RESPONSES_SCHEMA)


def tables(spark, **frames) -> InputTables:
    defaults = {
        "categories": categories(spark),
        "merchant_labels": merchant_labels(spark, []),
        "classifier_answers": answers(spark, []),
        "label_overrides": overrides(spark, []),
        "ledger_history": ledger(spark, []),
        "cash_responses": responses(spark, []),
    }
    defaults.update(frames)
    return InputTables(spark, None, defaults)
