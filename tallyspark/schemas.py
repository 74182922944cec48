"""Column names and schemas of the ledger and its inputs."""

from __future__ import annotations

from pyspark.sql import types as T

# The seven column names a card statement header must hold, once each.
REQUIRED_HEADER = [
    "Transaction Date", "Posted Date", "Card No.", "Description",
    "Category", "Debit", "Credit",
]

# statement_rows column bound to each required header name.
HEADER_TO_COLUMN = {
    "Transaction Date": "transaction_date",
    "Posted Date": "posted_date",
    "Card No.": "card_no",
    "Description": "description",
    "Category": "category",
    "Debit": "debit",
    "Credit": "credit",
}

# Ledger columns in their published order.
LEDGER_COLUMNS = [
    "date", "card_number", "business_or_person_original", "category_original",
    "debit", "credit", "business_or_person", "category", "sequence",
]

# One ledger row per history key; a null debit counts as one value.
HISTORY_KEY = ["date", "business_or_person_original", "debit", "sequence"]

# Charges that share these columns inside one file are numbered 1, 2, ...
SEQUENCE_KEY = ["source_file", "date", "card_number", "business_or_person_original", "debit"]

AMOUNT = T.DecimalType(18, 2)
SUM_AMOUNT = T.DecimalType(28, 2)

CASH_CARD_NUMBER = -1

LEDGER_SCHEMA = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("card_number", T.LongType()),
    T.StructField("business_or_person_original", T.StringType()),
    T.StructField("category_original", T.StringType()),
    T.StructField("debit", AMOUNT),
    T.StructField("credit", AMOUNT),
    T.StructField("business_or_person", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("sequence", T.LongType()),
])

STATEMENT_FILES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("header_line", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

STATEMENT_ROWS_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("transaction_date", T.StringType()),
    T.StructField("posted_date", T.StringType()),
    T.StructField("card_no", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("debit", T.StringType()),
    T.StructField("credit", T.StringType()),
])

CASH_RESPONSES_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])
