"""Card statements: discovery, header and line checks, cleaning and numbering.

The inbox is described by two tables: ``statement_files`` (one row per file:
name, first line, arrival time) and ``statement_rows`` (one row per data line,
fields already bound to columns by header name). The CSV inbox reader in
``tallyspark.sources.files`` produces the same two tables from real
files.

Scale notes. Validation and cleaning are narrow row-wise expressions over one
scan of ``statement_rows``. The per-file verdicts (header valid, any violation)
form a table with one row per file; joining it back is a join against a table
of file count size, which adaptive execution broadcasts when it is small and
sort-merges otherwise. The only shuffle on the line path is the numbering
window, keyed by the whole charge, so a popular merchant does not become one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tallyspark.functions import (
    is_iso_date, is_strict_amount, is_whole_number, merchant_key, parse_amount,
    parse_whole_number, unicode_lower,
)
from tallyspark.schemas import REQUIRED_HEADER, SEQUENCE_KEY


def is_statement_name(name: Column) -> Column:
    """A file counts as a statement when its lower-cased name ends in 'csv'."""
    return F.lower(name).endswith("csv")


def discover_statement_files(files: DataFrame) -> DataFrame:
    """Inbox files that count as card statements ('a.csv', 'a.CSV', 'acsv')."""
    return files.where(is_statement_name(F.col("file_name")))


def _header_names() -> Column:
    return F.split(F.col("header_line"), ",", -1)


def header_verdict(files: DataFrame) -> DataFrame:
    """Check each discovered file's header against the seven required names.

    Names are compared exactly. ``valid`` needs every required name exactly
    once; ``missing`` and ``extra`` are sorted, never null, and a required name
    that occurs twice appears in neither.
    """
    required = F.array(*[F.lit(n) for n in REQUIRED_HEADER])
    names = _header_names()
    valid = F.forall(
        required, lambda r: F.size(F.filter(names, lambda n: n == r)) == 1)
    missing = F.array_sort(F.array_except(required, names))
    extra = F.array_sort(F.filter(names, lambda n: ~F.array_contains(required, n)))
    return discover_statement_files(files).select(
        "file_name",
        valid.alias("valid"),
        missing.alias("missing"),
        extra.alias("extra"),
    )


def _violation(column: str, rule: str, value: Column | None, when: Column) -> Column:
    value = F.lit(None).cast("string") if value is None else value
    return F.when(when, F.struct(
        F.lit(column).alias("column"), F.lit(rule).alias("rule"), value.alias("value")))


def _line_violations() -> Column:
    """Array of (column, rule, value) structs broken by one statement line."""
    td, pd_, card = F.col("transaction_date"), F.col("posted_date"), F.col("card_no")
    checks = [
        _violation("transaction_date", "null", None, td.isNull()),
        _violation("transaction_date", "format", td, td.isNotNull() & ~is_iso_date(td)),
        _violation("posted_date", "null", None, pd_.isNull()),
        _violation("card_no", "null", None, card.isNull()),
        _violation("card_no", "format", card,
                   card.isNotNull() & ~is_whole_number(card, signed=False)),
        _violation("description", "null", None, F.col("description").isNull()),
        _violation("category", "null", None, F.col("category").isNull()),
    ]
    for amount in ("debit", "credit"):
        a = F.col(amount)
        checks.append(_violation(amount, "format", a, a.isNotNull() & ~is_strict_amount(a)))
    return F.array_compact(F.array(*checks))


def _header_violation() -> Column:
    return F.array(F.struct(
        F.lit("*").alias("column"), F.lit("header").alias("rule"),
        F.lit(None).cast("string").alias("value")))


def lines_with_verdict(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Lines of discovered files, each carrying its file's header verdict."""
    verdict = header_verdict(files).select(
        F.col("file_name").alias("source_file"), F.col("valid").alias("header_valid"))
    return rows.join(verdict, "source_file", "inner")


def statement_violations(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Every rule broken by lines of discovered files, one row per broken rule.

    A file whose header lacks or repeats a required name gives each of its
    lines one 'header' violation on column '*' instead of per-column checks.
    """
    lines = lines_with_verdict(files, rows)
    broken = F.when(F.col("header_valid"), _line_violations()).otherwise(_header_violation())
    return lines.select("source_file", "line_no", F.inline(broken))


def rejected_files(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Names of discovered files with at least one violation; rejected whole."""
    return statement_violations(files, rows).select("source_file").distinct()


def accepted_lines(files: DataFrame, rows: DataFrame, rejected: DataFrame | None = None) -> DataFrame:
    """Lines of discovered files with a valid header and no violation anywhere.

    ``rejected`` gives the rejected files if they are already at hand.
    """
    lines = lines_with_verdict(files, rows).where(F.col("header_valid")).drop("header_valid")
    return lines.join(rejected_files(files, rows) if rejected is None else rejected, "source_file", "left_anti")


def scan_statement_lines(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Lines of discovered files with valid headers, with typed amounts and cards.

    Amounts that are not strictly 'digits[.d[d]]' become null rather than being
    rounded; card numbers must be optionally signed digits.
    """
    lines = lines_with_verdict(files, rows).where(F.col("header_valid"))
    return lines.select(
        "line_id", "source_file", "line_no", "transaction_date", "posted_date",
        parse_whole_number("card_no").alias("card_number"),
        "description", "category",
        parse_amount("debit").alias("debit"),
        parse_amount("credit").alias("credit"),
    )


def to_card_rows(lines: DataFrame, *carried: str) -> DataFrame:
    """Ledger-shaped card rows of accepted lines; payments and refunds dropped.

    A line without a debit is a card payment or refund and leaves the ledger;
    zero and negative debits stay. ``carried`` names more columns to keep as they are.
    """
    original = unicode_lower(F.col("description"))
    return lines.where(F.col("debit").isNotNull()).select(
        "source_file", "line_no", *carried,
        F.col("transaction_date").alias("date"),
        F.col("card_no").try_cast("bigint").alias("card_number"),
        original.alias("business_or_person_original"),
        unicode_lower(F.col("category")).alias("category_original"),
        parse_amount("debit").alias("debit"),
        parse_amount("credit").alias("credit"),
        merchant_key(original).alias("business_or_person"),
    )


def clean_statements(files: DataFrame, rows: DataFrame, rejected: DataFrame | None = None) -> DataFrame:
    """Accepted lines with a debit as ledger-shaped card rows with merchant keys."""
    return to_card_rows(accepted_lines(files, rows, rejected))


def with_sequence(card_rows: DataFrame, *ties: str) -> DataFrame:
    """Number identical charges inside each file 1, 2, ... in line order.

    Real repeats in one file survive the history key; an overlapping export in
    another file restarts at 1 and so collapses onto the first import. ``ties``
    order lines that share a line number.
    """
    w = Window.partitionBy(*SEQUENCE_KEY).orderBy("line_no", *ties)
    return card_rows.withColumn("sequence", F.row_number().over(w).cast("bigint"))
