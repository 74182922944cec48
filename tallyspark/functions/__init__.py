"""Column expressions shared by the jobs; all run inside the JVM."""

from tallyspark.functions.amounts import (
    exceeds_ledger_amount, has_more_than_two_decimals, is_strict_amount, is_whole_number, parse_amount,
    parse_whole_number,
)
from tallyspark.functions.text import (
    day_text, is_cash_date, is_iso_date, is_iso_date_prefix, iso_day, merchant_key,
    month_index, month_text, normalize_label, strip_space, unicode_lower, unix_date_utc,
)

__all__ = [
    "day_text", "iso_day", "is_iso_date", "is_iso_date_prefix", "is_cash_date",
    "merchant_key", "month_index", "month_text", "normalize_label", "strip_space",
    "unicode_lower", "unix_date_utc", "exceeds_ledger_amount", "has_more_than_two_decimals", "is_strict_amount",
    "is_whole_number", "parse_amount", "parse_whole_number",
]
