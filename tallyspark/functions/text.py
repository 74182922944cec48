"""Text and date expressions.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Unicode decimal digits and '#': removed from a lower-cased description to
# form the merchant key. Java's \d is ASCII-only, hence \p{Nd}.
_DIGITS_AND_HASH = r"[\p{Nd}#]+"

# Leading or trailing white space in the Unicode sense (tabs, no-break spaces,
# ...), plus the ASCII information separators Python's str.strip also removes.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_CASH_DATE = r"(?s)^[0-9]{4}-[0-9]{2}-[0-9]{2}(T.*)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unicode_lower(c) -> Column:
    """Lower-case with full Unicode rules (Spark's lower is not ASCII-only)."""
    return F.lower(_col(c))


def merchant_key(c) -> Column:
    """Merchant key of a lower-cased description: digits and '#' removed, untrimmed.

    'corner mart #12' gives 'corner mart ' - the trailing space is part of the key.
    """
    return F.regexp_replace(_col(c), _DIGITS_AND_HASH, "")


def strip_space(c) -> Column:
    """Remove leading and trailing white space (spaces, tabs, Unicode spaces)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def normalize_label(c) -> Column:
    """A typed or returned label as it is compared with the category list."""
    return F.lower(strip_space(c))


def is_iso_date(c) -> Column:
    """True when the text is exactly a real calendar date written yyyy-MM-dd."""
    c = _col(c)
    return F.coalesce(
        c.rlike(_ISO_DATE) & F.try_to_date(c, "yyyy-MM-dd").isNotNull(),
        F.lit(False))


def iso_day(c) -> Column:
    """The date value of an exact yyyy-MM-dd text, null for anything else."""
    c = _col(c)
    return F.when(is_iso_date(c), F.try_to_date(c, "yyyy-MM-dd"))


def is_iso_date_prefix(c) -> Column:
    """True when the first ten characters are a real yyyy-MM-dd date."""
    return is_iso_date(F.substring(_col(c), 1, 10))


def is_cash_date(c) -> Column:
    """A real yyyy-MM-dd date followed by nothing or by a 'T' time part."""
    c = _col(c)
    return F.coalesce(c.rlike(_CASH_DATE) & is_iso_date_prefix(c), F.lit(False))


def day_text(c) -> Column:
    """First ten characters of a ledger date: the day, without any time part."""
    return F.substring(_col(c), 1, 10)


def month_text(c) -> Column:
    """First seven characters of a ledger date: 'yyyy-MM'."""
    return F.substring(_col(c), 1, 7)


def month_index(c) -> Column:
    """Months since year 0 of a 'yyyy-MM...' text, for consecutive-month logic."""
    c = _col(c)
    year = F.substring(c, 1, 4).try_cast("int")
    month = F.substring(c, 6, 2).try_cast("int")
    ok = c.rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])")
    return F.when(ok, year * 12 + (month - 1))


def unix_date_utc(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(ts)) / F.lit(micros_per_day)).cast("int"))
