"""Strict parsing of amounts and card numbers written as text."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from tallyspark.schemas import AMOUNT

# Optional '-', digits, then optionally '.' and one or two digits. Anything
# else ('1.005', 'n/a', '12,50') is not an amount: rounding it would change money.
_STRICT_AMOUNT = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
_WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
_DIGITS_ONLY = r"^[0-9]+\z"
_PLAIN_OVER_TWO_DECIMALS = r"^[+-]?[0-9]*\.[0-9]{3,}\z"
# Digits before and after the point, and the power of ten.
_WITH_EXPONENT = r"^[+-]?([0-9]*)(?:\.([0-9]*))?[eE]([+-]?[0-9]+)\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_strict_amount(c) -> Column:
    return F.coalesce(_col(c).rlike(_STRICT_AMOUNT), F.lit(False))


def parse_amount(c) -> Column:
    """decimal(18,2) of a strictly formatted amount, else null (never rounded)."""
    c = _col(c)
    return F.when(is_strict_amount(c), c.try_cast(AMOUNT))


def is_whole_number(c, signed: bool = True) -> Column:
    return F.coalesce(_col(c).rlike(_WHOLE_NUMBER if signed else _DIGITS_ONLY), F.lit(False))


def parse_whole_number(c) -> Column:
    """bigint of an optionally signed digit string, else null."""
    c = _col(c)
    return F.when(is_whole_number(c), c.try_cast("bigint"))


def has_more_than_two_decimals(c) -> Column:
    """True for number text such as '3.005' or '5e-4' that a cent amount cannot hold exactly.

    An exponent moves the point: '1.25e1' is 12.5 and passes, '1.2345e1' does not.
    """
    c = _col(c)
    whole, fraction, power = (F.regexp_extract(c, _WITH_EXPONENT, k) for k in (1, 2, 3))
    digits = F.concat(whole, fraction)
    closing_zeros = F.length(digits) - F.length(F.rtrim(digits, F.lit("0")))
    decimals = F.length(fraction) - closing_zeros - power.try_cast("bigint")
    exact = (F.rtrim(digits, F.lit("0")) == "") | F.coalesce(decimals <= 2, F.lit(False))
    return F.coalesce(
        F.when(c.rlike(_WITH_EXPONENT), ~exact).otherwise(c.rlike(_PLAIN_OVER_TWO_DECIMALS)), F.lit(False))


def exceeds_ledger_amount(c) -> Column:
    """True for number text whose value is too large for a ledger amount."""
    c = _col(c)
    return c.isNotNull() & c.try_cast(AMOUNT).isNull()
