"""Parsing of delivered text and number-coded fields into typed values.

All functions return Spark ``Column`` expressions built from native
functions, so they stay inside whole-stage code generation. Bad input gives
null, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters dropped from both ends of a token or amount: space, tab,
# line feed, carriage return, form feed and vertical tab.
OUTER_SPACE = " \t\n\r\f\u000b"

INTEGER_TOKEN = r"^[+-]?[0-9]+\z"
# Optional minus, 1 to 16 digits, then optionally one decimal separator
# (comma or dot) and one or two digits.
DECIMAL_AMOUNT = r"^-?[0-9]{1,16}([.,][0-9]{1,2})?\z"
AMOUNT_TYPE = "decimal(18,2)"

# A yyyyMMdd number has eight digits.
FIRST_YYYYMMDD = 10000101
LAST_YYYYMMDD = 99991231


def strip_outer_space(c: Column) -> Column:
    return F.trim(c, F.lit(OUTER_SPACE))


def integer_token(c: Column) -> Column:
    """Product id named by a list token, or null.

    After dropping outer white space the token must be an optional sign and
    digits within the bigint range: `` 7`` and ``07`` give 7, while ``7.0``,
    ``X7`` and the empty token give null.
    """
    t = strip_outer_space(c)
    return F.when(t.rlike(INTEGER_TOKEN), t.try_cast("bigint"))


def yyyymmdd_to_date(c: Column) -> Column:
    """Date named by a yyyyMMdd number, or null when it names no calendar date."""
    return F.when(c.between(FIRST_YYYYMMDD, LAST_YYYYMMDD),
                  F.try_to_date(c.cast("string"), "yyyyMMdd"))


def amount_is_well_formed(c: Column) -> Column:
    """True when ``c`` reads as a signed decimal with a comma or dot separator."""
    return F.coalesce(strip_outer_space(c).rlike(DECIMAL_AMOUNT), F.lit(False))


def decimal_amount(c: Column) -> Column:
    """Decimal value of an amount such as ``-413056,81``, or null if malformed.

    Thousands separators (``1.234,56``), ``N/A`` and empty text give null.
    """
    t = strip_outer_space(c)
    return F.when(t.rlike(DECIMAL_AMOUNT),
                  F.regexp_replace(t, ",", ".").try_cast(AMOUNT_TYPE))
