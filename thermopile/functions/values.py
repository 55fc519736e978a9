"""Value cleaning: NaN handling and decimal parsing of text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode minus sign (U+2212) that typeset pages use instead of '-'.
UNICODE_MINUS = "−"

# A decimal number: optional sign, digits, optional '.' followed by digits.
DECIMAL_PATTERN = r"^[+\-\x{2212}]?[0-9]+(\.[0-9]+)?\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null so that it is skipped like a missing value."""
    c = col_of(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def finite_or_null(c: str | Column) -> Column:
    """NaN and infinite values become null."""
    c = col_of(c)
    return F.when(F.abs(c) < float("inf"), c)


def month_of(c: str | Column) -> Column:
    """The first day of the month of a time without zone, whatever the session's time zone."""
    return F.trunc(col_of(c).cast("date"), "month")


def is_decimal_text(c: str | Column) -> Column:
    """True when the text is a plain decimal number with an optional sign."""
    return col_of(c).rlike(DECIMAL_PATTERN)


def parse_decimal(c: str | Column) -> Column:
    """Parse a decimal number, accepting '+', '-' and U+2212; null otherwise."""
    c = col_of(c)
    return F.when(is_decimal_text(c), F.translate(c, UNICODE_MINUS, "-").try_cast("double"))


# Characters removed from both ends of a text field.
SPACE_CHARS = " \t\r\n"


def strip_spaces(c: str | Column) -> Column:
    """Remove leading and trailing spaces, tabs, carriage returns and newlines."""
    return F.btrim(col_of(c), F.lit(SPACE_CHARS))
