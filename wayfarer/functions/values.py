"""Null, blank and number checks shared by the parsers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE_NUMBER = r"^[+-]?[0-9]+$"
DECIMAL_2 = r"^[+-]?[0-9]+(\.[0-9]{1,2})?$"
EPOCH_SECONDS = r"^[0-9]+(\.[0-9]+)?$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White-space characters trimmed from text: space, tab, newline, carriage return, form feed, vertical tab.
WHITE_SPACE = " \t\n\r\f\x0b"


def strip(c: str | Column) -> Column:
    """Text without white space at either end."""
    return F.trim(col_of(c), F.lit(WHITE_SPACE))


def is_blank(c: str | Column) -> Column:
    """True for null, empty or white-space-only text."""
    c = col_of(c)
    return c.isNull() | (strip(c) == "")


def blank_to(c: str | Column, default: str = "unknown") -> Column:
    """Replace blank text with ``default``; other values are kept exactly."""
    c = col_of(c)
    return F.when(is_blank(c), F.lit(default)).otherwise(c)


def blank_to_null(c: str | Column) -> Column:
    c = col_of(c)
    return F.when(is_blank(c), F.lit(None).cast("string")).otherwise(c)


def empty_to_null(c: str | Column) -> Column:
    c = col_of(c)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def pad_left(c: str | Column, width: int, fill: str = "0") -> Column:
    """Left-pad shorter text to ``width``; longer text is never truncated."""
    c = col_of(c)
    return F.when(F.length(c) < width, F.lpad(c, width, fill)).otherwise(c)
