"""Time keys and calendar fields (UTC session time zone assumed)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wayfarer.functions.values import col_of

SECOND_TEXT = "yyyy-MM-dd HH:mm:ss"


def second_text(ts: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a timestamp, truncated to the second."""
    return F.date_format(col_of(ts), SECOND_TEXT)


def date_hour_key(ts: str | Column) -> Column:
    return F.date_format(col_of(ts), "yyyy-MM-dd_HH")


def day_key(ts: str | Column) -> Column:
    return F.date_format(col_of(ts), "yyyyMMdd")


def minute_key(ts: str | Column) -> Column:
    return F.date_format(col_of(ts), "yyyyMMddHHmm")


def five_minute_key(ts: str | Column) -> Column:
    """``yyyyMMddHHmm`` with the minutes rounded down to a multiple of five."""
    ts = col_of(ts)
    return F.concat(F.date_format(ts, "yyyyMMddHH"), F.lpad((F.minute(ts) - F.minute(ts) % 5).cast("string"), 2, "0"))


def floor_seconds(ts: str | Column, seconds: int) -> Column:
    """Start of the ``seconds``-long bucket holding ``ts`` (buckets aligned on the epoch)."""
    us = F.unix_micros(col_of(ts))
    size = seconds * 1_000_000
    return F.timestamp_micros(us - F.pmod(us, F.lit(size)))


def sunday_week_number(d: str | Column) -> Column:
    """Week of year with weeks running Sunday to Saturday.

    Week 1 holds 1 January; a week whose Saturday falls in the next year is week 53.
    """
    d = col_of(d)
    sat = F.date_add(d, 7 - F.dayofweek(d))
    return F.when(F.year(sat) > F.year(d), F.lit(53)).otherwise(F.floor((F.dayofyear(sat) - 1) / 7).cast("int") + 1)


def week_sunday(d: str | Column) -> Column:
    """The Sunday starting the Sunday-to-Saturday week of ``d``."""
    d = col_of(d)
    return F.date_sub(d, F.dayofweek(d) - 1)
