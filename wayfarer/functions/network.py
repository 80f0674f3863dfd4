"""IPv4 addresses as numbers, dotted text and URL hosts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wayfarer.functions.values import col_of

_DOTTED = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$"


def ip_to_number(ip: str | Column) -> Column:
    """``a*2^24 + b*2^16 + c*2^8 + d`` for a dotted address of four parts 0-255, else null."""
    ip = col_of(ip)
    parts = [F.regexp_extract(ip, _DOTTED, i).try_cast("bigint") for i in range(1, 5)]
    ok = ip.rlike(_DOTTED)
    for p in parts:
        ok = ok & (p <= 255)
    number = parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3]
    return F.when(ok, number)


def number_to_ip(n: str | Column) -> Column:
    """Dotted decimal text of an IPv4 number."""
    n = col_of(n)
    return F.concat_ws(".", *[(F.shiftright(n, s) % 256).cast("string") for s in (24, 16, 8, 0)])


def url_host(url: str | Column) -> Column:
    """Lower-cased host of an absolute URL (``scheme://[user@]host[:port]/...``), else null."""
    host = F.regexp_extract(col_of(url), r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)
    return F.when(host != "", F.lower(host))
