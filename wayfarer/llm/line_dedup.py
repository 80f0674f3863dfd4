"""Removal of site boilerplate: lines that a large share of one site's pages carry.

For each site, the number of pages that hold a line is divided by the number of its pages.
Lines above a ratio are menus, notices and footers, and go from every page of that site.
Pages with the same lines count as one, so a text does not become boilerplate by being copied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.staging import stage
from wayfarer.operators.joins import broadcast_if_bounded

BOILERPLATE_RATIO = 0.1
#: A line that fewer distinct pages hold stays, however few pages its site has.
LEAST_PAGES = 3


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _line_keys(text: Column) -> Column:
    """Hashes of the distinct lines; a blank line has none, as it is never boilerplate."""
    lines = F.filter(F.transform(_lines(text), lambda line: F.trim(line)), lambda line: line != "")
    return F.array_distinct(F.transform(lines, lambda line: F.xxhash64(line)))


def boilerplate(pages: DataFrame, host: str, text: str = "text", ratio: float = BOILERPLATE_RATIO,
                least_pages: int = LEAST_PAGES) -> DataFrame:
    """One row per host that has boilerplate: the host and the hashes of such lines.

    A page holds at most all of its lines, so a host has at most (lines per page / ratio) of
    these, however many pages it has.
    """
    rows = pages.select(F.col(host).alias("host"), _line_keys(F.col(text)).alias("lines")).where("host IS NOT NULL AND lines IS NOT NULL")
    texts = stage(rows.groupBy("host", F.xxhash64("lines").alias("text")).agg(F.first("lines").alias("lines")), "distinct-texts")
    totals = texts.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    held = texts.select("host", F.explode("lines").alias("line")).groupBy("host", "line").agg(F.count(F.lit(1)).alias("with_line"))
    common = held.where(F.col("with_line") >= least_pages).join(totals, "host").where(F.col("with_line") > F.col("pages") * ratio)
    return common.groupBy("host").agg(F.collect_list("line").alias("lines"))


def drop_boilerplate(pages: DataFrame, host: str, text: str = "text", ratio: float = BOILERPLATE_RATIO,
                     least_pages: int = LEAST_PAGES) -> DataFrame:
    """Rewrite ``text`` without the lines that more than ``ratio`` of its host's distinct pages hold.

    A line that fewer than ``least_pages`` distinct pages hold stays. Rows, their number and
    all other columns stay. A line counts once a page, without the space around it, and copies
    of a page count once; blank lines stay. Rows with a null host or a null text are unchanged.
    """
    common = stage(boilerplate(pages, host, text, ratio, least_pages), "boilerplate")
    # The row travels as one value, so its column names cannot clash with those of the hash lists.
    rows = pages.select(F.struct(*pages.columns).alias("page"), F.col(host).alias("host"))
    joined = rows.join(broadcast_if_bounded(common, 100_000), "host", "left")
    old = F.col("page")[text]
    kept = F.array_join(F.filter(_lines(old), lambda line: ~F.array_contains("lines", F.xxhash64(F.trim(line)))), "\n")
    new = F.when(F.col("lines").isNull(), old).otherwise(kept)
    return joined.select(*[(new if c == text else F.col("page")[c]).alias(c) for c in pages.columns])


def page_text(html: Column) -> Column:
    """The text of a web page: scripts, styles and tags go, and each block element begins a line."""
    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->", "")
    text = F.regexp_replace(text, r"(?i)\s*</?(p|br|div|li|ul|ol|h[1-6]|tr|table|article|section|header|footer|nav|title|body)\b[^>]*>\s*", "\n")
    return F.trim(F.regexp_replace(F.regexp_replace(text, r"<[^>]*>", ""), r"\n{2,}", "\n"))
