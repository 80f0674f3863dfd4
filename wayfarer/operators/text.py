"""Jobs over landed text lines: word counts, log cleaning, phone traffic and ad clicks.

Lines come from ``landing_lines(file, line_no, received, value)``; each folder
(``words/``, ``web/``, ``flow/``, ``ads/``, ``fruit/``) holds one kind of file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from wayfarer.functions.values import WHOLE_NUMBER
from wayfarer.operators.sequence import global_rank
from wayfarer.sources.text import landed, split_fields

# Phone prefixes routed to their own outputs, in bucket order; all others go to the last bucket.
PHONE_PREFIX_BUCKETS = ["136", "137", "138", "139"]


def words(lines: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Words of each line: pieces split on one space, empty pieces dropped (case-sensitive)."""
    w = lines.select(F.explode(split_fields(F.col("value"), " ")).alias("word"))
    return w if keep_empty else w.where(F.col("word") != "")


def word_count(lines: DataFrame, keep_empty: bool = False) -> DataFrame:
    return words(lines, keep_empty).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def field_count(value) -> "F.Column":
    """Fields of a space-separated line after trailing spaces are removed (inner empties count)."""
    return F.size(split_fields(F.rtrim(value), " "))


def clean_web_log(lines: DataFrame, min_fields: int = 12) -> tuple[DataFrame, Observation]:
    """Lines with at least ``min_fields`` fields, and an observation of kept and dropped lines.

    The counts are gathered during the same scan that produces the kept lines; read
    ``obs.get`` after an action on the returned frame.
    """
    obs = Observation("clean_web_log")
    keep = field_count(F.col("value")) >= min_fields
    tagged = lines.withColumn("_keep", keep).observe(
        obs, F.count_if(F.col("_keep")).alias("kept"), F.count_if(~F.col("_keep")).alias("dropped"))
    return tagged.where("_keep").drop("_keep"), obs


def phone_traffic(lines: DataFrame, sep: str = "\t") -> DataFrame:
    """Per phone (second field): sums of up and down (third and second fields from the end).

    Rows vary in width, so the traffic fields are addressed from the end. Lines with fewer
    than 5 fields or non-numeric traffic are skipped.
    """
    f = lines.select(split_fields(F.col("value"), sep).alias("f"))
    up = F.try_element_at("f", F.lit(-3))
    down = F.try_element_at("f", F.lit(-2))
    ok = (F.size("f") >= 5) & up.rlike(WHOLE_NUMBER) & down.rlike(WHOLE_NUMBER)
    rows = f.where(ok).select(F.col("f")[1].alias("phone"), up.try_cast("bigint").alias("up"),
                              down.try_cast("bigint").alias("down"))
    rows = rows.where(F.col("up").isNotNull() & F.col("down").isNotNull())
    t = rows.groupBy("phone").agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
    return t.withColumn("total", F.col("up") + F.col("down"))


def sort_by_traffic(totals: DataFrame) -> DataFrame:
    """All phones by total descending, then phone; ``rank`` is the global position."""
    ranked = global_rank(totals, [F.desc("total"), F.asc("phone")])
    return ranked.select("rank", "phone", "up", "down", "total")


def with_prefix_bucket(totals: DataFrame, prefixes: list[str] = PHONE_PREFIX_BUCKETS) -> DataFrame:
    """Add ``bucket``: the index of the phone's 3-digit prefix in ``prefixes``, else len(prefixes)."""
    pre = F.substring("phone", 1, 3)
    b = None
    for i, p in enumerate(prefixes):
        b = F.when(pre == p, i) if b is None else b.when(pre == p, i)
    return totals.withColumn("bucket", b.otherwise(len(prefixes)).cast("int"))


def top_ads(lines: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most-clicked ads per province (fields 2 and 5 of space-separated clicks)."""
    f = lines.select(split_fields(F.col("value"), " ").alias("f")).where(F.size("f") >= 5)
    clicks = f.groupBy(F.col("f")[1].alias("province"), F.col("f")[4].alias("ad")).agg(F.count(F.lit(1)).alias("clicks"))
    w = Window.partitionBy("province").orderBy(F.desc("clicks"), F.asc("ad"))
    ranked = clicks.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("province", "rank", "ad", "clicks")


def fruit_rows(lines: DataFrame) -> DataFrame:
    """Tab rows ``id, name, color`` (exactly 3 fields); for a repeated id the last line wins."""
    f = lines.select("file", "line_no", "received", split_fields(F.col("value"), "\t").alias("f")).where(F.size("f") == 3)
    row = F.struct(F.col("f")[1].alias("name"), F.col("f")[2].alias("color"), F.unix_millis("received").alias("ts"))
    latest = f.groupBy(F.col("f")[0].alias("id")).agg(F.max_by(row, F.struct("file", "line_no")).alias("r"))
    return latest.select("id", "r.name", "r.color", "r.ts")


def fruit_versions(lines: DataFrame) -> DataFrame:
    """Tab rows ``id, name, color`` with their arrival as ``ts``; of rows with equal id and ts the last line wins."""
    f = lines.select("file", "line_no", F.unix_millis("received").alias("ts"), split_fields(F.col("value"), "\t").alias("f"))
    row = F.struct(F.col("f")[1].alias("name"), F.col("f")[2].alias("color"))
    latest = f.where(F.size("f") == 3).groupBy(F.col("f")[0].alias("id"), "ts").agg(F.max_by(row, F.struct("file", "line_no")).alias("r"))
    return latest.select("id", "r.name", "r.color", "ts")


def rows_to_cells(rows: DataFrame, key: str, family: str, columns: list[str], ts: str | None = None) -> DataFrame:
    """Unpivot columns of keyed rows into ``(row_key, family, qualifier, value)`` cells.

    With ``ts`` the cells also carry that column as their version timestamp.
    """
    ids = [key] + ([ts] if ts else [])
    cells = rows.unpivot(ids, columns, "qualifier", "value")
    out = [F.col(key).alias("row_key"), F.lit(family).alias("family"), "qualifier"]
    return cells.select(*out, *([F.col(ts).alias("ts")] if ts else []), "value")


__all__ = ["landed", "words", "word_count", "clean_web_log", "phone_traffic", "sort_by_traffic",
           "with_prefix_bucket", "top_ads", "fruit_rows", "fruit_versions", "rows_to_cells"]
