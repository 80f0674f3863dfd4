"""Jobs over landed text files (``landing_lines``): words, web logs, phone traffic, ads, fruit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.operators import text as X
from wayfarer.operators.cells import CELL, apply_mutations, put_cells, with_versions
from wayfarer.session import run_folder, use_utc
from wayfarer.sources import snapshots
from wayfarer.sources.sinks import write_by_bucket, write_delimited, write_sorted_delimited
from wayfarer.sources.tables import read_table
from wayfarer.sources.text import landed


def _lines(spark: SparkSession, root: str, folder: str) -> DataFrame:
    use_utc(spark)
    return landed(read_table(spark, root, "landing_lines"), folder)


def word_count(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Count words in the landed text files and write ``word<TAB>count`` lines."""
    counts = X.word_count(_lines(spark, root, "words"))
    write_delimited(counts, out or run_folder(spark, "word_count"))
    return counts


_WORDS_CTE = """
w as (select unnest(string_split(value, ' ')) as word
      from (select distinct file, line_no, value from landing_lines where starts_with(file, 'words/')))
"""

WORD_COUNT_SQL = "with " + _WORDS_CTE + "select word, count(*) as count from w where word <> '' group by word"


def clean_web_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Keep web server lines with at least twelve fields; write them and count kept and dropped."""
    kept, obs = X.clean_web_log(_lines(spark, root, "web"))
    kept = kept.select("file", "line_no", "value")
    path = out or run_folder(spark, "clean_web_log")
    kept.select("value").write.mode("overwrite").text(f"{path}/lines")
    counts = obs.get
    spark.createDataFrame([(counts["kept"], counts["dropped"])], "kept bigint, dropped bigint").write.mode(
        "overwrite").parquet(f"{path}/counts")
    return kept


CLEAN_WEB_LOG_SQL = """
select file, line_no, value from (select distinct file, line_no, value from landing_lines where starts_with(file, 'web/'))
where len(string_split(rtrim(value, ' '), ' ')) >= 12
"""


def phone_traffic(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Upload, download and total traffic per phone; written as tab-separated text."""
    totals = X.phone_traffic(_lines(spark, root, "flow"))
    write_delimited(totals, out or run_folder(spark, "phone_traffic"))
    return totals


_PHONE_CTE = """
f as (select string_split(value, chr(9)) as f
      from (select distinct file, line_no, value from landing_lines where starts_with(file, 'flow/'))),
g as (select f[2] as phone, f[len(f) - 2] as up, f[len(f) - 1] as down from f where len(f) >= 5),
t as (select phone, sum(up::bigint)::bigint as up, sum(down::bigint)::bigint as down from g
      where regexp_full_match(up, '[+-]?[0-9]+') and regexp_full_match(down, '[+-]?[0-9]+') group by phone)
"""

PHONE_TRAFFIC_SQL = "with " + _PHONE_CTE + "select phone, up, down, up + down as total from t"


def sort_by_traffic(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """All phones ranked by total traffic, largest first; one globally sorted text output."""
    ranked = X.sort_by_traffic(X.phone_traffic(_lines(spark, root, "flow")))
    write_sorted_delimited(ranked, out or run_folder(spark, "sort_by_traffic"), [F.asc("rank")])
    return ranked


SORT_BY_TRAFFIC_SQL = "with " + _PHONE_CTE + """
select row_number() over (order by up + down desc, phone) as rank, phone, up, down, up + down as total from t
"""


def phone_traffic_by_prefix(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Phone totals routed to five outputs by three-digit prefix."""
    routed = X.with_prefix_bucket(X.phone_traffic(_lines(spark, root, "flow")))
    write_by_bucket(routed, out or run_folder(spark, "phone_traffic_by_prefix"))
    return routed


PHONE_TRAFFIC_BY_PREFIX_SQL = "with " + _PHONE_CTE + """
select phone, up, down, up + down as total,
  (case left(phone, 3) when '136' then 0 when '137' then 1 when '138' then 2 when '139' then 3 else 4 end)::int as bucket
from t
"""


def top_ads(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The three most-clicked ads in each province."""
    return X.top_ads(_lines(spark, root, "ads"), n)


TOP_ADS_SQL = """
with f as (select string_split(value, ' ') as f
           from (select distinct file, line_no, value from landing_lines where starts_with(file, 'ads/'))),
c as (select f[2] as province, f[5] as ad, count(*) as clicks from f where len(f) >= 5 group by all)
select province, rank, ad, clicks from (
  select *, (row_number() over (partition by province order by clicks desc, ad))::int as rank from c) where rank <= 3
"""


def fruit_to_cells(spark: SparkSession, root: str, store: str | None = None, max_versions: int = 3) -> DataFrame:
    """Bulk-load tab-separated fruit rows as cells of family ``info`` in the versioned table.

    The table is ``cells`` in ``store``. Its other cells stay, and a loaded cell keeps its
    newest ``max_versions``. Returns what the table now holds as the newest version of the
    loaded cells.
    """
    lines = _lines(spark, root, "fruit")
    cells = X.rows_to_cells(X.fruit_rows(lines), "id", "info", ["name", "color"], ts="ts")
    store = store or run_folder(spark, "fruit_to_cells")
    stored = snapshots.current(spark, store, "cells")
    merged = with_versions(cells) if stored is None else put_cells(stored, cells, max_versions)
    snapshots.commit(spark, store, {"cells": merged})
    newest = snapshots.current(spark, store, "cells").where("version = 1")
    return newest.join(cells, CELL, "left_semi").select(*CELL, "value")


FRUIT_TO_CELLS_SQL = """
with f as (select file, line_no, string_split(value, chr(9)) as f
           from (select distinct file, line_no, value from landing_lines where starts_with(file, 'fruit/'))),
r as (select f[1] as id, arg_max(f[2], (file, line_no)) as name, arg_max(f[3], (file, line_no)) as color
      from f where len(f) = 3 group by 1)
select id as row_key, 'info' as family, 'name' as qualifier, name as value from r
union all select id, 'info', 'color', color from r
"""


def cell_bulk_load(spark: SparkSession, root: str, store: str | None = None, max_versions: int = 3) -> DataFrame:
    """Bulk-load the fruit files into the versioned table that already holds cells; returns the whole table.

    The table is ``cells`` in ``store``, begun by replaying the mutation log if it is not there.
    Cells that no line names stay as they were, and loading the same files again changes nothing.
    """
    puts = X.rows_to_cells(X.fruit_versions(_lines(spark, root, "fruit")), "id", "info", ["name", "color"], ts="ts")
    store = store or run_folder(spark, "cell_bulk_load")
    if snapshots.current(spark, store, "cells") is None:
        snapshots.commit(spark, store, {"cells": apply_mutations(read_table(spark, root, "cell_log"), max_versions)})
    snapshots.commit(spark, store, {"cells": put_cells(snapshots.current(spark, store, "cells"), puts, max_versions)})
    return snapshots.current(spark, store, "cells").select(*CELL, "ts", "version", "value")
