"""Versioned-cell and micro-blog feed jobs over ``cell_log`` and ``blog_activity``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.operators import cells as C
from wayfarer.operators import feed as G
from wayfarer.session import run_folder, use_utc
from wayfarer.sources.tables import read_table, save_table


def _log(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "cell_log")


def apply_cell_mutations(spark: SparkSession, root: str, max_versions: int = 3, out: str | None = None) -> DataFrame:
    """Replay the mutation log and write the remaining cells as a new snapshot."""
    cells = C.apply_mutations(_log(spark, root), max_versions)
    path = out or run_folder(spark, "apply_cell_mutations")
    save_table(cells, path)
    return spark.read.parquet(path)


def merge_cells(spark: SparkSession, root: str) -> DataFrame:
    """One latest put per cell."""
    return C.merge_cells(_log(spark, root))


MERGE_CELLS_SQL = """
select row_key, family, qualifier, arg_max(ts, (ts, mutation_id)) as ts, arg_max_null(value, (ts, mutation_id)) as value
from (select distinct * from cell_log where op = 'put') group by all
"""


def select_cells(spark: SparkSession, root: str, start: str = "1001", stop: str = "2100", family: str = "info",
                 versions: int = 1) -> DataFrame:
    """Cells of one family over a half-open row-key range, newest version only.

    A mutation touches one row key, so only the log of the range is read and replayed.
    """
    log = _log(spark, root).where((F.col("row_key") >= start) & (F.col("row_key") < stop))
    cells = C.apply_mutations(log, 3)
    return C.select_cells(cells, start=start, stop=stop, family=family, versions=versions).select(
        "row_key", "qualifier", "ts", "value")


def _activity(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "blog_activity")


def publish_posts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store every post under its author-and-time id and fan it out to followers' inboxes."""
    activity = _activity(spark, root)
    path = out or run_folder(spark, "publish_posts")
    save_table(G.publish_posts(activity), f"{path}/posts")
    posts = spark.read.parquet(f"{path}/posts")
    save_table(G.feed_inboxes(posts, G.follow_graph(activity)), f"{path}/inbox")
    return posts


PUBLISH_POSTS_SQL = """
select actor || '_' || ts_ms as post_id, arg_max(actor, activity_id) as author, arg_max(ts_ms, activity_id) as ts_ms,
       arg_max_null(content, activity_id) as content
from blog_activity where kind = 'post' group by 1
"""


def follow_graph(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Edges after all follows and unfollows, stored in both directions, with inbox backfill."""
    activity = _activity(spark, root)
    edges = G.follow_graph(activity)
    path = out or run_folder(spark, "follow_graph")
    save_table(G.relations(edges), f"{path}/relations")
    save_table(G.feed_inboxes(G.publish_posts(activity), edges), f"{path}/inbox")
    return edges


_LAST_ACTION_CTE = """
l as (select actor as follower, target as followee, arg_max(kind, (ts_ms, activity_id)) as last_kind,
             count(*) filter (where kind = 'follow') as follows
      from blog_activity where kind in ('follow', 'unfollow') group by all)
"""

FOLLOW_GRAPH_SQL = "with " + _LAST_ACTION_CTE + "select follower, followee from l where last_kind = 'follow'"


def ended_follows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Edges removed by an unfollow; their posts leave the follower's inbox."""
    activity = _activity(spark, root)
    ended = G.ended_follows(activity)
    posts = G.publish_posts(activity)
    every_edge_inbox = G.feed_inboxes(posts, activity.where("kind = 'follow'").selectExpr(
        "actor as follower", "target as followee").distinct())
    save_table(G.unfollow_inboxes(every_edge_inbox, ended), out or run_folder(spark, "ended_follows"))
    return ended


ENDED_FOLLOWS_SQL = "with " + _LAST_ACTION_CTE + """
select follower, followee from l where follows > 0 and last_kind = 'unfollow'
"""


def feed_inboxes(spark: SparkSession, root: str, per_author: int = 2, out: str | None = None) -> DataFrame:
    """Each reader's inbox after replaying posts, follows and unfollows; writes all three tables."""
    activity = _activity(spark, root)
    posts = G.publish_posts(activity)
    edges = G.follow_graph(activity)
    inbox = G.feed_inboxes(posts, edges, per_author)
    path = out or run_folder(spark, "feed_inboxes")
    save_table(posts, f"{path}/posts")
    save_table(G.relations(edges), f"{path}/relations")
    save_table(inbox, f"{path}/inbox")
    return spark.read.parquet(f"{path}/inbox")


FEED_INBOXES_SQL = "with " + _LAST_ACTION_CTE + """,
p as (""" + PUBLISH_POSTS_SQL + """),
t as (select * from (select *, row_number() over (partition by author order by ts_ms desc, post_id desc) as r from p) where r <= 2)
select l.follower as reader, t.author, t.post_id, t.ts_ms from l join t on t.author = l.followee where l.last_kind = 'follow'
"""


def follow_suggestions(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Whom to follow next: the users most followed by those a reader already follows."""
    return G.follow_suggestions(G.follow_graph(_activity(spark, root)), n)


FOLLOW_SUGGESTIONS_SQL = "with " + _LAST_ACTION_CTE + """,
f as (select follower, followee from l where last_kind = 'follow'),
c as (select a.follower as reader, b.followee as candidate, count(distinct a.followee) as shared
      from f a join f b on b.follower = a.followee where a.follower <> b.followee group by all),
n as (select * from c anti join f on f.follower = c.reader and f.followee = c.candidate)
select *, row_number() over (partition by reader order by shared desc, candidate)::int as position from n
qualify position <= 10
"""
