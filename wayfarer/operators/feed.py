"""Micro-blog posts, follow edges and inboxes from the activity log.

The log ``(activity_id, ts_ms, kind, actor, target, content)`` is replayed as set
operations: the last follow or unfollow on a pair decides the edge, and an inbox holds
the latest posts of every followed author.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def publish_posts(activity: DataFrame) -> DataFrame:
    """Posts keyed ``<author>_<ms>``; of two posts in one millisecond the later activity wins."""
    posts = activity.where(F.col("kind") == "post").withColumn(
        "post_id", F.concat(F.col("actor"), F.lit("_"), F.col("ts_ms").cast("string")))
    latest = posts.groupBy("post_id").agg(
        F.max_by(F.struct(F.col("actor").alias("author"), "ts_ms", "content"), "activity_id").alias("p"))
    return latest.select("post_id", "p.author", "p.ts_ms", "p.content")


def _last_actions(activity: DataFrame) -> DataFrame:
    acts = activity.where(F.col("kind").isin("follow", "unfollow"))
    return acts.groupBy(F.col("actor").alias("follower"), F.col("target").alias("followee")).agg(
        F.max_by("kind", F.struct("ts_ms", "activity_id")).alias("_last"),
        F.count_if(F.col("kind") == "follow").alias("_follows"))


def follow_graph(activity: DataFrame) -> DataFrame:
    """Edges whose last follow/unfollow action (by ts_ms, activity_id) is a follow."""
    return _last_actions(activity).where(F.col("_last") == "follow").select("follower", "followee")


def ended_follows(activity: DataFrame) -> DataFrame:
    """Pairs that were followed at some point and are not edges at the end."""
    last = _last_actions(activity)
    return last.where((F.col("_follows") > 0) & (F.col("_last") == "unfollow")).select("follower", "followee")


def relations(edges: DataFrame) -> DataFrame:
    """Each edge stored twice: as an ``attends`` of the follower and a ``fans`` of the followee."""
    attends = edges.select(F.col("follower").alias("user"), F.lit("attends").alias("relation"), F.col("followee").alias("other"))
    fans = edges.select(F.col("followee").alias("user"), F.lit("fans").alias("relation"), F.col("follower").alias("other"))
    return attends.unionByName(fans)


def latest_posts(posts: DataFrame, per_author: int = 2) -> DataFrame:
    """The ``per_author`` newest posts of each author (ties by post_id descending).

    The limit is applied before the shuffle too, so a prolific author sends at most
    ``per_author`` rows per map task.
    """
    w = Window.partitionBy("author").orderBy(F.desc("ts_ms"), F.desc("post_id"))
    return posts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= per_author).drop("_r")


def feed_inboxes(posts: DataFrame, edges: DataFrame, per_author: int = 2) -> DataFrame:
    """Each reader's inbox: the latest posts of every author they follow at the end.

    A popular author's edges are many while its posts here are at most ``per_author``;
    the join is on author, and adaptive skew handling splits a heavy author's edges.
    """
    top = latest_posts(posts, per_author).select("author", "post_id", "ts_ms")
    inbox = edges.select(F.col("follower").alias("reader"), F.col("followee").alias("author")).join(top, "author")
    return inbox.select("reader", "author", "post_id", "ts_ms")


def unfollow_inboxes(inbox: DataFrame, removed: DataFrame) -> DataFrame:
    """Remove all of a followee's posts from the follower's inbox for each removed edge."""
    gone = removed.select(F.col("follower").alias("reader"), F.col("followee").alias("author"))
    return inbox.join(gone, ["reader", "author"], "left_anti")


def follow_suggestions(edges: DataFrame, n: int = 10) -> DataFrame:
    """For each reader the ``n`` users most followed by those the reader follows, ties by user id.

    Users the reader already follows, and the reader, are no candidates. Readers meet candidates
    through the users between them; adaptive skew handling splits a user between very many.
    ``shared`` is counted before the shuffle as well, and known edges are removed after it.
    """
    links = edges.where(F.col("follower") != F.col("followee"))
    reads = links.select(F.col("follower").alias("reader"), F.col("followee").alias("_via"))
    leads = links.select(F.col("follower").alias("_via"), F.col("followee").alias("candidate"))
    met = reads.join(leads, "_via").where(F.col("reader") != F.col("candidate"))
    shared = met.groupBy("reader", "candidate").agg(F.count(F.lit(1)).alias("shared"))
    new = shared.join(reads.withColumnRenamed("_via", "candidate"), ["reader", "candidate"], "left_anti")
    w = Window.partitionBy("reader").orderBy(F.desc("shared"), "candidate")
    return new.withColumn("position", F.row_number().over(w)).where(F.col("position") <= n)
