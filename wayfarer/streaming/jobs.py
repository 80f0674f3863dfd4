"""Measures of streams that add up over micro-batches, and the runner that stores them.

Each micro-batch holds the rows that no earlier batch held, so a record counts once however
late or often it is delivered. Its measures are counts and sums stored under the batch id;
reading a result adds them up over all batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.streaming.records import accepted, parse_pass_records

BATCH = "batch_id"
LINE_KEYS = ["file", "line_no"]


# ---- measures of distinct rows, and the results of their sums ---------------------------

def speed_panes(records: DataFrame, interval: str = "5 seconds") -> DataFrame:
    """Passes with a speed and the sum of their speeds, per monitor and interval of arrival time."""
    p = accepted(parse_pass_records(records)).where(F.col("speed").isNotNull())
    return p.groupBy("monitor_id", F.window("arrival_time", interval)["start"].alias("pane")).agg(
        F.count(F.lit(1)).alias("passes"), F.sum("speed").alias("speed_sum"))


def road_speed(panes: DataFrame, length: str = "5 minutes", slide: str = "5 seconds") -> DataFrame:
    """Pass count and integer mean speed per monitor over sliding windows, from summed panes."""
    g = panes.groupBy("monitor_id", F.window("pane", length, slide).alias("w")).agg(
        F.sum("passes").alias("pass_count"), F.sum("speed_sum").alias("_sum"))
    return g.select("monitor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "pass_count", F.expr("_sum div pass_count").alias("avg_speed"))


def speed_sum_per_interval(records: DataFrame, interval: str = "5 seconds") -> DataFrame:
    """Records and the sum of their speeds per tumbling interval of arrival time."""
    g = accepted(parse_pass_records(records)).groupBy(F.window("arrival_time", interval)["start"].alias("window_start"))
    return g.agg(F.count(F.lit(1)).alias("records"), F.coalesce(F.sum("speed"), F.lit(0)).cast("bigint").alias("speed_sum"))


def passes_per_monitor_day(records: DataFrame) -> DataFrame:
    """Accepted records per (monitor_id, date)."""
    return accepted(parse_pass_records(records)).groupBy("monitor_id", "date").agg(F.count(F.lit(1)).alias("passes"))


def word_panes(lines: DataFrame, folder: str = "words", interval: str = "3 seconds") -> DataFrame:
    """How often each word of the landed lines of one folder arrived in each interval."""
    w = lines.where(F.col("file").startswith(folder + "/"))
    w = w.select("received", F.explode(F.split(F.col("value"), " ", -1)).alias("word")).where(F.col("word") != "")
    return w.groupBy(F.window("received", interval)["start"].alias("window_start"), "word").agg(F.count(F.lit(1)).alias("count"))


def sliding_word_count(panes: DataFrame, length: str = "6 seconds", slide: str = "3 seconds") -> DataFrame:
    """Word counts over sliding windows, from the panes of ``word_panes``."""
    g = panes.groupBy(F.window("window_start", length, slide).alias("w"), "word").agg(F.sum("count").alias("count"))
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count")


def arrival_panes(records: DataFrame, limit: str) -> DataFrame:
    """First and last arrival per monitor and clock interval of length ``limit``; a silence longer than that never fits inside one."""
    p = accepted(parse_pass_records(records)).where(F.col("monitor_id").isNotNull())
    return p.groupBy("monitor_id", F.window("arrival_time", limit)["start"].alias("pane")).agg(
        F.min("arrival_time").alias("first_seen"), F.max("arrival_time").alias("last_seen"))


def silences(panes: DataFrame, limit: str) -> DataFrame:
    """Times longer than ``limit`` without a record of a monitor, from panes in any number of parts.

    ``back_at`` is null while the silence lasts, measured at the newest arrival of any monitor.
    """
    p = panes.groupBy("monitor_id", "pane").agg(F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
    now = F.lit(panes.agg(F.max("last_seen")).first()[0]).cast("timestamp")
    back = F.lead("first_seen").over(Window.partitionBy("monitor_id").orderBy("pane"))
    gaps = p.select("monitor_id", "last_seen", back.alias("back_at"))
    return gaps.where(F.coalesce("back_at", now) > F.col("last_seen") + F.expr(f"INTERVAL {limit}"))


def newest_arrivals(spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    """Each monitor's newest arrival up to a batch, stored for the next one.

    A batch adds its own panes to what its predecessor stored, so its cost does not grow with the
    stream, and a replayed batch stores the same again.
    """
    schema = "monitor_id string, last_seen timestamp"
    new = spark.read.parquet(f"{folder}/out").where(F.col(BATCH) == batch_id).select("monitor_id", "last_seen")
    if batch_id > 0:
        known = spark.read.schema(f"{schema}, {BATCH} bigint").parquet(f"{folder}/newest")
        new = new.unionByName(known.where(F.col(BATCH) == batch_id - 1).drop(BATCH))
    write_batch(new.groupBy("monitor_id").agg(F.max("last_seen").alias("last_seen")), batch_id, f"{folder}/newest")
    return spark.read.schema(f"{schema}, {BATCH} bigint").parquet(f"{folder}/newest").where(F.col(BATCH) == batch_id).drop(BATCH)


# ---- running ---------------------------------------------------------------------------

def write_batch(df: DataFrame, batch_id: int, out: str) -> None:
    """Write one micro-batch's rows under ``batch_id=<n>``, replacing any earlier attempt."""
    (df.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(out))


def run_stream(stream: DataFrame, folder: str, keys: Sequence[str], measure: Callable[[DataFrame], DataFrame], once: bool = True,
               then: Callable[[int], None] | None = None):
    """Store ``measure`` of each micro-batch's new rows below ``folder``; returns the started query.

    Spark keeps the ``keys`` of all rows read as state in the checkpoint, without an expiry, so
    a row counts once however late or often it is delivered. ``folder`` holds the checkpoint and
    the output: a later run goes on where this one stopped, and a batch replayed after a restart
    replaces its own output. With ``once`` the query processes what is available and stops.
    Measures that repeated rows do not change need no ``keys``, and then no state is kept.
    ``then`` is called with the id of each batch once its measures are stored.
    """
    def store(rows: DataFrame, batch_id: int) -> None:
        write_batch(measure(rows), batch_id, f"{folder}/out")
        if then:
            then(batch_id)

    nothing = stream.sparkSession.createDataFrame([], stream.schema)
    write_batch(measure(nothing), -1, f"{folder}/out")
    rows = stream.dropDuplicates(list(keys)) if keys else stream
    writer = rows.writeStream.option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(store)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="5 seconds")
    return writer.start()


def stored_rows(spark: SparkSession, folder: str, like: DataFrame) -> DataFrame:
    """What all batches stored below ``folder``, with the columns of ``like``; no rows if there were none."""
    return spark.read.schema(like.schema).parquet(f"{folder}/out").select(like.columns)


def stored_sums(spark: SparkSession, folder: str, like: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The measures of all batches, added up for each of ``keys``."""
    rows = stored_rows(spark, folder, like)
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in rows.columns if c not in keys])
