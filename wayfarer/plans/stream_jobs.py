"""Pass-topic and text-stream jobs over ``pass_feed``, ``watch_plates`` and ``landing_lines``.

The stream jobs read a table's files as a stream with an explicit schema and run until what
is available has been processed; their results are added up from the batch-keyed outputs. Against a live broker the same transformations take
:func:`read_topic`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.operators.text import word_count as batch_word_totals
from wayfarer.operators.traffic import passes_for_cars
from wayfarer.session import run_folder, use_utc
from wayfarer.sources.sinks import write_folders
from wayfarer.sources.tables import read_table
from wayfarer.sources.text import landed
from wayfarer.streaming import jobs as S
from wayfarer.streaming.records import (RECORD_KEYS, RECORD_SCHEMA, accepted, distinct_records, next_offsets, ordered_records,
                                        parse_pass_records, pass_records)

LANDING_SCHEMA = "file string, line_no bigint, received timestamp, value string"
WATCH_SCHEMA = "car string, reason string, listed_at timestamp"


def read_topic(spark: SparkSession, servers: str, topic: str, starting: str = "earliest") -> DataFrame:
    """A Kafka topic as a stream of records shaped like :data:`RECORD_SCHEMA`."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
           .option("startingOffsets", starting).load())
    return raw.select("topic", F.col("partition").alias("topic_partition"), F.col("offset").alias("record_offset"),
                      F.col("key").cast("string").alias("record_key"), F.col("value").cast("string").alias("value"),
                      F.col("timestamp").alias("arrival_time"))


def line_stream(spark: SparkSession, source: str = "socket", **options: str) -> DataFrame:
    """Text lines as a stream (column ``value``): from a socket (``host``, ``port``) or a text folder (``path``)."""
    if source == "socket":
        return spark.readStream.format("socket").options(**options).load()
    return spark.readStream.text(options["path"])


def record_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Topic records landed as Parquet files as a stream; see :func:`file_stream`."""
    return file_stream(spark, path, RECORD_SCHEMA, max_files)


def file_stream(spark: SparkSession, path: str, schema: str, max_files: int | None = None) -> DataFrame:
    """A Parquet file, or all files of a Parquet folder, as a stream of at most ``max_files`` files a batch."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # As a pattern that only this path matches: a plain path would have to be a folder.
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def _table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def pass_feed_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed pass table from raw topic records; unreadable records are quarantined with a reason."""
    use_utc(spark)
    records = spark.read.schema(RECORD_SCHEMA).parquet(_table_path(root, "pass_feed"))
    parsed = parse_pass_records(distinct_records(records))
    path = out or run_folder(spark, "pass_feed_ingest")
    parsed.write.mode("overwrite").parquet(f"{path}/parsed")
    stored = spark.read.parquet(f"{path}/parsed")
    stored.where(F.col("reject_reason").isNotNull()).select(
        "topic", "topic_partition", "record_offset", "value", "reject_reason").write.mode("overwrite").parquet(f"{path}/quarantine")
    good = accepted(stored).select("topic_partition", "record_offset", "date", "monitor_id", "camera_id", "car",
                                   "action_time", "speed", "road_id", "area_id")
    good.write.mode("overwrite").parquet(f"{path}/passes")
    stored.groupBy().agg(F.count(F.lit(1)).alias("read"), F.count_if(F.col("reject_reason").isNull()).alias("accepted"),
                         F.count_if(F.col("reject_reason").isNotNull()).alias("rejected")).write.mode("overwrite").parquet(
        f"{path}/counts")
    return spark.read.parquet(f"{path}/passes")


_PARSE_CTE = """
r as (select distinct topic, topic_partition, record_offset, value, arrival_time from pass_feed),
v as (select *, string_split(regexp_replace(regexp_replace(value, '^[ \\n\\r\\f\\v]+|[ \\n\\r\\f\\v]+$', '', 'g'), ',$', ''), chr(9)) as f from r),
p as (select topic_partition, record_offset, arrival_time, try_strptime(f[1], '%Y-%m-%d')::date as date,
        nullif(f[2], '') as m, nullif(f[3], '') as c, nullif(f[4], '') as car, try_strptime(f[5], '%Y-%m-%d %H:%M:%S') as t,
        case when regexp_full_match(f[6], '[+-]?[0-9]+') then try_cast(f[6] as int) end as speed,
        nullif(f[7], '') as road_id, nullif(f[8], '') as a
      from v where len(f) = 8 and regexp_full_match(f[1], '\\d{4}-\\d{2}-\\d{2}')
        and regexp_full_match(f[5], '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')),
q as (select topic_partition, record_offset, arrival_time, date,
        case when len(m) < 4 then lpad(m, 4, '0') else m end as monitor_id,
        case when len(c) < 5 then lpad(c, 5, '0') else c end as camera_id, car,
        timezone('UTC', t) as action_time, speed, road_id,
        case when len(a) < 2 then lpad(a, 2, '0') else a end as area_id
      from p where date is not null and t is not null)
"""

PASS_FEED_INGEST_SQL = "with " + _PARSE_CTE + """
select topic_partition, record_offset, date, monitor_id, camera_id, car, action_time, speed, road_id, area_id from q
"""


def _feed_sums(spark: SparkSession, root: str, job: str, measure: Callable[[DataFrame], DataFrame], keys: list[str],
               max_files: int | None, path: str | None = None, source: str | None = None) -> DataFrame:
    """Run ``measure`` over the pass topic as a stream and return its sums over all batches."""
    use_utc(spark)
    stream, path = record_stream(spark, source or _table_path(root, "pass_feed"), max_files), path or run_folder(spark, job)
    S.run_stream(stream, path, RECORD_KEYS, measure).awaitTermination()
    return S.stored_sums(spark, path, measure(spark.createDataFrame([], RECORD_SCHEMA)), keys)


def road_speed_live(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Live pass count and mean speed per checkpoint, 5-minute windows sliding by 5 seconds."""
    return S.road_speed(_feed_sums(spark, root, "road_speed_live", S.speed_panes, ["monitor_id", "pane"], max_files))


ROAD_SPEED_LIVE_SQL = "with " + _PARSE_CTE + """,
w as (select monitor_id, speed, to_timestamp(s::double) as window_start
      from (select *, unnest(generate_series(
              (floor(epoch_us(arrival_time) / 5000000)::bigint * 5) - 295, floor(epoch_us(arrival_time) / 5000000)::bigint * 5, 5)) as s
            from q where speed is not null))
select monitor_id, window_start, window_start + interval 5 minute as window_end, count(*) as pass_count,
       sum(speed) // count(*) as avg_speed
from w group by monitor_id, window_start
"""


def speed_sum_per_batch(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Records and speed totals per 5-second interval of arrival on the pass topic."""
    return _feed_sums(spark, root, "speed_sum_per_batch", S.speed_sum_per_interval, ["window_start"], max_files)


SPEED_SUM_PER_BATCH_SQL = "with " + _PARSE_CTE + """
select to_timestamp((floor(epoch_us(arrival_time) / 5000000)::bigint * 5)::double) as window_start, count(*) as records,
       coalesce(sum(speed), 0)::bigint as speed_sum from q group by 1
"""


def resumable_pass_counts(spark: SparkSession, root: str, source: str | None = None, path: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Checkpointed passes per checkpoint and day; stopping and restarting neither loses nor repeats records.

    ``path`` names the job folder (checkpoint and output) so a later run resumes it;
    ``source`` is a folder of record files that may grow between runs.
    """
    return _feed_sums(spark, root, "resumable_pass_counts", S.passes_per_monitor_day, ["monitor_id", "date"], max_files, path, source)


RESUMABLE_PASS_COUNTS_SQL = "with " + _PARSE_CTE + "select monitor_id, date, count(*) as passes from q group by all"


def watchlist_alerts_live(spark: SparkSession, root: str, watchlist: str | None = None, max_files: int | None = None) -> DataFrame:
    """Live alerts for passes by watched plates; the watchlist is re-read for every batch."""
    use_utc(spark)
    watch_path = watchlist or _table_path(root, "watch_plates")

    def alerts(records: DataFrame) -> DataFrame:
        plates = spark.read.schema(WATCH_SCHEMA).parquet(watch_path).select("car").where(F.col("car").isNotNull()).distinct()
        return accepted(parse_pass_records(records)).join(plates, "car", "left_semi").select(
            "topic_partition", "record_offset", "car", "monitor_id", "action_time", "arrival_time")

    stream, path = record_stream(spark, _table_path(root, "pass_feed"), max_files), run_folder(spark, "watchlist_alerts_live")
    S.run_stream(stream, path, RECORD_KEYS, alerts).awaitTermination()
    return S.stored_rows(spark, path, alerts(spark.createDataFrame([], RECORD_SCHEMA)))


WATCHLIST_ALERTS_LIVE_SQL = "with " + _PARSE_CTE + """
select topic_partition, record_offset, car, monitor_id, action_time, arrival_time from q
where car in (select car from watch_plates)
"""


def silent_monitors_live(spark: SparkSession, root: str, source: str | None = None, path: str | None = None,
                         max_files: int | None = None, limit: str = "6 hours") -> DataFrame:
    """Live alarm for checkpoints that stop reporting: every silence longer than ``limit``, open ones without ``back_at``.

    After each batch the alarms open at that moment are stored below ``<path>/alarms``, by batch. ``path`` and
    ``source`` are those of :func:`resumable_pass_counts`.
    """
    use_utc(spark)
    path = path or run_folder(spark, "silent_monitors_live")

    def raise_alarms(batch_id: int) -> None:
        newest = S.newest_arrivals(spark, path, batch_id)
        now = F.lit(newest.agg(F.max("last_seen")).first()[0]).cast("timestamp")
        S.write_batch(newest.where(now > F.col("last_seen") + F.expr(f"INTERVAL {limit}")), batch_id, f"{path}/alarms")

    measure = lambda records: S.arrival_panes(records, limit)
    stream = record_stream(spark, source or _table_path(root, "pass_feed"), max_files)
    S.run_stream(stream, path, [], measure, then=raise_alarms).awaitTermination()
    return S.silences(S.stored_rows(spark, path, measure(spark.createDataFrame([], RECORD_SCHEMA))), limit)


SILENT_MONITORS_LIVE_SQL = "with " + _PARSE_CTE + """,
n as (select monitor_id, arrival_time as last_seen, lead(arrival_time) over (partition by monitor_id order by arrival_time) as back_at
      from q where monitor_id is not null)
select * from n
where coalesce(back_at, (select max(arrival_time) from q where monitor_id is not null)) > last_seen + interval 6 hour
"""


def feed_next_offsets(spark: SparkSession, root: str, ledger: str | None = None, out: str | None = None) -> DataFrame:
    """Consume the topic from the ledger's offsets, write the output, then save the new ledger."""
    use_utc(spark)
    records = spark.read.schema(RECORD_SCHEMA).parquet(_table_path(root, "pass_feed"))
    path = out or run_folder(spark, "feed_next_offsets")
    old = spark.read.parquet(ledger) if ledger else None
    if old is not None:
        start = old.select("topic", "topic_partition", F.col("next_offset").alias("_from"))
        records = records.join(start, ["topic", "topic_partition"], "left").where(
            F.col("record_offset") >= F.coalesce("_from", F.lit(0))).drop("_from")
    records.write.mode("overwrite").parquet(f"{path}/batch")
    consumed = spark.read.parquet(f"{path}/batch")
    next_offsets(consumed, old).write.mode("overwrite").parquet(f"{path}/ledger")
    return spark.read.parquet(f"{path}/ledger")


FEED_NEXT_OFFSETS_SQL = """
select topic, topic_partition, max(record_offset) + 1 as next_offset from pass_feed group by all
"""


def write_pass_topic(spark: SparkSession, root: str, out: str | None = None, servers: str | None = None,
                     partitions: int = 6) -> DataFrame:
    """Publish passes as keyed text records; prints a sample to the console."""
    use_utc(spark)
    records = pass_records(read_table(spark, root, "road_passes"))
    if servers:
        (records.select(F.col("record_key").alias("key"), "value", "topic").write.format("kafka")
         .option("kafka.bootstrap.servers", servers).save())
    else:
        path = out or run_folder(spark, "write_pass_topic")
        keyed = records.withColumn("topic_partition", F.pmod(F.hash("record_key"), F.lit(partitions)))
        write_folders(keyed, path, "topic_partition", partitions)
    records.show(5, truncate=False)
    return records


_PASS_TEXT = """
  concat_ws(chr(9), coalesce(strftime(date, '%Y-%m-%d'), ''), coalesce(monitor_id, ''), coalesce(camera_id, ''), coalesce(car, ''),
    coalesce(strftime(timezone('UTC', action_time), '%Y-%m-%d %H:%M:%S'), ''), coalesce(speed::varchar, ''),
    coalesce(road_id, ''), coalesce(area_id, ''))
"""

WRITE_PASS_TOPIC_SQL = f"select 'road-pass' as topic, monitor_id as record_key, {_PASS_TEXT} as value from road_passes"


def publish_watch_alerts(spark: SparkSession, root: str, start: str = "2026-03-01", end: str = "2026-03-28",
                         out: str | None = None) -> DataFrame:
    """Publish the passes of watched plates to partition 0 of one topic, so that consumers read them in time order."""
    use_utc(spark)
    passes = passes_for_cars(read_table(spark, root, "road_passes"), read_table(spark, root, "watch_plates"), start, end)
    records, path = ordered_records(passes, "watch-alert"), out or run_folder(spark, "publish_watch_alerts")
    records.write.mode("overwrite").partitionBy("topic", "topic_partition").parquet(path)
    return spark.read.schema(records.schema).parquet(path).select(*records.columns)


PUBLISH_WATCH_ALERTS_SQL = f"""
select 'watch-alert' as topic, 0 as topic_partition, row_number() over (order by action_time, value) - 1 as record_offset,
  null::varchar as record_key, value
from (select action_time, {_PASS_TEXT} as value from road_passes
      where date between date '2026-03-01' and date '2026-03-28' and car in (select car from watch_plates))
"""


def batch_word_count(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Word counts per three-second batch of arrival on the text stream."""
    use_utc(spark)
    stream, path = file_stream(spark, _table_path(root, "landing_lines"), LANDING_SCHEMA, max_files), run_folder(spark, "word_panes")
    S.run_stream(stream, path, S.LINE_KEYS, S.word_panes).awaitTermination()
    return S.stored_sums(spark, path, S.word_panes(spark.createDataFrame([], LANDING_SCHEMA)), ["window_start", "word"])


_STREAM_WORDS_CTE = """
w as (select received, unnest(string_split(value, ' ')) as word
      from (select distinct file, line_no, received, value from landing_lines where starts_with(file, 'words/')))
"""

BATCH_WORD_COUNT_SQL = "with " + _STREAM_WORDS_CTE + """
select to_timestamp((floor(epoch_us(received) / 3000000)::bigint * 3)::double) as window_start, word, count(*) as count
from w where word <> '' group by 1, 2
"""


def running_word_count(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Running word totals over the whole text stream, kept in its stored counts."""
    return batch_word_count(spark, root, max_files).groupBy("word").agg(F.sum("count").alias("count"))


RUNNING_WORD_COUNT_SQL = "with " + _STREAM_WORDS_CTE + "select word, count(*) as count from w where word <> '' group by 1"


def windowed_word_count(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Word counts over six-second windows sliding every three seconds."""
    return S.sliding_word_count(batch_word_count(spark, root, max_files))


WINDOWED_WORD_COUNT_SQL = "with " + _STREAM_WORDS_CTE + """,
s as (select word, floor(epoch_us(received) / 3000000)::bigint * 3 as t from w where word <> '')
select to_timestamp(x::double) as window_start, to_timestamp((x + 6)::double) as window_end, word, count(*) as count
from (select word, unnest([t - 3, t]) as x from s) group by 1, 2, 3
"""


def batch_text_word_count(spark: SparkSession, root: str) -> DataFrame:
    """The batch word count the running stream must equal."""
    return batch_word_totals(landed(read_table(spark, root, "landing_lines"), "words"))
