"""Pass records read from the pass topic: parsing, quarantine and publishing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.timekeys import second_text
from wayfarer.functions.values import empty_to_null, pad_left
from wayfarer.operators.sequence import global_rank

PASS_TOPIC = "road-pass"
# Schema of a topic record as a Kafka source returns it after casting key and value.
RECORD_SCHEMA = ("topic string, topic_partition int, record_offset bigint, record_key string, value string, "
                 "arrival_time timestamp")
RECORD_KEYS = ["topic", "topic_partition", "record_offset"]
# White space trimmed from record values: every white-space character except the tab separator.
RECORD_SPACE = " \n\r\f\x0b"


def _field(f: Column, i: int) -> Column:
    return empty_to_null(f[i])


def parse_pass_records(records: DataFrame) -> DataFrame:
    """Records with the eight parsed pass fields and ``reject_reason`` (null when accepted).

    The value is trimmed of white space and of one trailing comma and split on tab. Tabs
    are the field separator, so they are not trimmed: a record whose last field is empty
    ends with a tab. It needs exactly 8 fields, a ``yyyy-MM-dd`` date and a
    ``yyyy-MM-dd HH:mm:ss`` time.
    Ids shorter than their width are left-padded with zeros; bad speeds become null.
    """
    v = F.regexp_replace(F.trim(F.col("value"), F.lit(RECORD_SPACE)), ",$", "")
    f = F.split(v, "\t", -1)
    day = F.try_to_timestamp(f[0], F.lit("yyyy-MM-dd")).cast("date")
    ts = F.try_to_timestamp(f[4], F.lit("yyyy-MM-dd HH:mm:ss"))
    n = F.size(f)
    reason = (F.when(n != 8, F.lit("field_count")).when(day.isNull(), F.lit("bad_date"))
              .when(ts.isNull(), F.lit("bad_time")))
    ok = reason.isNull()
    speed = _field(f, 5)
    parsed = [
        F.when(ok, day).alias("date"),
        F.when(ok, pad_left(_field(f, 1), 4)).alias("monitor_id"),
        F.when(ok, pad_left(_field(f, 2), 5)).alias("camera_id"),
        F.when(ok, _field(f, 3)).alias("car"),
        F.when(ok, ts).alias("action_time"),
        F.when(ok & speed.rlike(r"^[+-]?[0-9]+$"), speed.try_cast("int")).alias("speed"),
        F.when(ok, _field(f, 6)).alias("road_id"),
        F.when(ok, pad_left(_field(f, 7), 2)).alias("area_id"),
    ]
    return records.select(*records.columns, *parsed, reason.alias("reject_reason"))


def distinct_records(records: DataFrame) -> DataFrame:
    """Each (topic, partition, offset) once; re-deliveries are exact copies."""
    return records.dropDuplicates(RECORD_KEYS)


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reject_reason").isNull())


def pass_text() -> Column:
    """A pass as tab-joined text of its eight fields, nulls as empty ones."""
    fields = [F.date_format("date", "yyyy-MM-dd"), F.col("monitor_id"), F.col("camera_id"), F.col("car"),
              second_text("action_time"), F.col("speed").cast("string"), F.col("road_id"), F.col("area_id")]
    return F.concat_ws("\t", *[F.coalesce(c, F.lit("")) for c in fields])


def ordered_records(passes: DataFrame, topic: str, partition: int = 0) -> DataFrame:
    """Passes as records of one topic partition, with offsets from 0 in the order of their times.

    Passes of the same time are ordered by their text. The offsets come from a distributed
    sort, so no task orders or numbers all rows.
    """
    ranked = global_rank(passes.select("action_time", pass_text().alias("value")), [F.col("action_time"), F.col("value")])
    return ranked.select(F.lit(topic).alias("topic"), F.lit(partition).alias("topic_partition"), (F.col("rank") - 1).alias("record_offset"),
                         F.lit(None).cast("string").alias("record_key"), "value")


def pass_records(passes: DataFrame, topic: str = PASS_TOPIC) -> DataFrame:
    """Passes as keyed topic records: ``topic, record_key, value`` (tab-joined fields)."""
    return passes.select(F.lit(topic).alias("topic"), F.col("monitor_id").alias("record_key"), pass_text().alias("value"))


def next_offsets(records: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """Next offset to read per (topic, partition): the largest offset read plus one.

    Partitions in the ledger but absent from ``records`` keep their ledger offset; a
    partition that was never read starts from 0.
    """
    read = records.groupBy("topic", "topic_partition").agg((F.max("record_offset") + 1).alias("next_offset"))
    if ledger is None:
        return read
    both = ledger.select("topic", "topic_partition", F.col("next_offset").alias("_old")).join(
        read, ["topic", "topic_partition"], "full")
    return both.select("topic", "topic_partition",
                       F.greatest(F.coalesce("_old", F.lit(0)), F.coalesce("next_offset", F.lit(0))).alias("next_offset"))
