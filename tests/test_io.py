"""Round trips through the writers, the pass topic and the snapshot store, in fresh folders."""

import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from wayfarer.operators import text as X
from wayfarer.sources.sinks import write_by_bucket, write_delimited
from wayfarer.streaming.records import RECORD_KEYS, parse_pass_records, pass_records


def _fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_published_passes_parse_back(spark):
    for folder in ("sf0.01", "odd"):
        passes = spark.read.parquet(os.path.join(data_root(), folder, "road_passes.parquet"))
        records = pass_records(passes).withColumn("topic_partition", F.lit(0)).withColumn(
            "record_offset", F.monotonically_increasing_id()).withColumn("arrival_time", F.current_timestamp())
        parsed = parse_pass_records(records)
        assert parsed.where(F.col("reject_reason").isNotNull()).count() == 0
        back = parsed.select("date", "monitor_id", "camera_id", "car", "action_time", "speed", "road_id", "area_id")
        want = passes.withColumn("action_time", F.date_trunc("second", "action_time"))
        assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_delimited_round_trip(spark):
    path = os.path.join(_fresh(), "out")
    df = spark.createDataFrame([("a", 1), ("b c", None)], "word string, count bigint")
    write_delimited(df, path)
    lines = sorted(r.value for r in spark.read.text(path).collect())
    assert lines == ["a\t1", "b c\t"]


def test_prefix_buckets_land_in_their_folders(spark):
    path = os.path.join(_fresh(), "out")
    totals = spark.createDataFrame([("13612345678", 1, 2, 3), ("13912345678", 1, 1, 2), ("15012345678", 0, 1, 1)],
                                   "phone string, up bigint, down bigint, total bigint")
    write_by_bucket(X.with_prefix_bucket(totals), path)
    assert sorted(n for n in os.listdir(path) if n.startswith("bucket=")) == ["bucket=0", "bucket=3", "bucket=4"]
    back = {r.phone: r.bucket for r in spark.read.parquet(path).collect()}
    assert back == {"13612345678": 0, "13912345678": 3, "15012345678": 4}


def test_late_records_count_once(spark):
    from wayfarer.plans.stream_jobs import speed_sum_per_batch

    root = _fresh()
    feed = os.path.join(root, "pass_feed.parquet")
    os.mkdir(feed)
    base = pd.Timestamp("2026-03-05 10:00:00", tz="UTC")
    # Made-up topic records: the second file carries one record two hours late.
    def rec(off, secs, speed):
        value = f"2026-03-05\t0001\t00001\tKR-AAAAA\t2026-03-05 10:00:00\t{speed}\t1\t01"
        return {"topic": "road-pass", "topic_partition": 0, "record_offset": off, "record_key": "0001",
                "value": value, "arrival_time": base + pd.Timedelta(seconds=secs)}
    for name, rows in (("a", [rec(0, 0, 10), rec(1, 7200, 20)]), ("b", [rec(2, 1, 30), rec(3, 7201, 40)])):
        pd.DataFrame(rows).astype({"topic_partition": "int32", "arrival_time": "datetime64[us, UTC]"}).to_parquet(os.path.join(feed, f"{name}.parquet"), index=False)
    got = speed_sum_per_batch(spark, root, max_files=1).orderBy("window_start").collect()
    assert [(r.records, r.speed_sum) for r in got] == [(2, 40), (2, 60)]



def test_record_keys_identify_copies(spark):
    feed = spark.read.parquet(os.path.join(data_root(), "sf0.01", "pass_feed.parquet"))
    assert feed.dropDuplicates(RECORD_KEYS).count() == feed.distinct().count()


def test_clean_web_log_counts_add_up(spark):
    from wayfarer.plans.text_jobs import clean_web_log

    out = _fresh()
    root = os.path.join(data_root(), "sf0.01")
    kept = clean_web_log(spark, root, out=out).count()
    counts = spark.read.parquet(f"{out}/counts").first()
    web = pd.read_parquet(os.path.join(root, "landing_lines.parquet"))
    web = web[web.file.str.startswith("web/")].drop_duplicates(["file", "line_no"])
    assert counts.kept == kept and counts.kept + counts.dropped == len(web)
    assert spark.read.text(f"{out}/lines").count() == kept


def test_conversion_rates_are_exact_at_large_counts(spark):
    from wayfarer.operators.traffic import route_conversion

    counts = spark.createDataFrame([("a", 1, 10_000_000), ("a,b", 2, 2_849_999), ("a,b,c", 3, 1_424_999)], "prefix string, steps int, match_count bigint")
    assert [str(r.rate) for r in route_conversion(counts).orderBy("prefix").collect()] == ["0.28", "0.50"]


def test_packed_fields_change_only_where_they_exist(spark):
    from wayfarer.functions.packed import pack_fields, unpack_fields, update_fields

    rows = spark.createDataFrame([("b=2|a=1|a=3|broken|c=",), ("",), (None,)], "t string")
    fields = update_fields(unpack_fields("t"), {"a": "9", "new": "0"})
    assert [r[0] for r in rows.select(pack_fields(fields)).collect()] == ["a=9|b=2|c=", "", None]


def test_text_folders_give_one_row_a_line(spark, tmp_path):
    from wayfarer.sources.text import read_lines, read_log_day_folder

    day = tmp_path / "2026-03-01"
    day.mkdir()
    (day / "one.log").write_text("a b\n\nc\n")
    (day / "two.log").write_text("d")
    assert sorted(r.value for r in read_lines(spark, str(day)).collect()) == ["", "a b", "c", "d"]
    assert read_log_day_folder(spark, str(tmp_path), "2026-03-01").count() == 4
    with pytest.raises(ValueError):
        read_log_day_folder(spark, str(tmp_path), "2026-3-1")
