"""Stream jobs give the one-batch result however their input is cut, repeated and restarted."""

import datetime as dt
import json
import os
import shutil
import subprocess
import sys

import pandas as pd
import pytest
from pyspark.sql import functions as F

from wayfarer.plans import stream_jobs as J
from wayfarer.sources.tables import read_table

STREAMS = [J.road_speed_live, J.speed_sum_per_batch, J.resumable_pass_counts, J.watchlist_alerts_live,
           J.batch_word_count, J.running_word_count, J.windowed_word_count, J.silent_monitors_live]


def _sorted(df) -> list:
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def in_parts(sf001, tmp_path_factory):
    """The tables as folders of four files in stored order; each later file repeats rows of the first."""
    root = tmp_path_factory.mktemp("parts")
    for name in ("pass_feed", "landing_lines"):
        rows = pd.read_parquet(os.path.join(sf001, f"{name}.parquet"))
        size = len(rows) // 4 + 1
        (root / f"{name}.parquet").mkdir()
        for i in range(4):
            part = rows.iloc[i * size : (i + 1) * size]
            part = pd.concat([part, rows.iloc[:50]]) if i else part
            part.to_parquet(root / f"{name}.parquet" / f"part-{i}.parquet", index=False, coerce_timestamps="us")
    shutil.copy(os.path.join(sf001, "watch_plates.parquet"), root)
    return str(root)


@pytest.mark.parametrize("job", STREAMS, ids=lambda j: j.__name__)
def test_several_batches_equal_one(spark, sf001, in_parts, job):
    assert _sorted(job(spark, in_parts, max_files=1)) == _sorted(job(spark, sf001))


def test_counts_survive_restarts(spark, sf001, in_parts, tmp_path):
    feed, whole = tmp_path / "feed", J.resumable_pass_counts(spark, sf001)
    feed.mkdir()
    for i in (2, 0, 3, 1):
        shutil.copy(os.path.join(in_parts, "pass_feed.parquet", f"part-{i}.parquet"), feed)
        got = J.resumable_pass_counts(spark, "", source=str(feed), path=str(tmp_path / "job"))
    assert _sorted(got) == _sorted(whole)


def test_no_hits_and_no_records_give_no_rows(spark, sf001, tmp_path):
    nobody = str(tmp_path / "watch")
    spark.createDataFrame([("none", "made up", None)], J.WATCH_SCHEMA).write.parquet(nobody)
    assert J.watchlist_alerts_live(spark, sf001, watchlist=nobody).count() == 0
    read_table(spark, sf001, "pass_feed").limit(0).write.parquet(str(tmp_path / "pass_feed.parquet"))
    assert J.road_speed_live(spark, str(tmp_path)).count() == 0


def test_running_word_count_equals_batch(spark, sf001):
    assert _sorted(J.running_word_count(spark, sf001).select("word", F.col("count"))) == _sorted(J.batch_text_word_count(spark, sf001))


def _records(spark, arrivals):
    """Made-up topic records: (monitor, hours after the start) for each arrival."""
    start = dt.datetime(2026, 3, 1)
    rows = [("road-pass", 0, i, m, f"2026-03-01\t{m}\t00001\t\t2026-03-01 00:00:00\t50\t1\t01", start + dt.timedelta(hours=h))
            for i, (m, h) in enumerate(arrivals)]
    return spark.createDataFrame(rows, J.RECORD_SCHEMA)


def test_silence_alarm_is_open_until_the_checkpoint_reports_again(spark, tmp_path):
    feed, job = str(tmp_path / "feed"), str(tmp_path / "job")
    at = lambda h: dt.datetime(2026, 3, 1) + dt.timedelta(hours=h)
    run = lambda: _sorted(J.silent_monitors_live(spark, "", source=feed, path=job))
    alarms = lambda batch: _sorted(spark.read.parquet(f"{job}/alarms").where(F.col("batch_id") == batch).select("monitor_id", "last_seen"))
    _records(spark, [("0001", 0), ("0002", 1), ("0003", 7), ("0003", 1)]).coalesce(1).write.parquet(feed)
    assert run() == [("0001", at(0), None)] and alarms(0) == [("0001", at(0))]
    _records(spark, [("0001", 8), ("0002", 7), ("0002", 7)]).coalesce(1).write.mode("append").parquet(feed)
    assert run() == [("0001", at(0), at(8))] and alarms(1) == []
    _records(spark, [("0001", 20), ("0003", 4)]).coalesce(1).write.mode("append").parquet(feed)
    assert run() == [("0001", at(0), at(8)), ("0001", at(8), at(20)), ("0002", at(7), None), ("0003", at(7), None)]
    assert alarms(2) == [("0002", at(7)), ("0003", at(7))] and run() == run()


# Runs by itself, for a session that logs its plans. The passes are made up.
TOPIC_RUN = """
import sys
from pyspark.sql import SparkSession
from wayfarer.plans.stream_jobs import write_pass_topic
conf = {"spark.ui.enabled": "false", "spark.eventLog.enabled": "true", "spark.eventLog.compress": "false",
        "spark.eventLog.dir": f"file://{sys.argv[1]}/log", "spark.driver.host": "127.0.0.1"}
spark = SparkSession.builder.master("local[2]").config(map=conf).getOrCreate()
spark.range(2000).selectExpr(
    "date '2026-03-01' as date", "if(id % 50 = 0, null, string(id % 40)) as monitor_id", "'1' as camera_id", "string(id) as car",
    "timestamp '2026-03-01 08:00:00' as action_time", "int(id) as speed", "'1' as road_id", "'1' as area_id",
).write.parquet(f"{sys.argv[1]}/road_passes.parquet")
write_pass_topic(spark, sys.argv[1], out=f"{sys.argv[1]}/topic")
assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
spark.stop()
"""


def test_topic_records_are_written_without_sorting_a_task(spark, tmp_path):
    (tmp_path / "log").mkdir()
    subprocess.run([sys.executable, "-c", TOPIC_RUN, str(tmp_path)], check=True, cwd=os.path.dirname(os.path.dirname(__file__)))
    stored = spark.read.parquet(str(tmp_path / "topic"))
    assert stored.columns == ["topic", "record_key", "value", "topic_partition"]
    assert stored.select("value").distinct().count() == stored.count() == 2000
    assert stored.where(F.col("topic_partition") != F.pmod(F.hash("record_key"), F.lit(6))).count() == 0
    events = [line for log in (tmp_path / "log").rglob("*") if log.is_file() for line in log.read_text().splitlines()]
    plans = [line for line in events if "physicalPlanDescription" in line and "/topic" in line and "InsertIntoHadoopFs" in line]
    assert plans and not any("Sort" in plan for plan in plans)
    peaks = [json.loads(line)["Task Metrics"]["Peak Execution Memory"] for line in events if '"SparkListenerTaskEnd"' in line]
    assert max(peaks) == 0
