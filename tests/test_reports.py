"""Task-driven reports equal their operators run on the task's date range."""

import os

from pyspark.sql import functions as F

from tests.conftest import data_root
from wayfarer.operators import traffic as T
from wayfarer.plans import report_jobs as R


def test_dispatch_reasons(spark, sf01):
    d = {r.task_id: (r.report, r.runnable, r.reason) for r in R.task_dispatch(spark, sf01).collect()}
    reasons = {v[2] for v in d.values()}
    assert reasons <= {"ok", "bad_parameters", "unsupported_type"}
    for report, ok, reason in d.values():
        assert ok == (reason == "ok")
        assert (report is None) == (reason == "unsupported_type")


def test_monitor_flow_report_equals_state_over_range(spark, sf01):
    state = R.monitor_flow_report(spark, sf01)
    params = {r.task_id: r for r in R.task_parameters(spark, sf01).collect()}
    passes = spark.read.parquet(os.path.join(sf01, "road_passes.parquet"))
    registry = spark.read.parquet(os.path.join(sf01, "monitor_cameras.parquet"))
    for row in state.collect():
        p = params[row.task_id]
        want = T.monitor_state(T.monitor_health(T.passes_between(passes, p.start_date, p.end_date), registry)).first()
        assert tuple(row)[1:] == tuple(want)


def test_sample_quota_and_membership(spark, sf01):
    passes = spark.read.parquet(os.path.join(sf01, "road_passes.parquet"))
    n = 300
    sample = T.sample_cars(passes, n, seed=3)
    strata = {(r.date, r.hour): r.cars for r in T.hourly_cars(passes).collect()}
    days = {d for d, _ in strata}
    day_sum = {d: sum(c for (dd, _), c in strata.items() if dd == d) for d in days}
    quota = {k: min(c, c * (n // len(days)) // day_sum[k[0]]) for k, c in strata.items()}
    got = {}
    for r in sample.select("date", F.substring("date_hour", 12, 2).cast("int").alias("h"), "car").collect():
        got.setdefault((r.date, r.h), set()).add(r.car)
    for k, q in quota.items():
        assert len(got.get(k, set())) == q
    seen = {(r.date, r.h, r.car) for r in passes.where("car is not null").select(
        "date", F.hour("action_time").alias("h"), "car").distinct().collect()}
    assert all((d, h, c) in seen for (d, h), cs in got.items() for c in cs)
    again = T.sample_cars(passes.repartition(5), n, seed=3)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, sample.collect()))


def test_route_report_matches_route_job(spark, sf01):
    rates = {(r.task_id, r.prefix): r.rate for r in R.route_conversion_report(spark, sf01).collect()}
    params = {r.task_id: r for r in R.task_parameters(spark, sf01).collect()}
    passes = spark.read.parquet(os.path.join(sf01, "road_passes.parquet"))
    for tid in {t for t, _ in rates}:
        p = params[tid]
        want = T.route_conversion(T.route_prefix_counts(T.passes_between(passes, p.start_date, p.end_date), p.road_flow.split(",")))
        assert {(tid, r.prefix): r.rate for r in want.collect()} == {k: v for k, v in rates.items() if k[0] == tid}


def test_worked_conversion_example(spark):
    # Made-up tracks: car a passes 1,2,3; car b passes 1,2; car c passes 1 -> 2/3 reach step two.
    rows = [("a", "0001", 1), ("a", "0002", 2), ("a", "0003", 3), ("b", "0001", 1), ("b", "0002", 2), ("c", "0001", 1)]
    df = spark.createDataFrame(rows, "car string, monitor_id string, s int").select(
        "car", "monitor_id", F.timestamp_seconds("s").alias("action_time"), F.lit("00001").alias("camera_id"))
    counts = {r.prefix: r.match_count for r in T.route_prefix_counts(df, ["0001", "0002", "0003"]).collect()}
    assert counts == {"0001": 3, "0001,0002": 2, "0001,0002,0003": 1}
    rates = {r.prefix: float(r.rate) for r in T.route_conversion(T.route_prefix_counts(df, ["0001", "0002", "0003"])).collect()}
    assert rates == {"0001,0002": 0.67, "0001,0002,0003": 0.5}


def test_rerunning_a_task_replaces_its_rows(spark, sf01):
    import tempfile

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = R.route_conversion_report(spark, sf01, out=out, task_id=6).count()
    R.route_conversion_report(spark, sf01, out=out, task_id=7)
    again = R.route_conversion_report(spark, sf01, out=out, task_id=6)
    rows = again.collect()
    assert sum(1 for r in rows if r.task_id == 6) == first
    assert {r.task_id for r in rows} == {6, 7}


def test_report_rankings_from_counts_equal_direct(spark, sf01):
    passes = spark.read.parquet(os.path.join(sf01, "road_passes.parquet"))
    registry = spark.read.parquet(os.path.join(sf01, "monitor_cameras.parquet"))
    counts = T.monitor_camera_counts(passes)
    assert T.top_monitors_from_counts(counts, registry, 7).collect() == T.top_monitors(passes, registry, 7).collect()
    assert T.top_speeding_from_counts(counts, 5).collect() == T.top_speeding_monitors(passes, 5).collect()
    a = T.finish_health(T.health_from_counts(counts, registry)).collect()
    b = T.finish_health(T.monitor_health(passes, registry)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_nightly_reports_equal_single_ones_and_repeat(spark, sf001, tmp_path):
    out = str(tmp_path / "night")
    first = sorted(map(tuple, R.nightly_traffic_reports(spark, sf001, out).collect()))
    stored = {t: spark.read.parquet(f"{out}/{t}").count() for t in ("ingest/passes", "monitor_flow_report/topn_monitor_detail_info", "random_extract_report/car_track")}
    assert sorted(map(tuple, R.nightly_traffic_reports(spark, sf001, out).collect())) == first
    assert stored == {t: spark.read.parquet(f"{out}/{t}").count() for t in stored}
    assert [r[0] for r in first] == sorted(r.task_id for r in R.task_dispatch(spark, sf001).where("runnable").collect())
    passes = spark.read.parquet(f"{out}/ingest/passes")
    dates = {r.task_id: r for r in R.task_parameters(spark, sf001).collect()}
    for task_id, report, read, rows in first:
        assert read == passes.where(passes.date.between(dates[task_id].start_date, dates[task_id].end_date)).count()
        if report != "area_top_roads_report":
            single = R.RUNNERS[report](spark, sf001, out=str(tmp_path / str(task_id)), task_id=task_id, passes=passes)
            assert rows == single.count()
