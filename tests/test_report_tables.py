"""Every table that the task-driven reports store, on made-up tasks and passes with known results."""

import datetime as dt
import json

import pytest

from wayfarer.plans import report_jobs as R


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Three cameras at monitors A and B, a few passes on three days, and tasks over different days."""
    folder = tmp_path_factory.mktemp("reports")
    day = lambda d: dt.date(2026, 3, d)
    rows = [(1, "A", "1", "x", 8, 130), (1, "B", "3", "x", 9, 50), (1, "A", "1", "y", 8, 70), (2, "A", "2", "y", 7, 95),
            (2, "B", "3", "x", 8, None), (2, "A", "1", "x", 9, 140), (3, "B", "3", "z", 5, 125), (3, "B", "9", "z", 6, 10)]
    passes = [(day(d), m, c, car, dt.datetime(2026, 3, d, h), speed, "7", "01") for d, m, c, car, h, speed in rows]
    tables = {
        "road_passes": (passes, "date date, monitor_id string, camera_id string, car string, action_time timestamp, speed int, road_id string, area_id string"),
        "monitor_cameras": ([("A", "1"), ("A", "2"), ("B", "3"), ("B", "3")], "monitor_id string, camera_id string"),
        "area_info": ([("01", "North")], "area_id string, area_name string"),
        "traffic_tasks": ([(i, kind, json.dumps({k: [v] for k, v in {"startDate": a, "endDate": b, **more}.items()})) for i, kind, a, b, more in [
            (1, "monitor_flow", "2026-03-01", "2026-03-02", {"topNum": "1"}), (2, "monitor_flow", "2026-03-03", "2026-03-03", {}),
            (3, "monitor_flow", "2026-03-09", "2026-03-08", {}), (4, "area_top3", "2026-03-01", "2026-03-03", {}),
            (5, "area_top3", "2026-03-02", "2026-03-02", {}), (6, "convert_rate", "2026-03-01", "2026-03-02", {"roadFlow": "A,B,A"}),
            (7, "convert_rate", "2026-03-01", "2026-03-01", {"roadFlow": "A,B"}), (8, "random_extract", "2026-03-01", "2026-03-02", {"extractNum": "100"})]],
            "task_id bigint, task_type string, task_param string"),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_monitor_flow_tables(spark, root, tmp_path):
    state = R.monitor_flow_report(spark, root, out=str(tmp_path))
    assert _rows(state, "task_id", "normal_monitor_count", "abnormal_camera_count", "abnormal_monitor_camera_infos") == [
        (1, 2, 0, ""), (2, 0, 2, "A:1,2"), (3, 0, 3, "A:1,2~B:3")]
    table = lambda name: spark.read.parquet(str(tmp_path / name))
    assert _rows(table("topn_monitor_car_count"), "task_id", "monitor_id", "car_count") == [(1, "A", 4), (2, "B", 2)]
    hour = "hour(action_time)"
    details = table("topn_monitor_detail_info").selectExpr("task_id", "day(date) as d", f"{hour} as h", "car")
    assert _rows(details, "task_id", "d", "h", "car") == [(1, 1, 8, "x"), (1, 1, 8, "y"), (1, 2, 7, "y"), (1, 2, 9, "x"), (2, 3, 5, "z"), (2, 3, 6, "z")]
    assert _rows(table("top10_speed_detail"), "task_id", "monitor_id", "rank", "speed") == [
        (1, "A", 1, 140), (1, "A", 2, 130), (1, "A", 3, 95), (1, "A", 4, 70), (1, "B", 1, 50), (2, "B", 1, 125), (2, "B", 2, 10)]


def test_area_and_route_tables(spark, root):
    roads = R.area_top_roads_report(spark, root, table="roads_of_made_up_tasks")
    assert _rows(roads, "task_id", "area_name", "road_id", "car_count", "monitor_infos") == [(4, "North", "7", 8, "A=4|B=4"), (5, "North", "7", 3, "A=2|B=1")]
    # Tracks of task 6: x A,B,B,A and y A,A. Of three starts at A with car x or y, one goes on to B and none to A after it.
    rates = R.route_conversion_report(spark, root)
    assert [(t, p, str(r)) for t, p, r in _rows(rates, "task_id", "prefix", "rate")] == [(6, "A,B", "0.25"), (7, "A,B", "0.50")]


def test_sample_tables(spark, root, tmp_path):
    sample = R.random_extract_report(spark, root, out=str(tmp_path))
    assert _rows(sample, "task_id", "car", "date_hour") == [
        (8, "x", "2026-03-01_08"), (8, "x", "2026-03-01_09"), (8, "x", "2026-03-02_08"), (8, "x", "2026-03-02_09"),
        (8, "y", "2026-03-01_08"), (8, "y", "2026-03-02_07")]
    assert spark.read.parquet(str(tmp_path / "random_extract_car_detail_info")).count() == 6
    assert _rows(spark.read.parquet(str(tmp_path / "car_track")), "task_id", "car", "track") == [(8, "x", "A,B,B,A"), (8, "y", "A,A")]


def test_scans_do_not_grow_with_the_tasks(spark, root):
    from wayfarer.operators.tasks import passes_of_tasks

    tasks = R.task_parameters(spark, root).select("task_id", "start_date", "end_date")
    passes = passes_of_tasks(spark.read.parquet(f"{root}/road_passes.parquet"), tasks)
    plan = passes._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [date") == 1
    assert {r.task_id: r["count"] for r in passes.groupBy("task_id").count().collect()} == {1: 6, 2: 2, 4: 8, 5: 3, 6: 6, 7: 3, 8: 6}


def test_no_tasks_give_no_rows(spark, root):
    assert R.monitor_flow_report(spark, root, task_id=99).count() == 0
    assert R.route_conversion_report(spark, root, task_id=99).count() == 0
    assert R.random_extract_report(spark, root, task_id=99).count() == 0
