"""Task-driven traffic reports: each report request names its dates and parameters.

All tasks of a report run as one plan: the passes are joined once to the dates of the tasks,
so the number of scans does not grow with the tasks. Written rows carry their task id.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.operators import tasks as K
from wayfarer.operators import traffic as T
from wayfarer.operators.joins import broadcast_if_bounded
from wayfarer.operators.traffic import PASS_COLUMNS
from wayfarer.plans.stream_jobs import pass_feed_ingest
from wayfarer.session import build_session, run_folder, use_utc
from wayfarer.sources.jdbc import id_range_slices
from wayfarer.sources.tables import read_table, staged

DEFAULT_TOP_N = 5


def task_parameters(spark: SparkSession, root: str) -> DataFrame:
    """Typed report parameters of every task."""
    use_utc(spark)
    return K.task_parameters(read_table(spark, root, "traffic_tasks"))


def task_dispatch(spark: SparkSession, root: str) -> DataFrame:
    """Which report each task runs and whether its parameters allow it."""
    return K.task_dispatch(task_parameters(spark, root))


def runnable(spark: SparkSession, root: str, task_type: str, task_id: int | None = None) -> DataFrame:
    """The parameters of the tasks of one type that can run, or of one of them."""
    d = task_dispatch(spark, root).where((F.col("task_type") == task_type) & F.col("runnable"))
    if task_id is not None:
        d = d.where(F.col("task_id") == task_id)
    return task_parameters(spark, root).join(d.select("task_id"), "task_id", "left_semi")


def _passes(spark: SparkSession, root: str, passes: DataFrame | None) -> DataFrame:
    """The passes a report was given, or else those below ``root``."""
    return read_table(spark, root, "road_passes") if passes is None else passes


def _store(outputs: dict[str, DataFrame], path: str) -> None:
    """Store each output's rows by task id, as one job per table.

    A write replaces only the partitions of the tasks it carries: other tasks' rows stay, and
    re-running a task replaces its rows instead of adding them again.
    """
    for name, rows in outputs.items():
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("task_id").parquet(f"{path}/{name}")


def _stored(path: str, like: DataFrame) -> DataFrame:
    """The rows of all tasks stored at ``path``, with the columns of ``like``."""
    return like.sparkSession.read.schema(like.schema).parquet(path).select(*like.columns)


def monitor_flow_report(spark: SparkSession, root: str, out: str | None = None, task_id: int | None = None,
                        passes: DataFrame | None = None) -> DataFrame:
    """Checkpoint health totals per task, with the ranking, detail and speed tables stored beside them.

    The passes are read three times for any number of tasks: health, ranking and speed bands
    all come from one table of counts per camera, and only the two detail tables read them again.
    """
    use_utc(spark)
    registry, by = read_table(spark, root, "monitor_cameras"), ["task_id"]
    path = out or run_folder(spark, "monitor_flow_report")
    tasks = runnable(spark, root, "monitor_flow", task_id)
    passes = K.passes_of_tasks(_passes(spark, root, passes), tasks.select("task_id", "start_date", "end_date"))
    counts = staged(T.monitor_camera_counts(passes, by), "camera-counts")
    # Both sides are small tables of settings: a task without passes still reports every camera.
    registered = registry.distinct().crossJoin(tasks.select("task_id"))
    wanted = tasks.select("task_id", F.greatest(F.lit(0), F.coalesce("top_num", F.lit(DEFAULT_TOP_N))).alias("top_num"))
    top = T.top_monitors_from_counts(counts.join(wanted, "task_id"), registry, F.col("top_num"), ["task_id", "top_num"]).drop("top_num")
    state = T.monitor_state(T.health_from_counts(counts, registered, by), by)
    _store({"monitor_state": state,
            "topn_monitor_car_count": top.select("task_id", "monitor_id", "car_count"),
            "topn_monitor_detail_info": T.top_monitor_details(passes, top, by),
            "top10_speed_detail": T.fastest_passes(passes, T.top_speeding_from_counts(counts, 5, by), 10, by)}, path)
    return _stored(f"{path}/monitor_state", state)


def area_top_roads_report(spark: SparkSession, root: str, table: str = "area_top3_road", out: str | None = None,
                          task_id: int | None = None, passes: DataFrame | None = None) -> DataFrame:
    """Top three roads per area for each task, saved over the named result table."""
    use_utc(spark)
    tasks = runnable(spark, root, "area_top3", task_id).select("task_id", "start_date", "end_date")
    passes = K.passes_of_tasks(_passes(spark, root, passes), tasks)
    flow = T.area_road_flow(passes, read_table(spark, root, "area_info"), ["task_id"])
    path = out or run_folder(spark, "area_top_roads_report")
    top = T.area_top_roads(flow, 3, ["task_id"]).drop("rank")
    top.write.mode("overwrite").option("path", f"{path}/{table}").saveAsTable(table)
    return spark.table(table)


def route_conversion_report(spark: SparkSession, root: str, out: str | None = None, task_id: int | None = None,
                            passes: DataFrame | None = None) -> DataFrame:
    """Step-to-step conversion rates along each task's checkpoint route, stored per task."""
    use_utc(spark)
    path = out or run_folder(spark, "route_conversion_report")
    tasks = runnable(spark, root, "convert_rate", task_id)
    passes = K.passes_of_tasks(_passes(spark, root, passes), tasks.select("task_id", "start_date", "end_date"))
    routes = tasks.select("task_id", F.split("road_flow", ",", -1).alias("route"))
    rates = T.route_conversion(T.route_prefix_counts_by_task(passes, routes), ["task_id"])
    _store({"monitor_convert_rate": rates}, path)
    return _stored(f"{path}/monitor_convert_rate", rates)


def random_extract_report(spark: SparkSession, root: str, out: str | None = None, task_id: int | None = None,
                          passes: DataFrame | None = None) -> DataFrame:
    """Stratified car sample per task, with the sampled cars' passes and tracks stored beside it."""
    use_utc(spark)
    path = out or run_folder(spark, "random_extract_report")
    tasks = runnable(spark, root, "random_extract", task_id).select("task_id", "start_date", "end_date", "extract_num")
    passes = K.passes_of_tasks(_passes(spark, root, passes), tasks)
    sample = T.sample_cars(passes, F.col("extract_num"), F.col("task_id").cast("int"), ["task_id", "extract_num"])
    sample = staged(sample.drop("extract_num"), "sampled-cars")
    cars = broadcast_if_bounded(sample.select("task_id", "car").distinct())
    _store({"random_extract_car": sample,
            "random_extract_car_detail_info": T.sampled_car_details(passes, sample, ["task_id"]),
            "car_track": T.car_tracks(passes.join(cars, ["task_id", "car"], "left_semi"), ["task_id"])}, path)
    return _stored(f"{path}/random_extract_car", sample)


def tasks_in_id_range(spark: SparkSession, root: str, lo: int = 3, hi: int = 9, parts: int = 4) -> DataFrame:
    """Task rows with ``lo <= task_id <= hi``, read as key-range slices."""
    use_utc(spark)
    return id_range_slices(read_table(spark, root, "traffic_tasks"), "task_id", lo, hi, parts)


TASKS_IN_ID_RANGE_SQL = "select * from traffic_tasks where task_id between 3 and 9"


def pass_metrics(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rows read, rows without a car and the speed total, gathered while hourly_cars is written."""
    from pyspark.sql import Observation

    use_utc(spark)
    obs = Observation("pass_metrics")
    passes = read_table(spark, root, "road_passes").observe(
        obs, F.count(F.lit(1)).alias("rows_read"), F.count_if(F.col("car").isNull()).alias("null_car_rows"),
        F.coalesce(F.sum("speed"), F.lit(0)).cast("bigint").alias("speed_sum"))
    T.hourly_cars(passes).write.mode("overwrite").parquet(out or run_folder(spark, "hourly_cars"))
    m = obs.get
    return spark.createDataFrame([(m["rows_read"], m["null_car_rows"], m["speed_sum"])],
                                 "rows_read bigint, null_car_rows bigint, speed_sum bigint")


PASS_METRICS_SQL = """
select count(*) as rows_read, count(*) filter (where car is null) as null_car_rows, coalesce(sum(speed), 0)::bigint as speed_sum
from road_passes
"""

RUNNERS = {"monitor_flow_report": monitor_flow_report, "area_top_roads_report": area_top_roads_report,
           "route_conversion_report": route_conversion_report, "random_extract_report": random_extract_report}



def nightly_traffic_reports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """From raw topic records to finished reports: how many passes and result rows each runnable task had.

    The records are stored as a typed table with the rejected ones beside it, then every report runs once for
    all its tasks on that table. All outputs go below ``out``; a second run there replaces them.
    """
    path = out or run_folder(spark, "nightly_traffic_reports")
    passes = pass_feed_ingest(spark, root, f"{path}/ingest").select(*PASS_COLUMNS)
    tasks = task_dispatch(spark, root).where("runnable").select("task_id", "report")
    dates = task_parameters(spark, root).join(tasks, "task_id", "left_semi").select("task_id", "start_date", "end_date")
    read = K.passes_of_tasks(passes, dates).groupBy("task_id").agg(F.count(F.lit(1)).alias("passes"))
    results = None
    for name, report in RUNNERS.items():
        rows = report(spark, root, out=f"{path}/{name}", passes=passes).select("task_id")
        results = rows if results is None else results.unionByName(rows)
    written = results.groupBy("task_id").agg(F.count(F.lit(1)).alias("result_rows"))
    summary = tasks.join(read, "task_id", "left").join(written, "task_id", "left").fillna(0, ["passes", "result_rows"])
    summary = summary.select("task_id", "report", "passes", "result_rows")
    summary.write.mode("overwrite").parquet(f"{path}/summary")
    return spark.read.parquet(f"{path}/summary")


def run_task(spark: SparkSession, root: str, task_id: int) -> DataFrame:
    """Run the report a task asks for; a task that cannot run raises with its reason."""
    row = task_dispatch(spark, root).where(F.col("task_id") == task_id).first()
    if row is None:
        raise KeyError(f"no task {task_id}")
    if not row.runnable:
        raise ValueError(f"task {task_id} cannot run: {row.reason}")
    return RUNNERS[row.report](spark, root, task_id=task_id)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run the traffic report a task asks for.")
    parser.add_argument("task_id", type=int)
    parser.add_argument("--root", required=True, help="folder holding the <table>.parquet inputs")
    args = parser.parse_args(argv)
    spark = build_session()
    run_task(spark, args.root, args.task_id).show(truncate=False)


if __name__ == "__main__":
    main()
