"""Report requests: typed task parameters and the choice of report for each task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.operators.joins import broadcast_if_bounded
from wayfarer.operators.traffic import passes_between

# Report run for each task type.
REPORTS = {"monitor_flow": "monitor_flow_report", "area_top3": "area_top_roads_report",
           "convert_rate": "route_conversion_report", "random_extract": "random_extract_report"}
# Parameters a task type needs besides its date range.
REQUIRED = {"convert_rate": ["road_flow"], "random_extract": ["extract_num"]}


def _first(params: Column, key: str) -> Column:
    """First element of the key's array, null if the key is absent or its value is no array."""
    arr = F.from_json(F.element_at(params, F.lit(key)), "array<string>")
    return F.try_element_at(arr, F.lit(1))


def _date(c: Column) -> Column:
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_timestamp(c, F.lit("yyyy-MM-dd")).cast("date"))


def _int(c: Column) -> Column:
    return F.when(c.rlike(r"^[+-]?[0-9]+$"), c.try_cast("int"))


def task_parameters(tasks: DataFrame) -> DataFrame:
    """Each task with ``start_date, end_date, top_num, extract_num, road_flow, cars``.

    ``task_param`` is a JSON object of string arrays; each parameter is the first element
    of its key. Invalid JSON, a missing key, a non-array value, an empty array or an
    element that does not parse gives null; unknown keys are ignored.
    """
    params = F.from_json(F.col("task_param"), "map<string,string>")
    t = tasks.withColumn("_p", params)
    return t.select(
        "task_id", "task_type",
        _date(_first(F.col("_p"), "startDate")).alias("start_date"),
        _date(_first(F.col("_p"), "endDate")).alias("end_date"),
        _int(_first(F.col("_p"), "topNum")).alias("top_num"),
        _int(_first(F.col("_p"), "extractNum")).alias("extract_num"),
        _first(F.col("_p"), "roadFlow").alias("road_flow"),
        _first(F.col("_p"), "cars").alias("cars"),
    )


def task_dispatch(params: DataFrame) -> DataFrame:
    """The report of each task and whether its parameters allow running it."""
    report = None
    for t, r in REPORTS.items():
        report = F.when(F.col("task_type") == t, F.lit(r)) if report is None else report.when(F.col("task_type") == t, F.lit(r))
    missing = F.col("start_date").isNull() | F.col("end_date").isNull()
    for t, cols in REQUIRED.items():
        for c in cols:
            missing = missing | ((F.col("task_type") == t) & F.col(c).isNull())
    reason = F.when(report.isNull(), "unsupported_type").when(missing, "bad_parameters").otherwise("ok")
    return params.select("task_id", "task_type", report.alias("report"), (reason == "ok").alias("runnable"),
                         reason.alias("reason"))


def passes_of_tasks(passes: DataFrame, tasks: DataFrame) -> DataFrame:
    """Each pass once for every task whose dates include it, with all columns of ``tasks`` but the dates.

    One scan of the dates that any task needs serves all tasks. The tasks are joined on the
    date as one row a day, so a pass is compared only with the tasks of its own day.
    """
    first, last = tasks.agg(F.min("start_date"), F.max("end_date")).first()
    days = tasks.where("start_date <= end_date").withColumn("date", F.explode(F.sequence("start_date", "end_date")))
    return passes_between(passes, first, last).join(broadcast_if_bounded(days.drop("start_date", "end_date")), "date")
