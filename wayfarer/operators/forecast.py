"""Hourly traffic forecasts from counts of passes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.sources.tables import staged


def flow_forecast(passes: DataFrame, cutoff: str, days: int = 7, prior: float = 50.0) -> DataFrame:
    """Expected and actual passes per monitor and hour for the ``days`` after ``cutoff``, a whole hour.

    Returns a row for every hour and every monitor with a pass before ``cutoff``. Forecasts are learned
    only from the whole days before it (from all there is, if that is less than a day). Repeated passes
    and passes without a car count.

    A monitor's mean flow at an hour of the day is drawn towards the rhythm of all monitors at this
    monitor's level, as if ``prior`` passes had been seen in that rhythm: busy monitors keep their own
    rhythm, quiet ones borrow. A factor for the day of the week is drawn towards 1 in the same way.
    After the first count, all tables hold at most one row per monitor and hour.
    """
    begin = F.lit(cutoff).cast("timestamp")
    hours_since = F.expr("(unix_seconds(hour_start) - unix_seconds(_cutoff)) div 3600")
    flow = staged(passes.groupBy("monitor_id", F.date_trunc("hour", "action_time").alias("hour_start"))
                  .agg(F.count(F.lit(1)).alias("passes")), "hourly-flow")
    before = flow.where(F.col("hour_start") < begin).withColumn("_cutoff", begin).withColumn("_at", hours_since)
    history = max(1, -(before.agg(F.min("_at")).first()[0] or 0) // 24)

    # Days run from the hour of the cutoff; those a whole number of weeks apart share ``_weekday``.
    weekday = F.pmod(F.floor(F.col("_at") / 24), F.lit(7)).alias("_weekday")
    hour = F.pmod("_at", F.lit(24)).alias("_hour")
    past = before.where(F.col("_at") >= -24 * history).select("monitor_id", "passes", hour, weekday)
    rhythm = past.groupBy("_hour").agg(F.sum("passes").alias("_all"))
    rhythm = rhythm.select("_hour", (F.col("_all") / F.sum("_all").over(Window.partitionBy())).alias("_share"))
    seen = (past.groupBy("monitor_id").agg(F.sum("passes").alias("_total")),
            past.groupBy("monitor_id", "_hour").agg(F.sum("passes").alias("_in_hour")),
            past.groupBy("monitor_id", "_weekday").agg(F.sum("passes").alias("_on_weekday")))

    grid = before.select("monitor_id").distinct().select("monitor_id", F.explode(F.sequence(F.lit(0), F.lit(24 * days - 1))).alias("_at"))
    grid = grid.select("monitor_id", (begin + F.make_dt_interval(hours=F.col("_at"))).alias("hour_start"), hour, weekday)
    grid = grid.join(flow, ["monitor_id", "hour_start"], "left").join(F.broadcast(rhythm), "_hour", "left")
    for counts in seen:
        grid = grid.join(counts, [c for c in counts.columns if c in grid.columns], "left")
    grid = grid.fillna(0, ["passes", "_share", "_total", "_in_hour", "_on_weekday"])

    borrowed = F.col("_total") * F.col("_share") / history
    hourly = (F.col("_in_hour") + prior) / (history + prior / borrowed)
    usual = F.col("_total") * F.floor((history + F.col("_weekday")) / 7) / history
    factor = (F.col("_on_weekday") + prior) / (usual + prior)
    return grid.select("monitor_id", "hour_start", "passes", F.when(borrowed > 0, hourly * factor).otherwise(0.0).alias("predicted"))
