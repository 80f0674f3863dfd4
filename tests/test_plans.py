"""Physical plans: no Python in the hot path, filters reach the scan, top-k limits before shuffles."""

import importlib
import os

import pytest

from tests.conftest import data_root

BATCH_JOBS = [("traffic_jobs", "area_top_roads"), ("traffic_jobs", "fastest_passes"), ("traffic_jobs", "car_tracks"),
              ("traffic_jobs", "route_prefix_counts"), ("kpi_jobs", "active_users"), ("kpi_jobs", "session_stats"),
              ("weblog_jobs", "locate_ips"), ("text_jobs", "top_ads")]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", BATCH_JOBS)
def test_no_python_udf(spark, module, name):
    root = os.path.join(data_root(), "sf0.01")
    plan = _plan(getattr(importlib.import_module(f"wayfarer.plans.{module}"), name)(spark, root))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_date_filter_and_columns_reach_scan(spark):
    from wayfarer.plans.traffic_jobs import cars_in_both

    df = cars_in_both(spark, os.path.join(data_root(), "sf0.01"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(date,2026-03-05)" in plan and "LessThanOrEqual(date,2026-03-05)" in plan
    assert "ReadSchema: struct<date:date,car:string,area_id:string>" in plan


def test_fastest_passes_limits_before_shuffle(spark):
    from wayfarer.plans.traffic_jobs import fastest_passes

    df = fastest_passes(spark, os.path.join(data_root(), "sf0.01"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in plan
