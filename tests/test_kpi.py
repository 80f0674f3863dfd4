"""KPI laws: upserts are idempotent, dimension ids are stable, members load in any order."""

import datetime as dt

from pyspark.sql import functions as F

from wayfarer.operators import kpi as K


def test_upsert_overwrites_only_delivered_measures(spark):
    keys = ["day", "grain"]
    existing = spark.createDataFrame([("d1", "g", 1, 5, "c1"), ("d2", None, 2, 6, "c2")],
                                     "day string, grain string, a int, b int, created string")
    updates = spark.createDataFrame([("d2", None, 60, "u2"), ("d3", "g", 70, "u3")], "day string, grain string, b int, created string")
    once = K.upsert(existing, updates, keys, ["b"])
    twice = K.upsert(once, updates, keys, ["b"])
    rows = sorted(tuple(r) for r in once.collect())
    assert rows == sorted([("d1", "g", 1, 5, "c1"), ("d2", None, 2, 60, "c2"), ("d3", "g", None, 70, "u3")], key=str)
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(rows, key=str)


def test_resolve_dimension_keeps_ids(spark):
    first = K.resolve_dimension(spark.createDataFrame([("web",), ("ios",), ("web",)], "n string"), None, "n")
    ids = {r.n: r.id for r in first.collect()}
    assert sorted(ids.values()) == [1, 2]
    again = K.resolve_dimension(spark.createDataFrame([("web",), ("all",)], "n string"), first, "n")
    ids2 = {r.n: r.id for r in again.collect()}
    assert ids2["web"] == ids["web"] and ids2["ios"] == ids["ios"] and ids2["all"] == 3


def test_members_load_in_any_order(spark):
    def events(day):
        return spark.createDataFrame([(dt.datetime.fromisoformat(day), "m1", "e_pv"), (dt.datetime.fromisoformat(day), " ", "e_l")],
                                     "s_time timestamp, u_mid string, en string")
    days = ["2026-03-05", "2026-03-01", "2026-03-09"]
    table = K.member_info(events(days[0]))
    for d in days[1:]:
        table = K.refresh_members(table, K.member_info(events(d)))
    r = table.collect()
    assert [(x.member_id, str(x.created), str(x.last_visit_date)) for x in r] == [("m1", "2026-03-01", "2026-03-09")]


def test_calendar_weeks(spark):
    days = spark.createDataFrame([(dt.date(2019, 12, 29),), (dt.date(2020, 1, 1),), (dt.date(2024, 1, 7),)], "day date")
    cal = K.calendar_dimension(days).where("type = 'day'").collect()
    assert {str(r.calendar): r.week for r in cal} == {"2019-12-29": 53, "2020-01-01": 1, "2024-01-07": 2}


def test_all_rows_count_distinct_visitors(spark):
    ev = spark.createDataFrame([
        (dt.datetime(2026, 3, 1, 1), "e_l", "u1", "web", "Chrome", "1"),
        (dt.datetime(2026, 3, 1, 2), "e_l", "u1", "ios", "Safari", "2"),
        (dt.datetime(2026, 3, 1, 3), "e_l", "u2", " ", "", None),
    ], "s_time timestamp, en string, u_ud string, pl string, browser string, browser_v string")
    got = {(r.grain, r.platform, r.browser, r.browser_version): r.new_install_users for r in K.new_install_users(ev).collect()}
    assert got[("platform", "all", None, None)] == 2
    assert got[("platform", "unknown", None, None)] == 1
    assert got[("browser", "unknown", "unknown", "unknown")] == 1
    assert ("browser", "all", "all", "all") not in got
