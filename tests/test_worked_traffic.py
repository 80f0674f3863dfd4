"""Every traffic measure on eight made-up passes, with results worked out by hand."""

import datetime as dt

import pytest

from wayfarer.operators import traffic as T
from wayfarer.streaming.records import next_offsets

ONE, TWO = dt.date(2026, 3, 1), dt.date(2026, 3, 2)


@pytest.fixture(scope="module")
def passes(spark):
    rows = [(ONE, "A", "1", "x", (8, 0, 0), 30, "r1", "01"), (ONE, "A", "1", "y", (8, 4, 59), 60, "r1", "01"),
            (ONE, "A", "2", "x", (8, 5, 0), 89, "r1", "01"), (ONE, "B", "3", "x", (9, 0, 0), 120, "r2", "01"),
            (ONE, "B", "3", None, (9, 0, 1), None, "r2", "01"), (ONE, "B", "3", "y", (9, 10, 0), 90, "r2", "02"),
            (TWO, "C", "9", "z", (0, 0, 0), -1, "r1", "02"), (TWO, "C", "9", "x", (0, 0, 0), 119, "r1", "09")]
    rows = [(d, m, c, car, dt.datetime(d.year, d.month, d.day, *at), speed, road, area) for d, m, c, car, at, speed, road, area in rows]
    return spark.createDataFrame(rows, "date date, monitor_id string, camera_id string, car string, action_time timestamp, "
                                 "speed int, road_id string, area_id string").cache()


@pytest.fixture(scope="module")
def registry(spark):
    return spark.createDataFrame([("A", "1"), ("A", "2"), ("B", "3"), ("B", "4"), ("D", "7"), ("A", "1")], "monitor_id string, camera_id string")


@pytest.fixture(scope="module")
def areas(spark):
    return spark.createDataFrame([("01", "North"), ("02", "South"), ("10", "Empty")], "area_id string, area_name string")


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


def test_summaries_and_health(passes, registry):
    assert rows(T.monitor_summary(passes)) == [("A", "1,2", 2, 3), ("B", "3", 1, 3), ("C", "9", 1, 2)]
    health = T.monitor_health(passes, registry)
    assert rows(T.finish_health(health)) == [("A", 2, 2, "normal", ""), ("B", 2, 1, "abnormal", "4"), ("D", 1, 0, "abnormal", "7")]
    assert rows(T.monitor_state(health)) == [(1, 3, 2, 2, "B:4~D:7")]
    assert rows(T.silent_cameras(registry, passes)) == [("B", "4"), ("D", "7")]


def test_speeds(passes, spark):
    assert rows(T.speed_bands(passes)) == [("A", 1, 2, 0, 0), ("B", 0, 0, 1, 1), ("C", 0, 0, 1, 0)]
    assert rows(T.top_speeding_monitors(passes, 2)) == [(1, "B", 1, 1, 0, 0), (2, "C", 0, 1, 0, 0)]
    means = dict(rows(T.average_speed(passes)))
    assert means == {"A": pytest.approx(179 / 3), "B": 105.0, "C": 59.0}
    chosen = spark.createDataFrame([("B",), ("C",), ("D",)], "monitor_id string")
    assert rows(T.fastest_passes(passes, chosen, 1), "monitor_id", "rank", "speed", "car") == [("B", 1, 120, "x"), ("C", 1, 119, "x")]


def test_rankings_and_details(passes, registry, areas):
    top = T.top_monitors(passes, registry, 5)
    assert rows(top) == [(1, "A", 3), (2, "B", 3)]
    assert rows(T.top_monitor_details(passes, top.where("rank = 1")), "monitor_id", "car", "speed") == [("A", "x", 30), ("A", "x", 89), ("A", "y", 60)]
    assert rows(T.with_area_names(passes, areas).groupBy("area_name").count()) == [("North", 5), ("South", 2)]
    roads = T.area_top_roads(T.area_road_flow(passes, areas), 1)
    assert rows(roads) == [("North", 1, "r1", 3, "A=3", "D LEVEL"), ("South", 1, "r1", 1, "C=1", "D LEVEL")]


def test_cars(passes, spark):
    watch = spark.createDataFrame([("x",), ("x",), ("X",), (None,)], "car string")
    assert rows(T.passes_for_cars(passes, watch, ONE, ONE), "monitor_id", "speed") == [("A", 30), ("A", 89), ("B", 120)]
    assert rows(T.cars_in_both(passes, "01", "02", ONE, ONE)) == [("y",)]
    assert rows(T.cars_in_both(passes, "01", "09", ONE, TWO)) == [("x",)]
    assert rows(T.hourly_cars(passes)) == [(ONE, 8, 2), (ONE, 9, 2), (TWO, 0, 2)]


def test_timed_texts(passes):
    day, next_day = "2026-03-01", "2026-03-02"
    assert rows(T.cohort_tracks(passes, "B", 1), "car", "track") == [
        ("x", f"A at {day} 08:00:00-->A at {day} 08:05:00-->B at {day} 09:00:00-->C at {next_day} 00:00:00")]
    got = rows(T.cars_per_5min(passes), "monitor_id", "cars")
    assert got == sorted([("A", f"x={day} 08:00:00|y={day} 08:04:59"), ("A", f"x={day} 08:05:00"), ("B", f"x={day} 09:00:00"),
                          ("B", f"y={day} 09:10:00"), ("C", f"x={next_day} 00:00:00|z={next_day} 00:00:00")], key=str)


def test_offsets_go_on_from_the_ledger(spark):
    read = spark.createDataFrame([("t", 0, 4), ("t", 0, 9), ("t", 1, 2)], "topic string, topic_partition int, record_offset bigint")
    ledger = spark.createDataFrame([("t", 1, 7), ("t", 2, 5)], "topic string, topic_partition int, next_offset bigint")
    assert rows(next_offsets(read)) == [("t", 0, 10), ("t", 1, 3)]
    assert rows(next_offsets(read, ledger)) == [("t", 0, 10), ("t", 1, 7), ("t", 2, 5)]
