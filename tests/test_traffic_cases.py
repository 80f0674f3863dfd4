"""Companion cars, camera outages and corrected breakdown texts on small tables with known results."""

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from wayfarer.functions.packed import replace_value
from wayfarer.operators import traffic as T
from wayfarer.operators.forecast import flow_forecast

DAY = dt.date(2026, 3, 1)


def _passes(spark, rows):
    """Made-up passes from (monitor, camera, car, seconds since the day began)."""
    rows = [(DAY + dt.timedelta(seconds=s), m, c, car, dt.datetime(2026, 3, 1) + dt.timedelta(seconds=s), 50, "1", "01") for m, c, car, s in rows]
    return spark.createDataFrame([(r[4].date(), *r[1:]) for r in rows], "date date, monitor_id string, camera_id string, car string, "
                                 "action_time timestamp, speed int, road_id string, area_id string")


@pytest.mark.parametrize("busy_cars", [2, 10_000])
def test_companions_equal_all_pairs(spark, busy_cars):
    draw = random.Random(1)
    rows = [(draw.choice("AB"), "c", draw.choice(["w1", "w2", "x", "y", "z", "W1", None]), draw.randrange(3_000)) for _ in range(120)]
    rows += rows[:20]
    watch = spark.createDataFrame([("w1",), ("w1",), ("w2",), ("never",), (None,)], "car string")
    places = {}
    for monitor, _, car, s in rows:
        places.setdefault((monitor, s // 300), set()).add(car)
    want = {}
    for (monitor, at), cars in places.items():
        for a, b in itertools.permutations(cars - {None}, 2):
            if a in ("w1", "w2"):
                want.setdefault((a, b), set()).add((monitor, at))
    got = T.companion_cars(_passes(spark, rows), watch, DAY, DAY, busy_cars=busy_cars, parts=3).collect()
    assert sorted(map(tuple, got)) == sorted((*pair, len(met), len({m for m, _ in met})) for pair, met in want.items())
    assert T.companion_cars(_passes(spark, rows), watch.limit(0), DAY, DAY).count() == 0


def test_outages_of_cameras_never_sometimes_and_always_seen(spark):
    day = 86_400
    always = [("A", "1", None, i * day) for i in range(5)] * 2
    some = [("A", "2", "x", i * day) for i in (1, 2, 4)]
    other = [("B", "9", "x", 0), ("A", "1", "x", 40 * day)]
    registry = spark.createDataFrame([("A", "1"), ("A", "2"), ("A", "3"), ("A", "3")], "monitor_id string, camera_id string")
    got = T.camera_outages(registry, _passes(spark, always + some + other), DAY, DAY + dt.timedelta(4)).collect()
    at = lambda i: DAY + dt.timedelta(i)
    assert sorted(map(tuple, got)) == [("A", "2", at(0), at(0), 1), ("A", "2", at(3), at(3), 1), ("A", "3", at(0), at(4), 5)]


def test_one_entry_of_packed_text_changes_in_place(spark):
    texts = {"b=2|a=1|broken|aa=3|a=1=1": "b=2|a=9|broken|aa=3|a=1=1", "a=": "a=9", "b=1||": "b=1||", "": "", None: None}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.new for r in df.select("t", replace_value("t", "a", F.lit("9")).alias("new")).collect()} == texts


def test_correcting_counts_repeated_passes_once_and_is_stable(spark):
    rows = [("A", "1", "x", 1), ("A", "1", "x", 1), ("A", "1", None, 1), ("AA", "1", "x", 2), ("AA", "1", "x", 2)]
    passes, areas = _passes(spark, rows), spark.createDataFrame([("01", "North")], "area_id string, area_name string")
    once = T.correct_monitor_infos(T.area_road_flow(passes, areas), passes, areas, "A")
    assert [tuple(r) for r in once.collect()] == [("North", "1", "A=2|AA=2")]
    assert T.correct_monitor_infos(once, passes, areas, "A").collect() == once.collect()
    assert T.correct_monitor_infos(once, passes, areas, "B").collect() == once.collect()


def test_cloned_plates_equal_all_pairs(spark):
    draw = random.Random(2)
    rows = [(draw.choice("ABC"), draw.choice("12"), draw.choice(["x", "X", "y", None]), draw.randrange(86_300, 86_700)) for _ in range(90)]
    rows += [("A", "1", "z", 10), ("B", "1", "z", 70), ("C", "1", "z", 130.5), ("C", "2", "z", 10)]
    sightings = {(car, s, monitor) for monitor, _, car, s in rows if car}
    at = lambda s: dt.datetime(2026, 3, 1) + dt.timedelta(seconds=s)
    want = [(a[0], a[2], at(a[1]), b[2], at(b[1])) for a, b in itertools.permutations(sightings, 2)
            if a < b and a[0] == b[0] and a[2] != b[2] and b[1] - a[1] <= 60]
    got = T.cloned_plates(_passes(spark, rows + rows[:30]), DAY, DAY + dt.timedelta(1)).collect()
    assert sorted(map(tuple, got)) == sorted(want)
    assert ("z", "A", at(10), "B", at(70)) in want and not any(w[4] == at(130.5) for w in want)


def test_travel_times_of_direct_trips(spark):
    hour = 3600
    rows = [("A", "1", "x", 0), ("B", "1", "x", 10.25), ("A", "1", "x", 20.25), ("B", "1", "x", 50.25), ("B", "2", "x", 60),
            ("A", "1", "y", 0), ("B", "1", "y", hour), ("A", "1", "z", 0), ("B", "1", "z", hour + 0.001), ("A", "1", None, 0), ("B", "1", None, 1)]
    got = T.checkpoint_travel_times(_passes(spark, rows + rows), DAY, DAY).collect()
    assert sorted(map(tuple, got)) == [("A", "B", 3, 30.0, 3600.0), ("B", "A", 1, 10.0, 10.0)]
    even = [("A", "1", f"c{i}", 0) for i in range(10)] + [("B", "1", f"c{i}", i + 1) for i in range(10)]
    assert [tuple(r) for r in T.checkpoint_travel_times(_passes(spark, even), DAY, DAY).collect()] == [("A", "B", 10, 5.0, 9.0)]


def _rhythm(monitor, start_day, end_day, mean, seed):
    """Made-up passes with a morning peak that differs by monitor."""
    draw, rows = random.Random(seed), []
    for day in range(start_day, end_day):
        for hour in range(24):
            n = mean * (4 if hour in (7, 8) else 1) * draw.uniform(0.5, 1.5)
            rows += [(monitor, "1", None, day * 86_400 + hour * 3600 + i) for i in range(round(n))]
    return rows


def test_forecast_learns_the_daily_rhythm_from_the_past_alone(spark):
    past, future = _rhythm("A", 0, 14, 4, 1) + _rhythm("B", 0, 14, 1, 2), _rhythm("A", 14, 21, 4, 3) + _rhythm("C", 14, 21, 1, 4)
    once = [("D", "1", "x", 5)]
    cutoff = "2026-03-15 00:00:00"
    got = {(r.monitor_id, r.hour_start): r for r in flow_forecast(_passes(spark, past + future + once), cutoff).collect()}
    blind = {(r.monitor_id, r.hour_start): r for r in flow_forecast(_passes(spark, past + once), cutoff).collect()}
    assert len(got) == 3 * 168 and {m for m, _ in got} == {"A", "B", "D"}
    assert all(r.predicted == pytest.approx(blind[k].predicted) and 0 <= r.predicted < 100 for k, r in got.items())
    flow = {}
    for monitor, _, _, s in past + future:
        key = monitor, dt.datetime(2026, 3, 1) + dt.timedelta(hours=s // 3600)
        flow[key] = flow.get(key, 0) + 1
    assert all(r.passes == flow.get(k, 0) for k, r in got.items())
    last_week = sum((flow.get((m, h - dt.timedelta(7)), 0) - r.passes) ** 2 for (m, h), r in got.items() if m == "A")
    assert sum((r.predicted - r.passes) ** 2 for (m, _), r in got.items() if m == "A") < 0.8 * last_week


def test_forecast_without_or_with_little_history(spark):
    assert flow_forecast(_passes(spark, [("A", "1", "x", 90_000)]), "2026-03-02 00:00:00").count() == 0
    short = flow_forecast(_passes(spark, [("A", "1", "x", 80_000)] * 3), "2026-03-02 00:00:00", days=1).collect()
    assert len(short) == 24 and sum(r.predicted for r in short) == pytest.approx(3)
