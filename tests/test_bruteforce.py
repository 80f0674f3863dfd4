"""Jobs without a SQL statement, checked against plain Python over the same rows."""

import datetime as dt
import json
import os
import re
import urllib.parse
import zlib

import pandas as pd
from pyspark.sql import functions as F

from tests.conftest import data_root
from wayfarer.operators import kpi as K
from wayfarer.operators import tasks as TK
from wayfarer.operators import traffic as T
from wayfarer.operators import weblog as W


def _py_decode(query):
    out = {}
    for piece in query.split("&"):
        if "=" not in piece:
            continue
        k, v = piece.split("=", 1)
        if re.search(r"%(?![0-9A-Fa-f]{2})", v):
            continue
        v = urllib.parse.unquote_plus(v)
        if not k.strip() or not v.strip() or k in ("ip", "s_time"):
            continue
        out[k] = v
    return out


def _py_parse(value):
    t = value.strip()
    f = t.split("^A")
    if len(f) != 4 or "?" not in f[3] or not re.fullmatch(r"[0-9]+(\.[0-9]+)?", f[1].strip()):
        return None
    secs = f[1].strip()
    whole, _, frac = secs.partition(".")
    ms = int(whole) * 1000 + int((frac + "000")[:3])
    return t, f[0].strip(), ms, f[3].split("?", 1)[1]


def test_task_parameters_on_made_up_rows(spark):
    # Made-up task rows covering the malformed parameter texts the task table can hold.
    rows = [
        (1, "monitor_flow", '{"startDate":["2026-03-02"],"endDate":["2026-03-08"],"topNum":["5"]}'),
        (2, "area_top3", '{"startDate":"2026-03-01","endDate":["2026-03-03"'),
        (3, "convert_rate", None),
        (4, "monitor_flow", '{"startDate":["2026-03-20"],"endDate":["2026-03-21"],"topNum":["five"]}'),
        (5, "random_extract", '{"startDate":["2026-03-22","2026-03-01"],"endDate":[],"extractNum":["7"],"x":["y"]}'),
        (6, "convert_rate", '{"startDate":"2026-03-01","endDate":["2026-3-1"],"roadFlow":["0001,0002"]}'),
        (7, "with_the_car", '{"startDate":["2026-03-05"],"endDate":["2026-03-05"],"cars":["A,B"]}'),
    ]
    df = spark.createDataFrame(rows, "task_id bigint, task_type string, task_param string")
    got = {r.task_id: r for r in TK.task_parameters(df).collect()}
    assert (got[1].start_date, got[1].end_date, got[1].top_num) == (dt.date(2026, 3, 2), dt.date(2026, 3, 8), 5)
    assert got[2].start_date is None and got[2].end_date is None
    assert got[3].start_date is None and got[3].road_flow is None
    assert got[4].top_num is None and got[4].end_date == dt.date(2026, 3, 21)
    assert got[5].start_date == dt.date(2026, 3, 22) and got[5].end_date is None and got[5].extract_num == 7
    assert got[6].start_date is None and got[6].end_date is None and got[6].road_flow == "0001,0002"
    assert got[7].cars == "A,B"
    reasons = {r.task_id: r.reason for r in TK.task_dispatch(TK.task_parameters(df)).collect()}
    assert reasons == {1: "ok", 2: "bad_parameters", 3: "bad_parameters", 4: "ok", 5: "bad_parameters",
                       6: "bad_parameters", 7: "unsupported_type"}


def test_user_agent_rules(spark):
    # Made-up user-agent strings of common browsers.
    uas = {
        "Mozilla/5.0 (Windows NT 10.0; Win64; x64) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/118.0.0.0 Safari/537.36":
            ("Chrome", "118.0.0.0", "Windows", "Windows 10"),
        "Mozilla/5.0 (X11; Linux x86_64; rv:115.0) Gecko/20100101 Firefox/115.0": ("Firefox", "115.0", "Linux", "Linux"),
        "Mozilla/5.0 (Macintosh; Intel Mac OS X 13_4) AppleWebKit/605.1.15 (KHTML, like Gecko) Version/17.1 Safari/605.1.15":
            ("Safari", "17.1", "Mac OS X", "Mac OS X 13.4"),
        "Mozilla/5.0 (iPhone; CPU iPhone OS 17_1 like Mac OS X) AppleWebKit/605.1.15 (KHTML, like Gecko) Version/17.0 "
        "Mobile/15E148 Safari/604.1": ("Mobile Safari", "17.0", "iOS", "iOS 17.1"),
        "Mozilla/5.0 (Windows NT 6.1; Trident/7.0; rv:11.0) like Gecko": ("IE", "11.0", "Windows", "Windows 7"),
        "   ": (None, None, None, None),
    }
    df = spark.createDataFrame([(u,) for u in uas], "b_iev string")
    got = {r.b_iev: (r.browser, r.browser_v, r.os, r.os_v) for r in W.enrich_user_agent(df).collect()}
    assert got == uas


def test_calendar_rows_match_python(spark, sf01):
    days = sorted({d.date() for d in pd.read_parquet(os.path.join(sf01, "event_log.parquet"))["s_time"].dt.tz_convert("UTC")})

    def week(d):
        sat = d + dt.timedelta(days=(5 - d.weekday()) % 7)
        return 53 if sat.year > d.year else (sat.timetuple().tm_yday - 1) // 7 + 1

    want = set()
    for d in days:
        q = (d.month - 1) // 3 + 1
        sun = d - dt.timedelta(days=(d.weekday() + 1) % 7)
        want |= {("day", d, d.year, q, d.month, week(d), d.day),
                 ("week", sun, sun.year, (sun.month - 1) // 3 + 1, sun.month, week(sun), 0),
                 ("month", d.replace(day=1), d.year, q, d.month, 0, 0),
                 ("season", dt.date(d.year, 3 * q - 2, 1), d.year, q, 0, 0, 0),
                 ("year", dt.date(d.year, 1, 1), d.year, 0, 0, 0, 0)}
    got = K.calendar_dimension(spark.createDataFrame([(d,) for d in days], "day date")).collect()
    assert {tuple(r) for r in got} == want


def test_etl_keys_and_params_match_python(spark):
    for folder in ("sf0.01", "odd"):
        root = os.path.join(data_root(), folder)
        pdf = pd.read_parquet(os.path.join(root, "beacon_log.parquet"))
        want = {}
        for day, value in zip(pdf.log_day, pdf.value):
            p = _py_parse(value)
            if p is None:
                continue
            trimmed, ip, ms, query = p
            params = _py_decode(query)
            if params.get("en") not in ("e_l", "e_pv", "e_crt", "e_cs", "e_cr", "e_e"):
                continue
            text = "".join(params[k] for k in ("u_ud", "u_mid", "en") if k in params)
            key = f"{ms}_{zlib.crc32(text.encode('utf-8')) % 100000000}"
            best = want.get((day, key))
            if best is None or trimmed > best[0]:
                want[(day, key)] = (trimmed, params)
        lines = spark.read.parquet(os.path.join(root, "beacon_log.parquet"))
        events = W.run_log_etl(lines, spark.read.parquet(os.path.join(root, "ip_ranges.parquet")))
        got = {(str(r.day), r.row_key): r for r in events.collect()}
        assert set(got) == set(want)
        for k, (trimmed, params) in want.items():
            r = got[k]
            for c in ("en", "pl", "u_ud", "u_mid", "u_sd", "p_url", "p_ref", "tt", "cua"):
                assert r[c] == params.get(c), (k, c)


def test_sampled_car_details_are_all_passes_of_the_sample(spark, sf01):
    passes = spark.read.parquet(os.path.join(sf01, "road_passes.parquet"))
    sample = T.sample_cars(passes, 200, seed=5)
    cars = {r.car for r in sample.select("car").distinct().collect()}
    got = T.sampled_car_details(passes, sample).count()
    pdf = pd.read_parquet(os.path.join(sf01, "road_passes.parquet"))
    assert got == int(pdf.car.isin(cars).sum())


def test_task_rows_are_valid_json_when_parsed(spark, sf01):
    raw = pd.read_parquet(os.path.join(sf01, "traffic_tasks.parquet"))
    got = {r.task_id: r for r in TK.task_parameters(spark.read.parquet(os.path.join(sf01, "traffic_tasks.parquet"))).collect()}
    for tid, text in zip(raw.task_id, raw.task_param):
        try:
            obj = json.loads(text) if text else None
        except ValueError:
            obj = None
        first = (obj or {}).get("startDate") if isinstance(obj, dict) else None
        want = first[0] if isinstance(first, list) and first and re.fullmatch(r"\d{4}-\d{2}-\d{2}", first[0]) else None
        assert (str(got[tid].start_date) if got[tid].start_date else None) == want


def test_unpacked_breakdowns_pack_back(spark, sf01):
    passes = spark.read.parquet(os.path.join(sf01, "road_passes.parquet"))
    flow = T.area_road_flow(passes, spark.read.parquet(os.path.join(sf01, "area_info.parquet")))
    packed = T.pack_monitor_infos(T.unpack_monitor_infos(flow))
    a = {(r.area_name, r.road_id): r.monitor_infos for r in flow.collect()}
    b = {(r.area_name, r.road_id): r.monitor_infos for r in packed.collect()}
    assert a == b


def test_passes_in_area(spark, sf01):
    passes = spark.read.parquet(os.path.join(sf01, "road_passes.parquet"))
    got = T.passes_in_area(passes, "2026-03-02", "2026-03-03", "05").count()
    pdf = pd.read_parquet(os.path.join(sf01, "road_passes.parquet"))
    want = ((pdf.area_id == "05") & (pdf.date >= dt.date(2026, 3, 2)) & (pdf.date <= dt.date(2026, 3, 3))).sum()
    assert got == int(want)
