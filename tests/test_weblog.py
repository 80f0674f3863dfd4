"""Tracker log parsing, decoding, validation and keys on lines built here, some of them malformed."""

import os
import re
import urllib.parse
import zlib

import pandas as pd
from pyspark.sql import functions as F

from tests.conftest import data_root
from wayfarer.operators import weblog as W

# Made-up tracker lines for the tests; several are deliberately malformed.
LINES = [
    ("2026-03-01", "1.2.3.4^A1772323507.608^Ahost^A/log.gif?en=e_pv&u_ud=u1&pl=website&tt=a+b%20c"),
    ("2026-03-01", "  1.2.3.4^A1772323507.6089^Ahost^A/log.gif?en=e_l&en=e_pv&u_ud=u1  "),  # repeated key, padded
    ("2026-03-01", "1.2.3.4^Abad^Ahost^A/log.gif?en=e_pv"),  # bad time
    ("2026-03-01", "1.2.3.4^A1772323507^Ahost"),  # three fields
    ("2026-03-01", "1.2.3.4^A1772323507^Ahost^A/log.gif"),  # no query
    ("2026-03-01", "1.2.3.4^A1772323507^Ahost^A/log.gif?en=E_PV"),  # upper-case event
    ("2026-03-01", "1.2.3.4^A1772323507^Ahost^A/log.gif?u_ud=u2&x=%zz"),  # no event, undecodable value
    ("2026-03-01", "1.2.3.4^A1772323507^Ahost^A/log.gif?en=e_e&ip=9.9.9.9&s_time=1&ca=%E6%98%A5&ac= "),
    ("2026-03-01", ""),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "log_day string, value string")


def test_parse_keeps_four_field_lines_with_a_time(spark):
    got = W.parse_access_log(_lines(spark)).orderBy("s_time").collect()
    assert len(got) == 5
    assert {r.ip for r in got} == {"1.2.3.4"}
    ms = sorted(int(r.s_time.timestamp() * 1000 + 0.5) for r in got)
    assert 1772323507608 in ms  # the fourth fraction digit is cut, not rounded


def test_decode_params_matches_python(spark):
    got = W.decode_params(W.parse_access_log(_lines(spark))).collect()
    for r in got:
        want = {}
        for piece in r.query.split("&"):
            if "=" not in piece:
                continue
            k, v = piece.split("=", 1)
            if re.search(r"%(?![0-9A-Fa-f]{2})", v):
                continue
            v = urllib.parse.unquote_plus(v)
            if not k.strip() or not v.strip() or k in ("ip", "s_time"):
                continue
            want[k] = v
        assert dict(r.params) == want


def test_validate_counts_add_up(spark):
    counts = {r.status: r.lines for r in W.status_counts(W.classify_lines(_lines(spark))).collect()}
    assert counts["input"] == len(LINES)
    assert counts["input"] == counts["unparsed"] + counts["unknown_event"] + counts["valid"]
    assert counts == {"input": 9, "unparsed": 4, "unknown_event": 2, "valid": 3}


def test_row_key_example(spark):
    df = spark.createDataFrame([("2020-03-24 00:00:00", "en=e_l&u_mid=m1&u_ud=u1&pl=%20")], "t string, query string").select(
        F.to_timestamp("t").alias("s_time"), "query")
    assert df.select(W.row_key("s_time", "query").alias("k")).first().k == "1585008000000_61445601"
    assert zlib.crc32(b"u1m1e_l") % 100000000 == 61445601


def test_validate_on_tables_adds_up(spark):
    for folder in ("sf0.01", "odd"):
        path = os.path.join(data_root(), folder, "beacon_log.parquet")
        counts = {r.status: r.lines for r in W.status_counts(W.classify_lines(spark.read.parquet(path))).collect()}
        assert counts["input"] == len(pd.read_parquet(path))
        assert counts["input"] == counts["unparsed"] + counts["unknown_event"] + counts["valid"]


def test_locate_plan_is_an_equi_join(spark):
    ranges = spark.createDataFrame([(0, 65535 * 3, "a", "x"), (65535 * 3 + 1, 65535 * 9, "b", None)],
                                   "ip_start bigint, ip_end bigint, location string, area string")
    events = spark.createDataFrame([("0.0.0.1",), ("0.5.0.0",), ("300.1.1.1",), ("1.0.0.0",)], "ip string")
    out = W.locate_ips(events, ranges)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan
    got = {r.ip: r.location for r in out.collect()}
    assert got == {"0.0.0.1": "a", "0.5.0.0": "b", "300.1.1.1": None, "1.0.0.0": None}
