"""Mutation replay of versioned cells against a direct replay in Python."""

import os

import pandas as pd

from tests.conftest import data_root
from wayfarer.operators.cells import apply_mutations, merge_cells, select_cells

COLS = "mutation_id bigint, row_key string, family string, qualifier string, ts bigint, op string, value string"


def replay(log, max_versions=3):
    state = {}
    for r in sorted({r[0]: r for r in log}.values(), key=lambda r: r[0]):
        mid, row, fam, q, ts, op, val = r
        cell = (row, fam, q)
        if op == "put":
            versions = state.setdefault(cell, {})
            versions[ts] = val
            while len(versions) > max_versions:
                del versions[min(versions)]
        elif op == "delete":
            versions = state.get(cell, {})
            if versions:
                del versions[max(versions)]
        elif op == "delete_column":
            state.pop(cell, None)
        elif op == "delete_family":
            for c in [c for c in state if c[0] == row and c[1] == fam]:
                del state[c]
        elif op == "delete_row":
            for c in [c for c in state if c[0] == row]:
                del state[c]
    return sorted(((c[0], c[1], c[2], ts, i + 1, v) for c, vs in state.items()
                   for i, (ts, v) in enumerate(sorted(vs.items(), reverse=True))), key=_key)


def _key(r):
    return tuple((x is None, str(x)) for x in r)


def _got(df):
    return sorted(((r.row_key, r.family, r.qualifier, r.ts, r.version, r.value) for r in df.collect()), key=_key)


def test_replay_small_log(spark):
    log = [
        (1, "r1", "info", "name", 10, "put", "a"),
        (2, "r1", "info", "name", 20, "put", "b"),
        (3, "r1", "info", "name", 30, "put", "c"),
        (4, "r1", "info", "name", 40, "put", "d"),  # pushes out ts 10
        (5, "r1", "info", "name", 5, "put", "old"),  # older than all kept versions: dropped at once
        (6, "r1", "info", "name", 0, "delete", None),  # removes ts 40, exposing 30
        (7, "r1", "info", "name", 30, "put", "c2"),  # equal ts replaces the value
        (8, "r1", "Info", "name", 1, "put", "x"),  # family names are case-sensitive
        (9, "r2", "info", "age", 1, "put", None),  # a null value is stored
        (10, "r2", "info", "age", 0, "delete_family", None),
        (11, "r2", "info", "age", 2, "put", "kept"),  # after the family delete
        (12, "r3", "info", "a", 1, "put", "z"),
        (13, "r3", None, None, 0, "delete_row", None),
        (13, "r3", None, None, 0, "delete_row", None),  # a repeated mutation
    ]
    got = _got(apply_mutations(spark.createDataFrame(log, COLS)))
    assert got == replay(log)
    assert ("r1", "info", "name", 30, 1, "c2") in got


def test_replay_matches_on_tables(spark):
    for folder in ("sf0.01", "odd"):
        path = os.path.join(data_root(), folder, "cell_log.parquet")
        pdf = pd.read_parquet(path)
        log = [tuple(None if pd.isna(x) else x for x in r) for r in pdf[
            ["mutation_id", "row_key", "family", "qualifier", "ts", "op", "value"]].itertuples(index=False)]
        log = [(int(a), b, c, d, int(e), f, g) for a, b, c, d, e, f, g in log]
        assert _got(apply_mutations(spark.read.parquet(path))) == replay(log)


def test_merge_and_select(spark):
    log = spark.createDataFrame([(1, "1001", "info", "q", 5, "put", "a"), (2, "1001", "info", "q", 5, "put", "b"),
                                 (3, "2100", "info", "q", 1, "put", "c")], COLS)
    assert [(r.ts, r.value) for r in merge_cells(log).collect()] in ([(5, "b"), (1, "c")], [(1, "c"), (5, "b")])
    sel = select_cells(apply_mutations(log), start="1001", stop="2100", family="info").collect()
    assert [(r.row_key, r.value) for r in sel] == [("1001", "b")]


def test_delete_cells_exposes_previous_version(spark):
    from wayfarer.operators.cells import delete_cells

    cells = spark.createDataFrame([("r", "info", "q", 1, "a"), ("r", "info", "q", 2, "b"), ("s", "info", "q", 1, "c")],
                                  "row_key string, family string, qualifier string, ts bigint, value string")
    deletes = spark.createDataFrame([(1, "r", "info", "q", 0, "delete"), (2, "s", None, None, 0, "delete_row")],
                                    "mutation_id bigint, row_key string, family string, qualifier string, ts bigint, op string")
    got = [(r.row_key, r.ts, r.version, r.value) for r in delete_cells(cells, deletes).collect()]
    assert got == [("r", 1, 1, "a")]


def test_cells_with_null_names_and_many_versions(spark):
    log = [(i, "r", None, None, i, "put", f"v{i}") for i in range(50)]
    log += [(50, "r", None, None, 0, "delete", None), (51, "s", "f", "q", 7, "put", "a"), (52, "s", "f", "q", 7, "put", None),
            (53, "t", "f", "q", 1, "put", "a"), (54, "t", "f", "q", 0, "delete", None), (55, "t", "f", "q", 0, "delete_column", None),
            (56, "t", "f", "q", 2, "put", "b")]
    got = _got(apply_mutations(spark.createDataFrame(log, COLS)))
    assert got == replay(log)
    assert [r[3] for r in got if r[0] == "r"] == [47, 48]


def test_put_cells_keeps_newest_versions_and_other_cells(spark):
    from wayfarer.operators.cells import put_cells

    schema = "row_key string, family string, qualifier string, ts bigint, value string"
    cells = spark.createDataFrame([("r", "f", "q", 1, "a"), ("r", "f", "q", 2, "b"), ("s", "f", "q", 1, "other")], schema)
    puts = spark.createDataFrame([("r", "f", "q", 2, "b2"), ("r", "f", "q", 3, "c")], schema)
    assert _got(put_cells(cells, puts, 2)) == [("r", "f", "q", 2, 2, "b2"), ("r", "f", "q", 3, 1, "c"), ("s", "f", "q", 1, 1, "other")]


def test_range_read_pushes_the_key_filter_to_every_scan(spark, sf001):
    from wayfarer.plans.cell_jobs import select_cells as job

    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert scans and all("GreaterThanOrEqual(row_key,1001)" in s for s in scans)
