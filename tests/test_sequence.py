"""Ordered work within a key, split over time buckets, equals a plain in-memory computation."""

import datetime as dt
import random

from pyspark.sql import functions as F

from wayfarer.operators.sequence import following, global_rank, ordered_concat, previous_value, running_sum


def _rows(seed=7, n=400):
    rnd = random.Random(seed)
    base = dt.datetime(2026, 3, 1)
    rows = []
    for i in range(n):
        key = rnd.choice(["hot"] * 6 + ["a", "b", "c"])  # one key holds most rows
        t = base + dt.timedelta(minutes=rnd.randint(0, 60 * 30))
        rows.append((key, t, rnd.choice(["m1", "m2", "m3"]), i))
    rows.append(rows[0])  # an exact repeat
    rows.append(("lonely", base, "m9", 10_000))
    return rows


def _df(spark, rows):
    return spark.createDataFrame(rows, "k string, t timestamp, v string, id int")


def _expected(rows):
    by = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1], r[3])):
        by.setdefault(r[0], []).append(r)
    return by


import pytest

SPLITS = [None, 50, 10_000]  # every key split, only the hot key split, no key split


@pytest.mark.parametrize("hot_rows", SPLITS)
def test_following_matches_brute_force(spark, hot_rows):
    rows = _rows()
    got = following(_df(spark, rows), ["k"], "t", ["t", "id"], "v", 3, out="nxt", hot_rows=hot_rows).collect()
    want = {}
    for k, rs in _expected(rows).items():
        for i, r in enumerate(rs):
            want.setdefault((r[0], r[1], r[3]), []).append([x[2] for x in rs[i + 1:i + 4]])
    assert len(got) == len(rows)
    for g in got:
        assert g["nxt"] in want[(g["k"], g["t"], g["id"])]


@pytest.mark.parametrize("hot_rows", SPLITS)
def test_previous_and_running_sum(spark, hot_rows):
    rows = _rows(11)
    df = _df(spark, rows).withColumn("one", F.lit(1))
    prev = previous_value(df, ["k"], "t", ["t", "id"], "id", "prev_id", hot_rows=hot_rows).collect()
    run = running_sum(df, ["k"], "t", ["t", "id"], "one", "pos", hot_rows=hot_rows).collect()
    exp = _expected(rows)
    prev_ok = {(r[0], r[3]): [None] for r in rows}
    pos_ok = {}
    for k, rs in exp.items():
        for i, r in enumerate(rs):
            prev_ok[(k, r[3])].append(rs[i - 1][3] if i else None)
            pos_ok.setdefault((k, r[3]), set()).add(i + 1)
    for g in prev:
        assert g["prev_id"] in prev_ok[(g["k"], g["id"])]
    for g in run:
        assert g["pos"] in pos_ok[(g["k"], g["id"])]


@pytest.mark.parametrize("hot_rows", SPLITS)
def test_ordered_concat(spark, hot_rows):
    rows = _rows(3)
    got = {r["k"]: r["text"] for r in ordered_concat(_df(spark, rows), ["k"], "t", ["t", "id"], F.col("v"), ",",
                                                     hot_rows=hot_rows).collect()}
    for k, rs in _expected(rows).items():
        assert got[k] == ",".join(r[2] for r in rs)


def test_global_rank_is_dense_positions(spark):
    df = spark.range(0, 5000).withColumn("score", (F.col("id") * 7919) % 1000)
    ranked = global_rank(df, [F.desc("score"), F.asc("id")]).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, 5001))
    expect = sorted(((-(i * 7919 % 1000), i) for i in range(5000)))
    assert [r["id"] for r in ranked] == [i for _, i in expect]


def test_with_metrics_counts_during_the_action(spark):
    from wayfarer.operators.metrics import with_metrics

    df, obs = with_metrics(spark.range(10), rows=F.count(F.lit(1)), total=F.sum("id"))
    df.write.format("noop").mode("overwrite").save()
    assert obs.get == {"rows": 10, "total": 45}


def test_load_delimited_replaces_table(spark):
    import pathlib
    import tempfile

    tmp_path = pathlib.Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    from wayfarer.sources.tables import load_delimited

    src = tmp_path / "fruit.tsv"
    src.write_text("1\tapple\tred\n2\tpear\n")
    t = load_delimited(spark, str(src), "id string, name string, color string", "fruit_rows",
                       location=str(tmp_path / "table"))
    assert sorted(map(tuple, t.collect())) == [("1", "apple", "red"), ("2", "pear", None)]


def test_group_value_counts(spark):
    from wayfarer.operators.traffic import group_value_counts

    df = spark.createDataFrame([("a", "0002"), ("a", "0001=20"), ("a", "0002"), ("a", None), ("b", "0001=3")], "g string, v string")
    got = {r.g: r.value_counts for r in group_value_counts(df, ["g"], "v").collect()}
    assert got == {"a": "0001=20|0002=2", "b": "0001=3"}
