"""Follow suggestions on small made-up networks."""

import random
from collections import Counter

from wayfarer.operators import feed as G


def _suggested(spark, edges, n):
    rows = G.follow_suggestions(spark.createDataFrame(edges, "follower string, followee string"), n).collect()
    return {(r.reader, r.position): (r.candidate, r.shared) for r in rows}


def test_suggestions_equal_counting_by_hand(spark):
    draw = random.Random(3)
    edges = sorted({(str(draw.randrange(30)), str(draw.choice([1, 2, 3, draw.randrange(30)]))) for _ in range(150)})
    follows = {}
    for a, b in edges:
        follows.setdefault(a, set()).add(b)
    want = {}
    for reader, known in follows.items():
        shared = Counter(c for via in known - {reader} for c in follows.get(via, set()) - {via} if c != reader and c not in known)
        for i, (c, k) in enumerate(sorted(shared.items(), key=lambda x: (-x[1], x[0]))[:4]):
            want[reader, i + 1] = c, k
    assert _suggested(spark, edges, 4) == want


def test_known_users_and_the_reader_are_never_suggested(spark):
    edges = [("a", "b"), ("b", "a"), ("b", "b"), ("a", "a"), ("b", "c"), ("a", None)]
    assert _suggested(spark, edges, 10) == {("a", 1): ("c", 1)}
    assert _suggested(spark, edges + [("a", "c")], 10) == {}
    assert _suggested(spark, [], 10) == {}
