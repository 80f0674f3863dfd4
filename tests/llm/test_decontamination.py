"""Benchmark passages in documents against a search word by word, on invented texts."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from wayfarer.llm import decontamination as D
from wayfarer.llm.word_index import WordIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text: str | None) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def tables():
    """Invented items and documents; some documents quote an item, with other case and signs, or stop a word short."""
    draw = random.Random(8)
    vocabulary = ["a", "b", "é", "no", "Yes", "ß1", "2", "x-y", "end."] + [f"w{i}" for i in range(25)]
    items = [(i, " ".join(draw.choices(vocabulary, k=draw.choice([12, 30, 60])))) for i in range(20)]
    items += [(20, "three short words"), (21, None), (22, ""), (23, "..."), (24, items[0][1]), (25, " ".join(["a"] * 14)), (None, "w1 w2")]
    docs = [None, "", "...", "a " * 30, "three, SHORT words", "short words three", items[1][1], "é" * 50]
    for _ in range(200):
        text = draw.choices(vocabulary, k=draw.choice([5, 40, 300]))
        for _ in range(draw.choice([0, 1, 3])):
            quoted = draw.choice(items[:20])[1].split()
            begin = draw.randrange(len(quoted) - 8)
            at = draw.randrange(len(text))
            text[at:at] = quoted[begin : begin + draw.choice([9, 10, 11, 40])]
        docs.append(draw.choice([" ", "  ", "\n", ", "]).join(text).replace("w1", draw.choice(["w1", "W1"])))
    return items, docs


def hits(text: str | None, items: list, length: int = 10):
    w = WORD.findall(lowered(text))
    hit, found = set(), set()
    for name, item in items:
        own = WORD.findall(lowered(item))
        for a in range(max(1, len(own) - length + 1) if own and name is not None else 0):
            phrase = own[a : a + length]
            for i in range(len(w) - len(phrase) + 1):
                if w[i : i + len(phrase)] == phrase:
                    hit |= set(range(i, i + len(phrase)))
                    found.add(str(name))
    return len(w), hit, sorted(found)


@pytest.mark.parametrize("small", [False, True])
def test_leaks_match_a_search_word_by_word(spark, tables, monkeypatch, small):
    items, docs = tables
    if small:  # several passes, and long texts that cut the others into several shards
        monkeypatch.setattr(D, "SENT_PHRASES", 100)
        docs = [*docs[:100], "zz " * 400_000, *docs[100:150], "zz " * 400_000, *docs[150:]]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    table = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(docs)], "doc_id long, text string, leaks string").coalesce(2)
    got = D.find_leaks(table, benchmark, shard_words=50 if small else D.SHARD_WORDS).withColumn("rest", D.without_leaks(F.col("text"), F.col("leaks"))).collect()
    assert len(got) == len(docs)
    for r in got:
        if r.n_words == 400_000:
            assert (r.leaks, r.leaked_items, r.rest) == ([], [], r.text)
            continue
        n_words, hit, found = hits(docs[r.doc_id], items)
        assert (r.n_words, {k for s in r.leaks for k in range(s.first, s.last + 1)}, r.leaked_items) == (n_words, hit, found), r.doc_id
        kept = [w for k, w in enumerate(WORD.findall(lowered(r.text))) if k not in hit]
        assert WORD.findall(lowered(r.rest)) == kept and (hit or r.rest == r.text)
    assert sum(bool(r.leaks) for r in got) > 50


def test_no_items_and_no_documents(spark, tables):
    docs = spark.createDataFrame([(1, "one two"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert sorted((r.n_words, r.leaks, r.leaked_items) for r in D.find_leaks(docs, none).collect()) == [(0, [], []), (2, [], [])]
    assert D.find_leaks(docs.limit(0), spark.createDataFrame(tables[0], "item_id long, text string")).count() == 0


def test_index_finds_and_locates_every_phrase():
    draw = np.random.default_rng(2)
    text = np.append(draw.integers(0, 4, 3000), 0)
    index = WordIndex(text, 4)
    for phrase in ([1], [1, 2], [3, 3, 1], [2, 1, 2, 3, 1], [1] * 9):
        row = np.zeros((1, 9), np.int64)
        row[0, 9 - len(phrase) :] = phrase
        low, high = index.search(row)
        want = [i for i in range(len(text)) if text[i : i + len(phrase)].tolist() == phrase]
        assert sorted(index.locate(np.arange(low[0], high[0])).tolist()) == want
