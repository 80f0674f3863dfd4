"""Every operator against a brute-force version or a law, on small rows made up for the tests."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from wayfarer.llm import (fingerprints, language_id, language_model, line_dedup, mixing, near_duplicates, packing, repeats, sharding,
                          vector_search)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string"
ODD = [None, "", " \n\t ", "one", "One two", "é ü x y", "a b c " * 40, "|" * 300, "x\r\ny\x0bz", "<|endoftext|> it's 3.5% Don't, ok."]


def made_up_texts(seed: int, n: int) -> list:
    """Invented texts: odd ones, random ones, exact and near copies, and shared passages."""
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices("abcdeéß", k=draw.randint(1, 6))) for _ in range(300)]
    passage = draw.choices(vocabulary, k=60)
    texts = list(ODD)
    while len(texts) < n:
        body = draw.choices(vocabulary, k=draw.choice([3, 40, 120, 400]))
        if draw.random() < 0.3:
            at = draw.randrange(len(body))
            body[at:at] = passage[draw.randrange(20) :]
        texts.append(" ".join(body))
        for _ in range(draw.choice([0, 0, 1, 4])):
            copy = list(body)
            for _ in range(draw.choice([0, 1, 3, len(body) // 20])):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            texts.append("  ".join(copy).upper() if draw.random() < 0.2 else " ".join(copy))
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts(1, 150)


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "xy"[i % 2], None if i % 7 == 0 else f"s{i % 3}") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def by_id(df) -> dict:
    rows = {r.doc_id: r for r in df.collect()}
    return rows


def test_repeated_runs_are_removed_as_by_counting_windows(docs, texts, no_docs):
    words = [WORD.findall(t or "") for t in texts]
    count = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    got = by_id(repeats.remove_repeats(docs.withColumn("n_words", F.lit("clash"))))
    assert len(got) == len(texts)
    for i, w in enumerate(words):
        gone = {i + k for i in range(len(w) - 34) if count[tuple(w[i : i + 35])] > 1 for k in range(35)}
        assert (got[i].n_words, got[i].n_removed, got[i].text) == (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)), i
    assert repeats.remove_repeats(no_docs).count() == 0


def test_edges_that_always_continue_the_same_way_form_one_path(spark):
    rows = [(1, 2, 2), (2, 3, 3), (3, 4, 5), (4, 6, 6), (5, 6, 6), (6, 0, 0), (8, 9, 9), (9, 8, 8)]
    path = {r.edge: r.path for r in repeats.compact(spark.createDataFrame(rows, "edge long, low long, high long")).collect()}
    assert path[1] == path[2] == path[3] == 1 and path[4] == 4 and path[5] == 5 and path[6] == 6
    assert set(path) == {1, 2, 3, 4, 5, 6, 8, 9}


def shingle_set(text: str | None, size: int) -> frozenset:
    w = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return frozenset(tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))) if w else frozenset()


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(docs, texts, size, percent):
    sets = [shingle_set(t, size) for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    got = by_id(near_duplicates.near_duplicates(docs, size, percent))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}


def test_near_duplicates_in_many_blocks(spark, monkeypatch):
    """Texts that share most words but are no copies, and chains of copies, split over small blocks."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    draw, base = random.Random(3), [f"w{i}" for i in range(100)]
    texts = []
    for _ in range(60):
        copy = list(base)
        for k in draw.sample(range(100), draw.choice([1, 2, 4, 7])):
            copy[k] = f"v{draw.randrange(10**6)}"
        texts.append(" ".join(copy))
    test_near_duplicates_match_all_pairs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), texts, 3, 85)


def test_near_duplicates_of_odd_tables(spark, no_docs):
    assert near_duplicates.near_duplicates(no_docs).count() == 0
    rows = [(None, "a b c"), (4, "a b c"), (3, "A b C"), (3, "A b C"), (5, None)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in got) == [(0, 3, True), (3, 3, True), (3, 3, True), (4, 3, False), (5, 5, True)]


def test_links_of_a_long_chain_meet_in_its_smallest_id(spark):
    ids = list(range(200))
    random.Random(0).shuffle(ids)
    found = near_duplicates.components(spark.createDataFrame(list(zip(ids, ids[1:], strict=False)), "a long, b long")).collect()
    assert sorted((r.doc_id, r.component) for r in found) == [(i, 0) for i in range(1, 200)]


def test_word_frequencies_and_model_probabilities(docs, texts, no_docs):
    words = [[*WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")), None] for t in texts]
    held = [i % 5 == 0 for i in range(len(texts))]
    count = Counter(w for ws, h in zip(words, held, strict=True) if not h for w in ws)
    n, v = sum(count.values()), len(count)
    got = by_id(language_model.score_texts(docs.withColumn("held_out", F.col("doc_id") % 5 == 0)))
    for i, ws in enumerate(words):
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[i], len(ws), sum(w in count for w in ws), n)
        assert math.isclose(r.base_score, sum(math.log10((count[w] + 1) / (n + v + 1)) for w in ws), rel_tol=1e-9)
        assert r.score < 0
    empty = no_docs.withColumn("held_out", F.lit(False))
    assert language_model.score_texts(empty).count() == 0


def test_model_learns_word_order(spark):
    draw = random.Random(2)
    texts = [" ".join(draw.choice(["the cat sat", "a dog ran", "one bird sang"]) for _ in range(50)) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, i % 4 == 0) for i, t in enumerate(texts)], "doc_id long, text string, held_out boolean")
    unseen = language_model.score_texts(docs).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert unseen[0] > 0.6 * unseen[1]


def _small_model(units: int = 50) -> language_model.LanguageModel:
    keys = np.sort(np.random.default_rng(0).integers(0, 2**63, units - 32).astype(np.uint64))
    cut = np.array([0, 7, 20, 21, units])
    return language_model.LanguageModel(keys, np.arange(32, units), np.arange(32), np.arange(1.0, units + 1), cut, 1000, units)


def test_class_probabilities_sum_to_one():
    model = _small_model()
    triples = np.stack([x.ravel() for x in np.meshgrid(*[np.arange(50)] * 3, indexing="ij")])
    weights, squares = model.untrained(), np.ones(2 * 50 + 4 + 2 * language_model.SIZE, np.float32)
    language_model._train(model, weights, squares, np.random.default_rng(1).integers(0, 50, (3, 40_000)), np.random.default_rng(2))
    model.weights = weights
    chance = 10 ** model.log10_chances(triples).reshape(50, -1)
    assert np.allclose(chance.sum(0), 1, atol=1e-4)


def test_model_tells_many_words_apart_by_the_word_before(spark):
    draw = random.Random(3)  # 300 pairs of made-up words with the same ending, all about as frequent
    texts = [" ".join(f"a{i}xx b{i}xx" for i in draw.choices(range(300), k=100)) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, i % 4 == 0) for i, t in enumerate(texts)], "doc_id long, text string, held_out boolean")
    unseen = language_model.score_texts(docs).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert unseen[0] > 0.8 * unseen[1]


def test_a_full_tokenizer_cache_keeps_the_words_met_first():
    from wayfarer.llm.jobs import default_tokenizer

    encoder = packing.WordEncoder(default_tokenizer())
    encoder.encode(["the cat and the dog"])
    encoder.encode(["some other words, met later on"])
    text = "the cat and some new words"
    assert encoder.encode([text], remembered=8) == [encoder._ids(text).tobytes()]
    assert {"the", "cat", "and", "dog"} <= set(encoder.known) and "later" not in encoder.known


def test_highest_products_match_all_pairs(spark):
    draw = np.random.default_rng(5)
    v = np.concatenate([draw.normal(0, 1, (300, 8)), np.repeat(draw.normal(0, 1, (1, 8)), 40, 0), np.zeros((3, 8))])
    rows = [(i, [float(x) for x in r]) for i, r in enumerate(v)] + [(900, None), (901, [math.nan] * 8), (902, [None] * 8), (903, [math.inf] * 8)]
    vectors = vector_search.whole_numbers(spark.createDataFrame(rows, "vec_id long, v array<double>"), "v")
    got = vector_search.highest_products(vectors, vectors.where("vec_id % 10 = 0"), 5).collect()
    whole = np.floor(v * 256).astype(np.int64)
    want = []
    for q in range(0, len(v), 10):
        ranked = sorted((-int(whole[q] @ whole[i]), i) for i in range(len(v)) if i != q)[:5]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(ranked)]
    assert sorted(tuple(r) for r in got) == want
    few = vectors.where("vec_id < 3")
    assert vector_search.highest_products(few, few, 5).count() == 6
    assert vector_search.highest_products(vectors.limit(0), few, 5).count() == 0


def test_all_passes_of_a_search_use_the_same_rings(spark, monkeypatch):
    def anywhere(top: float) -> list:
        return sorted(x / 2**32 * top for x in np.frombuffer(os.urandom(4 * (vector_search.RINGS - 1)), np.uint32).tolist())

    draw = np.random.default_rng(6)
    v = np.floor(draw.normal(0, 100, (2_000, 4)))
    vectors = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(v)], "vec_id long, v array<double>")
    monkeypatch.setattr(F, "percentile_approx", lambda column, shares: F.udf(anywhere, "array<double>")(F.max(column)))
    got = vector_search.highest_products(vectors, vectors.where("vec_id % 10 = 0"), 5).collect()
    products = v[::10] @ v.T
    products[np.arange(200), np.arange(0, 2_000, 10)] = -np.inf
    best = -np.sort(-products, axis=1)[:, :5]
    assert sorted((r.query_id, r["rank"], r.score) for r in got) == [(10 * q, k + 1, s) for q, row in enumerate(best) for k, s in enumerate(row)]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_packed_pieces_hold_every_token_once(docs, texts, no_docs):
    from tokenizers import Tokenizer

    from wayfarer.llm.jobs import default_tokenizer

    tokenizer = Tokenizer.from_file(default_tokenizer())
    rows = packing.pack(packing.document_pieces(docs, default_tokenizer(), size=256, with_ids=True, remember=False), 256, group_pieces=100).collect()
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert [x for r in own for x in r.ids] == ids and {r.doc_tokens for r in own} == {len(ids)}
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.start == sum(o.length for o in own if o.start < r.start) for r in own)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        ends = 0
        for offset, length in sorted(pieces):
            assert offset == ends
            ends += length
        assert ends <= 256
    assert packing.pack(packing.document_pieces(no_docs, default_tokenizer())).count() == 0


def test_first_fit_decreasing_takes_the_first_bin_with_room():
    lengths = np.random.default_rng(1).integers(0, 50, 400)
    bins, offsets = packing.first_fit_decreasing(lengths, 60)
    room: list[int] = []
    for k in np.argsort(-lengths, kind="stable"):
        at = next((i for i, r in enumerate(room) if r >= lengths[k]), len(room))
        room[at:] = room[at:] or [60]
        assert (bins[k], offsets[k]) == (at, 60 - room[at])
        room[at] -= lengths[k]


def test_languages_of_unseen_texts(spark, no_docs):
    draw = random.Random(4)
    letters = {"aa": "abcdefg ", "bb": "efghijk ", "cc": "мнопрст "}
    rows = [(i, "".join(draw.choices(letters[lang], k=60)), lang) for i, lang in enumerate(draw.choices(list(letters), k=400))]
    docs = spark.createDataFrame(rows + [(900, None, "aa"), (901, "12 ...", "bb"), (902, "", None)], "doc_id long, text string, lang string")
    model = language_id.train(docs.where("doc_id % 4 > 0"))
    got = language_id.predict(docs, model).collect()
    assert sum(r.lang == r.lang_pred for r in got if r.doc_id % 4 == 0 and r.doc_id < 900) >= 95
    assert {(r.lang_pred, r.score) for r in got if r.doc_id >= 900} == {("und", 0.0)}
    assert all(0 <= r.score <= 1 for r in got)
    assert (model.weights == 0).mean() > 0.5
    assert {r.lang_pred for r in language_id.predict(docs, language_id.train(no_docs)).collect()} == {"und"}


def test_shards_are_gapless_and_a_new_one_only_takes(docs, texts, no_docs):
    more = docs.union(docs).withColumn("slot", F.lit("clash"))
    rows = sharding.with_shards(more, "doc_id", 8).collect()
    for shard in range(8):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert len(rows) == 2 * len(texts) and all(r.grown_shard in (r.shard, 8) for r in rows)
    assert sharding.with_shards(no_docs, "doc_id", 8).count() == 0


def test_a_weight_change_moves_rows_only_into_the_subtree_that_grew(spark):
    tree = {"east": {"r1": {"a": 1.0, "b": 1.0}, "r2": {"c": 2.0}}, "west": {"r3": {"d": 3.0, "e": 1.0, "f": 0.0}}}
    grown = {**tree, "west": {"r3": {"d": 3.0, "e": 3.0, "f": 0.0}}}
    keys = spark.range(20_000).select(sharding.assign(F.col("id"), tree).alias("x"), sharding.assign(F.col("id"), grown).alias("y"))
    moved = {(r.x, r.y): r["count"] for r in keys.groupBy("x", "y").count().collect()}
    assert all(x == y or y in "de" for x, y in moved) and ("a", "b") not in moved and ("d", "a") not in moved
    share = Counter()
    for (x, _), n in moved.items():
        share[x] += n / 20_000
    assert abs(share["d"] - 3 / 8) < 0.02 and abs(share["a"] - 1 / 8) < 0.02 and "f" not in share


def test_lines_of_many_pages_of_a_site_go(spark):
    pages = [(i, "big", f"Menu\n text {i}\n\nsecond {i % 15}\n menu end ") for i in range(40)]
    pages += [(50 + i, "small", "Menu\nsame") for i in range(5)] + [(60, None, "Menu\nx"), (61, "big", None), (62, "big", "")]
    df = spark.createDataFrame(pages, "page_id long, host string, text string")
    df = df.withColumns({"lines": F.lit(1), "page": F.lit(2), "_host": F.lit("clash"), "_lines": F.lit("clash")})
    assert line_dedup.drop_boilerplate(df, "host").columns == df.columns
    got = {r.page_id: r.text for r in line_dedup.drop_boilerplate(df, "host").collect()}
    assert got[3] == " text 3\n\nsecond 3" and got[50] == "Menu\nsame" and got[60] == "Menu\nx" and got[61] is None and got[62] == ""
    assert len(got) == len(pages)
    assert line_dedup.drop_boilerplate(df.limit(0), "host").count() == 0


def test_small_sites_lose_their_menu_too(spark):
    pages = [(i, f"site {i % 4}", f"Menu\ntext {i}\nby {i // 8}") for i in range(16)] + [(20 + i, "pair", f"Menu\ntext {i}") for i in range(2)]
    df = spark.createDataFrame(pages, "page_id long, host string, text string")
    got = {r.page_id: r.text for r in line_dedup.drop_boilerplate(df, "host").collect()}
    assert got == {i: f"text {i}\nby {i // 8}" for i in range(16)} | {20: "Menu\ntext 0", 21: "Menu\ntext 1"}


def test_copies_of_a_page_keep_their_lines(spark):
    pages = [(i, "site", f"Menu\ntext {i}") for i in range(20)] + [(20 + i, "site", "Menu\nmuch copied\n" + "\n" * i + "to its end") for i in range(15)]
    df = spark.createDataFrame(pages, "page_id long, host string, text string")
    got = {r.page_id: r.text for r in line_dedup.drop_boilerplate(df, "host").collect()}
    assert got[3] == "text 3" and got[20] == "much copied\nto its end" and got[22] == "much copied\n\n\nto its end"


def test_fingerprints_are_equal_for_equal_texts_and_alike_for_edits(spark, docs, texts):
    marks = {r.doc_id: r.f for r in docs.select("doc_id", fingerprints.fingerprint(F.col("text")).alias("f")).collect()}
    for i, a in enumerate(texts):
        for j in range(i):
            assert (marks[i] == marks[j]) == ((a or "") == (texts[j] or ""))
    old = "First line. It has two sentences.\nSecond line here!\n\nOther section. Unchanged."
    pairs = spark.createDataFrame([(old, old.replace("two", "three")), (old, "Nothing alike at all?"), (old, old), ("", None), ("", "x")], "a string, b string")
    like = [r[0] for r in pairs.select(fingerprints.likeness(fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b")))).collect()]
    assert 0.5 < like[0] < 1 and like[1:] == [0, 1, 1, 0]
    before, after = (r[0].split("#")[1].split(";") for r in pairs.limit(1).select(
        F.explode(F.array(fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b"))))).collect())
    assert before[0] != after[0] and before[1] == after[1]


def test_edits_are_located_by_section_and_paragraph(spark):
    old = "One.\nTwo two.\n\nThree.\nFour.\n\nFive."
    edits = {old: [], old.replace("Two two", "Two"): [(0, 1)], "New.\n\n" + old: [(0, 0)], old.replace("Three.\n", ""): [],
             old.replace("Four", "4") + " Six.": [(1, 1), (2, 0)], "": []}
    pairs = spark.createDataFrame([(old, new) for new in edits], "a string, b string")
    places = fingerprints.changed_paragraphs(*(fingerprints.fingerprint(F.col(c)) for c in "ab"))
    assert {r.b: [tuple(p) for p in r.places] for r in pairs.select("b", places.alias("places")).collect()} == edits


def test_mixed_weights_meet_the_limit_and_the_entropy(spark, no_docs):
    rows = [(i, "w " * (i % 9 + 1), None if i % 100 == 0 else "abbcccccccc"[i % 11]) for i in range(6_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("pass", F.lit("clash"))
    size = mixing.token_count(F.col("text"))
    mixed = mixing.mix(docs).cache()
    read = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert len(read) == len(rows) and set(read.values()) == {1, 2}
    assert mixed.where("position < 0 OR position > 1").isEmpty()
    even = mixing.mix(docs, entropy=math.log(4), budget=8_000).groupBy("source").agg(F.sum(size).alias("n")).collect()
    assert len(even) == 4 and all(abs(r.n - 2_000) < 60 for r in even)
    assert mixing.mix(no_docs).count() == 0


def test_edited_checksums(spark, tmp_path, texts):
    from wayfarer.llm import jobs

    spark.createDataFrame([(i * 3, t) for i, t in enumerate(texts)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = by_id(jobs.edited_fingerprints(spark, str(tmp_path)))
    for i, text in enumerate(texts):
        text, after = text or "", texts[(i + 1) % len(texts)] or ""
        edited = text[: len(text) - len(text) // 4] + after[: len(text) // 4]
        assert (got[3 * i].n_chars, got[3 * i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= got[3 * i].near_next <= 1 and (got[3 * i].near_edited == 1 or edited != text)
