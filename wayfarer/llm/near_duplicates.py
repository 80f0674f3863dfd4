"""Near-duplicate texts: min-max hashing finds candidates, full shingle sets confirm them.

A text is the set of its runs of a few words (shingles). Each permutation of the shingles
gives two values, the least and the greatest, which agree between two texts with a chance
equal to their similarity. Texts that share a band of values become candidates:

1. Texts with equal sets collapse into one representative.
2. In each band every representative is compared with the smallest one.
3. Connected links form components. Only texts of one band that are still in different
   components are compared with each other, in blocks inside the tasks, so that a large
   group of copies costs one comparison a copy and never all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.staging import stage
from wayfarer.llm.texts import mix, runs, slices, words

PERMUTATIONS = 64
BANDS, BAND_VALUES = 20, 3
BLOCK = 512
_MULTIPLIERS = mix(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, and where each text begins.

    A text with fewer than ``size`` words has its whole sequence as its one shingle; a text
    without words has none.
    """
    w = words(texts, lower=True)
    counts = np.diff(w.first)
    owners, hashes = [], []
    for n in range(1, size + 1):
        runs_n = runs(w.hashes, n)
        owner = np.repeat(np.arange(len(texts)), counts)
        whole = owner[: len(runs_n)] == owner[n - 1 :] if len(runs_n) else np.zeros(0, bool)
        if n < size:
            whole &= counts[owner[: len(runs_n)]] == n
        owners.append(owner[: len(runs_n)][whole])
        hashes.append(runs_n[whole] + np.uint64(size - n))
    owner, value = np.concatenate(owners), np.concatenate(hashes)
    order = np.lexsort((value, owner))
    owner, value = owner[order], value[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return value[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, two hashes of the whole set, and the min-max values (16 bits each)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                value, first = shingles(part.column("text"), size)
                full = first[:-1] < first[1:]
                at = first[:-1][full]
                out = np.zeros((len(part), 2 * PERMUTATIONS), "<u2")
                both = np.zeros((2, len(part)), np.uint64)
                if len(at):
                    for i, multiplier in enumerate(_MULTIPLIERS):
                        x = value * multiplier
                        x ^= x >> np.uint64(32)
                        out[full, 2 * i] = np.minimum.reduceat(x, at) % np.uint64(65521)
                        out[full, 2 * i + 1] = np.maximum.reduceat(x, at) % np.uint64(65521)
                    both[0, full], both[1, full] = np.add.reduceat(mix(value), at), np.bitwise_xor.reduceat(mix(value + np.uint64(1)), at)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"), "n_shingles": np.diff(first), "sum": both[0].view(np.int64),
                    "xor": both[1].view(np.int64), "signature": pa.array([row.tobytes() for row in out], pa.binary())})

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, n_shingles long, sum long, xor long, signature binary")


def _bands() -> Column:
    width = 2 * BAND_VALUES
    return F.explode(F.array(*[F.xxhash64(F.lit(b), F.substring("signature", 1 + width * b, width)) for b in range(BANDS)]))


def components(links: DataFrame) -> DataFrame:
    """Smallest id reachable over ``links`` (a, b), for each linked id but the smallest ones.

    Alternating large-star and small-star steps point every id at the smallest neighbour,
    until all ids of a component point at its smallest one.
    """
    edges = stage(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct(), "links")
    seen = None
    while True:
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stage(small.union(low).distinct(), "links")
        now = edges.agg(F.count("u"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == seen:
            return edges.select(F.col("u").alias("doc_id"), F.col("v").alias("component"))
        seen = now


def _similar(common: np.ndarray | int, a: np.ndarray | int, b: np.ndarray | int, percent: int) -> np.ndarray | bool:
    return 100 * common >= percent * (a + b - common)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y in zip(batch.column("of_a"), batch.column("of_b"), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                good.append(bool(_similar(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y), percent)))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    joined = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("words").alias("of_a")), "a")
              .join(sets.select(F.col("doc_id").alias("b"), F.col("words").alias("of_b")), "b"))
    return joined.mapInArrow(compare, "a long, b long")


def _blocks(members: DataFrame) -> DataFrame:
    """Pairs of blocks of at most about ``BLOCK`` members of one band that has several components."""
    mixed = members.groupBy("band").agg(F.count("doc_id").alias("size"), F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    block = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("size") / BLOCK))
    fields = [c for c in members.columns if c != "band"]
    blocks = (members.join(mixed.select("band", "size"), "band").groupBy("band", block.alias("block"))
              .agg(F.collect_list(F.struct(*fields)).alias("rows")))
    left, right = (blocks.select("band", F.col("block").alias(f"block_{s}"), F.col("rows").alias(s)) for s in "ab")
    return left.join(right, "band").where("block_a <= block_b").select("band", "a", "b", (F.col("block_a") == F.col("block_b")).alias("same"))


def _compare_blocks(members: DataFrame, percent: int, confirm: bool) -> DataFrame:
    """Compare members of a band that are in different components.

    Without ``confirm``: the members (band, doc_id) that have a partner of similar signature.
    With it, members also carry ``words``, and the links (a, b) between full sets result.
    """
    share = percent / 100
    least = share - 4.2 * (share * (1 - share) / (2 * PERMUTATIONS)) ** 0.5

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second = [], []
            for i in range(len(batch)):
                a, b = (batch.column(c)[i].values for c in "ab")
                value = lambda rows, name: rows.field(name).to_numpy(zero_copy_only=False)
                sign = lambda rows: np.frombuffer(b"".join(rows.field("signature").to_pylist()), "<u2").reshape(len(rows), -1)
                sa, sb, na, nb = sign(a), sign(b), value(a, "n_shingles"), value(b, "n_shingles")
                agree = np.zeros((len(a), len(b)), np.int16)
                for k in range(sa.shape[1]):
                    agree += sa[:, k, None] == sb[None, :, k]
                close = (agree >= least * sa.shape[1]) & (value(a, "component")[:, None] != value(b, "component")[None])
                close &= 100 * np.minimum(na[:, None], nb) >= percent * np.maximum(na[:, None], nb)
                if batch.column("same")[i].as_py():
                    close = np.triu(close)
                x, y = np.nonzero(close)
                ids_a, ids_b = value(a, "doc_id"), value(b, "doc_id")
                if not confirm:
                    ids = np.union1d(ids_a[x], ids_b[y])
                    first += [batch.column("band")[i].as_py()] * len(ids)
                    second += ids.tolist()
                    continue
                of_a, of_b = ([np.frombuffer(w, np.uint64) for w in rows.field("words").to_pylist()] for rows in (a, b))
                for p, q in zip(x.tolist(), y.tolist(), strict=True):
                    if _similar(len(np.intersect1d(of_a[p], of_b[q], assume_unique=True)), len(of_a[p]), len(of_b[q]), percent):
                        first.append(int(ids_a[p]))
                        second.append(int(ids_b[q]))
            yield pa.RecordBatch.from_arrays([pa.array(first, pa.int64()), pa.array(second, pa.int64())], names)

    names = ["a", "b"] if confirm else ["band", "doc_id"]
    return _blocks(members).mapInArrow(compare, ", ".join(f"{n} long" for n in names))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group the texts of ``docs`` that are linked by similar sets of ``size``-word shingles.

    Texts are linked when 100 * common shingles >= ``percent`` * all shingles of both. Returns
    one row per row of ``docs``: doc_id, n_shingles, component_id (the smallest doc_id reachable
    over links, itself included) and kept (doc_id is component_id). Null texts and texts
    without words have no shingles and no links. doc_id names a document: rows that repeat one
    are told apart by their text only, and a row with a null doc_id is always kept.
    """
    signed = stage(signatures(docs, size), "signatures")
    equal = ["sum", "xor", "n_shingles"]
    classes = signed.where("n_shingles > 0").groupBy(*equal).agg(F.min_by(F.struct("doc_id", "signature"), "doc_id").alias("one"))
    classes = stage(classes.select(*equal, "one.doc_id", "one.signature").where("doc_id IS NOT NULL"), "classes")

    banded = classes.select("doc_id", _bands().alias("band"))
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("centre"), F.max("doc_id").alias("other")).where("centre <> other")
    members = stage(banded.join(shared.select("band", "centre"), "band"), "bands")
    wanted = members.select("doc_id").distinct()

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                value, first = shingles(part.column("text"), size)
                held = [value[a:b].tobytes() for a, b in zip(first, first[1:], strict=False)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(held, pa.binary())], ["doc_id", "words"])

    sets = stage(docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi").mapInArrow(gather, "doc_id long, words binary"), "shingles")
    star = members.where("doc_id <> centre").select(F.col("centre").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = stage(_confirmed(star, sets, percent).select("a", "b"), "star-links")
    found = components(links)

    placed = (members.select("band", "doc_id").join(found, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
              .join(classes.select("doc_id", "n_shingles", "signature"), "doc_id"))
    placed = stage(placed, "placed")
    close = stage(_compare_blocks(placed, percent, False).distinct(), "close")
    more = _compare_blocks(placed.join(close, ["band", "doc_id"]).join(sets, "doc_id"), percent, True)
    found = components(links.union(more))

    grouped = classes.join(found, "doc_id", "left").select(*equal, F.coalesce("component", "doc_id").alias("component_id"))
    return (signed.join(grouped, equal, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
