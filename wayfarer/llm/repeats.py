"""Removal of long passages that stand more than once in a corpus.

The corpus is seen as a sparse de Bruijn graph. Phrases of ``EDGE`` words are its edges;
each document keeps the edges with the least hash among their neighbours, so that every
window of a repeated passage holds an edge that repeats too. Edges that repeat and always
continue the same way are compacted into paths by joins. The places where documents walk
along a repeated path are then verified window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.staging import stage
from wayfarer.llm.tallies import PACKED, group_count, in_groups, packed, totals, unpacked
from wayfarer.llm.texts import Words, runs, slices, words

WINDOW_WORDS = 35
EDGE = 12


def _owner(w: Words) -> np.ndarray:
    return np.repeat(np.arange(len(w.first) - 1), np.diff(w.first))


def _windows(w: Words, window: int) -> np.ndarray:
    """Which words begin a window that ends in the same text."""
    owner, out = _owner(w), np.zeros(len(w.hashes), bool)
    n = len(owner) - window + 1
    if n > 0:
        out[:n] = owner[:n] == owner[window - 1 :]
    return out


def _slide(best: np.ufunc, x: np.ndarray, size: int) -> np.ndarray:
    """``best`` of each ``size`` consecutive values."""
    done = 1
    while done < size:
        step = min(done, size - done)
        x = best(x[:-step], x[step:])
        done += step
    return x


def _edges(w: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of the phrases that are the least one of some window."""
    begins = _windows(w, window)
    grams, reach = runs(w.hashes, EDGE), window - EDGE + 1
    if not begins.any():
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    least = _slide(np.minimum, grams, reach)
    least = np.where(begins[: len(least)], least, 0)
    edge = np.zeros(reach - 1, np.uint64)
    at = np.flatnonzero(_slide(np.maximum, np.concatenate([edge, least, edge]), reach) == grams)
    return grams[at], at


def graph_edges(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Edges of all documents: edge, the one after it (0 at the end), doc_id, at (its word)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                w = words(part.column("text"))
                edge, at = _edges(w, window)
                owner = _owner(w)[at]
                after = np.append(edge[1:], np.uint64(0)) if len(edge) else edge
                after[:-1][owner[1:] != owner[:-1]] = 0
                yield pa.RecordBatch.from_pydict({"edge": edge.view(np.int64), "next": after.view(np.int64),
                                                  "doc_id": part.column("doc_id").take(pa.array(owner)), "at": at - w.first[owner]})

    return docs.select("doc_id", "text").mapInArrow(cut, "edge long, next long, doc_id long, at long")


def compact(repeated: DataFrame) -> DataFrame:
    """Name the path of each repeated edge (edge, low, high: least and greatest next edge).

    An edge joins the path of the edge before it when that edge always continues to it and no
    other does so. Each round doubles the stretch over which edges know where their path
    begins. A path that closes into a ring has no begin; its edges stay in several parts.
    """
    only = repeated.where("low = high AND low <> 0 AND low <> edge").select(F.col("edge").alias("path"), F.col("low").alias("edge"))
    single = only.groupBy("edge").agg(F.min("path").alias("path"), F.count("path").alias("n")).where("n = 1").drop("n")
    chained = stage(single.join(repeated.select("edge"), "edge", "left_semi"), "paths")
    for _ in range(20):
        before = chained.select(F.col("edge").alias("path"), F.col("path").alias("begin"))
        moved = chained.join(before, "path", "left")
        if moved.where("begin IS NOT NULL").isEmpty():
            break
        chained = stage(moved.select("edge", F.coalesce("begin", "path").alias("path")), "paths")
    return repeated.select("edge").join(chained, "edge", "left").select("edge", F.coalesce("path", "edge").alias("path"))


def repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Where documents walk along repeated paths: doc_id, path, start and stop (words of its first and last edge)."""
    edges = graph_edges(docs, window)
    repeated = stage(edges.groupBy("edge").agg(F.count("at").alias("n"), F.min("next").alias("low"), F.max("next").alias("high"))
                     .where("n > 1").drop("n"), "edges")
    walks = edges.select("edge", "doc_id", "at").join(compact(repeated), "edge")
    return walks.groupBy("doc_id", "path").agg(F.min("at").alias("start"), F.max("at").alias("stop"))


def _covered(first: np.ndarray, last: np.ndarray, size: int) -> np.ndarray:
    """Positions inside any of the ranges ``first`` to ``last`` (exclusive)."""
    change = np.bincount(first, minlength=size + 1) - np.bincount(last, minlength=size + 1)
    return np.cumsum(change)[:size] > 0


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove each word that a repeated run of ``window`` words covers; adds n_words, n_removed.

    A run repeats if the same words also start at another place, in any document. All
    occurrences go, the first included. ``text`` becomes the kept words joined by one space.
    Null texts have no words and become empty; repeated rows repeat each other's passages.
    Other columns are kept; clashing ones are replaced. ``docs`` needs a long doc_id.
    """
    docs = docs.drop("n_words", "n_removed", "_group")
    groups = group_count(docs)
    grouped = in_groups(docs, groups)
    spans = stage(repeated_spans(docs, window).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans")), "spans")
    spans = in_groups(spans, groups)

    def verify(table: pa.Table, found: pa.Table) -> pa.Table:
        keys = np.empty(0, np.uint64)
        if len(table) and len(found):
            w = words(table.column("text").combine_chunks())
            ids = table.column("doc_id").fill_null(-1).to_numpy()
            held = found.column("spans").combine_chunks()
            count = held.value_lengths().to_numpy()
            owner = np.repeat(found.column("doc_id").fill_null(-1).to_numpy(), count)
            order = np.argsort(owner, kind="stable")
            owner = owner[order]
            start, stop = (held.flatten().field(c).to_numpy()[order] for c in ("start", "stop"))
            low, high = np.searchsorted(owner, ids), np.searchsorted(owner, ids, side="right")
            row = np.repeat(np.arange(len(ids)), high - low)
            span = np.arange(len(row)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + np.repeat(low, high - low)
            begin = np.maximum(start[span] - (window - EDGE), 0) + w.first[row]
            candidate = _covered(begin, np.minimum(w.first[row] + stop[span] + 1, w.first[row + 1]), len(w.hashes)) & _windows(w, window)
            keys = runs(w.hashes, window)[np.flatnonzero(candidate)]
        distinct, counts = np.unique(keys, return_counts=True)
        return packed(table.column("_group")[0].as_py() if len(table) else 0, distinct, counts, groups)

    local = grouped.select("_group", "doc_id", "text").groupBy("_group").cogroup(spans.groupBy("_group")).applyInArrow(verify, PACKED)
    repeated = totals(local, least=2)

    def strip(table: pa.Table, repeated: pa.Table) -> pa.Table:
        if not len(table):
            return table.drop(["_group"]).append_column("n_words", pa.array([], pa.int64())).append_column("n_removed", pa.array([], pa.int64()))
        w = words(table.column("text").combine_chunks())
        keys = np.sort(unpacked(repeated)[0])
        begins = np.flatnonzero(_windows(w, window))
        own = runs(w.hashes, window)[begins] if len(begins) else np.empty(0, np.uint64)
        again = begins[keys[np.minimum(np.searchsorted(keys, own), len(keys) - 1)] == own] if len(keys) else begins[:0]
        gone = _covered(again, again + window, len(w.hashes))
        removed = np.add.reduceat(np.append(gone, False), np.minimum(w.first[:-1], len(gone)), dtype=np.int64) * (np.diff(w.first) > 0)
        out = table.drop(["_group"])
        out = out.set_column(out.schema.get_field_index("text"), "text", _joined(w, ~gone))
        return out.append_column("n_words", pa.array(np.diff(w.first))).append_column("n_removed", pa.array(removed))

    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema)
    return (grouped.groupBy("_group").cogroup(repeated.groupBy("_group"))
            .applyInArrow(strip, f"{kept}n_words long, n_removed long"))


def _joined(w: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    owner, size = _owner(w)[kept], (w.end - w.start)[kept]
    gap = np.append(owner[1:] == owner[:-1], False) if len(owner) else np.zeros(0, bool)
    begin = np.cumsum(size + gap) - (size + gap)
    out = np.full(int((size + gap).sum()), 32, np.uint8)
    inside = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)
    out[np.repeat(begin, size) + inside] = w.data[np.repeat(w.start[kept], size) + inside]
    lengths = np.bincount(owner, size + gap, len(w.first) - 1).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.StringArray.from_buffers(len(lengths), pa.py_buffer(offsets), pa.py_buffer(out))
