"""Removal of benchmark passages from training documents.

Every run of ten words of a benchmark item is a phrase, and so is a whole shorter item. The
documents are read in shards. Words that no phrase holds only part the text of a shard into
runs; over these runs the shard builds an index that finds all phrases at once. Overlapping
and touching occurrences are merged into spans, which can then be cut out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.staging import stage
from wayfarer.llm.texts import slices, words
from wayfarer.llm.vectors import with_columns
from wayfarer.llm.word_index import WordIndex

PHRASE_WORDS = 10
#: A shard is indexed when it holds so many words of phrases, or at the end of a record batch.
SHARD_WORDS = 2_000_000
#: Phrases sent to the executors at once; a larger benchmark takes several passes.
SENT_PHRASES = 500_000
_ADDED = "n_words bigint, leaks array<struct<first:int,last:int,begin:int,end:int>>, leaked_items array<string>"

_GAPS = np.ones(256, bool)  # words are runs of digits, letters and bytes of characters beyond ASCII
_GAPS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


@dataclass
class Phrases:
    """Distinct phrases as rows of places in ``vocabulary`` plus one, padded in front with zeros.

    ``names[first[p] : first[p + 1]]`` are the items that hold phrase ``p``.
    """

    vocabulary: np.ndarray
    rows: np.ndarray
    first: np.ndarray
    names: np.ndarray


def phrases(benchmark: DataFrame, key: str = "item_id", text: str = "text", length: int = PHRASE_WORDS) -> DataFrame:
    """The phrases of all items, each once an item: item (text) and phrase (hashes of its words)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = words(part.column("text"), lower=True, gaps=_GAPS)
                items, out = [], []
                for i, name in enumerate(part.column("item").to_pylist()):
                    own = found.hashes[found.first[i] : found.first[i + 1]]
                    runs = [own[a : a + length].tobytes() for a in range(max(1, len(own) - length + 1))] if len(own) else []
                    items += [name] * len(runs)
                    out += runs
                yield pa.RecordBatch.from_arrays([pa.array(items, pa.string()), pa.array(out, pa.binary())], ["item", "phrase"])

    named = benchmark.select(F.col(key).cast("string").alias("item"), F.col(text).alias("text")).where("item IS NOT NULL")
    return named.mapInArrow(cut, "item string, phrase binary").distinct()


def _read(table: pa.Table, length: int) -> Phrases:
    """Phrases as collected from at most about ``SENT_PHRASES`` rows."""
    if not len(table):
        return Phrases(np.zeros(1, np.uint64), np.zeros((0, length), np.int64), np.zeros(1, np.int64), np.empty(0, object))
    distinct, number = np.unique(np.array(table.column("phrase").to_pylist(), object), return_inverse=True)
    sizes = np.array([len(p) // 8 for p in distinct], np.int64)
    vocabulary, word = np.unique(np.frombuffer(b"".join(distinct), np.uint64), return_inverse=True)
    rows = np.zeros((len(distinct), length), np.int64)
    rows[np.arange(length) >= length - sizes[:, None]] = word + 1
    order = np.argsort(number, kind="stable")
    return Phrases(vocabulary, rows, np.searchsorted(number[order], np.arange(len(distinct) + 1)),
                   np.array(table.column("item").to_pylist(), object)[order])


def _covered(size: int, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Marks of the places in any span from ``begin`` up to, not including, ``end``."""
    step = np.zeros(size + 1, np.int64)
    np.add.at(step, begin, 1)
    np.add.at(step, end, -1)
    return np.cumsum(step[:-1]) > 0


def _runs(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], marks, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


class _Shard:
    """Documents that are searched together.

    Their words form one sequence with a gap after each document. Only runs of words that
    phrases hold, and long enough for one, go into the index, each with the gap behind it.
    """

    def __init__(self, sought: Phrases):
        self.sought, self.shortest = sought, int((sought.rows > 0).sum(1).min(initial=sought.rows.shape[1]))
        self.parts, self.text, self.place, self.first, self.size, self.indexed = [], [], [], [], 0, 0

    def add(self, part: pa.RecordBatch, text: str) -> None:
        found, known = words(part.column(text), lower=True, gaps=_GAPS), self.sought.vocabulary
        nearest = np.minimum(np.searchsorted(known, found.hashes), len(known) - 1)
        docs = np.arange(len(part))
        sequence = np.zeros(len(found.hashes) + len(part), np.int64)
        sequence[np.arange(len(found.hashes)) + np.repeat(docs, np.diff(found.first))] = np.where(known[nearest] == found.hashes, nearest + 1, 0)
        begin, end = _runs(sequence > 0)
        long = end - begin >= self.shortest
        kept = np.flatnonzero(_covered(len(sequence), begin[long], end[long] + 1))
        self.text.append(sequence[kept])
        self.place.append(kept + self.size)
        self.first.append(found.first[:-1] + docs + self.size)
        self.parts.append((part, text, found.first, found.start, found.end))
        self.size, self.indexed = self.size + len(sequence), self.indexed + len(kept)

    def _search(self) -> tuple[np.ndarray, np.ndarray]:
        """Marks of all places that lie in phrases, and the distinct pairs of a document's and a phrase's number."""
        text, place, first = map(np.concatenate, (self.text, self.place, self.first))
        if not len(text) or not len(self.sought.rows):
            return np.zeros(self.size, bool), np.empty((0, 2), np.int64)
        index = WordIndex(text, len(self.sought.vocabulary) + 1)
        low, high = index.search(self.sought.rows)
        count = high - low
        phrase = np.repeat(np.arange(len(count)), count)
        rows = np.arange(len(phrase)) + np.repeat(low - np.cumsum(count) + count, count)
        begin = place[index.locate(rows)]
        pairs = np.unique((np.searchsorted(first, begin, side="right") - 1) * len(count) + phrase)
        marks = _covered(self.size, begin, begin + (self.sought.rows > 0).sum(1)[phrase])
        return marks, np.stack([pairs // len(count), pairs % len(count)], 1)

    def columns(self) -> Iterator[list[pa.Array]]:
        """The columns of ``_ADDED`` for each part, joined with what earlier passes found."""
        marks, pairs = self._search()
        docs_before = place = 0
        for part, text, first, start, end in self.parts:
            size = len(start) + len(part)
            own, gaps = marks[place : place + size], first[:-1] + np.arange(len(part))
            for gap, spans in zip(gaps.tolist(), part.column("leaks").to_pylist(), strict=True):
                for span in spans or ():
                    own[gap + span["first"] : gap + span["last"] + 1] = True
            begins, ends = _runs(own)
            doc = np.searchsorted(gaps, begins, side="right") - 1
            a, b = begins - doc, ends - doc - 1
            lengths = pc.fill_null(pc.binary_length(part.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            offset = (np.cumsum(lengths) - lengths)[doc]
            fields = [a - first[doc], b - first[doc], start[a] - offset, end[b] - offset]
            spans = pa.StructArray.from_arrays([pa.array(x, pa.int32()) for x in fields], ["first", "last", "begin", "end"])
            items = [set(names or ()) for names in part.column("leaked_items").to_pylist()]
            for of, phrase in pairs[slice(*np.searchsorted(pairs[:, 0], [docs_before, docs_before + len(part)]))].tolist():
                items[of - docs_before].update(self.sought.names[self.sought.first[phrase] : self.sought.first[phrase + 1]])
            yield [pa.array(np.diff(first)), pa.ListArray.from_arrays(np.searchsorted(doc, np.arange(len(part) + 1)).astype(np.int32), spans),
                   pa.array([sorted(names) for names in items], pa.list_(pa.string()))]
            docs_before, place = docs_before + len(part), place + size


def _mark(docs: DataFrame, text: str, sought: Phrases, shard_words: int) -> DataFrame:
    """One pass over the documents: add the occurrences of ``sought`` to the columns of ``_ADDED``."""
    shared = docs.sparkSession.sparkContext.broadcast(sought)  # about SENT_PHRASES phrases at most

    def change(batch: pa.RecordBatch) -> list[pa.Array]:
        done, shard = [], _Shard(shared.value)
        for part in slices(batch, text):
            shard.add(part, text)
            if shard.indexed >= shard_words:
                done += shard.columns()
                shard = _Shard(shared.value)
        done += shard.columns() if shard.parts else []
        return [pa.concat_arrays(column) for column in zip(*done, strict=True)]

    return with_columns(docs, _ADDED, change)


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "item_id", length: int = PHRASE_WORDS,
               shard_words: int = SHARD_WORDS) -> DataFrame:
    """Add n_words, leaks and leaked_items: where a document repeats ``benchmark``, and which of its items.

    ``benchmark`` has the columns ``key`` and text. A phrase is ``length`` consecutive words of an
    item, or the whole of a shorter one. Case of A-Z, white space and ASCII punctuation do not
    count. ``leaks`` holds the merged spans in order: the numbers of the first and last word, and
    the bytes where the span begins and ends (the end is not part of it). ``leaked_items`` holds
    the keys as sorted text. Null and empty texts have no words; such items, and items with a null
    key, leak nowhere. Repeated rows each get their result. Columns with these names are replaced.
    """
    found = stage(phrases(benchmark, key, length=length), "phrases")
    passes = max(1, -(-found.count() // SENT_PHRASES))
    docs = docs.drop("n_words").withColumns({name: F.lit(None).cast(kind) for name, kind in (
        ("leaks", "array<struct<first:int,last:int,begin:int,end:int>>"), ("leaked_items", "array<string>"))})
    for i in range(passes):
        docs = _mark(docs, text, _read(found.where(F.pmod(F.xxhash64("item", "phrase"), F.lit(passes)) == i).toArrow(), length), shard_words)
    return docs


def leaked_words(leaks: Column) -> Column:
    """The number of words in the spans of ``find_leaks``."""
    return F.aggregate(leaks, F.lit(0).cast("bigint"), lambda n, s: n + s["last"] - s["first"] + 1)


def without_leaks(text: Column, leaks: Column) -> Column:
    """``text`` without the spans of ``find_leaks``; all between them stays as it is."""
    data = text.cast("binary")
    begins = F.concat(F.array(F.lit(0)), F.transform(leaks, lambda s: s["end"]))
    ends = F.concat(F.transform(leaks, lambda s: s["begin"]), F.array(F.octet_length(data)))
    kept = F.zip_with(begins, ends, lambda a, b: F.substring(data, a + 1, b - a).cast("string"))
    return F.when(text.isNotNull(), F.array_join(kept, ""))
