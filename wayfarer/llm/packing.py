"""Packing tokenised documents into fixed-length training sequences.

Every document is cut into pieces of at most one sequence. The pieces are dealt into
random groups, and each group is packed on its own by first-fit decreasing: pieces in
order of falling length go to the first sequence with room. A tournament tree over the
room left in each sequence finds that sequence in logarithmic time.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wayfarer.llm.staging import stage
from wayfarer.llm.texts import slices

SEQUENCE_TOKENS = 2048
GROUP_PIECES = 20_000
#: Words whose ids a Python worker remembers; with more, it keeps the half met first.
CACHED_WORDS = 1_000_000
#: Signs that can stand around a word without changing its tokens; an apostrophe can.
PUNCTUATION = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
_encoders: dict[str, WordEncoder] = {}


class WordEncoder:
    """Token ids of texts for vocabularies of lower-case words whose last token is marked.

    Such a tokenizer folds case and never joins tokens over white space, nor over the border
    between letters and other signs. So each distinct word of letters is encoded once and
    remembered as little-endian 32-bit ids. New ones are encoded together, as one text, and
    parted at the marked tokens. A word in punctuation is put together from its parts. A text
    with the opening of a special token, or with the one letter that folding turns into two
    signs, is encoded as it stands.
    """

    def __init__(self, path: str, end_mark: str = "</w>", unsplit: tuple[str, ...] = ("<|", "\u0130")):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.unsplit = Tokenizer.from_file(path), unsplit
        self.normalizer = self.tokenizer.normalizer
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith(end_mark)]] = True
        self.known: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of ``words`` of letters alone; each is one run with one marked token."""
        for at in range(0, len(words), 5000):
            part = words[at : at + 5000]
            text = " ".join(part)
            if text == text.lower() and unicodedata.is_normalized("NFC", text):
                self.tokenizer.normalizer = None  # it would change nothing, at a third of the cost
            ids = self._ids(text)
            self.tokenizer.normalizer = self.normalizer
            ends = (4 * np.flatnonzero(self.last[ids]) + 4).tolist()
            if len(ends) == len(part):
                raw = ids.tobytes()
                self.known.update(zip(part, map(raw.__getitem__, map(slice, [0, *ends], ends)), strict=False))
            else:
                self.known.update((word, self._ids(word).tobytes()) for word in part)

    def _signs(self, signs: str) -> bytes:
        if signs not in self.known:
            self.known[signs] = self._ids(signs).tobytes()
        return self.known[signs]

    def _learn_all(self, new: set[str]) -> None:
        """Remember the ids of ``new`` words, those in punctuation put together from their parts."""
        letters = {word for word in new if word.isalpha()}
        others = [(word, word.strip(PUNCTUATION)) for word in new - letters]
        letters.update(stem for _, stem in others if stem.isalpha())
        self._learn([word for word in letters if word not in self.known])
        for word, stem in others:
            if stem.isalpha() and stem != word:
                before, _, after = word.partition(stem)
                self.known[word] = (self._signs(before) if before else b"") + self.known[stem] + (self._signs(after) if after else b"")
            elif word not in self.known:
                self.known[word] = self._ids(word).tobytes()

    def encode(self, texts: list[str], remembered: int = CACHED_WORDS) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        if len(self.known) > remembered:  # frequent words are met early, so the newest ones go
            for _ in range(len(self.known) - remembered // 2):
                self.known.popitem()
        split = [None if any(u in t for u in self.unsplit) else t.encode().lower().decode().replace("\n", " ").split(" ") for t in texts]
        if new := set().union(*filter(None, split)).difference(self.known):
            self._learn_all(new)
        return [self._ids(t).tobytes() if ws is None else b"".join(map(self.known.__getitem__, ws))
                for t, ws in zip(texts, split, strict=True)]


def document_pieces(docs: DataFrame, tokenizer: str, end_id: int = 1, size: int = SEQUENCE_TOKENS,
                    with_ids: bool = False, keep: tuple[str, ...] = (), vocabulary: int = 1 << 16,
                    remember: bool = True) -> DataFrame:
    """Tokenise ``text`` of every row, add ``end_id`` and cut the ids into pieces of at most ``size``.

    Returns one row per piece: doc_id, start (ids of the document before it), length, ids_crc32
    (of the ids as little-endian unsigned 32-bit numbers), doc_tokens, and with ``with_ids``
    the ids themselves, then the columns of ``docs`` named in ``keep``. Where all ids lie below a
    ``vocabulary`` of at most 65536, ``ids`` is an array<smallint> with those above 32767 wrapped
    around, which halves what is moved between machines; ``pack`` turns it into an array<int>. A
    null or empty text has the end id alone. Repeated rows each give their own pieces. ``tokenizer`` is
    a file every executor can read. With ``remember`` a Python worker keeps the words it has met
    for its next task, about 200 MB; without, it keeps half as many and frees them after each, for jobs with
    other work to follow.
    """
    tail = array("I", [end_id]).tobytes()
    docs = docs.select("doc_id", "text", *keep)
    short, remembered = vocabulary <= 1 << 16, CACHED_WORDS if remember else CACHED_WORDS // 2
    schema = StructType([*StructType.fromDDL(_PIECES + (f", ids array<{'smallint' if short else 'int'}>" if with_ids else "")), *docs.schema[2:]])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _encoders:
            _encoders[tokenizer] = WordEncoder(tokenizer)
        for batch in batches:
            for part in slices(batch):
                rows, owner = [], []
                texts = [t or "" for t in part.column("text").to_pylist()]
                for i, (doc_id, ids) in enumerate(zip(part.column("doc_id").to_pylist(), _encoders[tokenizer].encode(texts, remembered), strict=True)):
                    ids += tail
                    for at in range(0, len(ids), 4 * size):
                        piece = ids[at : at + 4 * size]
                        row = (doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4)
                        owner.append(i)
                        rows.append((*row, np.frombuffer(piece, "<i4").astype(np.int16 if short else np.int32)) if with_ids else row)
                columns = list(zip(*rows, strict=True))
                kinds = [pa.int64()] * 5 + [pa.list_(pa.int16() if short else pa.int32())] * with_ids
                copied = [part.column(name).take(pa.array(owner)) for name in keep]
                yield pa.RecordBatch.from_arrays([*(pa.array(c, k) for c, k in zip(columns, kinds, strict=True)), *copied], schema.names)
        if not remember:
            _encoders[tokenizer].known = {}
            pa.default_memory_pool().release_unused()

    return docs.mapInArrow(cut, schema)


def first_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length, none above ``size``: longest first, each to the first bin with room.

    ``room`` is a tournament tree: the leaves hold the room of the bins, every inner node
    the larger of its two children, so the walk from the root to the first bin that fits
    looks at one node a level.
    """
    n = len(lengths)
    leaves = 1 << max(0, n - 1).bit_length()
    room = [size] * (2 * leaves)
    bins, offsets = np.zeros(n, np.int64), np.zeros(n, np.int64)
    for k in np.argsort(-lengths, kind="stable").tolist():
        need, node = int(lengths[k]), 1
        while node < leaves:
            node *= 2
            if room[node] < need:
                node += 1
        bins[k], offsets[k] = node - leaves, size - room[node]
        room[node] -= need
        while node > 1:
            node //= 2
            best = max(room[2 * node], room[2 * node + 1])
            if room[node] == best:
                break
            room[node] = best
    return bins, offsets


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Place every piece in a sequence of ``size`` tokens: adds sequence_id and offset.

    ``pieces`` needs a column ``length`` of 0 to ``size``; all other columns are kept, but for
    clashing ones named sequence_id or offset, which are replaced. Within a sequence the
    pieces lie one after the other from offset 0. Groups of about ``group_pieces`` rows are
    packed apart from each other, by a random draw for each row that no key can skew; only the
    lengths of a group are packed, and its places joined to the pieces afterwards. A group's
    first sequences hold its longest pieces, so training should read sequences in random order.
    """
    pieces = stage(pieces.drop("sequence_id", "offset").withColumn("_piece", F.monotonically_increasing_id()), "pieces")
    groups = max(1, -(-pieces.count() // group_pieces))
    dealt = pieces.select("_piece", "length", F.pmod(F.xxhash64("_piece"), F.lit(groups)).alias("_group"))

    def place(rows: pa.Table) -> pa.Table:
        bins, offsets = first_fit_decreasing(rows.column("length").to_numpy(), size)
        return pa.table({"_piece": rows.column("_piece"), "sequence_id": (rows.column("_group").to_numpy() << 32) + bins, "offset": offsets})

    placed = dealt.groupBy("_group").applyInArrow(place, "_piece long, sequence_id long, offset long")
    packed = pieces.join(placed, "_piece").drop("_piece")
    if dict(packed.dtypes).get("ids") == "array<smallint>":
        packed = packed.withColumn("ids", F.transform("ids", lambda i: i.cast("int").bitwiseAND(0xFFFF)))
    return packed
