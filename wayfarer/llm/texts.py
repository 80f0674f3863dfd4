"""Words of many texts at once, as numpy arrays over an Arrow text column.

A word is a run of bytes other than space and the control characters 9 to 13. Words are
represented by 64-bit hashes, so texts of any language and length cost a few vector
operations. Helpers here run inside Spark tasks on one slice of a record batch at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_GAP = np.zeros(256, bool)
_GAP[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def powers(n: int, base: int = _BASE) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


@dataclass
class Words:
    """Words of consecutive texts: text ``i`` owns words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``SLICE_BYTES`` of text; a longer text is alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends, begin = np.cumsum(sizes, dtype=np.int64), 0
    while begin < len(sizes):
        base = ends[begin - 1] if begin else 0
        stop = max(begin + 1, int(np.searchsorted(ends, base + SLICE_BYTES, side="right")))
        yield batch.slice(begin, stop - begin)
        begin = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offsets where each begins; a null text has none."""
    texts = pc.fill_null(texts, "")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def words(texts: pa.Array, lower: bool = False, gaps: np.ndarray = _GAP) -> Words:
    """Split texts into hashed words; ``lower`` folds the letters A-Z first, ``gaps`` marks the bytes between words."""
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    gap = gaps[data]
    filled = offsets[:-1] < offsets[1:]
    before, after = np.ones_like(gap), np.ones_like(gap)
    before[1:], after[:-1] = gap[:-1], gap[1:]
    before[offsets[:-1][filled]] = True
    after[offsets[1:][filled] - 1] = True
    start, end = np.flatnonzero(~gap & before), np.flatnonzero(~gap & after) + 1
    size = end - start
    at = np.cumsum(size) - size
    letters = data[~gap]
    place = np.arange(len(letters)) - np.repeat(at, size)
    values = _BYTE[letters] * powers(int(size.max(initial=0)) + 1)[place]
    hashes = mix(np.add.reduceat(values, at) + size.astype(np.uint64)) if len(at) else np.empty(0, np.uint64)
    return Words(hashes, np.searchsorted(start, offsets), start, end, data)


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` consecutive items from each position on (fewer positions than items)."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total, done, part, size = np.zeros(len(hashes), np.uint64), 0, hashes, 1
    while True:
        if length & size:
            total = total[: len(part) - done] + part[done:] * np.uint64(pow(_BASE, done, 1 << 64))
            done += size
        if done == length:
            return mix(total[:n])
        part = part[:-size] + part[size:] * np.uint64(pow(_BASE, size, 1 << 64))
        size *= 2
