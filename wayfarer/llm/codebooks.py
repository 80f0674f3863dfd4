"""Compression of vectors to one short code for each of their parts.

Vectors are cut into consecutive parts, and each part is named by the nearest entry of a
codebook for its position. The codebooks are improved in rounds: every entry moves to the
mean of the parts that it names. Between two rounds many entries do not move. A part whose
own entry stayed keeps its stored distance and is compared with the moved entries alone, as
no other can have come nearer; only parts whose entry moved are compared with all.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.staging import stage
from wayfarer.llm.vectors import integer_vectors, lists, matrix, summed, usual_length, with_columns

SCALE, PARTS, ENTRIES, ROUNDS = 256, 16, 64, 2


@dataclass
class Codebooks:
    """``entries[p]`` holds the entries for part ``p``, one a row; ``cuts`` are the ends of the parts."""

    cuts: list[int]
    entries: list[np.ndarray]

    def parts(self, vectors: np.ndarray) -> list[np.ndarray]:
        return [vectors[:, a:b] for a, b in zip(self.cuts, self.cuts[1:], strict=False)]

    def sha256(self) -> str:
        """Checksum of all components in decimal, by part, entry and position, with commas between."""
        return hashlib.sha256(",".join(str(x) for book in self.entries for x in book.ravel()).encode()).hexdigest()

    def restore(self, codes: np.ndarray) -> np.ndarray:
        """The approximate vectors that rows of codes stand for."""
        return np.concatenate([book[codes[:, p]] for p, book in enumerate(self.entries)], axis=1)


def _apart(part: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``part`` from all ``entries``."""
    return (part * part).sum(1)[:, None] - 2 * part @ entries.T + (entries * entries).sum(1)


def nearest(part: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each row (the first of several) and its squared distance."""
    apart = _apart(part, entries)
    code = apart.argmin(1)
    return code, apart[np.arange(len(part)), code]


def nearest_again(part: np.ndarray, entries: np.ndarray, moved: np.ndarray, code: np.ndarray,
                  error: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``nearest`` after the entries marked in ``moved`` moved, given what it returned before."""
    code, error, active = code.copy(), error.copy(), np.flatnonzero(moved)
    lost, stayed = np.flatnonzero(moved[code]), np.flatnonzero(~moved[code])
    code[lost], error[lost] = nearest(part[lost], entries)
    if len(active) and len(stayed):
        best, least = nearest(part[stayed], entries[active])
        best = active[best]
        won = (least < error[stayed]) | ((least == error[stayed]) & (best < code[stayed]))
        code[stayed[won]], error[stayed[won]] = best[won], least[won]
    return code, error


def _assign(vectors: DataFrame, column: str, books: Codebooks, moved: list[np.ndarray] | None) -> DataFrame:
    def change(batch: pa.RecordBatch) -> list[pa.Array]:
        parts = books.parts(matrix(batch.column(column)))
        if moved is None:
            found = [nearest(p, e) for p, e in zip(parts, books.entries, strict=True)]
        else:
            codes, errors = matrix(batch.column("_codes")), matrix(batch.column("_errors"))
            found = [nearest_again(p, e, m, codes[:, i], errors[:, i])
                     for i, (p, e, m) in enumerate(zip(parts, books.entries, moved, strict=True))]
        return [lists(np.stack([code for code, _ in found], 1).astype(np.int16)), lists(np.stack([error for _, error in found], 1))]

    return stage(with_columns(vectors, "_codes array<smallint>, _errors array<bigint>", change), "vector-codes")


def _means(coded: DataFrame, column: str, books: Codebooks) -> list[np.ndarray]:
    """Each entry's parts averaged and rounded down; an entry without parts stays."""
    sizes = [book.size + len(book) for book in books.entries]
    ends = np.cumsum([0, *sizes]).tolist()

    def add(total: np.ndarray, batch: pa.RecordBatch) -> None:
        codes = matrix(batch.column("_codes"))
        for p, part in enumerate(books.parts(matrix(batch.column(column)))):
            own = total[ends[p] : ends[p + 1]].reshape(-1, part.shape[1] + 1)
            np.add.at(own, codes[:, p], np.concatenate([part, np.ones((len(part), 1), np.int64)], axis=1))

    total, means = summed(coded, ends[-1], add), []
    for p, book in enumerate(books.entries):
        own = total[ends[p] : ends[p + 1]].reshape(len(book), book.shape[1] + 1)
        means.append(np.where(own[:, -1:] > 0, own[:, :-1] // np.maximum(own[:, -1:], 1), book))
    return means


def compress(vectors: DataFrame, key: str = "vec_id", column: str = "v", scale: int = SCALE, parts: int = PARTS,
             entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, Codebooks]:
    """Add code, two hexadecimal digits for each part, and error, the squared distance from what the code stands for.

    Components become floor(scale * x), held to ±2**27. The codebooks start as the parts of the
    ``entries`` (at most 256) vectors with the smallest keys, nulls last and equal keys by their
    vectors. Distances are squared and exact, and ties go to the first entry. Rows go if their
    vector is null, holds a null or non-finite component, or has another length than most. Parts
    differ by one component where the length is not a multiple of ``parts``. Repeated rows all
    stay and all count. Columns named code, error, _codes or _errors are replaced.
    """
    vectors = integer_vectors(vectors.drop("code", "error", "_codes", "_errors"), column, scale)
    size = usual_length(vectors, column)
    vectors = stage(vectors.where(F.size(column) == size), "integer-vectors")
    first = vectors.orderBy(F.col(key).asc_nulls_last(), column).limit(entries).select(column).collect()
    start = np.array([r[0] for r in first], np.int64).reshape(len(first), size)
    books = Codebooks([i * size // parts for i in range(parts + 1)], [])
    books.entries = books.parts(start)
    coded = _assign(vectors, column, books, None)
    for _ in range(rounds):
        old, books = books.entries, Codebooks(books.cuts, _means(coded, column, books))
        coded = _assign(coded, column, books, [(a != b).any(1) for a, b in zip(old, books.entries, strict=True)])
    digits = F.transform("_codes", lambda c: F.lpad(F.lower(F.hex(c.cast("bigint"))), 2, "0"))
    error = F.aggregate("_errors", F.lit(0).cast("bigint"), lambda s, x: s + x)
    return coded.withColumns({"code": F.array_join(digits, ""), "error": error}).drop("_codes", "_errors"), books
