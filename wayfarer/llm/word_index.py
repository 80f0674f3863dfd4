"""An FM-index over the words of a shard: finds phrases without scanning the text again.

The text is a sequence of word numbers cut into runs by zeros. Sorting its suffixes makes all
occurrences of a phrase neighbours, and a phrase is searched from its last word to its first
with two rank queries a word. The ranks come from a wavelet tree: one row of bits for each
binary digit of the word numbers. Only every ``SAMPLE``-th position is stored; the others
are found by stepping back through the text to the next stored one.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 16


class Bits:
    """A row of bits that tells how many of the first ``i`` are set."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.concatenate([packed, np.zeros(16 - len(packed) % 8, np.uint8)]).view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])
        self.zeros = len(bits) - int(self.before[-1])

    def rank(self, i: np.ndarray) -> np.ndarray:
        below = (np.uint64(1) << (i & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[i >> 6] + np.bitwise_count(self.words[i >> 6] & below)

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        return ((self.words[i >> 6] >> (i & 63).astype(np.uint64)) & np.uint64(1)).astype(bool)


class WaveletTree:
    """Counts of each number among the first ``i`` of a sequence, through one row of bits a binary digit."""

    def __init__(self, numbers: np.ndarray, digits: int):
        self.levels = []
        for digit in reversed(range(digits)):
            one = (numbers >> digit & 1).astype(bool)
            self.levels.append((digit, Bits(one)))
            numbers = np.concatenate([numbers[~one], numbers[one]])

    def follow(self, number: np.ndarray, i: np.ndarray) -> np.ndarray:
        """Place of ``i`` in the last row of the tree, on the way of ``number``; ranks are differences of these."""
        for digit, bits in self.levels:
            ones = bits.rank(i)
            i = np.where(number >> digit & 1, bits.zeros + ones, i - ones)
        return i

    def read(self, i: np.ndarray) -> np.ndarray:
        """The numbers at the places ``i``."""
        number = np.zeros(len(i), np.int64)
        for digit, bits in self.levels:
            one, ones = bits[i], bits.rank(i)
            number |= one.astype(np.int64) << digit
            i = np.where(one, bits.zeros + ones, i - ones)
        return number


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start of each suffix in sorted order, by doubling the length compared; every zero is a number of its own."""
    n, ends = len(text), np.cumsum(text == 0)
    rank, length = np.where(text == 0, ends - 1, text + ends[-1] - 1), 1
    while True:
        distinct, order, rank = np.unique(rank, return_index=True, return_inverse=True)
        if len(distinct) == n:
            return order
        after = np.zeros(n, np.int64)
        after[: n - length] = rank[length:]
        rank, length = rank * n + after, 2 * length


class WordIndex:
    """Index of a ``text`` of numbers under ``numbers``; runs of words end with a zero, and so does the text."""

    def __init__(self, text: np.ndarray, numbers: int):
        order = suffix_order(text)
        before = text[order - 1]  # the word in front of each sorted suffix; the text's last zero stands before its start
        self.size = len(text)
        self.tree = WaveletTree(before, max(1, (numbers - 1).bit_length()))
        counts = np.bincount(text, minlength=numbers)
        every = np.arange(numbers)
        self.shift = np.cumsum(counts) - counts - self.tree.follow(every, np.zeros(numbers, np.int64))
        stored = (order % SAMPLE == 0) | (before == 0)
        self.stored, self.places = Bits(stored), order[stored]

    def _back(self, word: np.ndarray, i: np.ndarray) -> np.ndarray:
        return self.shift[word] + self.tree.follow(word, i)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last + 1 sorted suffix that begins with each phrase; rows are padded in front with zeros."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        live = np.arange(len(phrases))
        for word in phrases.T[::-1]:
            live = live[word[live] > 0]
            low[live], high[live] = self._back(word[live], low[live]), self._back(word[live], high[live])
            live = live[low[live] < high[live]]
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where in the text the sorted suffixes ``rows`` begin."""
        place, open_, steps = np.zeros(len(rows), np.int64), np.arange(len(rows)), 0
        rows = rows.copy()
        while len(open_):
            at = rows[open_]
            known = self.stored[at]
            place[open_[known]] = self.places[self.stored.rank(at[known])] + steps
            open_, at = open_[~known], at[~known]
            rows[open_] = self._back(self.tree.read(at), at)
            steps += 1
        return place
