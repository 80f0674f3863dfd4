"""Scores of texts under a log-bilinear language model trained by noise-contrastive estimation.

The most frequent words each have vectors of their own; all others share one unit for each
class of word endings, in which a word has its share of the corpus counts (one more for each
word, and one unseen word a class). The vectors of the two words before a token, each turned
by the matrix of its position, add up to a prediction, which is compared with the vector of
every possible next word. To keep this affordable the units are dealt into groups, about as
many as a group has members: the model predicts the group, then the unit within it. Both
steps are normalised exactly, so the probabilities of all words add up to one.

Training reads every token of the training texts. Tasks train on their own texts, each from
the same weights, and their changes are averaged; this is repeated with further texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.staging import stage
from wayfarer.llm.tallies import PACKED, group_count, in_groups, packed, totals, unpacked
from wayfarer.llm.texts import mix, slices, words

#: Words with vectors of their own: at most so many, each seen so often.
HEAD, HEAD_COUNT = 1 << 14, 5
ENDINGS = 32
#: Numbers in a vector; the last one of an output vector is its bias.
SIZE = 16
NOISE = 32
#: Tokens a step, at most.
BATCH = 1 << 14
#: Parts of the texts, trained on one after the other.
ROUNDS = 3
#: Texts with fewer tokens in all are trained on several times.
LEAST_TOKENS = 2_000_000
RATE = 0.04
_BLOCK = 256
_LOW = np.uint64(ENDINGS - 1)
_END = np.uint64(0x5DEECE66D << 8)
_SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the words of all texts, each text closed by an end token, and where each text begins.

    The low bits of a key are the class of the word's ending.
    """
    w = words(texts, lower=True)
    last = w.data[w.end - 1].astype(np.uint64)
    before = np.where(w.end - w.start > 1, w.data[np.maximum(w.end - 2, 0)], 0).astype(np.uint64)
    keys = (w.hashes & ~_LOW) | (mix(last * np.uint64(256) + before + np.uint64(1)) & _LOW)
    first = w.first + np.arange(len(w.first))
    out = np.full(len(keys) + len(texts), _END)
    out[np.arange(len(keys)) + np.repeat(np.arange(len(texts)), np.diff(w.first))] = keys
    return out, first


@dataclass
class LanguageModel:
    """Units in the order of their groups: group ``g`` owns units ``cut[g]`` to ``cut[g + 1]``.

    ``head`` holds the sorted keys of the frequent words and ``unit`` their units, ``rest`` the
    units of the endings. ``sizes`` are the counts of each unit's words, one more for each word.
    ``weights`` has a row for each unit as context, each unit and each group as a choice, and
    the rows of the matrices of the last position and the one before.
    """

    head: np.ndarray
    unit: np.ndarray
    rest: np.ndarray
    sizes: np.ndarray
    cut: np.ndarray
    tokens: int
    types: int
    weights: np.ndarray | None = None

    def units(self, keys: np.ndarray) -> np.ndarray:
        out = self.rest[(keys & _LOW).astype(np.int64)]
        if len(self.head):
            at = np.minimum(np.searchsorted(self.head, keys), len(self.head) - 1)
            out = np.where(self.head[at] == keys, self.unit[at], out)
        return out

    def triples(self, keys: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Units of each token, of the one before it and of the one before that; an end stands before each text."""
        c = self.units(keys)
        end = self.units(np.array([_END]))[0]
        a, b = np.full_like(c, end), np.full_like(c, end)
        a[1:], b[2:] = c[:-1], c[:-2]
        a[first[:-1]] = end
        b[first[:-1]] = end
        longer = first[:-1][np.diff(first) > 1] + 1
        b[longer] = end
        return np.stack([c, a, b])

    def chances(self) -> tuple[np.ndarray, np.ndarray]:
        """Shares of the groups in the corpus, and of the units in their groups."""
        groups = np.add.reduceat(self.sizes, self.cut[:-1])
        return (groups / groups.sum()).astype(np.float32), (self.sizes / np.repeat(groups, np.diff(self.cut))).astype(np.float32)

    def parts(self, rows: np.ndarray) -> list[np.ndarray]:
        """Contexts, units, groups and the two matrices, as views of ``weights`` or an array of as many rows."""
        n, g = len(self.sizes), len(self.cut) - 1
        return np.split(rows, np.cumsum([n, n, g, SIZE]))

    def untrained(self) -> np.ndarray:
        """Weights that give every unit its share of the corpus after any context."""
        weights = np.zeros((2 * len(self.sizes) + len(self.cut) - 1 + 2 * SIZE, SIZE), np.float32)
        context, unit, group, last, before = self.parts(weights)
        context[:, :-1] = np.random.default_rng(0).normal(0, 0.1, (len(context), SIZE - 1))
        group[:, -1], unit[:, -1] = map(np.log, self.chances())
        last[:], before[:] = np.eye(SIZE), np.eye(SIZE) / 2
        return weights

    def log10_chances(self, triples: np.ndarray) -> np.ndarray:
        """Logarithm of the chance of each first unit of ``triples`` after the other two."""
        context, unit, group, last, before = self.parts(self.weights)
        after, after_next = context @ last, context @ before
        out = np.empty(triples.shape[1])
        order = np.argsort(triples[0].astype(np.uint16), kind="stable")
        ends = np.searchsorted(triples[0][order], self.cut)
        for g in np.flatnonzero(np.diff(ends)):
            for at in range(ends[g], ends[g + 1], 2048):  # scores of so many rows stay in the processor's cache
                rows = order[at : min(at + 2048, ends[g + 1])]
                c, a, b = triples[:, rows]
                x = after[a] + after_next[b]
                x[:, -1] = 1
                out[rows] = _log_share(x @ group.T, g) + _log_share(x @ unit[self.cut[g] : self.cut[g + 1]].T, c - self.cut[g])
        return out / np.log(10)


def _log_share(scores: np.ndarray, chosen: np.ndarray | int) -> np.ndarray:
    """Logarithm of the softmax of each row of ``scores`` at its ``chosen`` column."""
    scores -= scores.max(1, keepdims=True)
    own = scores[np.arange(len(scores)), chosen]
    return own - np.log(np.exp(scores, out=scores).sum(1))


def _contrast(x: np.ndarray, options: np.ndarray, chance: np.ndarray, target: np.ndarray,
              draw: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gradients of telling the ``target`` option of each context in ``x`` from noise drawn by ``chance``.

    Returns those of the contexts, then the options concerned and theirs.
    """
    ends = np.cumsum(chance)
    wrong = np.minimum(np.searchsorted(ends, draw.random(NOISE, np.float32) * ends[-1], side="right"), len(ends) - 1)
    right, noise, shift = options[target], options[wrong], np.log(chance * NOISE)
    g_true = (-1 / (1 + np.exp(np.einsum("ij,ij->i", x, right) - shift[target])))[:, None]
    g_false = 1 / (1 + np.exp(shift[wrong] - x @ noise.T))
    return g_true * right + g_false @ noise, np.concatenate([target, wrong]), np.concatenate([g_true * x, g_false.T @ x])


def _step(weights: np.ndarray, squares: np.ndarray, at: np.ndarray, gradients: np.ndarray) -> None:
    """An Adagrad step with one rate a row; ``at`` names the row of each gradient."""
    order = np.argsort(at.astype(np.uint16), kind="stable")
    at = at[order]
    start = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
    total, at = np.add.reduceat(gradients[order], start, axis=0), at[start]
    squares[at] += np.einsum("ij,ij->i", total, total) / SIZE
    weights[at] -= RATE * total / np.sqrt(squares[at])[:, None]


def _train(model: LanguageModel, weights: np.ndarray, squares: np.ndarray, triples: np.ndarray, draw: np.random.Generator) -> None:
    """Change ``weights`` by noise-contrastive estimation over all ``triples``, in random order."""
    context, unit, group, last, before = model.parts(weights)
    s_context, s_unit, s_group, s_last, s_before = model.parts(squares)
    group_chance, unit_chance = model.chances()
    n, rows = triples.shape[1], np.arange(SIZE)
    for batch in np.array_split(draw.permutation(n), -(-n // min(BATCH, max(2048, 128 * len(group))))):
        batch = batch[np.argsort(triples[0][batch].astype(np.uint16), kind="stable")]
        c, a, b = triples[:, batch]
        of_a, of_b = context[a], context[b]
        x = of_a @ last + of_b @ before
        x[:, -1] = 1
        ends = np.searchsorted(c, model.cut)
        g_x, *of_groups = _contrast(x, group, group_chance, np.repeat(np.arange(len(group)), np.diff(ends)), draw)
        at, of_units = [], []
        for g in np.flatnonzero(np.diff(ends)):
            own, lo, hi = slice(ends[g], ends[g + 1]), model.cut[g], model.cut[g + 1]
            more, chosen, gradients = _contrast(x[own], unit[lo:hi], unit_chance[lo:hi], c[own] - lo, draw)
            g_x[own] += more
            at.append(chosen + lo)
            of_units.append(gradients)
        g_x[:, -1] = 0
        g_last, g_before = of_a.T @ g_x, of_b.T @ g_x
        _step(context, s_context, np.concatenate([a, b]), np.concatenate([g_x @ last.T, g_x @ before.T]))
        _step(group, s_group, *of_groups)
        _step(unit, s_unit, np.concatenate(at), np.concatenate(of_units))
        _step(last, s_last, rows, g_last)
        _step(before, s_before, rows, g_before)


def _fit(training: DataFrame, model: LanguageModel) -> np.ndarray:
    """Weights trained on every token of the texts in ``training``.

    In each round every task trains on its own texts of that round. A row's change is the mean of
    the tasks' changes, weighted by the squared gradients that each task met there.
    """
    weights, squares = model.untrained(), np.ones(2 * len(model.sizes) + len(model.cut) - 1 + 2 * SIZE, np.float32)
    times = -(-LEAST_TOKENS // model.tokens) if model.tokens else 0
    for part in range(ROUNDS if times else 0):
        start = training.sparkSession.sparkContext.broadcast((model, weights, squares))

        def learn(batches: Iterator[pa.RecordBatch], start: Broadcast = start, part: int = part) -> Iterator[pa.RecordBatch]:
            model, before, met = start.value
            weights, squares, draw = before.copy(), met.copy(), np.random.default_rng(part)
            found = (model.triples(*_tokens(piece.column("text"))) for batch in batches for piece in slices(batch))
            if times > 1:  # few tokens, so they can be kept
                found = [np.concatenate(kept, axis=1)] * times if (kept := list(found)) else []
            with np.errstate(over="ignore"):
                for triples in found:
                    _train(model, weights, squares, triples, draw)
            weight = squares - met
            change = (weights - before) * weight[:, None]
            for at in np.flatnonzero(np.add.reduceat(weight, np.arange(0, len(weight), _BLOCK))).tolist():
                own = slice(at * _BLOCK, (at + 1) * _BLOCK)
                yield pa.RecordBatch.from_pydict({"block": [at], "change": [change[own].tobytes()], "weight": [weight[own].tobytes()],
                                                  "squares": [(weight[own] ** 2).tobytes()]})

        def add(table: pa.Table) -> pa.Table:
            sums = {c: [sum(np.frombuffer(x.as_buffer(), np.float32).astype(float) for x in table.column(c)).tobytes()]
                    for c in ("change", "weight", "squares")}
            return pa.table({"block": table.column("block")[:1], **sums})

        schema = "block long, change binary, weight binary, squares binary"
        texts = training.select("text").where(F.monotonically_increasing_id() % ROUNDS == part)
        weights, squares = weights.copy(), squares.copy()
        for r in texts.mapInArrow(learn, schema).groupBy("block").applyInArrow(add, schema).collect():  # as large as the weights
            change, weight, square = (np.frombuffer(x) for x in (r.change, r.weight, r.squares))
            own, weight = slice(r.block * _BLOCK, (r.block + 1) * _BLOCK), np.maximum(weight, 1e-30)
            weights[own] += change.reshape(-1, SIZE) / weight[:, None]
            squares[own] += square / weight
        start.destroy()
    return weights


def _vocabulary(counted: DataFrame) -> LanguageModel:
    """The units and their groups, from the vocabulary rows of the counts.

    Words of like endings lie in the same groups, the frequent ones first.
    """

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, counts = unpacked(pa.Table.from_batches([batch]))
            often = counts >= HEAD_COUNT
            yield pa.RecordBatch.from_pydict({"key": keys[often].view(np.int64), "n": counts[often]})

    def endings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, counts = unpacked(pa.Table.from_batches([batch]))
            at = (keys & _LOW).astype(np.int64)
            yield pa.RecordBatch.from_pydict({
                "ending": np.arange(ENDINGS), "types": np.bincount(at, minlength=ENDINGS),
                "n": np.bincount(at, counts, ENDINGS).astype(np.int64)})

    rows = counted.where("_group = -1").select("keys", "counts")
    top = rows.mapInArrow(heads, "key long, n long").orderBy(F.desc("n"), "key").limit(HEAD).toArrow()
    sums = rows.mapInArrow(endings, "ending long, types long, n long").groupBy("ending").agg(F.sum("types"), F.sum("n")).collect()
    head, often = top.column("key").to_numpy().view(np.uint64), top.column("n").to_numpy() + 1.0
    ending = (head & _LOW).astype(np.int64)
    rest = 1 - np.bincount(ending, often, ENDINGS)
    for at, types, n in sums:
        rest[at] += types + n
    sizes, ending = np.append(often, rest), np.append(ending, np.arange(ENDINGS))
    order = np.lexsort((-sizes, ending))
    unit = np.argsort(order)
    cut = np.linspace(0, len(sizes), int(np.ceil(np.sqrt(len(sizes)))) + 1).astype(np.int64)
    by_key = np.argsort(head)
    return LanguageModel(head[by_key], unit[by_key], unit[len(head):], sizes[order], cut, sum(r[2] for r in sums), sum(r[1] for r in sums))


def score_texts(docs: DataFrame, held_out: str = "held_out") -> DataFrame:
    """Score every whole text with a model trained on the rows where ``held_out`` is false.

    Needs columns doc_id, text and ``held_out``. Returns doc_id, held_out, n_tokens (words and
    one end), n_known (tokens that training texts hold), train_tokens, base_score (log10 of the
    text's probability under add-one word frequencies) and score (the same under the model).
    A null text is an empty one; repeated rows are scored each; an empty table gives no rows.
    Without training texts every ending and every word is equally likely.
    """
    groups = group_count(docs)
    grouped = in_groups(docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text"), groups)

    def local(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        keys, first = _tokens(table.column("text").combine_chunks())
        trained = np.repeat(~table.column("held_out").to_numpy().astype(bool), np.diff(first))
        distinct, place = np.unique(keys, return_inverse=True)
        return packed(table.column("_group")[0].as_py(), distinct, np.bincount(place, trained, len(distinct)), groups)

    counted = stage(totals(grouped.groupBy("_group").applyInArrow(local, PACKED), all_keys=True), "word-counts")
    model = _vocabulary(counted)
    model.weights = _fit(docs.where(~F.coalesce(held_out, F.lit(False))), model)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(table: pa.Table, counts: pa.Table) -> pa.Table:
        m = shared.value
        table = table.combine_chunks()
        keys, first = _tokens(table.column("text").combine_chunks())
        known, times = unpacked(counts)
        order = np.argsort(known)
        known, times = np.append(known[order], np.uint64(2**64 - 1)), np.append(times[order], 0)
        at = np.searchsorted(known, keys)
        c = np.where(known[at] == keys, times[at], 0)
        triples = m.triples(keys, first)
        own = np.log10(c + 1.0)
        model_score = m.log10_chances(triples) + own - np.log10(m.sizes)[triples[0]]
        n = np.diff(first)
        add = lambda x: np.add.reduceat(x, first[:-1])
        return pa.Table.from_pydict({
            "doc_id": table.column("doc_id"), "held_out": table.column("held_out"), "n_tokens": n,
            "n_known": add((c > 0).astype(np.int64)), "train_tokens": np.full(len(n), m.tokens),
            "base_score": add(own) - n * np.log10(m.tokens + m.types + 1), "score": add(model_score)})

    def score_group(table: pa.Table, counts: pa.Table) -> pa.Table:
        if len(table):
            return score(table, counts)
        kinds = [pa.int64(), pa.bool_(), *[pa.int64()] * 3, *[pa.float64()] * 2]
        names = [c.split()[0] for c in _SCORES.split(", ")]
        return pa.Table.from_arrays([pa.array([], k) for k in kinds], names)

    return (grouped.groupBy("_group").cogroup(counted.where("_group >= 0").groupBy("_group"))
            .applyInArrow(score_group, _SCORES))
