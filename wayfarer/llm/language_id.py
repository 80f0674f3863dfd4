"""Language identification by sparse multinomial logistic regression on character n-grams.

Texts become TF-IDF weights of hashed runs of one to three characters, scaled to sum to one.
Training follows the regularised leader (FTRL-proximal) with an elastic-net penalty, which
leaves most weights exactly zero. A temperature fitted on labelled rows that training did not
see turns the class scores into calibrated probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.llm.texts import slices

BITS = 16
BUCKETS = 1 << BITS
#: Most labelled rows that the classifier is fitted on, shared evenly between the languages.
SAMPLE_ROWS = 6_000
DRAWS = 256
UNDETERMINED = "und"
_SCALE = 100.0
_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)


@dataclass
class LanguageModel:
    """``weights[bucket, language]`` with the inverse document frequencies folded in."""

    languages: list[str]
    weights: np.ndarray
    idf: np.ndarray
    temperature: float


def _characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case code points of all texts, each text closed by a space, and where each text begins."""
    lowered = pc.utf8_lower(pc.fill_null(texts, ""))
    sizes = pc.utf8_length(lowered).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    joined = " ".join([*lowered.to_pylist(), ""])
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32), np.concatenate([[0], np.cumsum(sizes)])


def _grams(codes: np.ndarray) -> list[np.ndarray]:
    """Buckets of the runs of one, two and three characters that begin at each place."""
    padded = np.concatenate([codes, np.full(2, 32, np.uint32)])
    out, total = [], np.zeros(len(codes), np.uint32)
    for n, multiplier in enumerate(_MULTIPLIERS):
        total = total * np.uint32(31) + (padded[n : n + len(codes)] + np.uint32(n + 1)) * np.uint32(multiplier)
        out.append(((total ^ (total >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - BITS))
    return out


def _document_frequencies(docs: DataFrame) -> tuple[int, np.ndarray]:
    """Number of texts, and of texts that hold each bucket, over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for part in slices(batch):
                codes, first = _characters(part.column("text"))
                owner = np.repeat(np.arange(len(part), dtype=np.int64), np.diff(first)) << BITS
                held = np.concatenate([np.unique(owner | g) for g in _grams(codes)])
                found += np.bincount(np.unique(held) & (BUCKETS - 1), minlength=BUCKETS)
                rows += len(part)
        buckets = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"bucket": np.append(buckets, -1).astype(np.int32), "texts": np.append(found[buckets], rows)})

    totals = docs.select("text").mapInArrow(count, "bucket int, texts long").groupBy("bucket").agg(F.sum("texts").alias("texts"))
    frequencies, rows = np.zeros(BUCKETS, np.int64), 0
    for bucket, texts in totals.collect():  # at most one row per bucket
        if bucket < 0:
            rows = texts
        else:
            frequencies[bucket] = texts
    return rows, frequencies


def _sample(labelled: DataFrame, rows: int) -> tuple[DataFrame, list[str]]:
    """Up to about ``rows`` labelled texts, as many from each language, drawn by row number.

    A language is drawn in ``DRAWS`` parts, so that no task ranks all rows of one.
    """
    languages = sorted(r[0] for r in labelled.select("lang").distinct().collect())
    quota = max(1, -(-rows // (DRAWS * max(1, len(languages)))))
    drawn = labelled.select("text", "lang", F.xxhash64(F.monotonically_increasing_id()).alias("_draw"))
    drawn = drawn.withColumn("_part", F.pmod("_draw", F.lit(DRAWS)))
    rank = F.row_number().over(Window.partitionBy("lang", "_part").orderBy("_draw"))
    return drawn.withColumn("_rank", rank).where(F.col("_rank") <= quota).select("text", "lang"), languages


def _features(sample: DataFrame) -> list:
    """Bucket numbers and shares of the buckets of each sampled text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                codes, first = _characters(part.column("text"))
                grams = _grams(codes)
                buckets, shares = [], []
                for begin, end in zip(first[:-1], first[1:], strict=True):
                    got, times = np.unique(np.concatenate([g[begin:end] for g in grams]), return_counts=True)
                    buckets.append(got.astype(np.int32))
                    shares.append((times / times.sum()).astype(np.float32))
                yield pa.RecordBatch.from_pydict({
                    "lang": part.column("lang"), "buckets": pa.array([b.tobytes() for b in buckets]),
                    "shares": pa.array([s.tobytes() for s in shares])})

    return sample.mapInArrow(count, "lang string, buckets binary, shares binary").collect()


def _follow_leader(rows: list, classes: int, idf: np.ndarray, passes: int = 4, alpha: float = 1.0, beta: float = 1.0,
                   l1: float = 0.02, l2: float = 0.02) -> np.ndarray:
    """FTRL-proximal with one step size for each weight; an L1 penalty keeps small sums at zero."""
    sums, squares = np.zeros((2, BUCKETS, classes))

    def weights(at: np.ndarray) -> np.ndarray:
        z = sums[at]
        return np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(squares[at])) / alpha + l2))

    order = np.random.default_rng(0)
    for _ in range(passes):
        for k in order.permutation(len(rows)):
            at, share, label = rows[k]
            x, w = share * idf[at] * _SCALE, weights(at)
            score = x @ w
            error = np.exp(score - score.max())
            error /= error.sum()
            error[label] -= 1
            step = x[:, None] * error
            more = squares[at] + step * step
            sums[at] += step - (np.sqrt(more) - np.sqrt(squares[at])) / alpha * w
            squares[at] = more
    return weights(np.arange(BUCKETS))


def _temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores under which the labels are most probable."""
    def loss(t: float) -> float:
        s = scores / t
        top = s.max(1)
        return float(np.mean(top + np.log(np.exp(s - top[:, None]).sum(1)) - s[np.arange(len(s)), labels]))

    return min(np.geomspace(0.05, 20, 120), key=loss) if len(labels) else 1.0


def train(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit a model on columns text and lang; rows with a null in either are not used.

    Document frequencies come from all labelled rows. The weights are fitted on at most
    ``sample_rows`` of them and the temperature on a fifth of those, kept out of the fit.
    Without labelled rows the model knows no language and every text is undetermined.
    """
    labelled = labelled.select("text", "lang").where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sample, languages = _sample(labelled, sample_rows)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.ones(BUCKETS, np.float32), 1.0)
    total, frequencies = _document_frequencies(labelled)
    idf = np.log((1 + total) / (1 + frequencies)) + 1
    number = {lang: i for i, lang in enumerate(languages)}
    rows = [(np.frombuffer(b, np.int32), np.frombuffer(s, np.float32), number[lang]) for lang, b, s in _features(sample)]
    held, kept = rows[::5] if len(rows) >= 50 else [], [r for i, r in enumerate(rows) if i % 5 or len(rows) < 50]
    weights = _follow_leader(kept, len(languages), idf)
    scores = np.array([(s * idf[b] * _SCALE) @ weights[b] for b, s, _ in held])
    temperature = _temperature(scores, np.array([label for *_, label in held]))
    return LanguageModel(languages, (weights * idf[:, None] * _SCALE).astype(np.float32), idf.astype(np.float32), float(temperature))


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred and score, the probability of that language, from the whole ``text``.

    A null text, one without a letter, and any text under a model without languages give
    ``und`` with score 0. All other columns are kept; clashing ones are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)  # BUCKETS x languages weights

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        names = np.array([*m.languages, UNDETERMINED], object)
        for batch in batches:
            for part in slices(batch):
                text = part.column("text")
                best, score = np.full(len(part), len(m.languages)), np.zeros(len(part))
                if m.languages:
                    codes, first = _characters(text)
                    total = np.zeros((len(part), len(m.languages)))
                    for g in _grams(codes):
                        total += np.stack([np.add.reduceat(w[g], first[:-1]) for w in np.ascontiguousarray(m.weights.T)], 1)
                    total /= 3 * np.diff(first)[:, None] * m.temperature
                    chance = np.exp(total - total.max(1, keepdims=True))
                    chance /= chance.sum(1, keepdims=True)
                    lettered = pc.fill_null(pc.match_substring_regex(text, r"\p{L}"), False).to_numpy(zero_copy_only=False)
                    best = np.where(lettered, chance.argmax(1), best)
                    score = np.where(lettered, chance.max(1), 0.0)
                out = [*part.columns, pa.array(names[best], pa.string()), pa.array(score)]
                yield pa.RecordBatch.from_arrays(out, [*part.schema.names, "lang_pred", "score"])

    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema)
    return docs.mapInArrow(classify, f"{kept}lang_pred string, score double")


def fold(column: str, folds: int) -> Column:
    """The fold of a row: the CRC-32 of the column as text, modulo ``folds``; 0 for a null."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % folds, F.lit(0))
