"""Exact search for the vectors with the highest inner products, by a pivot-distance index.

A vector gets one more component that brings all to the same length. The highest inner
product is then the least distance, and distances obey the triangle inequality. The index
keys each vector by its nearest pivot and its distance from it, and cuts the distances of a
pivot into rings. A query visits rings in the order of the least distance they allow. The
rings it visits first give it k scores; after that only rings that can beat the k-th remain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.llm.staging import stage

PIVOTS, RINGS = 16, 8
BLOCK = 2_048


def whole_numbers(vectors: DataFrame, column: str, scale: int = 256) -> DataFrame:
    """Replace each component x by floor(scale * x); vectors that are null or hold a null or non-finite one go."""
    x = F.transform(column, lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(F.col(column).isNotNull() & finite).withColumn(column, F.transform(x, lambda v: F.floor(v * scale).cast("double")))


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _best(scored: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def highest_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the highest inner product with each query: query_id, rank, vec_id, score.

    Both tables hold vec_id and v, an array of whole numbers (as doubles) of one length; rows
    of another length than most take no part. A query's own vec_id is never in its result.
    Ties go to the smaller vec_id. Scores are exact while they stay under 2**53.
    """
    size = vectors.agg(F.mode(F.size("v"))).first()[0] or 0
    vectors = stage(vectors.where(F.size("v") == size).select("vec_id", "v"), "vectors")
    queries = queries.where(F.size("v") == size).select("vec_id", "v")
    squares = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)
    longest = vectors.agg(F.max(squares)).first()[0] or 0.0
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    pivots = np.array([r.v for r in chosen], float).reshape(len(chosen), size)
    own = (pivots * pivots).sum(1)
    lift = np.sqrt(np.maximum(longest - own, 0))

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                v = _matrix(batch.column("v"))
                square = (v * v).sum(1)
                extra = np.sqrt(np.maximum(longest - square, 0))
                apart = np.sqrt(np.maximum(square[:, None] + own - 2 * v @ pivots.T + (extra[:, None] - lift) ** 2, 0))
                nearest = apart.argmin(1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest), pa.array(apart[np.arange(len(v)), nearest])],
                                                 ["vec_id", "v", "pivot", "distance"])

    keyed = stage(vectors.mapInArrow(key, "vec_id long, v array<double>, pivot long, distance double"), "index")
    cuts = keyed.groupBy("pivot").agg(F.percentile_approx("distance", [i / RINGS for i in range(1, RINGS)]).alias("cuts"))
    cuts = stage(cuts, "cuts")  # approximate, so a second computation could cut elsewhere
    ringed = keyed.join(F.broadcast(cuts), "pivot")  # at most PIVOTS rows
    ringed = ringed.withColumn("ring", F.col("pivot") * RINGS + F.size(F.filter("cuts", lambda c: c < F.col("distance")))).drop("cuts")
    rings = ringed.groupBy("ring").agg(F.min("distance").alias("low"), F.max("distance").alias("high"), F.count("vec_id").alias("n"))
    held = rings.orderBy("ring").collect()  # at most PIVOTS * RINGS rows
    names, low, high, count = (np.array([r[c] for r in held]) for c in ("ring", "low", "high", "n"))
    block = F.pmod(F.xxhash64("vec_id"), F.ceil(F.col("n") / BLOCK))
    blocks = (ringed.join(F.broadcast(rings.select("ring", "n")), "ring").groupBy("ring", block.alias("block"))
              .agg(F.collect_list(F.struct("vec_id", "v")).alias("held")))

    def visits(first: bool):
        def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not len(batch) or not len(names):
                    continue
                q = _matrix(batch.column("v"))
                square = (q * q).sum(1)
                apart = np.sqrt(np.maximum(square[:, None] + longest - 2 * q @ pivots.T, 0))[:, names // RINGS]
                least = np.maximum(np.maximum(apart - high, low - apart), 0)
                order = np.argsort(least, axis=1, kind="stable")
                reached = np.cumsum(count[order], axis=1) - count[order]
                early = np.zeros(least.shape, bool)
                np.put_along_axis(early, order, reached < k + 1, 1)
                if first:
                    wanted = early
                else:
                    score = batch.column("least").fill_null(-np.inf).to_numpy(zero_copy_only=False)
                    bound = np.sqrt(np.maximum(square + longest - 2 * score, 0))
                    wanted = ~early & (least <= bound[:, None] * (1 + 1e-9) + 1e-6)
                row, ring = np.nonzero(wanted)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id").take(pa.array(row)), batch.column("v").take(pa.array(row)), pa.array(names[ring])],
                                                 ["vec_id", "v", "ring"])
        return plan

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                asked, held = batch.column("asked")[i].values, batch.column("held")[i].values
                ids, of = held.field("vec_id").to_numpy(), asked.field("vec_id").to_numpy()
                order = np.argsort(ids, kind="stable")
                found = _matrix(asked.field("v")) @ _matrix(held.field("v"))[order].T
                found[of[:, None] == ids[order]] = -np.inf
                top = np.argsort(-found, axis=1, kind="stable")[:, :k]
                value = np.take_along_axis(found, top, 1)
                row, at = np.nonzero(value > -np.inf)
                yield pa.RecordBatch.from_arrays([pa.array(of[row]), pa.array(ids[order][top[row, at]]), pa.array(value[row, at].astype(np.int64))],
                                                 ["query_id", "vec_id", "score"])

    def search(asking: DataFrame, first: bool) -> DataFrame:
        planned = asking.mapInArrow(visits(first), "vec_id long, v array<double>, ring long")
        sizes = planned.groupBy("ring").agg(F.ceil(F.count("ring") / BLOCK).alias("parts"))
        asked = (planned.join(F.broadcast(sizes), "ring").groupBy("ring", F.pmod(F.xxhash64("vec_id"), "parts").alias("part"))
                 .agg(F.collect_list(F.struct("vec_id", "v")).alias("asked")))
        scored = asked.join(blocks, "ring").select("asked", "held").mapInArrow(score, "query_id long, vec_id long, score long")
        return stage(_best(scored, k), "scores")

    early = search(queries, True)
    reached = early.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("least"))
    late = search(queries.join(reached, "vec_id", "left"), False)
    return _best(early.union(late).drop("rank"), k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
