"""Mixing of sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent: 1 keeps the natural
shares, 0 makes all sources equal. The exponent is bisected until the weights have a wanted
entropy, or until no source is read more often than allowed. The weights are then realised
within a token budget: a source is read in whole passes, each a fresh random order of its
blocks, and its last pass stops at the block where the source's part of the budget ends.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.llm.staging import stage
from wayfarer.operators.joins import broadcast_if_bounded

BLOCKS = 1024
MOST_PASSES = 2.0


def token_count(text: Column) -> Column:
    """Words of a text plus one for its end, so that even an empty text counts."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\u000b\f\r"))
    return F.when(bare == "", 1).otherwise(F.size(F.split(bare, r"[ \t\n\x0B\f\r]+")) + 1).cast("long")


def _bisect(too_flat: Callable[[float], bool], low: float, high: float, steps: int = 30) -> float:
    """The least exponent between ``low`` and ``high`` that is not too flat."""
    if not too_flat(low):
        return low
    for _ in range(steps):
        middle = (low + high) / 2
        low, high = (middle, high) if too_flat(middle) else (low, middle)
    return high


def exponent_for_passes(totals: DataFrame, most_passes: float) -> float:
    """The flattest exponent under which no source is read over ``most_passes`` times when all are read once."""
    row = totals.agg(F.min("tokens").alias("least"), F.max("tokens").alias("most")).first()
    ratio = row.least / row.most if row.most else 1.0
    return _bisect(lambda a: ratio ** (a - 1) > most_passes, 0.0, 1.0)


def exponent_for_entropy(totals: DataFrame, entropy: float) -> float:
    """The exponent under which the weights have ``entropy`` (in nats); one small job a step."""
    whole = totals.agg(F.sum("tokens")).first()[0] or 1
    share = F.col("tokens") / F.lit(float(whole))

    def too_flat(a: float) -> bool:
        row = totals.agg(F.sum(F.pow(share, F.lit(a))).alias("z"), F.sum(F.pow(share, F.lit(a)) * F.ln(share)).alias("s")).first()
        return row.z is not None and math.log(row.z) - a * row.s / row.z > entropy

    return _bisect(too_flat, 0.0, 16.0, 24)


def _plan(blocks: DataFrame, exponent: float, budget: int | None) -> DataFrame:
    """The readings of each block: _source, _block, and a list of (pass, at, span) with places from 0 to 1."""
    totals = blocks.groupBy("_source").agg(F.sum("tokens").alias("tokens"))
    sums = totals.agg(F.sum(F.pow("tokens", F.lit(exponent))), F.max(F.pow("tokens", F.lit(1 - exponent)))).first()
    rate = (sums[1] if budget is None else budget / sums[0]) if sums[0] else 0.0
    passes = F.round(F.pow("tokens", F.lit(exponent - 1)) * F.lit(float(rate)), 9)
    read = totals.select(F.col("_source").alias("_of"), F.col("tokens").alias("all"), passes.alias("passes"))
    before = (Window.partitionBy("_source", "pass").orderBy(F.xxhash64("_source", "_block", "pass"), "_block")
              .rowsBetween(Window.unboundedPreceding, -1))
    left = F.col("passes") - F.col("pass")
    return (blocks.join(read, F.col("_source").eqNullSafe(F.col("_of")))
            .withColumn("pass", F.explode(F.sequence(F.lit(0), F.floor("passes").cast("int"))))
            .withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
            .where((left >= 1) | (F.col("before") + F.col("tokens") / 2 <= left * F.col("all")))
            .groupBy("_source", "_block")
            .agg(F.collect_list(F.struct("pass", ((F.col("pass") + F.col("before") / F.col("all")) / F.col("passes")).alias("at"),
                                         (F.col("tokens") / F.col("all") / F.col("passes")).alias("span"))).alias("_plan")))


def mix(docs: DataFrame, source: str = "source", key: str = "doc_id", text: str = "text", entropy: float | None = None,
        most_passes: float = MOST_PASSES, budget: int | None = None) -> DataFrame:
    """Repeat rows so that the sources reach their tempered weights; adds pass and position.

    ``pass`` is the reading (from 0) that a row belongs to, ``position`` its place from 0 to 1
    in the mixed stream: sorted by it, every stretch holds the sources in their weights.
    Without ``budget`` (in tokens) the mix is the smallest that reads every row once, so no
    row is lost; with a smaller one, some sources are read in part. A source's tokens meet its
    part of the budget to within half a block, a 1024th of the source. Rows with a null source
    form a source; rows that share a ``key`` share a block. Clashing columns are replaced.
    """
    docs = docs.drop("pass", "position", "_source", "_block", "_plan")
    block = F.pmod(F.xxhash64(key, F.lit("block")), F.lit(BLOCKS))
    blocks = stage(docs.select(F.col(source).alias("_source"), block.alias("_block"), token_count(F.col(text)).alias("tokens"))
                   .groupBy("_source", "_block").agg(F.sum("tokens").alias("tokens")), "mixing-blocks")
    totals = blocks.groupBy("_source").agg(F.sum("tokens").alias("tokens"))
    exponent = exponent_for_passes(totals, most_passes) if entropy is None else exponent_for_entropy(totals, entropy)
    plan = broadcast_if_bounded(stage(_plan(blocks, exponent, budget), "mixing-plan"), 100_000)
    read = docs.join(plan, F.col(source).eqNullSafe(F.col("_source")) & (block == F.col("_block"))).withColumn("_one", F.explode("_plan"))
    jitter = F.pmod(F.xxhash64(key, F.lit("place"), "_one.pass"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    return read.select(*docs.columns, F.col("_one.pass").alias("pass"),
                       F.least(F.lit(1.0), F.col("_one.at") + F.col("_one.span") * jitter).alias("position"))
