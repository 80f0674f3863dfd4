"""Assignment of rows to storage shards by a tree of weighted hash draws.

The tree has regions, racks and shards. At each level every child draws a number from the
row's key and its own name, scaled by the weight below it, and the smallest draw wins. A row
so reaches a shard with a chance in proportion to its weight, and no table of keys is kept.
When a weight changes, draws change only between the children whose weights did: rows move
into the subtree that grew, or out of the one that shrank, and nowhere else.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts that each shard is numbered in, so that no task holds a whole shard.
PARTS = 4096
Tree = Mapping[str, "Tree | float"]


def _weight(tree: Tree | float) -> float:
    return sum(map(_weight, tree.values())) if isinstance(tree, Mapping) else float(tree)


def assign(key: Column, tree: Tree, path: str = "") -> Column:
    """Name of the leaf that ``key`` belongs to; ``tree`` maps names to subtrees or leaf weights.

    Leaves without weight get no rows. Rows with a null key share one leaf.
    """
    names = [name for name, below in tree.items() if _weight(below) > 0]
    if not names:
        raise ValueError("a tree needs a leaf with a weight above zero")
    draws = []
    for name in names:
        # (hash + 0.5) / 2**52 lies strictly between 0 and 1; -ln of it over the weight is an exponential draw
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{path}/{name}")), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
        draws.append(F.struct((-F.ln(uniform) / F.lit(_weight(tree[name]))).alias("draw"), F.lit(name).alias("name")))
    winner = F.least(*draws)["name"] if len(draws) > 1 else F.lit(names[0])
    if not any(isinstance(tree[name], Mapping) for name in names):
        return winner
    out = None
    for name in names:
        below = assign(key, tree[name], f"{path}/{name}") if isinstance(tree[name], Mapping) else F.lit(name)
        out = F.when(winner == name, below) if out is None else out.when(winner == name, below)
    return out


def shard_tree(shards: int, base: int = 8) -> dict:
    """Equal shards, named by number: ``base`` of them in two regions of two racks, each later one a region.

    A shard that is added so enters the draws at the top of the tree, and takes rows only into itself.
    """
    first = [str(i) for i in range(min(base, shards))]
    tree: dict = {}
    for i, name in enumerate(first):
        tree.setdefault(f"region-{i * 2 // base}", {}).setdefault(f"rack-{i * 4 // base}", {})[name] = 1.0
    for i in range(base, shards):
        tree[f"region-{i}"] = {f"rack-{i}": {str(i): 1.0}}
    return tree


def with_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """Add shard, slot and grown_shard (the shard if there were one more) for each row.

    Slots number the rows of a shard from 0 without a gap, in the order of parts of the key's
    hash and then of the key. A part is numbered on its own and begins where the rows of the
    parts before it end. Other columns are kept; clashing ones are replaced. An empty table
    gives an empty table; rows with a null key share one shard, repeated rows get slots of
    their own.
    """
    rows = rows.drop("shard", "slot", "grown_shard", "_part", "_begin")
    placed = rows.withColumns({
        "shard": assign(F.col(key), shard_tree(shards)).cast("int"),
        "_part": F.pmod(F.xxhash64(key, F.lit("part")), F.lit(PARTS)),
    })
    sizes = placed.groupBy("shard", "_part").count()
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select("shard", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_begin"))
    order = Window.partitionBy("shard", "_part").orderBy(key)
    numbered = placed.withColumn("_place", F.row_number().over(order) - 1)
    joined = numbered.join(F.broadcast(begins), ["shard", "_part"])  # at most PARTS rows a shard
    return joined.select(*rows.columns, "shard", (F.col("_begin") + F.col("_place")).alias("slot"),
                         assign(F.col(key), shard_tree(shards + 1)).cast("int").alias("grown_shard"))
