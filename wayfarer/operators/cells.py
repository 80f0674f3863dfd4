"""Versioned wide-column cells as a long table ``(row_key, family, qualifier, ts, value)``.

Single-cell reads and writes become bulk jobs: a table of mutations goes in and a new
snapshot of the cell table comes out. Names are exact and case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELL = ["row_key", "family", "qualifier"]
_VERSIONS = "array<struct<ts:bigint,value:string>>"


def merge_cells(log: DataFrame) -> DataFrame:
    """One latest put per cell: greatest ts, and at equal ts the later mutation."""
    puts = log.where(F.col("op") == "put").dropDuplicates(["mutation_id"])
    latest = puts.groupBy(*CELL).agg(F.max(F.struct("ts", "mutation_id", "value")).alias("m"))
    return latest.select(*CELL, F.col("m.ts").alias("ts"), F.col("m.value").alias("value"))


def _newest_first(a, b):
    return F.when(a["ts"] > b["ts"], -1).when(a["ts"] < b["ts"], 1).otherwise(0)


def apply_mutations(log: DataFrame, max_versions: int = 3) -> DataFrame:
    """Replay a mutation log in ``mutation_id`` order and return the remaining versions.

    ``put`` adds version ``ts`` (replacing an equal ts) and keeps the newest
    ``max_versions``; ``delete`` removes the newest version present, exposing the one
    before; ``delete_column``, ``delete_family`` and ``delete_row`` remove every version of
    the cell, of the row's family, or of the row present at that moment.

    A wide delete only matters through the last one that covers a cell, so the log is cut
    at that point with joins on small per-cell, per-family and per-row tables. Cells without
    a ``delete`` after it keep their newest puts, found by a top-n per cell however often the
    cell is written. Only the others are folded, in order, with a JVM-side ``aggregate`` over
    at most ``max_versions`` versions of state.
    """
    return _replay(log.dropDuplicates(["mutation_id"]), max_versions)


def _replay(log: DataFrame, max_versions: int) -> DataFrame:
    mutation, op = F.col("mutation_id"), F.col("op")
    marks = (log.where(op.isin("delete", "delete_column")).groupBy(*[F.col(c).alias(f"_{c}") for c in CELL])
             .agg(F.max(F.when(op == "delete_column", mutation)).alias("_r1"), F.max(F.when(op == "delete", mutation)).alias("_last_delete")))
    fam_reset = log.where(F.col("op") == "delete_family").groupBy("row_key", "family").agg(F.max("mutation_id").alias("_r2"))
    row_reset = log.where(F.col("op") == "delete_row").groupBy("row_key").agg(F.max("mutation_id").alias("_r3"))
    ops = log.where(F.col("op").isin("put", "delete"))
    ops = (ops.join(marks, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in CELL], "left").join(fam_reset, ["row_key", "family"], "left")
           .join(row_reset, ["row_key"], "left"))
    cut = F.greatest("_r1", "_r2", "_r3")
    ops = ops.where(cut.isNull() | (mutation > cut))
    folds = F.coalesce(F.col("_last_delete") > F.coalesce(cut, F.col("_last_delete") - 1), F.lit(False))
    newest = ops.where(~folds).groupBy(*CELL, "ts").agg(F.max(F.struct("mutation_id", "value"))["value"].alias("value"))
    newest = with_versions(newest).where(F.col("version") <= max_versions)
    per_cell = ops.where(folds).groupBy(*CELL).agg(
        F.array_sort(F.collect_list(F.struct("mutation_id", "op", "ts", "value"))).alias("_ops"))

    def step(state, x):
        put = F.slice(
            F.array_sort(F.concat(F.array(F.struct(x["ts"].alias("ts"), x["value"].alias("value"))),
                                  F.filter(state, lambda v: v["ts"] != x["ts"])), _newest_first),
            1, max_versions)
        drop_newest = F.filter(state, lambda v, i: i > 0)
        return F.when(x["op"] == "put", put).otherwise(drop_newest)

    final = per_cell.select(*CELL, F.aggregate("_ops", F.array().cast(_VERSIONS), step).alias("_v"))
    cells = final.select(*CELL, F.posexplode("_v").alias("_i", "_c"))
    folded = cells.select(*CELL, F.col("_c.ts").alias("ts"), (F.col("_i") + 1).cast("int").alias("version"),
                          F.col("_c.value").alias("value"))
    return folded.unionByName(newest)


def select_cells(cells: DataFrame, keys: DataFrame | None = None, start: str | None = None, stop: str | None = None,
                 family: str | None = None, qualifier: str | None = None, versions: int = 1) -> DataFrame:
    """Cells by key set (semi join), half-open key range ``[start, stop)`` or full scan.

    ``cells`` carries ``version`` (1 = newest), as returned by :func:`apply_mutations`.
    """
    out = cells
    if keys is not None:
        out = out.join(keys.select("row_key"), "row_key", "left_semi")
    if start is not None:
        out = out.where(F.col("row_key") >= start)
    if stop is not None:
        out = out.where(F.col("row_key") < stop)
    if family is not None:
        out = out.where(F.col("family") == family)
    if qualifier is not None:
        out = out.where(F.col("qualifier") == qualifier)
    return out.where(F.col("version") <= versions)


def with_versions(cells: DataFrame) -> DataFrame:
    """Number the versions of each cell, newest (greatest ts) first."""
    w = Window.partitionBy(*CELL).orderBy(F.desc("ts"))
    return cells.withColumn("version", F.row_number().over(w).cast("int"))


def put_cells(cells: DataFrame, puts: DataFrame, max_versions: int = 1) -> DataFrame:
    """Apply puts to a cell table; keep the newest ``max_versions`` per cell; a put wins equal ts."""
    both = (cells.select(*CELL, "ts", "value", F.lit(0).alias("_new"))
            .unionByName(puts.select(*CELL, "ts", "value", F.lit(1).alias("_new"))))
    w = Window.partitionBy(*CELL, "ts").orderBy(F.desc("_new"))
    dedup = both.withColumn("_k", F.row_number().over(w)).where(F.col("_k") == 1).drop("_k", "_new")
    return with_versions(dedup).where(F.col("version") <= max_versions)


def delete_cells(cells: DataFrame, deletes: DataFrame, max_versions: int = 3) -> DataFrame:
    """Apply deletes (``delete``, ``delete_column``, ``delete_family``, ``delete_row``) to a cell table.

    The cells are taken as puts that happened before the deletes, so deleting the latest
    version exposes the one before it.
    """
    puts = cells.select(F.lit(-(1 << 62)).alias("mutation_id"), *CELL, "ts", F.lit("put").alias("op"), "value")
    dels = deletes.dropDuplicates(["mutation_id"]).select("mutation_id", *CELL, "ts", "op", F.lit(None).cast("string").alias("value"))
    return _replay(puts.unionByName(dels), max_versions)
