"""Ordered work within a key (tracks, next and previous rows, running counts).

A key such as a plate or a visitor can hold a large share of all rows, so no operator
here puts a whole key into one task. Rows are split by ``(key, time bucket)``, where the
bucket is the time column truncated to an hour (or another unit) and so is monotone in
the ordering. Each bucket is handled on its own, and the buckets of a key are stitched
together through small per-bucket summaries: ordered text pieces, the first rows of each
bucket, or per-bucket totals.

With ``hot_rows`` set, only keys with more than that many rows are split (found by one
extra partial-aggregated count, the hot list broadcast after a size check) and every
other key forms one bucket. That saves a shuffle when buckets hold many rows each, and
costs a counting pass when they hold few.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "_bucket"
# Largest number of hot keys broadcast to the rows; a longer list is joined by shuffle.
MAX_HOT_KEYS = 100_000


def _with_bucket(df: DataFrame, keys: Sequence[str], time_col: str, bucket: str, hot_rows: int | None) -> DataFrame:
    """Add the bucket column: the truncated time for hot keys, a constant for the rest."""
    split = F.date_trunc(bucket, F.col(time_col))
    if hot_rows is None:
        return df.withColumn(_B, split)
    from wayfarer.operators.joins import broadcast_if_bounded

    hot = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > hot_rows)
           .select(*keys, F.lit(True).alias("_hot")))
    marked = df.join(broadcast_if_bounded(hot, MAX_HOT_KEYS), list(keys), "left")
    return marked.withColumn(_B, F.when(F.col("_hot"), split).otherwise(F.timestamp_seconds(F.lit(0)))).drop("_hot")


def ordered_concat(df: DataFrame, keys: Sequence[str], time_col: str, order_cols: Sequence[str],
                   text: Column, sep: str, out: str = "text", last: Sequence[str] = (),
                   bucket: str = "hour", hot_rows: int | None = None) -> DataFrame:
    """Join ``text`` of each key's rows in (time_col, *order_cols) order into one string.

    Returns ``keys``, ``out`` and, for each column in ``last``, its value on the key's last
    row in that order (as ``last_<col>``). Pieces are built per (key, bucket) and then
    joined in bucket order, so a busy key is spread over many tasks until the final
    concatenation of its pieces.
    """
    order = [time_col, *[c for c in order_cols if c != time_col]]
    b = _with_bucket(df, keys, time_col, bucket, hot_rows)
    sort_key = F.struct(*[F.col(c) for c in order], text.alias("_t"))
    last_key = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(c) for c in last])
    pieces = b.groupBy(*keys, _B).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(sort_key)), lambda s: s["_t"]), sep).alias("_piece"),
        F.max(last_key).alias("_last"),
    )
    whole = pieces.groupBy(*keys).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(_B, "_piece"))), lambda s: s["_piece"]), sep).alias(out),
        F.max("_last").alias("_last"),
    )
    return whole.select(*keys, out, *[F.col("_last")[c].alias(f"last_{c}") for c in last])


def following(df: DataFrame, keys: Sequence[str], time_col: str, order_cols: Sequence[str],
              value_col: str, k: int, out: str = "next_values", reverse: bool = False,
              bucket: str = "hour", hot_rows: int | None = None) -> DataFrame:
    """Add ``out``: the ``value_col`` of the next ``k`` rows of the same key, in order.

    With ``reverse=True`` the rows before are returned instead, nearest first. The array
    is shorter than ``k`` near the end (or start) of a key. Every input row is kept.
    """
    order = [time_col, *[c for c in order_cols if c != time_col]]
    sort = [F.col(c).desc() if reverse else F.col(c).asc() for c in order]
    b = _with_bucket(df, keys, time_col, bucket, hot_rows)
    w = Window.partitionBy(*keys, _B).orderBy(*sort)
    w_all = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    b = (b.withColumn("_pos", F.row_number().over(w))
         .withColumn("_cnt", F.count(F.lit(1)).over(w_all))
         .withColumn("_local", F.array(*[F.lead(value_col, t).over(w) for t in range(1, k + 1)])))
    heads = (b.where(F.col("_pos") <= k).groupBy(*keys, _B)
             .agg(F.array_sort(F.collect_list(F.struct("_pos", F.col(value_col).alias("_v")))).alias("_h"))
             .withColumn("_h", F.transform("_h", lambda s: s["_v"])))
    wk = Window.partitionBy(*keys).orderBy(F.col(_B).desc() if reverse else F.col(_B).asc()).rowsBetween(1, k)
    halo = heads.select(*keys, _B, F.slice(F.flatten(F.collect_list("_h").over(wk)), 1, k).alias("_halo"))
    body = b.where(F.col("_pos") <= F.col("_cnt") - k).withColumn(out, F.col("_local"))
    tail = b.where(F.col("_pos") > F.col("_cnt") - k).join(halo, [*keys, _B], "left")
    remaining = (F.col("_cnt") - F.col("_pos")).cast("int")
    tail = tail.withColumn(
        out,
        F.slice(F.concat(F.slice("_local", 1, remaining), F.coalesce("_halo", F.array().cast(b.schema["_local"].dataType))), 1, k),
    ).drop("_halo")
    cols = [c for c in df.columns] + [out]
    return body.select(*cols).unionByName(tail.select(*cols))


def previous_value(df: DataFrame, keys: Sequence[str], time_col: str, order_cols: Sequence[str],
                   value_col: str, out: str, bucket: str = "hour", hot_rows: int | None = None) -> DataFrame:
    """Add ``out``: ``value_col`` of the previous row of the same key in order (null on the first)."""
    prev = following(df, keys, time_col, order_cols, value_col, 1, out="_prev_values", reverse=True, bucket=bucket,
                     hot_rows=hot_rows)
    return prev.withColumn(out, F.try_element_at("_prev_values", F.lit(1))).drop("_prev_values")


def running_sum(df: DataFrame, keys: Sequence[str], time_col: str, order_cols: Sequence[str],
                value_col: str, out: str, bucket: str = "hour", hot_rows: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value_col`` over the key's rows up to and including this one."""
    order = [time_col, *[c for c in order_cols if c != time_col]]
    b = _with_bucket(df, keys, time_col, bucket, hot_rows)
    w = Window.partitionBy(*keys, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    b = b.withColumn("_local_sum", F.sum(value_col).over(w))
    totals = b.groupBy(*keys, _B).agg(F.sum(value_col).alias("_bucket_sum"))
    wk = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, _B, F.coalesce(F.sum("_bucket_sum").over(wk), F.lit(0)).alias("_offset"))
    joined = b.join(offsets, [*keys, _B])
    return joined.withColumn(out, F.col("_offset") + F.col("_local_sum")).select(*df.columns, out)


def global_rank(df: DataFrame, order: Sequence[Column], out: str = "rank") -> DataFrame:
    """Add ``out``: the 1-based position of each row in one global order.

    The rows are range-partitioned and sorted (a distributed sort), the sorted layout is
    checkpointed so that it is fixed, and each row's position is its partition's offset
    (from per-partition counts, one small row per partition) plus its place within the
    partition. No step moves all rows into one task.
    """
    from wayfarer.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    s = (df.orderBy(*order).withColumn("_pid", F.spark_partition_id())
         .withColumn("_mid", F.monotonically_increasing_id()))
    s = s.checkpoint(eager=True)
    counts = s.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    ranked = s.join(F.broadcast(offsets), "_pid")
    pos = F.col("_off") + (F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)) + 1
    return ranked.withColumn(out, pos.cast("bigint")).drop("_pid", "_mid", "_off")


def latest_before(rows: DataFrame, events: DataFrame, keys: Sequence[str], time_col: str, value_col: str, out: str,
                  bucket: str = "hour") -> DataFrame:
    """Add ``out`` to ``rows``: time and value of the key's last event at or before the row's own time, else null.

    ``events`` holds ``keys``, ``time_col`` and ``value_col``; of several events at one time the least value counts.
    Every row is kept, also one without a key. Only events of keys that ``rows`` hold are ordered. Each time bucket
    is ordered on its own, and the last event of a bucket is handed on to the later buckets of its key.
    """
    wanted = events.join(rows.select(*keys).distinct(), list(keys), "left_semi")
    found = wanted.groupBy(*keys, time_col).agg(F.min(value_col).alias(value_col))
    found = found.select(*keys, time_col, F.struct(time_col, value_col).alias("_event"))
    asked = rows.select(*keys, time_col, F.struct(*rows.columns).alias("_row"))
    both = _with_bucket(found.unionByName(asked, allowMissingColumns=True), keys, time_col, bucket, None)
    so_far = Window.partitionBy(*keys, _B).orderBy(time_col).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    asked = both.withColumn("_here", F.max("_event").over(so_far)).where(F.col("_row").isNotNull())
    earlier = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    handed_on = (both.groupBy(*keys, _B).agg(F.max("_event").alias("_event"))
                 .select(*keys, _B, F.max("_event").over(earlier).alias("_earlier")))
    return asked.join(handed_on, [*keys, _B], "left").select("_row.*", F.coalesce("_here", "_earlier").alias(out))
