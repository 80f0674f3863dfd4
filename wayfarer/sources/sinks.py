"""Result sinks: delimited text, prefix-routed outputs, task-stamped appends and upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_delimited(df: DataFrame, path: str, sep: str = "\t", mode: str = "overwrite") -> None:
    """Write rows as ``sep``-joined text lines, nulls as empty fields."""
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
    df.select(line.alias("value")).write.mode(mode).text(path)


def write_sorted_delimited(df: DataFrame, path: str, order: list, sep: str = "\t") -> None:
    """Write one globally sorted text output: range-partitioned part files in key order."""
    write_delimited(df.orderBy(*order), path, sep)


def write_by_bucket(df: DataFrame, path: str, bucket_col: str = "bucket", mode: str = "overwrite") -> None:
    """Write each bucket to its own folder ``<path>/<bucket_col>=<n>/``."""
    df.write.mode(mode).partitionBy(bucket_col).parquet(path)


def append_results(df: DataFrame, path: str, task_id: int | None = None) -> None:
    """Append rows to a result table, stamping them with ``task_id`` when given."""
    if task_id is not None:
        df = df.select(F.lit(task_id).cast("bigint").alias("task_id"), *[c for c in df.columns if c != "task_id"])
    df.write.mode("append").parquet(path)


def append_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 500, **props: str) -> None:
    """Append rows to a database table in batches of ``batch_size``."""
    (df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
     .option("batchsize", batch_size).options(**props).save())


def write_folders(df: DataFrame, path: str, column: str, folders: int) -> None:
    """Replace ``path`` with Parquet files in one folder for each of the ``folders`` values of ``column``.

    Each task keeps a file open for every folder, with small row groups. By default Spark sorts all
    rows of a task by ``column`` first, in memory that grows with the task. With more values than
    ``folders``, rows of the further ones are still sorted.
    """
    conf, key = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(key)
    conf.set(key, str(folders))
    try:
        df.write.mode("overwrite").option("parquet.block.size", 16 << 20).partitionBy(column).parquet(path)
    finally:
        conf.set(key, before)
