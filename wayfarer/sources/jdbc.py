"""Key-range reads of database tables in parallel slices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc(spark: SparkSession, url: str, table: str, column: str | None = None,
              lo: int | None = None, hi: int | None = None, parts: int = 1, **props: str) -> DataFrame:
    """Read a whole table, or the inclusive key range ``lo <= column <= hi`` in ``parts`` slices.

    The partition bounds only split the scan into slices; the ``between`` filter is what
    restricts rows to the range.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**props)
    if column is None:
        return reader.load()
    df = (reader.option("partitionColumn", column).option("lowerBound", lo).option("upperBound", hi + 1)
          .option("numPartitions", parts).load())
    return df.where(F.col(column).between(lo, hi))


def id_range_slices(df: DataFrame, column: str, lo: int, hi: int, parts: int) -> DataFrame:
    """Rows with ``lo <= column <= hi`` of an already loaded table, as ``parts`` key-range slices."""
    return df.where(F.col(column).between(lo, hi)).repartitionByRange(parts, column)
