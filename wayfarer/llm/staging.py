"""Intermediate tables written once to the shared folder, so that lost executors cost no recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wayfarer.session import run_folder


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and return the stored table.

    Later steps read the stored rows: they neither repeat the work behind ``df`` nor see
    other rows if a task runs again.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
