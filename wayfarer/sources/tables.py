"""Named Parquet tables under a root folder, and the catalog helpers the jobs use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wayfarer.functions.delimited import escape_field, unescape_field
from wayfarer.session import run_folder


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below ``spark.checkpoint.dir`` and return the stored rows, for use in several plans."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet table at ``path`` (overwrite replaces it, append adds rows)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def save_named_table(df: DataFrame, name: str, mode: str = "overwrite") -> None:
    """Create or replace a catalog table; ``name`` may carry a database prefix."""
    spark = df.sparkSession
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.', 1)[0]}")
    df.write.mode(mode).saveAsTable(name)


def read_named_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name)


def load_delimited(spark: SparkSession, path: str, schema: str, table: str, location: str | None = None) -> DataFrame:
    """Replace catalog table ``table`` with the rows of tab-separated text, as :func:`write_table_text` writes it.

    A short row gives nulls for its missing fields, and so does a field that does not fit its type.
    """
    fields = F.split("value", "\t", -1)
    columns = [unescape_field(F.get(fields, F.lit(i))).try_cast(f.dataType).alias(f.name)
               for i, f in enumerate(StructType.fromDDL(schema))]
    writer = spark.read.option("lineSep", "\n").text(path).select(*columns).write.mode("overwrite")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(table)
    return spark.table(table)


def write_table_text(df: DataFrame, path: str) -> None:
    """Write rows as tab-separated text without a header; nulls, tabs, line ends and fractions of seconds survive."""
    df.select(F.concat_ws("\t", *[escape_field(F.col(c)) for c in df.columns]).alias("value")).write.mode("overwrite").text(path)
