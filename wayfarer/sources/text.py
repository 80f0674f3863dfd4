"""Line-oriented text inputs: landed files and the tracker's day folders."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_DAY = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path`` (column ``value``)."""
    return spark.read.text(path)


def read_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line of every text file below ``folder``: the file's path from there, and the line.

    ``folder`` is an absolute path or a URI. Subfolders are read too; files and folders whose
    names begin with ``.`` or ``_`` are not. A line ends at a line feed, a carriage return, or
    both together; empty lines are kept.
    """
    root = re.sub(r"^[A-Za-z][\w+.-]*:(//[^/]*)?", "", folder).rstrip("/") + "/"
    # The path is URL-encoded, but for plus signs, which decoding would turn into spaces.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    lines = spark.read.option("recursiveFileLookup", "true").text(folder)
    return lines.select(F.substr(path, F.instr(path, root) + len(root)).alias("file"), "value")


def check_day(day: str) -> str:
    """Validate a ``yyyy-MM-dd`` day; a malformed day is an error, never replaced by a default."""
    import datetime

    if not isinstance(day, str) or not _DAY.match(day):
        raise ValueError(f"malformed day {day!r}; expected yyyy-MM-dd")
    datetime.date.fromisoformat(day)
    return day


def read_log_day_folder(spark: SparkSession, root: str, day: str) -> DataFrame:
    """Read ``<root>/<day>/`` as text lines; a missing folder raises."""
    check_day(day)
    return spark.read.text(f"{root.rstrip('/')}/{day}")


def lines_of_day(log: DataFrame, day: str, day_col: str = "log_day") -> DataFrame:
    """The lines filed under ``day`` in a log table with a day column; none is an error."""
    check_day(day)
    lines = log.where(F.col(day_col) == F.lit(day)).select("value")
    if not lines.limit(1).count():
        raise FileNotFoundError(f"no log lines filed under day {day}")
    return lines


def landed(lines: DataFrame, folder: str) -> DataFrame:
    """Landed lines of one folder (``file`` starts with ``folder/``), each (file, line_no) once.

    Rows that share (file, line_no) are re-deliveries of the same line.
    """
    return lines.where(F.col("file").startswith(folder.rstrip("/") + "/")).dropDuplicates(["file", "line_no"])


def split_fields(value: Column, sep: str) -> Column:
    """Split text on a literal separator, keeping inner and trailing empty fields."""
    return F.split(value, re.escape(sep), -1)
