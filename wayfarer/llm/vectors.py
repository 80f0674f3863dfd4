"""Vectors of whole numbers in Arrow batches, and sums over all of them.

Whole numbers add up to the same total in any order, so centres computed from them do not
depend on how rows are dealt over machines, nor on tasks that run again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wayfarer.llm.vector_search import whole_numbers

#: Components count as at most this, so that squared distances of 128 components fit 64 bits.
LARGEST = 1 << 27


def integer_vectors(vectors: DataFrame, column: str, scale: int) -> DataFrame:
    """Replace each component x by floor(scale * x), held to ±``LARGEST``.

    Rows whose vector is null or holds a null or non-finite component go.
    """
    held = lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), x)).cast("int")
    return whole_numbers(vectors, column, scale).withColumn(column, F.transform(column, held))


def usual_length(vectors: DataFrame, column: str) -> int:
    """The most common number of components, the smallest of several; 0 without rows."""
    row = vectors.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), "size").first()
    return row["size"] if row else 0


def matrix(lists: pa.Array) -> np.ndarray:
    """The rows of an Arrow list column, all of one length, as 64-bit numbers."""
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(lists), -1)


def lists(rows: np.ndarray) -> pa.Array:
    """The inverse of ``matrix``, keeping the type of the numbers."""
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], pa.array(rows.ravel()))


def with_columns(df: DataFrame, added: str, change: Callable[[pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """Add the columns declared in ``added``, computed a batch at a time; columns of these names are replaced."""
    new = StructType.fromDDL(added)
    kept = [f for f in df.schema if f.name not in new.names]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                columns = [batch.column(f.name) for f in kept]
                yield pa.RecordBatch.from_arrays([*columns, *change(batch)], [*(f.name for f in kept), *new.names])

    return df.mapInArrow(add, StructType([*kept, *new]))


def summed(df: DataFrame, length: int, add: Callable[[np.ndarray, pa.RecordBatch], None]) -> np.ndarray:
    """``length`` whole numbers, each summed over all rows; ``add`` adds a batch to them.

    Every task sends its own sums once, and the driver gets at most ``length`` numbers.
    """

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(length, np.int64)
        for batch in batches:
            if len(batch):
                add(total, batch)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"at": at, "total": total[at]})

    out = np.zeros(length, np.int64)
    for at, total in df.mapInArrow(collect, "at long, total long").groupBy("at").agg(F.sum("total")).collect():
        out[at] = total
    return out
