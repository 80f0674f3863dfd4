"""Corpus-wide counts of 64-bit keys (hashes of words or phrases) without one row per key.

Documents are dealt into groups. Each group counts its own keys and sends them as packed
arrays, cut by the leading bits of the key. The counts of one cut are added up in one task
and go back to the groups that hold the keys. A key however frequent is sent once a group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_DOCUMENTS = 1_000
PACKED = "_group long, part int, keys binary, counts binary"
_SCHEMA = pa.schema([("_group", pa.int64()), ("part", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])


def group_count(docs: DataFrame) -> int:
    """Number of groups of about ``GROUP_DOCUMENTS`` rows each."""
    return max(1, docs.count() // GROUP_DOCUMENTS)


def in_groups(docs: DataFrame, groups: int, key: str = "doc_id") -> DataFrame:
    """Add ``_group``: the group, of ``groups``, of the rows with this key."""
    return docs.withColumn("_group", F.pmod(F.xxhash64(key), F.lit(groups)))


def packed(group: int, keys: np.ndarray, counts: np.ndarray, groups: int) -> pa.Table:
    """Rows of ``PACKED`` for one group's sorted distinct ``keys``; there is a cut for every four groups."""
    bits = (groups // 4).bit_length()
    part = (keys >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)
    held = np.unique(part)
    cut = [*np.searchsorted(part, held).tolist(), len(keys)]
    counts = counts.astype("<u4")
    return pa.Table.from_arrays([
        pa.array([group] * len(held), pa.int64()), pa.array(held, pa.int32()),
        pa.array([keys[a:b].tobytes() for a, b in zip(cut, cut[1:], strict=False)], pa.binary()),
        pa.array([counts[a:b].tobytes() for a, b in zip(cut, cut[1:], strict=False)], pa.binary())], schema=_SCHEMA)


def unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All keys and counts in ``table``, in the order of its rows."""
    keys, counts = (b"".join(table.column(c).to_pylist()) for c in ("keys", "counts"))
    return np.frombuffer(keys, np.uint64), np.frombuffer(counts, "<i8" if len(counts) == len(keys) else "<u4")


def totals(local: DataFrame, least: int = 1, all_keys: bool = False) -> DataFrame:
    """Add up the counts of all groups and hand them back (as 64-bit numbers) to each group.

    Keys whose total is under ``least`` are left out. With ``all_keys``, every cut also gives
    one row of group -1 with each of its keys once: together these are the vocabulary.
    """

    def add(table: pa.Table) -> pa.Table:
        keys, counts = unpacked(table)
        distinct, place = np.unique(keys, return_inverse=True)
        total = np.zeros(len(distinct), np.int64)
        np.add.at(total, place, counts.astype(np.int64))
        sizes = [len(k) // 8 for k in table.column("keys").to_pylist()]
        ends = np.cumsum([0, *sizes]).tolist()
        rows = [(g, place[a:b]) for g, a, b in zip(table.column("_group").to_pylist(), ends, ends[1:], strict=False)]
        if all_keys:
            rows.append((-1, np.arange(len(distinct))))
        rows = [(g, at[total[at] >= least]) for g, at in rows]
        part = table.column("part")[0].as_py()
        return pa.Table.from_arrays([
            pa.array([g for g, _ in rows], pa.int64()), pa.array([part] * len(rows), pa.int32()),
            pa.array([distinct[at].tobytes() for _, at in rows], pa.binary()),
            pa.array([total[at].tobytes() for _, at in rows], pa.binary())], schema=_SCHEMA)

    return local.groupBy("part").applyInArrow(add, PACKED)
