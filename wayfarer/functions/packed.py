"""Packed ``k=v|k=v`` breakdown text, to and from maps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wayfarer.functions.values import col_of


def unpack_entries(c: str | Column, entry_sep: str = "|", kv_sep: str = "=") -> Column:
    """Entries of packed text as ``array<struct<key, value>>``.

    Entries without exactly two parts are skipped; for a repeated key the last entry wins.
    """
    parts = F.transform(F.split(col_of(c), "\\" + entry_sep, -1), lambda e: F.split(e, "\\" + kv_sep, -1))
    pairs = F.transform(
        F.filter(parts, lambda p: F.size(p) == 2),
        lambda p: F.struct(p[0].alias("key"), p[1].alias("value")),
    )
    empty = F.array().cast("array<struct<key:string,value:string>>")
    return F.aggregate(pairs, empty,
                       lambda acc, e: F.concat(F.filter(acc, lambda x: x["key"] != e["key"]), F.array(e)))


def unpack_fields(c: str | Column, entry_sep: str = "|", kv_sep: str = "=") -> Column:
    """Packed text as ``map<string,string>`` (last duplicate wins)."""
    return F.map_from_entries(unpack_entries(c, entry_sep, kv_sep))


def pack_entries(entries: str | Column, entry_sep: str = "|", kv_sep: str = "=") -> Column:
    """Join ``array<struct<key, value>>`` as packed text, sorted by key."""
    return F.array_join(
        F.transform(F.array_sort(col_of(entries)), lambda e: F.concat(e["key"], F.lit(kv_sep), e["value"].cast("string"))),
        entry_sep,
    )


def pack_fields(m: str | Column, entry_sep: str = "|", kv_sep: str = "=") -> Column:
    """Join a map as packed text, sorted by key."""
    return pack_entries(F.map_entries(col_of(m)), entry_sep, kv_sep)


def update_fields(m: str | Column, updates: dict[str, str]) -> Column:
    """Change the values of existing keys only; keys not in the map are not added."""
    m = col_of(m)
    upd = F.create_map(*[x for k, v in updates.items() for x in (F.lit(k), F.lit(v))]) if updates else None
    if upd is None:
        return m
    return F.transform_values(m, lambda k, v: F.coalesce(F.element_at(upd, k), v))


def replace_value(c: str | Column, key: str, value: Column, entry_sep: str = "|", kv_sep: str = "=") -> Column:
    """Packed text with ``value`` in the entries of ``key``; everything else stays as it was written.

    The order, repeated and malformed entries are kept, a key that the text lacks is not added,
    and keys match as a whole. Null text stays null.
    """
    entries = F.split(col_of(c), "\\" + entry_sep, -1)

    def changed(entry: Column) -> Column:
        parts = F.split(entry, "\\" + kv_sep, -1)
        return F.when((F.size(parts) == 2) & (parts[0] == key), F.concat(F.lit(key + kv_sep), value)).otherwise(entry)

    return F.array_join(F.transform(entries, changed), entry_sep)
