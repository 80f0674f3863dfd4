"""Fields of tab-separated text that come back exactly as they were written.

Null is ``\\N``; backslashes, tabs, line feeds and carriage returns inside a field are written
as ``\\\\``, ``\\t``, ``\\n`` and ``\\r``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wayfarer.functions.values import col_of

NULL_FIELD = "\\N"
# Signs that end a field or a line, and how they are written inside a field.
ESCAPES = {"\t": "\\t", "\n": "\\n", "\r": "\\r"}


def escape_field(c: str | Column) -> Column:
    """A value of any type with a text form as one field."""
    text = F.replace(col_of(c).cast("string"), F.lit("\\"), F.lit("\\\\"))
    for sign, written in ESCAPES.items():
        text = F.replace(text, F.lit(sign), F.lit(written))
    return F.coalesce(text, F.lit(NULL_FIELD))


def unescape_field(c: str | Column) -> Column:
    """The text of a field, the inverse of :func:`escape_field`.

    The field is parted at doubled backslashes first, so that what follows one is not taken
    for an escape.
    """
    field = col_of(c)

    def plain(part: Column) -> Column:
        for sign, written in ESCAPES.items():
            part = F.replace(part, F.lit(written), F.lit(sign))
        return part

    text = F.array_join(F.transform(F.split(field, r"\\\\", -1), plain), "\\")
    return F.when(field != NULL_FIELD, text)
