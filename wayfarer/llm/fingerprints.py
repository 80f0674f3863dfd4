"""Document fingerprints: Merkle trees over sections, paragraphs and sentences.

Sections end at blank lines, paragraphs at line ends, and the leaves are sentences or parts
of long ones. A paragraph's digest covers its text, a section's the digests of its paragraphs,
the root's those of the sections. Equal roots mean equal texts, and where two roots differ, the
branches that differ lead to the edit.

A fingerprint reads ``root#section=paragraph:leaf,leaf/paragraph:leaf;section=...`` with the
root as 32, inner digests as 8 and leaves as 6 hexadecimal digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LEAF_CHARACTERS = 48
_LEAF = rf"[^.!?]{{1,{LEAF_CHARACTERS}}}[.!?]*|[.!?]+"


def _paragraph(text: Column) -> Column:
    leaves = F.transform(F.regexp_extract_all(text, F.lit(_LEAF), F.lit(0)), lambda leaf: F.substring(F.hex(F.xxhash64(leaf)), -6, 6))
    return F.struct(F.md5(text.cast("binary")).alias("digest"), F.concat(F.lit(":"), F.array_join(leaves, ",")).alias("below"))


def _parent(children: Column, separator: str, opening: str) -> Column:
    """A node whose digest covers the digests of its children, and the text of the branch below it."""
    shown = F.transform(children, lambda c: F.concat(F.substring(c["digest"], 1, 8), c["below"]))
    return F.struct(F.md5(F.array_join(F.transform(children, lambda c: c["digest"]), "").cast("binary")).alias("digest"),
                    F.concat(F.lit(opening), F.array_join(shown, separator)).alias("below"))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text; a null text has that of an empty one, which has no leaf."""
    sections = F.split(F.coalesce(text, F.lit("")), r"(?<=\n\n)", -1)
    nodes = F.transform(sections, lambda s: _parent(F.transform(F.split(s, r"(?<=\n)", -1), _paragraph), "/", "="))
    return F.transform(F.array(_parent(nodes, ";", "#")), lambda root: F.concat(root["digest"], root["below"]))[0]


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1: the share of distinct leaves that both hold.

    Equal roots are 1. Texts without leaves are alike only to equal ones.
    """
    leaves = lambda c: F.array_distinct(F.regexp_extract_all(c, F.lit("[:,]([0-9A-F]{6})"), F.lit(1)))
    one, other = leaves(a), leaves(b)
    total = F.size(one) + F.size(other)
    return (F.when(F.substring(a, 1, 32) == F.substring(b, 1, 32), 1.0).when(total == 0, 0.0)
            .otherwise(2.0 * F.size(F.array_intersect(one, other)) / total))


def _sections(mark: Column) -> Column:
    """The sections of a fingerprint: number, digest and the texts of their paragraphs' nodes."""
    below = F.split(F.substring(mark, 34, 1 << 30), ";", -1)
    return F.transform(below, lambda s, i: F.struct(i.alias("section"), F.substring(s, 1, 8).alias("digest"),
                                                    F.split(F.substring(s, 10, 1 << 30), "/", -1).alias("paragraphs")))


def changed_paragraphs(old: Column, new: Column) -> Column:
    """The paragraphs in the text of fingerprint ``new`` that the text of ``old`` does not hold.

    Returns an array of (section, paragraph), both counted from 0, the paragraph within its
    section. The trees are compared from the root down, and only sections whose digests are new
    are looked into. A paragraph that only moved does not count; those that were removed are
    found with the arguments swapped. Equal texts give an empty array.
    """
    before, after = _sections(old), _sections(new)
    sections = F.transform(before, lambda s: s["digest"])
    known = F.flatten(F.transform(before, lambda s: F.transform(s["paragraphs"], lambda p: F.substring(p, 1, 8))))
    differing = F.filter(after, lambda s: ~F.array_contains(sections, s["digest"]))
    places = F.flatten(F.transform(differing, lambda s: F.transform(s["paragraphs"], lambda p, i: F.struct(
        s["section"].alias("section"), i.alias("paragraph"), F.substring(p, 1, 8).alias("digest")))))
    changed = F.transform(F.filter(places, lambda p: ~F.array_contains(known, p["digest"])), lambda p: F.struct(p["section"], p["paragraph"]))
    return F.when(F.substring(old, 1, 32) == F.substring(new, 1, 32), F.slice(changed, 1, 0)).otherwise(changed)
