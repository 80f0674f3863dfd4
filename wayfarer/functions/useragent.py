"""Browser and operating-system labels from user-agent text, by an ordered rule list.

Each rule is (label, pattern that must match, pattern whose group 1 is the version).
The first matching rule wins; text that matches no rule gets null labels.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wayfarer.functions.values import col_of, is_blank

# Browser rules in priority order: (name, detection regex, version regex).
BROWSER_RULES = [
    ("Edge", r"Edg(e|A|iOS)?/", r"Edg(?:e|A|iOS)?/([0-9.]+)"),
    ("Opera", r"OPR/|Opera", r"(?:OPR|Version)/([0-9.]+)"),
    ("Firefox", r"Firefox/", r"Firefox/([0-9.]+)"),
    ("Chrome", r"Chrome/", r"Chrome/([0-9.]+)"),
    ("IE", r"MSIE |Trident/", r"(?:MSIE |rv:)([0-9.]+)"),
    ("Mobile Safari", r"Mobile/.*Safari/|Safari/.*Mobile", r"Version/([0-9.]+)"),
    ("Safari", r"Safari/", r"Version/([0-9.]+)"),
]

# Windows NT kernel versions and their product names.
WINDOWS_NAMES = {"10.0": "Windows 10", "6.3": "Windows 8.1", "6.2": "Windows 8", "6.1": "Windows 7",
                 "6.0": "Windows Vista", "5.1": "Windows XP"}

# Operating-system rules in priority order: (family, detection regex, version regex).
OS_RULES = [
    ("Windows", r"Windows NT ", r"Windows NT ([0-9.]+)"),
    ("iOS", r"iPhone|iPad|iPod", r"OS ([0-9_]+)"),
    ("Android", r"Android", r"Android ([0-9.]+)"),
    ("Mac OS X", r"Mac OS X", r"Mac OS X ([0-9_.]+)"),
    ("Linux", r"Linux", None),
]


def _first(rules, ua: Column):
    label = None
    version = None
    for name, detect, ver in rules:
        cond = ua.rlike(detect)
        v = F.regexp_extract(ua, ver, 1) if ver else F.lit("")
        v = F.when(v != "", v)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
        version = F.when(cond, v) if version is None else version.when(cond, v)
    return label, version


def browser_of(ua: str | Column) -> tuple[Column, Column]:
    """(browser, browser version); null for blank text."""
    ua = col_of(ua)
    name, ver = _first(BROWSER_RULES, ua)
    blank = is_blank(ua)
    return F.when(~blank, name), F.when(~blank, ver)


def os_of(ua: str | Column) -> tuple[Column, Column]:
    """(os family, full os name such as ``Windows 10`` or ``Mac OS X 13.4``); null for blank text."""
    ua = col_of(ua)
    family, ver = _first(OS_RULES, ua)
    ver = F.regexp_replace(ver, "_", ".")
    win = F.create_map(*[x for k, v in WINDOWS_NAMES.items() for x in (F.lit(k), F.lit(v))])
    full = (F.when(family == "Windows", F.coalesce(F.element_at(win, ver), F.concat(F.lit("Windows NT "), ver)))
            .when(ver.isNotNull(), F.concat(family, F.lit(" "), ver))
            .otherwise(family))
    blank = is_blank(ua)
    return F.when(~blank, family), F.when(~blank, full)
