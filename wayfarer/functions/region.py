"""Country, province and city from Chinese place text of address ranges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wayfarer.functions.values import col_of

COUNTRY = "中国"
UNKNOWN = "unknown"
# Municipalities whose districts or counties stand in for the city.
MUNICIPALITIES = ["北京市", "上海市", "天津市", "重庆市"]
# Special administrative regions by the prefix that names them.
SARS = {"香港": "香港特别行政区", "澳门": "澳门特别行政区"}
LAN = "局域网"
LAN_PROVINCE = "上海市"


def _through(text: Column, mark: str) -> Column:
    """Text from the start through the first ``mark``."""
    return F.concat(F.substring_index(text, mark, 1), F.lit(mark))


def _after(text: Column, mark: str) -> Column:
    """Text after the first ``mark``."""
    return text.substr(F.instr(text, mark) + F.lit(len(mark)), F.length(text))


def _city_through(rest: Column, pattern: str) -> Column:
    city = F.regexp_extract(rest, "^(.*?" + pattern + ")", 1)
    return F.when(city != "", city).otherwise(F.lit(UNKNOWN))


def place_parts(location: str | Column, lan_province: str = LAN_PROVINCE) -> tuple[Column, Column, Column]:
    """(country, province, city) of place text; text of no known shape gives ``unknown`` thrice."""
    t = col_of(location)
    rules = [
        (t.contains("省"), _through(t, "省"), _city_through(_after(t, "省"), "市")),
        (t.contains("自治区"), _through(t, "自治区"), _city_through(_after(t, "自治区"), "市")),
    ]
    for m in MUNICIPALITIES:
        rules.append((t.startswith(m), F.lit(m), _city_through(t.substr(F.lit(len(m) + 1), F.length(t)), "[区县]")))
    for prefix, name in SARS.items():
        rules.append((t.startswith(prefix), F.lit(name), F.lit(UNKNOWN)))
    rules.append((t.contains(LAN), F.lit(lan_province), F.lit(UNKNOWN)))
    country = province = city = None
    for cond, p, c in rules:
        if province is None:
            country, province, city = F.when(cond, F.lit(COUNTRY)), F.when(cond, p), F.when(cond, c)
        else:
            country, province, city = country.when(cond, F.lit(COUNTRY)), province.when(cond, p), city.when(cond, c)
    unknown = F.lit(UNKNOWN)
    return country.otherwise(unknown), province.otherwise(unknown), city.otherwise(unknown)
