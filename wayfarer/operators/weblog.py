"""Tracker log ETL: raw beacon lines to the stored event table, with enrichment.

A raw line is ``ip^Aseconds.millis^Ahost^A/log.gif?k=v&...`` where ``^A`` is the
two-character text. Every step is a whole-table job made of native expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.network import ip_to_number, number_to_ip, url_host
from wayfarer.functions.region import place_parts
from wayfarer.functions.useragent import browser_of, os_of
from wayfarer.functions.values import DECIMAL_2, EPOCH_SECONDS, WHOLE_NUMBER, is_blank, strip
from wayfarer.operators.joins import broadcast_if_bounded
from wayfarer.operators.sequence import latest_before, previous_value, running_sum

FIELD_SEP = r"\^A"
# Event names the tracker sends: launch, page view, charge request, charge success, charge refund, custom event.
EVENT_NAMES = ["e_l", "e_pv", "e_crt", "e_cs", "e_cr", "e_e"]
# Query keys that would shadow the server's own fields; the server fields win.
SERVER_FIELDS = ["ip", "s_time"]
# Parameters stored as columns of the event table.
EVENT_PARAMS = ["en", "ver", "pl", "sdk", "u_ud", "u_mid", "u_sd", "c_time", "l", "b_rst", "p_url", "p_ref", "tt",
                "oid", "on", "cua", "cut", "pt", "ca", "ac", "du"]
ROW_KEY_MOD = 100000000


def _strip(c: Column) -> Column:
    return strip(c)


def split_access_lines(lines: DataFrame) -> DataFrame:
    """Every line with its fields and a ``parsed`` flag (kept lines are those with parsed = true).

    A line parses when, trimmed and split on ``^A``, it has exactly 4 fields, the fourth
    holds ``?`` and the trimmed second is decimal epoch seconds.
    """
    t = lines.withColumn("_trimmed", _strip(F.col("value")))
    f = F.split(F.col("_trimmed"), FIELD_SEP, -1)
    t = t.withColumn("_f", f)
    secs = _strip(F.col("_f")[1])
    ok = (F.size("_f") == 4) & F.col("_f")[3].contains("?") & secs.rlike(EPOCH_SECONDS)
    millis = F.floor(secs.try_cast("decimal(38,9)") * 1000).cast("bigint")
    query_text = F.col("_f")[3]
    return t.select(
        *lines.columns, "_trimmed",
        F.coalesce(ok, F.lit(False)).alias("parsed"),
        F.when(ok, _strip(F.col("_f")[0])).alias("ip"),
        F.when(ok, F.timestamp_millis(millis)).alias("s_time"),
        F.when(ok, F.col("_f")[2]).alias("host"),
        F.when(ok, query_text.substr(F.instr(query_text, "?") + 1, F.length(query_text))).alias("query"),
    )


def parse_access_log(lines: DataFrame) -> DataFrame:
    """Kept lines as ``ip, s_time, host, query`` (plus the input's other columns)."""
    return split_access_lines(lines).where("parsed").drop("parsed", "_trimmed", "value")


def with_decoded_query(df: DataFrame, query: str = "query", out: str = "params") -> DataFrame:
    """Add ``out``: the query text as ``map<string,string>``.

    Pieces are split on ``&``; a piece needs ``=``; the key is not decoded, the value is
    URL-decoded as UTF-8. Undecodable values, blank keys and blank values are skipped, the
    last valid piece of a repeated key wins, and the server's own field names are dropped.
    The decoded pairs are projected once before the last-wins step reads them.
    """
    pieces = F.filter(F.split(F.col(query), "&", -1), lambda p: F.instr(p, "=") > 0)
    pairs = F.transform(pieces, lambda p: F.struct(
        F.substring_index(p, "=", 1).alias("k"),
        F.try_url_decode(p.substr(F.instr(p, "=") + 1, F.length(p))).alias("v")))
    valid = F.filter(pairs, lambda e: e["v"].isNotNull() & ~is_blank(e["k"]) & ~is_blank(e["v"])
                     & ~e["k"].isin(*SERVER_FIELDS))
    staged = df.withColumn("_pairs", valid)
    return staged.withColumn(out, last_wins_map(F.col("_pairs"))).drop("_pairs")


def last_wins_map(entries: Column) -> Column:
    """``array<struct<k, v>>`` as a map in which the last entry of a repeated key wins.

    Lines without a repeated key take the entries as they are; only the others go
    through a fold that keeps the last entry of each key.
    """
    keys = F.transform(entries, lambda e: e["k"])
    empty = F.array().cast("array<struct<k:string,v:string>>")
    folded = F.aggregate(entries, empty, lambda acc, e: F.concat(F.filter(acc, lambda x: x["k"] != e["k"]), F.array(e)))
    return F.when(F.size(F.array_distinct(keys)) == F.size(entries), F.map_from_entries(entries)).otherwise(
        F.map_from_entries(folded))


def decode_params(parsed: DataFrame) -> DataFrame:
    """Parsed lines with their decoded ``params`` map."""
    return with_decoded_query(parsed)


def param_value(query: str | Column, key: str) -> Column:
    """The decoded value of one parameter by the rules of :func:`with_decoded_query`.

    Only the pieces of that key are decoded, which is far cheaper than the whole map.
    """
    q = F.col(query) if isinstance(query, str) else query
    prefix = key + "="
    pieces = F.filter(F.split(q, "&", -1), lambda p: p.startswith(prefix))
    values = F.filter(F.transform(pieces, lambda p: F.try_url_decode(p.substr(F.lit(len(prefix) + 1), F.length(p)))),
                      lambda v: v.isNotNull() & ~is_blank(v))
    return F.try_element_at(values, F.lit(-1))


def event_name(query: str | Column) -> Column:
    return param_value(query, "en")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``status``: ``unparsed``, ``unknown_event`` or ``valid``, and its params.

    The status needs only the event name, so it is computed from the ``en`` pieces alone;
    a filter on it then never has to evaluate the full parameter map.
    """
    s = split_access_lines(lines)
    en = event_name("query")
    status = (F.when(~F.col("parsed"), "unparsed")
              .when(en.isNull() | ~en.isin(*EVENT_NAMES), "unknown_event").otherwise("valid"))
    return with_decoded_query(s.withColumn("status", status))


def status_counts(classified: DataFrame) -> DataFrame:
    """Lines per status, plus ``input`` for all; every status appears, with 0 when empty."""
    agg = classified.agg(
        F.count(F.lit(1)).alias("input"),
        F.count_if(F.col("status") == "unparsed").alias("unparsed"),
        F.count_if(F.col("status") == "unknown_event").alias("unknown_event"),
        F.count_if(F.col("status") == "valid").alias("valid"))
    return agg.selectExpr("stack(4, 'input', input, 'unparsed', unparsed, 'unknown_event', unknown_event, "
                          "'valid', valid) as (status, lines)")


def row_key(s_time: str | Column, query: str | Column) -> Column:
    """``<server ms>_<crc32(u_ud + u_mid + en) mod 10^8>``, blank parts skipped."""
    st = F.col(s_time) if isinstance(s_time, str) else s_time
    parts = [param_value(query, k) for k in ("u_ud", "u_mid", "en")]
    crc = F.crc32(F.encode(F.concat_ws("", *parts), "UTF-8")) % ROW_KEY_MOD
    return F.concat(F.unix_millis(st).cast("string"), F.lit("_"), crc.cast("string"))


def key_events(valid: DataFrame, group: list[str] = ()) -> DataFrame:
    """One row per row key: of the lines sharing it, the greatest trimmed text (``_trimmed``).

    Only the key and the line text cross the shuffle; fields are parsed again from the
    winning lines afterwards.
    """
    keyed = valid.select(*group, row_key("s_time", "query").alias("row_key"), "_trimmed")
    return keyed.groupBy(*group, "row_key").agg(F.max("_trimmed").alias("_trimmed"))


def ip_ranges_bucketed(ranges: DataFrame, bits: int = 16) -> DataFrame:
    """Ranges exploded into the ``2^bits``-address buckets they cover (the equi-join key)."""
    lo = F.shiftright("ip_start", bits)
    hi = F.shiftright("ip_end", bits)
    return ranges.withColumn("_bucket", F.explode(F.sequence(lo, hi)))


def locate_numbers(numbers: DataFrame, ranges: DataFrame, number_col: str = "ip_number", bits: int = 16,
                   columns: list[str] = ("location", "area")) -> DataFrame:
    """Left range join: the range ``ip_start <= n <= ip_end`` of each number (ranges must not overlap).

    A bare ``between`` join would be a nested loop; joining on the ``bits``-wide bucket
    first turns it into an equi-join, and the ``between`` then filters the candidates.
    The bucketed ranges are broadcast when a row count check shows they are small, so
    the numbers are not shuffled; otherwise both sides are shuffled on the bucket.
    """
    b = broadcast_if_bounded(ip_ranges_bucketed(ranges.select("ip_start", "ip_end", *columns), bits))
    n = numbers.withColumn("_bucket", F.shiftright(F.col(number_col), bits))
    cond = [n["_bucket"] == b["_bucket"], n[number_col] >= b["ip_start"], n[number_col] <= b["ip_end"]]
    return n.join(b, cond, "left").drop(b["_bucket"]).drop(n["_bucket"]).drop("ip_end")


def locate_ips(events: DataFrame, ranges: DataFrame, bits: int = 16) -> DataFrame:
    """Each distinct address with its number and the location and carrier of its range."""
    ips = events.select("ip").distinct().withColumn("ip_number", ip_to_number("ip"))
    return locate_numbers(ips, ranges, "ip_number", bits).select("ip", "ip_number", "location", "area")


def normalize_region(ranges: DataFrame) -> DataFrame:
    """Ranges with country, province and city split from their place text."""
    country, province, city = place_parts("location")
    return ranges.select("ip_start", country.alias("country"), province.alias("province"), city.alias("city"))


def ranges_for_place(ranges: DataFrame, text: str = "") -> DataFrame:
    """Ranges whose location or carrier contains ``text`` (exact, case-sensitive), dotted bounds."""
    r = ranges
    if text:
        r = r.where(F.coalesce(F.col("location").contains(text), F.lit(False))
                    | F.coalesce(F.col("area").contains(text), F.lit(False)))
    return r.select("ip_start", number_to_ip("ip_start").alias("start_ip"), number_to_ip("ip_end").alias("end_ip"),
                    "location", "area")


def enrich_user_agent(df: DataFrame, ua_col: str = "b_iev") -> DataFrame:
    """Add browser, browser_v, os and os_v derived from the user-agent column."""
    b, bv = browser_of(ua_col)
    o, ov = os_of(ua_col)
    return df.withColumn("browser", b).withColumn("browser_v", bv).withColumn("os", o).withColumn("os_v", ov)


def order_amount(cua: str | Column) -> Column:
    """An order amount of at most two decimals as a number; null for any other text."""
    cua = F.col(cua) if isinstance(cua, str) else cua
    return F.when(cua.rlike(DECIMAL_2), cua.try_cast("decimal(18,2)"))


def order_payments(events: DataFrame) -> DataFrame:
    """Each order's charge request, payment and refund in one row, with the amount requested.

    An order has a row even if only some of the three events exist; each time is the earliest of
    its kind. Amount, currency and payment type are those of the earliest request, ties by
    row_key, cua, cut and pt. Events without an order id are ignored, repeated rows change
    nothing. One aggregation, so an order with very many events is reduced before the shuffle.
    """
    kind = lambda name, value: F.min(F.when(F.col("en") == name, value))
    orders = events.where(F.col("en").isin("e_crt", "e_cs", "e_cr") & ~is_blank("oid")).groupBy("oid").agg(
        kind("e_crt", F.struct("s_time", "row_key", "cua", "cut", "pt")).alias("_request"),
        kind("e_cs", F.col("s_time")).alias("paid_at"), kind("e_cr", F.col("s_time")).alias("refunded_at"))
    return orders.select("oid", F.col("_request.s_time").alias("requested_at"), "paid_at", "refunded_at",
                         order_amount(F.col("_request.cua")).alias("amount"), F.col("_request.cut").alias("currency_type"),
                         F.col("_request.pt").alias("payment_type"))


def payment_sources(events: DataFrame) -> DataFrame:
    """Each paid order with the buyer's last page view up to the payment and the host that brought that visit in.

    An order counts once, by its earliest payment with an order and a member id. ``inbound`` is the referring
    host of the first page view of the session of that view, ``direct`` if there is none; without a view both
    are null. Repeated events and later page views change nothing. The last view is found by member and hour,
    so a member with very many views is spread over many tasks.
    """
    paid = events.where((F.col("en") == "e_cs") & ~is_blank("oid") & ~is_blank("u_mid")).groupBy("oid").agg(
        F.min(F.struct("s_time", "u_mid")).alias("_payment")).select("oid", "_payment.*")
    views = events.where((F.col("en") == "e_pv") & F.col("u_sd").isNotNull())
    last = latest_before(paid, views.where(F.col("u_mid").isNotNull()), ["u_mid"], "s_time", "u_sd", "_view")
    entries = views.groupBy("u_sd").agg(F.min(F.struct("s_time", "row_key", "p_ref")).alias("_entry"))
    entries = entries.select("u_sd", F.coalesce(url_host(F.col("_entry.p_ref")), F.lit("direct")).alias("inbound"))
    amounts = order_payments(events).select("oid", "amount", "currency_type")
    visits = last.withColumn("u_sd", F.col("_view.u_sd")).join(entries, "u_sd", "left").join(amounts, "oid", "left")
    return visits.select("oid", "u_mid", F.col("s_time").alias("paid_at"), F.col("_view.s_time").alias("last_view_at"),
                         "inbound", "amount", "currency_type")


def typed_events(events: DataFrame) -> DataFrame:
    """Stored events with typed amount and duration and the tracker's payload validity rules."""
    amount = order_amount("cua")
    duration = F.when(F.col("du").rlike(WHOLE_NUMBER), F.col("du").try_cast("bigint"))

    def has(c: str) -> Column:
        return ~is_blank(c)

    valid = (F.when(F.col("en") == "e_crt", has("oid") & has("cut") & has("pt") & amount.isNotNull())
             .when(F.col("en").isin("e_cs", "e_cr"), has("oid") & has("u_mid"))
             .when(F.col("en") == "e_e", has("ca") & has("ac") & (F.col("du").isNull() | duration.isNotNull()))
             .when(F.col("en").isin("e_l", "e_pv"), F.lit(True))
             .otherwise(F.lit(False)))
    return events.select("row_key", "en", amount.alias("amount"), duration.alias("duration"),
                         F.coalesce(valid, F.lit(False)).alias("is_valid"))


def sessionize(events: DataFrame, gap_s: int = 360, visitor: str = "u_ud", time_col: str = "s_time") -> DataFrame:
    """Sessions of each visitor: a new one starts after more than ``gap_s`` seconds idle.

    The previous event and the running session number come from the bucketed sequence
    operators, so a very active visitor is not processed in one task.
    """
    e = events.where(F.col(visitor).isNotNull()).select(visitor, time_col, "row_key")
    order = [time_col, "row_key"]
    e = previous_value(e, [visitor], time_col, order, time_col, "_prev", bucket="hour")
    gap_us = F.unix_micros(time_col) - F.unix_micros("_prev")
    e = e.withColumn("_new", F.when(F.col("_prev").isNull() | (gap_us > gap_s * 1_000_000), 1).otherwise(0))
    # Among rows tied on the order, the one that starts a session must be counted first.
    e = e.withColumn("_old", 1 - F.col("_new"))
    e = running_sum(e, [visitor], time_col, [*order, "_old"], "_new", "session_no", bucket="hour")
    s = e.groupBy(visitor, "session_no").agg(
        F.min(time_col).alias("session_start"), F.max(time_col).alias("session_end"), F.count(F.lit(1)).alias("events"))
    return s.select(visitor, F.col("session_no").cast("int"), "session_start", "session_end", "events",
                    (F.col("session_no") == 1).alias("is_first"))


def event_columns(keyed: DataFrame, group: list[str] = ()) -> DataFrame:
    """Keyed lines as event-table columns: server fields, named parameters and the user agent."""
    params = [F.element_at("params", F.lit(k)).alias(k) for k in EVENT_PARAMS]
    kv = F.map_filter("params", lambda k, v: k.startswith("kv_")).alias("kv")
    return keyed.select(*group, "row_key", "ip", "s_time", *params, kv,
                        F.element_at("params", F.lit("b_iev")).alias("b_iev"))


def classified_columns(classified: DataFrame) -> DataFrame:
    """The columns of classified lines worth staging (the parameter map is derived later)."""
    return classified.select("log_day", "value", "_trimmed", "parsed", "ip", "s_time", "host", "query", "status")


def events_from_classified(classified: DataFrame, ranges: DataFrame, day_col: str = "log_day", bits: int = 16) -> DataFrame:
    """Stored events from classified lines: one row per (day, row_key) of the valid lines.

    Keys and collapses within each day, parses the winning lines' parameters, locates the
    address and splits its place, derives browser and OS and drops the raw user agent.
    The range table is joined on address buckets, so the events are not shuffled by address.
    """
    valid = classified.where(F.col("status") == "valid").withColumn("day", F.to_date(day_col))
    winners = key_events(valid.select("day", "s_time", "query", "_trimmed"), ["day"])
    reparsed = with_decoded_query(split_access_lines(winners.select("day", "row_key", F.col("_trimmed").alias("value"))))
    events = enrich_user_agent(event_columns(reparsed, ["day"])).drop("b_iev")
    regions = normalize_region(ranges)
    places = ranges.select("ip_start", "ip_end").join(regions, "ip_start")
    numbered = events.withColumn("_n", ip_to_number("ip"))
    out = locate_numbers(numbered, places, "_n", bits, ["country", "province", "city"])
    unknown = F.lit("unknown")
    return out.select("row_key", "day", "ip", "s_time", *[c for c in EVENT_PARAMS], "kv",
                      *[F.coalesce(c, unknown).alias(c) for c in ("country", "province", "city")],
                      "browser", "browser_v", "os", "os_v")


def run_log_etl(lines: DataFrame, ranges: DataFrame, day_col: str = "log_day", bits: int = 16) -> DataFrame:
    """Raw lines of one or more day folders to stored events, one row per (day, row_key)."""
    return events_from_classified(classify_lines(lines), ranges, day_col, bits)
