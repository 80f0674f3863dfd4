"""Tracker log ETL jobs over ``beacon_log``, ``ip_ranges`` and the stored ``event_log``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.operators import weblog as W
from wayfarer.session import run_folder, use_utc
from wayfarer.sources.tables import read_table
from wayfarer.sources.text import check_day, lines_of_day


def _beacons(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "beacon_log")


def _events(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "event_log")


def read_log_day(spark: SparkSession, root: str, day: str = "2026-03-05") -> DataFrame:
    """Raw log lines filed under one day; a malformed or empty day is an error."""
    return lines_of_day(_beacons(spark, root), day)


READ_LOG_DAY_SQL = "select value from beacon_log where log_day = '2026-03-05'"


def parse_access_log(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines split into server address, server time, host and query text."""
    return W.parse_access_log(_beacons(spark, root)).select("log_day", "ip", "s_time", "host", "query")


_SPLIT_CTE = """
s as (select log_day, string_split(regexp_replace(value, '^\\s+|\\s+$', '', 'g'), '^A') as f from beacon_log),
k as (select log_day, regexp_replace(f[1], '^\\s+|\\s+$', '', 'g') as ip, regexp_replace(f[2], '^\\s+|\\s+$', '', 'g') as secs,
             f[3] as host, f[4] as q from s
      where len(f) = 4 and contains(f[4], '?') and regexp_full_match(regexp_replace(f[2], '^\\s+|\\s+$', '', 'g'), '[0-9]+(\\.[0-9]+)?'))
"""

PARSE_ACCESS_LOG_SQL = "with " + _SPLIT_CTE + """
select log_day, ip, timezone('UTC', make_timestamp((floor(secs::decimal(38,9) * 1000)::bigint) * 1000)) as s_time, host,
       substr(q, strpos(q, '?') + 1) as query from k
"""


def decode_params(spark: SparkSession, root: str) -> DataFrame:
    """The decoded parameter map of each kept line."""
    return W.decode_params(W.parse_access_log(_beacons(spark, root))).select("ip", "s_time", "params")


def validate_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Line counts per status (input, unparsed, unknown_event, valid); rejects are kept."""
    classified = W.classify_lines(_beacons(spark, root))
    (classified.where(F.col("status") != "valid").select("log_day", "value", "status")
     .write.mode("overwrite").parquet(out or run_folder(spark, "validate_events_rejects")))
    return W.status_counts(classified)


def key_events(spark: SparkSession, root: str) -> DataFrame:
    """Row keys of valid events; events sharing a key collapse to the greatest line."""
    valid = W.classify_lines(_beacons(spark, root)).where(F.col("status") == "valid")
    keyed = W.key_events(valid.select("s_time", "query", "_trimmed"))
    return keyed.select("row_key", F.col("_trimmed").alias("value"))


def enrich_user_agent(spark: SparkSession, root: str) -> DataFrame:
    """Browser name and version and operating system of each kept line's user agent."""
    parsed = W.decode_params(W.parse_access_log(_beacons(spark, root)))
    ua = parsed.select("ip", "s_time", F.element_at("params", F.lit("b_iev")).alias("user_agent"))
    return W.enrich_user_agent(ua, "user_agent")


def locate_ips(spark: SparkSession, root: str) -> DataFrame:
    """Address range, place and carrier of each distinct event address."""
    return W.locate_ips(_events(spark, root), read_table(spark, root, "ip_ranges"))


LOCATE_IPS_SQL = """
with i as (select ip, regexp_extract(ip, '^([0-9]{1,3})\\.([0-9]{1,3})\\.([0-9]{1,3})\\.([0-9]{1,3})$', ['a','b','c','d']) as p
           from (select distinct ip from event_log)),
n as (select ip, case when p.a <> '' and p.a::int <= 255 and p.b::int <= 255 and p.c::int <= 255 and p.d::int <= 255
      then p.a::bigint * 16777216 + p.b::bigint * 65536 + p.c::bigint * 256 + p.d::bigint end as ip_number from i)
select n.ip, n.ip_number, r.location, r.area from n left join ip_ranges r on n.ip_number between r.ip_start and r.ip_end
"""


def normalize_region(spark: SparkSession, root: str) -> DataFrame:
    """Country, province and city of each address range's place text."""
    use_utc(spark)
    return W.normalize_region(read_table(spark, root, "ip_ranges"))


NORMALIZE_REGION_SQL = """
with r as (select ip_start, location as t from ip_ranges),
c as (select ip_start, t,
  case when contains(t, '省') then split_part(t, '省', 1) || '省'
       when contains(t, '自治区') then split_part(t, '自治区', 1) || '自治区'
       when starts_with(t, '北京市') then '北京市' when starts_with(t, '上海市') then '上海市'
       when starts_with(t, '天津市') then '天津市' when starts_with(t, '重庆市') then '重庆市'
       when starts_with(t, '香港') then '香港特别行政区' when starts_with(t, '澳门') then '澳门特别行政区'
       when contains(t, '局域网') then '上海市' end as province,
  case when contains(t, '省') then regexp_extract(substr(t, strpos(t, '省') + 1), '^(.*?市)', 1)
       when contains(t, '自治区') then regexp_extract(substr(t, strpos(t, '自治区') + 3), '^(.*?市)', 1)
       when starts_with(t, '北京市') or starts_with(t, '上海市') or starts_with(t, '天津市') or starts_with(t, '重庆市')
         then regexp_extract(substr(t, 4), '^(.*?[区县])', 1)
       else '' end as city from r)
select ip_start, case when province is null then 'unknown' else '中国' end as country,
       coalesce(province, 'unknown') as province, case when city = '' or city is null then 'unknown' else city end as city
from c
"""


def ranges_for_place(spark: SparkSession, root: str, text: str = "临水市") -> DataFrame:
    """Address ranges whose place or carrier text contains the search text, with dotted bounds."""
    use_utc(spark)
    return W.ranges_for_place(read_table(spark, root, "ip_ranges"), text)


RANGES_FOR_PLACE_SQL = """
select ip_start,
  concat_ws('.', (ip_start >> 24) % 256, (ip_start >> 16) % 256, (ip_start >> 8) % 256, ip_start % 256) as start_ip,
  concat_ws('.', (ip_end >> 24) % 256, (ip_end >> 16) % 256, (ip_end >> 8) % 256, ip_end % 256) as end_ip, location, area
from ip_ranges where contains(location, '临水市') or coalesce(contains(area, '临水市'), false)
"""


def typed_events(spark: SparkSession, root: str) -> DataFrame:
    """Typed order amount and duration with the tracker's validity rules."""
    return W.typed_events(_events(spark, root))


TYPED_EVENTS_SQL = """
with e as (select *, case when regexp_full_match(cua, '[+-]?[0-9]+(\\.[0-9]{1,2})?') then cua::decimal(18,2) end as amount,
  case when regexp_full_match(du, '[+-]?[0-9]+') then du::bigint end as duration from event_log),

select row_key, en, amount, duration,
  coalesce(case
    when en = 'e_crt' then coalesce(trim(oid, ' \t\n\r\f\v') <> '', false) and coalesce(trim(cut, ' \t\n\r\f\v') <> '', false)
                           and coalesce(trim(pt, ' \t\n\r\f\v') <> '', false) and amount is not null
    when en in ('e_cs', 'e_cr') then coalesce(trim(oid, ' \t\n\r\f\v') <> '', false) and coalesce(trim(u_mid, ' \t\n\r\f\v') <> '', false)
    when en = 'e_e' then coalesce(trim(ca, ' \t\n\r\f\v') <> '', false) and coalesce(trim(ac, ' \t\n\r\f\v') <> '', false)
                         and (du is null or duration is not null)
    when en in ('e_l', 'e_pv') then true else false end, false) as is_valid
from e
"""


def order_payments(spark: SparkSession, root: str) -> DataFrame:
    """Every web order from charge request to payment and refund, with its amount."""
    return W.order_payments(_events(spark, root))


ORDER_PAYMENTS_SQL = """
with e as (select * from event_log where en in ('e_crt', 'e_cs', 'e_cr') and trim(oid, ' \t\n\r\f\v') <> ''),
r as (select *, row_number() over (partition by oid order by s_time, row_key, cua nulls first, cut nulls first, pt nulls first) as n
      from e where en = 'e_crt')
select o.oid, r.s_time as requested_at, o.paid_at, o.refunded_at,
  case when regexp_full_match(r.cua, '[+-]?[0-9]+(\\.[0-9]{1,2})?') then r.cua::decimal(18,2) end as amount,
  r.cut as currency_type, r.pt as payment_type
from (select oid, min(s_time) filter (where en = 'e_cs') as paid_at, min(s_time) filter (where en = 'e_cr') as refunded_at
      from e group by oid) o left join r on r.oid = o.oid and r.n = 1
"""


def payment_sources(spark: SparkSession, root: str) -> DataFrame:
    """Which sites bring paying customers: each paid order with the referring host of the buyer's last visit."""
    return W.payment_sources(_events(spark, root))


PAYMENT_SOURCES_SQL = """
with p as (select oid, min({'at': s_time, 'm': u_mid}) as x from event_log
           where en = 'e_cs' and trim(oid, ' \t\n\r\f\v') <> '' and trim(u_mid, ' \t\n\r\f\v') <> '' group by oid),
v as (select * from event_log where en = 'e_pv' and u_sd is not null),
l as (select p.oid, s_time, u_sd, row_number() over (partition by p.oid order by s_time desc, u_sd) as n
      from p join v on v.u_mid = p.x.m and v.s_time <= p.x.at),
e as (select u_sd, p_ref, row_number() over (partition by u_sd order by s_time, row_key, p_ref nulls first) as n from v)
select p.oid, p.x.m as u_mid, p.x.at as paid_at, l.s_time as last_view_at,
  case when l.oid is not null then
    coalesce(nullif(lower(regexp_extract(p_ref, '^[A-Za-z][A-Za-z0-9+.\\-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1)), ''), 'direct') end as inbound,
  o.amount, o.currency_type
from p left join l on l.oid = p.oid and l.n = 1 left join e on e.u_sd = l.u_sd and e.n = 1
join (""" + ORDER_PAYMENTS_SQL + """) o on o.oid = p.oid
"""


def sessionize(spark: SparkSession, root: str, gap_s: int = 360) -> DataFrame:
    """Each visitor's sessions, split by more than six minutes of inactivity."""
    return W.sessionize(_events(spark, root), gap_s)


SESSIONIZE_SQL = """
with e as (select u_ud, s_time, row_key, case when lag(s_time) over w is null
             or epoch_us(s_time) - epoch_us(lag(s_time) over w) > 360000000 then 1 else 0 end as new
           from event_log where u_ud is not null window w as (partition by u_ud order by s_time, row_key)),
n as (select u_ud, s_time, sum(new) over (partition by u_ud order by s_time, row_key, new desc rows between unbounded preceding and current row) as sn
      from e)
select u_ud, sn::int as session_no, min(s_time) as session_start, max(s_time) as session_end, count(*) as events,
       sn = 1 as is_first from n group by u_ud, sn
"""


def events_on(spark: SparkSession, root: str, day: str = "2026-03-10", event: str = "e_pv") -> DataFrame:
    """The events of one type on one day, with selected columns only."""
    check_day(day)
    e = _events(spark, root)
    start = F.lit(day).cast("timestamp")
    return (e.where((F.col("en") == event) & (F.col("s_time") >= start) & (F.col("s_time") < start + F.expr("INTERVAL 1 DAY")))
            .select("s_time", "u_ud", "u_mid", "pl", "browser", "browser_v"))


EVENTS_ON_SQL = """
select s_time, u_ud, u_mid, pl, browser, browser_v from event_log
where en = 'e_pv' and s_time >= timestamptz '2026-03-10 00:00:00+00' and s_time < timestamptz '2026-03-11 00:00:00+00'
"""


def beacon_log_etl(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every day folder of raw lines into the stored event table, partitioned by day.

    The lines are parsed and classified once into a staging table in the run folder;
    the event table, the line counts and the rejected lines are all built from it. Days
    are replaced by dynamic partition overwrite, so re-running a day leaves the table
    unchanged.
    """
    lines = _beacons(spark, root)
    path = out or run_folder(spark, "beacon_log_etl")
    W.classified_columns(W.classify_lines(lines)).write.mode("overwrite").parquet(f"{path}/staged_lines")
    staged = spark.read.parquet(f"{path}/staged_lines")
    events = W.events_from_classified(staged, read_table(spark, root, "ip_ranges"))
    (events.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day")
     .parquet(f"{path}/event_log"))
    W.status_counts(staged).write.mode("overwrite").parquet(f"{path}/line_counts")
    staged.where(F.col("status") != "valid").select("log_day", "value", "status").write.mode("overwrite").parquet(
        f"{path}/rejected_lines")
    stored = spark.read.parquet(f"{path}/event_log")
    return stored.select("row_key", "day", "ip", "s_time", "en", "pl", "u_ud", "u_mid", "u_sd", "c_time", "p_url",
                         "p_ref", "tt", "oid", "cua", "ca", "ac", "country", "province", "city", "browser",
                         "browser_v", "os", "os_v")


def run_log_day(spark: SparkSession, root: str, day: str, out: str) -> DataFrame:
    """Process one day folder into the event table at ``out``, replacing only that day."""
    lines = lines_of_day(_beacons(spark, root), day).withColumn("log_day", F.lit(day))
    events = W.run_log_etl(lines, read_table(spark, root, "ip_ranges"))
    events.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(out)
    return spark.read.parquet(out).where(F.col("day") == F.lit(day).cast("date"))
