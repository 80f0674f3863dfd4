"""Traffic report jobs over ``road_passes``, ``monitor_cameras`` and ``area_info``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.operators import traffic as T
from wayfarer.operators.forecast import flow_forecast as forecast_flow
from wayfarer.session import run_folder, use_utc
from wayfarer.sources.tables import load_delimited, read_table


def _passes(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "road_passes")


def _registry(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "monitor_cameras")


def _areas(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "area_info")


PASS_SCHEMA = ("date date, monitor_id string, camera_id string, car string, action_time timestamp, speed int, "
               "road_id string, area_id string")


def load_pass_tables(spark: SparkSession, passes: str, registry: str, location: str | None = None) -> DataFrame:
    """Replace the tables ``monitor_flow_action`` and ``monitor_camera_info`` with the rows of tab-separated files.

    Returns the loaded pass table. The files are written by ``sources.tables.write_table_text``.
    """
    use_utc(spark)
    location = location or run_folder(spark, "load_pass_tables")
    load_delimited(spark, registry, "monitor_id string, camera_id string", "monitor_camera_info", f"{location}/monitor_camera_info")
    return load_delimited(spark, passes, PASS_SCHEMA, "monitor_flow_action", f"{location}/monitor_flow_action")


def monitor_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per checkpoint, the cameras seen and the number of passes."""
    return T.monitor_summary(_passes(spark, root))


MONITOR_SUMMARY_SQL = """
select monitor_id, string_agg(distinct camera_id, ',' order by camera_id) as camera_ids,
       count(distinct camera_id) as camera_count, count(*) as car_count
from road_passes group by monitor_id
"""


def monitor_health(spark: SparkSession, root: str) -> DataFrame:
    """Health of each registered checkpoint with its abnormal cameras."""
    return T.finish_health(T.monitor_health(_passes(spark, root), _registry(spark, root)))


_HEALTH_CTE = """
reg as (select distinct monitor_id, camera_id from monitor_cameras),
regm as (select monitor_id, count(*) as registered_count from reg group by monitor_id),
seen as (select distinct p.monitor_id, p.camera_id from road_passes p where p.monitor_id in (select monitor_id from regm)),
seenm as (select monitor_id, count(*) as seen_count from seen group by monitor_id),
h as (
  select r.monitor_id, r.registered_count, coalesce(s.seen_count, 0) as seen_count,
         case when s.seen_count = r.registered_count then 'normal' else 'abnormal' end as status,
         s.seen_count is null as no_pass
  from regm r left join seenm s using (monitor_id)),
abn as (
  select h.monitor_id, reg.camera_id from h join reg using (monitor_id)
  where h.status = 'abnormal' and (h.no_pass or reg.camera_id not in
        (select camera_id from seen where seen.monitor_id = h.monitor_id))),
abnm as (select monitor_id, count(*) as n, string_agg(camera_id, ',' order by camera_id) as cams from abn group by monitor_id)
"""

MONITOR_HEALTH_SQL = "with " + _HEALTH_CTE + """
select h.monitor_id, h.registered_count, h.seen_count, h.status, coalesce(a.cams, '') as abnormal_cameras
from h left join abnm a using (monitor_id)
"""


def monitor_state(spark: SparkSession, root: str) -> DataFrame:
    """One-row totals of normal and abnormal checkpoints and cameras."""
    return T.monitor_state(T.monitor_health(_passes(spark, root), _registry(spark, root)))


MONITOR_STATE_SQL = "with " + _HEALTH_CTE + """
select count(*) filter (where h.status = 'normal') as normal_monitor_count,
       sum(h.registered_count)::bigint - coalesce(sum(a.n), 0)::bigint as normal_camera_count,
       count(*) filter (where h.status = 'abnormal') as abnormal_monitor_count,
       coalesce(sum(a.n), 0)::bigint as abnormal_camera_count,
       coalesce(string_agg(h.monitor_id || ':' || a.cams, '~' order by h.monitor_id) filter (where a.n > 0), '')
         as abnormal_monitor_camera_infos
from h left join abnm a using (monitor_id)
"""


def silent_cameras(spark: SparkSession, root: str) -> DataFrame:
    """Registered cameras that recorded no pass."""
    return T.silent_cameras(_registry(spark, root), _passes(spark, root))


SILENT_CAMERAS_SQL = """
select distinct monitor_id, camera_id from monitor_cameras r
where not exists (select 1 from road_passes p where p.monitor_id = r.monitor_id and p.camera_id = r.camera_id)
"""


def speed_bands(spark: SparkSession, root: str) -> DataFrame:
    """Per checkpoint, passes in each speed band."""
    return T.speed_bands(_passes(spark, root))


SPEED_BANDS_SQL = """
select monitor_id,
  count(*) filter (where speed >= 0 and speed < 60) as low,
  count(*) filter (where speed >= 60 and speed < 90) as normal,
  count(*) filter (where speed >= 90 and speed < 120) as medium,
  count(*) filter (where speed >= 120) as high
from road_passes group by monitor_id
"""


def top_speeding_monitors(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The five checkpoints with most high-speed passes, band by band."""
    return T.top_speeding_monitors(_passes(spark, root), n)


TOP_SPEEDING_MONITORS_SQL = """
select * from (
  select (row_number() over (order by high desc, medium desc, normal desc, low desc, monitor_id))::int as rank,
         monitor_id, high, medium, normal, low
  from (""" + SPEED_BANDS_SQL + """) b) where rank <= 5
"""


def top_monitors(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The busiest checkpoints among those both registered and seen."""
    return T.top_monitors(_passes(spark, root), _registry(spark, root), n)


TOP_MONITORS_SQL = """
select * from (
  select (row_number() over (order by car_count desc, monitor_id))::int as rank, monitor_id, car_count
  from (select monitor_id, count(*) as car_count from road_passes
        where monitor_id in (select monitor_id from monitor_cameras) group by monitor_id) c) where rank <= 5
"""


def top_monitor_details(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Every pass at the five busiest checkpoints."""
    passes = _passes(spark, root)
    return T.top_monitor_details(passes, T.top_monitors(passes, _registry(spark, root), n))


TOP_MONITOR_DETAILS_SQL = """
select date, monitor_id, camera_id, car, action_time, speed, road_id from road_passes
where monitor_id in (select monitor_id from (""" + TOP_MONITORS_SQL + """))
"""


def fastest_passes(spark: SparkSession, root: str, monitors: int = 5, n: int = 10) -> DataFrame:
    """The ten fastest passes at each of the top five speeding checkpoints."""
    passes = _passes(spark, root)
    return T.fastest_passes(passes, T.top_speeding_monitors(passes, monitors), n)


FASTEST_PASSES_SQL = """
select * from (
  select monitor_id, (row_number() over (partition by monitor_id
           order by speed desc, action_time, camera_id, car nulls last))::int as rank,
         date, camera_id, car, action_time, speed, road_id
  from road_passes
  where speed is not null and monitor_id in (select monitor_id from (""" + TOP_SPEEDING_MONITORS_SQL + """))
) where rank <= 10
"""


def average_speed(spark: SparkSession, root: str) -> DataFrame:
    """Mean speed per checkpoint."""
    return T.average_speed(_passes(spark, root))


AVERAGE_SPEED_SQL = "select monitor_id, avg(speed)::double as avg_speed from road_passes group by monitor_id"


def passes_for_cars(spark: SparkSession, root: str, start: str = "2026-03-01", end: str = "2026-03-28") -> DataFrame:
    """All passes of watched plates within a date range."""
    return T.passes_for_cars(_passes(spark, root), read_table(spark, root, "watch_plates"), start, end)


PASSES_FOR_CARS_SQL = """
select * from road_passes where date between date '2026-03-01' and date '2026-03-28'
and car in (select car from watch_plates)
"""


def companion_cars(spark: SparkSession, root: str, start: str = "2026-03-01", end: str = "2026-03-28") -> DataFrame:
    """Cars seen at the same checkpoints within the same five minutes as a car on the watchlist."""
    return T.companion_cars(_passes(spark, root), read_table(spark, root, "watch_plates"), start, end)


COMPANION_CARS_SQL = """
with p as (select distinct monitor_id, epoch_us(action_time) // 300000000 as at, car from road_passes
           where car is not null and date between date '2026-03-01' and date '2026-03-28')
select a.car, b.car as companion, count(*) as meetings, count(distinct a.monitor_id) as monitors
from p a join p b on a.monitor_id = b.monitor_id and a.at = b.at and a.car <> b.car
where a.car in (select car from watch_plates) group by 1, 2
"""


def cloned_plates(spark: SparkSession, root: str, start: str = "2026-03-01", end: str = "2026-03-28") -> DataFrame:
    """Plates that are probably cloned: seen at two checkpoints within one minute."""
    return T.cloned_plates(_passes(spark, root), start, end)


CLONED_PLATES_SQL = """
with p as (select distinct car, monitor_id, action_time as at from road_passes
           where car is not null and date between date '2026-03-01' and date '2026-03-28')
select a.car, a.monitor_id, a.at as seen_at, b.monitor_id as other_monitor_id, b.at as other_seen_at
from p a join p b on a.car = b.car and a.monitor_id <> b.monitor_id and b.at between a.at and a.at + interval 60 second
where a.at < b.at or a.monitor_id < b.monitor_id
"""


def checkpoint_travel_times(spark: SparkSession, root: str, start: str = "2026-03-01", end: str = "2026-03-28") -> DataFrame:
    """How many cars drive straight from one checkpoint to another, and how long they take."""
    return T.checkpoint_travel_times(_passes(spark, root), start, end)


CHECKPOINT_TRAVEL_TIMES_SQL = """
with p as (select distinct car, action_time, monitor_id, camera_id from road_passes
           where car is not null and date between date '2026-03-01' and date '2026-03-28'),
n as (select monitor_id as from_monitor, lead(monitor_id) over w as to_monitor,
             epoch_us(lead(action_time) over w) - epoch_us(action_time) as us
      from p window w as (partition by car order by action_time, monitor_id, camera_id)),
r as (select *, row_number() over (partition by from_monitor, to_monitor order by us) as i,
             count(*) over (partition by from_monitor, to_monitor) as trips
      from n where from_monitor <> to_monitor and us <= 3600000000)
select from_monitor, to_monitor, trips, min(us) filter (where i * 100 >= trips * 50) / 1e6 as median_seconds,
       min(us) filter (where i * 100 >= trips * 90) / 1e6 as p90_seconds
from r group by from_monitor, to_monitor, trips
"""


def flow_forecast(spark: SparkSession, root: str, cutoff: str = "2026-03-22 00:00:00", days: int = 7) -> DataFrame:
    """Expected passes per checkpoint and hour for the coming week, beside what then happened."""
    return forecast_flow(_passes(spark, root), cutoff, days)


def camera_outages(spark: SparkSession, root: str, start: str = "2026-03-01", end: str = "2026-03-28") -> DataFrame:
    """Every unbroken run of days on which a registered camera recorded nothing."""
    return T.camera_outages(_registry(spark, root), _passes(spark, root), start, end)


CAMERA_OUTAGES_SQL = """
with d as (select unnest(generate_series(date '2026-03-01', date '2026-03-28', interval 1 day))::date as day),
s as (select monitor_id, camera_id, day from (select distinct monitor_id, camera_id from monitor_cameras), d
      except select monitor_id, camera_id, date from road_passes),
g as (select *, day - (row_number() over (partition by monitor_id, camera_id order by day))::int as run from s)
select monitor_id, camera_id, min(day) as outage_start, max(day) as outage_end, count(*)::int as days
from g group by monitor_id, camera_id, run
"""


def correct_monitor_infos(spark: SparkSession, root: str, monitor: str = "0001") -> DataFrame:
    """The breakdown texts of all roads with one checkpoint's number corrected for repeated passes."""
    passes, areas = _passes(spark, root), _areas(spark, root)
    return T.correct_monitor_infos(T.area_road_flow(passes, areas), passes, areas, monitor)


CORRECT_MONITOR_INFOS_SQL = """
with n as (select area_id, road_id, monitor_id, count(*) as n from road_passes where monitor_id <> '0001' group by all
           union all select area_id, road_id, monitor_id, count(*) from (select distinct * from road_passes where monitor_id = '0001') group by all)
select a.area_name, n.road_id, string_agg(monitor_id || '=' || n, '|' order by monitor_id) as monitor_infos
from n join area_info a on a.area_id = n.area_id group by all
"""


def passes_in_area(spark: SparkSession, root: str, area: str = "01", start: str = "2026-03-01", end: str = "2026-03-28") -> DataFrame:
    """All passes of one area within a date range."""
    return T.passes_in_area(_passes(spark, root), start, end, area)


PASSES_IN_AREA_SQL = """
select * from road_passes where date between date '2026-03-01' and date '2026-03-28' and area_id = '01'
"""


def monitor_hourly_flow(spark: SparkSession, root: str, start: str = "2026-03-01", end: str = "2026-03-28") -> DataFrame:
    """Passes per checkpoint and clock hour over a date range: its flow profile."""
    return T.monitor_hourly_flow(T.passes_between(_passes(spark, root), start, end))


MONITOR_HOURLY_FLOW_SQL = """
select monitor_id, hour(timezone('UTC', action_time))::int as hour, count(*) as passes
from road_passes where date between date '2026-03-01' and date '2026-03-28' group by all
"""


def area_road_flow(spark: SparkSession, root: str) -> DataFrame:
    """Passes per area and road with the per-checkpoint breakdown."""
    return T.area_road_flow(_passes(spark, root), _areas(spark, root))


AREA_ROAD_FLOW_SQL = """
with m as (
  select a.area_name, p.road_id, p.monitor_id, count(*) as n, count(p.car) as cars
  from road_passes p join area_info a on p.area_id = a.area_id group by all)
select area_name, road_id, sum(cars)::bigint as car_count,
       string_agg(monitor_id || '=' || n, '|' order by monitor_id) as monitor_infos
from m group by area_name, road_id
"""


def area_top_roads(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The three busiest roads in each area with their flow level."""
    return T.area_top_roads(T.area_road_flow(_passes(spark, root), _areas(spark, root)), n)


AREA_TOP_ROADS_SQL = """
select area_name, rank, road_id, car_count, monitor_infos,
  case when car_count > 170 then 'A LEVEL' when car_count > 160 then 'B LEVEL'
       when car_count > 150 then 'C LEVEL' else 'D LEVEL' end as flow_level
from (select *, (row_number() over (partition by area_name order by car_count desc, road_id))::int as rank
      from (""" + AREA_ROAD_FLOW_SQL + """) f) where rank <= 3
"""


def unpack_monitor_infos(spark: SparkSession, root: str) -> DataFrame:
    """Packed per-checkpoint breakdowns of area_road_flow as rows."""
    return T.unpack_monitor_infos(T.area_road_flow(_passes(spark, root), _areas(spark, root)))


UNPACK_MONITOR_INFOS_SQL = """
select a.area_name, p.road_id, p.monitor_id, count(*) as passes
from road_passes p join area_info a on p.area_id = a.area_id group by all
"""


def cars_in_both(spark: SparkSession, root: str, area_a: str = "01", area_b: str = "02",
                 start: str = "2026-03-05", end: str = "2026-03-05") -> DataFrame:
    """Cars seen in both of two areas on the same dates."""
    return T.cars_in_both(_passes(spark, root), area_a, area_b, start, end)


CARS_IN_BOTH_SQL = """
select car from road_passes where date = date '2026-03-05' and area_id = '01' and car is not null
intersect
select car from road_passes where date = date '2026-03-05' and area_id = '02' and car is not null
"""


def car_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Each car's sequence of checkpoints in time order."""
    return T.car_tracks(_passes(spark, root))


CAR_TRACKS_SQL = """
select car, arg_max(date, (action_time, monitor_id, camera_id, date)) as date,
       string_agg(monitor_id, ',' order by action_time, monitor_id, camera_id) as track
from road_passes where car is not null group by car
"""


def cohort_tracks(spark: SparkSession, root: str, monitor: str = "0001", n: int = 20) -> DataFrame:
    """Timed tracks of the first twenty plates seen at one checkpoint."""
    return T.cohort_tracks(_passes(spark, root), monitor, n)


COHORT_TRACKS_SQL = """
with c as (select distinct car from road_passes where monitor_id = '0001' and car is not null order by car limit 20)
select car, string_agg(monitor_id || ' at ' || strftime(timezone('UTC', action_time), '%Y-%m-%d %H:%M:%S'), '-->'
                       order by action_time, monitor_id, camera_id) as track
from road_passes where car in (select car from c) group by car
"""


def cars_per_5min(spark: SparkSession, root: str) -> DataFrame:
    """Per checkpoint and five-minute bucket, the cars that passed with their times."""
    return T.cars_per_5min(_passes(spark, root))


CARS_PER_5MIN_SQL = """
with p as (select monitor_id, car, action_time,
  to_timestamp(floor(epoch(action_time) / 300) * 300) as range_start from road_passes where car is not null)
select monitor_id, range_start, range_start + interval 5 minute as range_end,
  string_agg(car || '=' || strftime(timezone('UTC', action_time), '%Y-%m-%d %H:%M:%S'), '|' order by action_time, car) as cars
from p group by monitor_id, range_start
"""


def pass_time_keys(spark: SparkSession, root: str) -> DataFrame:
    """Passes with derived time keys and seconds since the same car's previous pass."""
    return T.pass_time_keys(_passes(spark, root))


PASS_TIME_KEYS_SQL = """
with p as (select *, timezone('UTC', action_time) as u from road_passes)
select date, monitor_id, camera_id, car, action_time, speed, road_id, area_id,
  strftime(u, '%Y-%m-%d_%H') as date_hour, strftime(u, '%Y%m%d') as day_key, strftime(u, '%Y%m%d%H%M') as minute_key,
  strftime(u, '%Y%m%d%H') || lpad((minute(u) - minute(u) % 5)::varchar, 2, '0') as five_min_key,
  case when car is null then null else
    floor(epoch(action_time))::bigint - floor(epoch(lag(action_time) over (partition by car order by action_time, monitor_id, camera_id, date, road_id,
      speed nulls first, area_id nulls first)))::bigint
  end as secs_since_prev
from p
"""


def route_prefix_counts(spark: SparkSession, root: str, route: str = "0001,0002,0003") -> DataFrame:
    """Consecutive occurrences of each leading part of a checkpoint route in car tracks."""
    return T.route_prefix_counts(_passes(spark, root), route.split(","))


ROUTE_PREFIX_COUNTS_SQL = """
with t as (select monitor_id as m0,
    lead(monitor_id, 1) over w as m1, lead(monitor_id, 2) over w as m2
  from road_passes where car is not null
  window w as (partition by car order by action_time, monitor_id, camera_id))
select * from (
  select '0001' as prefix, 1::int as steps, count(*) filter (where m0 = '0001') as match_count from t
  union all
  select '0001,0002', 2, count(*) filter (where m0 = '0001' and m1 = '0002') from t
  union all
  select '0001,0002,0003', 3, count(*) filter (where m0 = '0001' and m1 = '0002' and m2 = '0003') from t)
"""


def route_conversion(spark: SparkSession, root: str, route: str = "0001,0002,0003") -> DataFrame:
    """Step-to-step conversion rates of cars along a checkpoint route."""
    return T.route_conversion(T.route_prefix_counts(_passes(spark, root), route.split(",")))


ROUTE_CONVERSION_SQL = """
select prefix, round(match_count::decimal(38,10) / prev::decimal(38,10), 2)::decimal(10,2) as rate from (
  select *, lag(match_count) over (order by steps) as prev from (""" + ROUTE_PREFIX_COUNTS_SQL + """) c)
where steps >= 2 and prev > 0 and match_count > 0
"""


def hourly_cars(spark: SparkSession, root: str) -> DataFrame:
    """Distinct cars per date and clock hour."""
    return T.hourly_cars(_passes(spark, root))


HOURLY_CARS_SQL = """
select date, hour(timezone('UTC', action_time))::int as hour, count(distinct car) as cars
from road_passes where car is not null group by all
"""


def sample_cars(spark: SparkSession, root: str, n: int = 1000, seed: int = 0) -> DataFrame:
    """Stratified random sample of cars over days and hours in proportion to traffic."""
    return T.sample_cars(_passes(spark, root), n, seed)


def sampled_car_details(spark: SparkSession, root: str, n: int = 1000, seed: int = 0) -> DataFrame:
    """Every pass, over the whole period, of the cars drawn by the car sample."""
    passes = _passes(spark, root)
    return T.sampled_car_details(passes, T.sample_cars(passes, n, seed))
