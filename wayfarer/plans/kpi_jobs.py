"""Daily web KPI jobs over the stored ``event_log``, and the loads of the KPI fact tables."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.operators import kpi as K
from wayfarer.plans.weblog_jobs import beacon_log_etl
from wayfarer.session import run_folder, use_utc
from wayfarer.sources import snapshots
from wayfarer.sources.tables import read_table, staged


def _events(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "event_log")


# DuckDB statement of the six groupings: ``b`` holds day, _pl, _br, _bv and the measured
# columns; ``g`` repeats each row once per group.
_BLANK = "(({c}) is null or regexp_full_match({c}, '\\s*'))"


def _bl(c: str) -> str:
    return _BLANK.format(c=c)


def _dims_cte(where: str = "true", cols: str = "*") -> str:
    bl = _bl  # short name inside the statement below
    return f"""
b as (select {cols}, timezone('UTC', s_time)::date as day,
        case when {bl('pl')} then 'unknown' else pl end as _pl,
        case when {bl('browser')} then 'unknown' else browser end as _br,
        case when {bl('browser')} or {bl('browser_v')} then 'unknown' else browser_v end as _bv
      from event_log where {where}),
g as (select *, 'platform' as grain, _pl as platform, null::varchar as browser_, null::varchar as browser_version from b
  union all select *, 'platform', 'all', null, null from b
  union all select *, 'browser', _pl, _br, 'all' from b
  union all select *, 'browser', _pl, _br, _bv from b
  union all select *, 'browser', 'all', _br, 'all' from b
  union all select *, 'browser', 'all', _br, _bv from b)
"""


_G = "day, grain, platform, browser_ as browser, browser_version"
_GB = "day, grain, platform, browser_, browser_version"


def kpi_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Event counts per day at the six platform and browser groupings."""
    return K.kpi_rollup(_events(spark, root))


KPI_ROLLUP_SQL = "with " + _dims_cte() + f"select {_G}, count(*) as events from g group by {_GB}"


def new_install_users(spark: SparkSession, root: str) -> DataFrame:
    """New visitors per day: distinct visitors with a launch event."""
    return K.new_install_users(_events(spark, root))


NEW_INSTALL_USERS_SQL = "with " + _dims_cte("en = 'e_l' and u_ud is not null") + \
    f"select {_G}, count(distinct u_ud) as new_install_users from g group by {_GB}"


def active_users(spark: SparkSession, root: str) -> DataFrame:
    """Active visitors per day: distinct visitors with a page view."""
    return K.active_users(_events(spark, root))


ACTIVE_USERS_SQL = "with " + _dims_cte("en = 'e_pv' and u_ud is not null") + \
    f"select {_G}, count(distinct u_ud) as active_users from g group by {_GB}"


def repeat_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Returning visitors per day: visitors with a page view who also had one on an earlier day."""
    return K.repeat_visitors(_events(spark, root))


REPEAT_VISITORS_SQL = "with " + _dims_cte(
    "en = 'e_pv' and u_ud is not null and timezone('UTC', s_time)::date > (select min(timezone('UTC', x.s_time)::date) "
    "from event_log x where x.en = 'e_pv' and x.u_ud = event_log.u_ud)") + \
    f"select {_G}, count(distinct u_ud) as repeat_visitors from g group by {_GB}"


def active_members(spark: SparkSession, root: str) -> DataFrame:
    """Active members per day: distinct member ids with a page view."""
    return K.active_members(_events(spark, root))


ACTIVE_MEMBERS_SQL = "with " + _dims_cte("en = 'e_pv' and not " + _BLANK.format(c="u_mid") + " and not "
                                         + _BLANK.format(c="pl")) + \
    f"select {_G}, count(distinct u_mid) as active_members from g group by {_GB}"


def new_members(spark: SparkSession, root: str) -> DataFrame:
    """Members counted on the first day they are seen."""
    return K.new_members(_events(spark, root))


NEW_MEMBERS_SQL = "with f as (select u_mid as m, min(timezone('UTC', s_time)::date) as first_day from event_log " \
    "where en = 'e_pv' and not " + _BLANK.format(c="u_mid") + " group by 1), " + \
    _dims_cte("en = 'e_pv' and not " + _BLANK.format(c="u_mid")) + \
    f"select {_G}, count(distinct u_mid) as new_members from g join f on g.u_mid = f.m and g.day = f.first_day group by {_GB}"


def member_info(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Each member's first and last visit day, upserted into the stored member table."""
    update = K.member_info(_events(spark, root))
    store = store or run_folder(spark, "member_info")
    known = snapshots.current(spark, store, "member_info")
    table = update if known is None else K.refresh_members(known, update)
    paths = snapshots.commit(spark, store, {"member_info": table})
    return spark.read.parquet(paths["member_info"])


MEMBER_INFO_SQL = """
select u_mid as member_id, min(timezone('UTC', s_time)::date) as created, max(timezone('UTC', s_time)::date) as last_visit_date
from event_log where not """ + _BLANK.format(c="u_mid") + " group by 1"


def session_stats(spark: SparkSession, root: str) -> DataFrame:
    """Sessions and total session length per day at every KPI grouping."""
    return K.session_stats(_events(spark, root))


SESSION_STATS_SQL = "with " + _dims_cte("u_sd is not null") + f""",
s as (select {_GB}, u_sd, (epoch_ms(max(s_time)) - epoch_ms(min(s_time))) // 1000 as len from g group by {_GB}, u_sd)
select day, grain, platform, browser_ as browser, browser_version, count(*) as sessions, sum(len)::bigint as sessions_length
from s group by {_GB}
"""


def page_views(spark: SparkSession, root: str) -> DataFrame:
    """Page views per day, platform, browser and browser version."""
    return K.page_views(_events(spark, root))


PAGE_VIEWS_SQL = "with " + _dims_cte("en = 'e_pv'") + \
    f"select day, platform, browser_ as browser, browser_version, count(*) as pv from g where grain = 'browser' group by {_GB}"


def _hourly_sql(where: str, inner: str) -> str:
    cols = ", ".join(f"coalesce(max(v) filter (where hour = {h}), 0)::bigint as hour_{h:02d}" for h in range(24))
    return f"""
with b as (select *, timezone('UTC', s_time)::date as day, hour(timezone('UTC', s_time)) as hour,
             case when {_BLANK.format(c='pl')} then 'unknown' else pl end as _pl from event_log where {where}),
p as (select *, _pl as platform from b union all select *, 'all' from b),
h as (select day, platform, hour, {inner} as v from p group by all)
select day, platform, {cols} from h group by day, platform
"""


def hourly_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct page-view visitors in each clock hour, per day and platform."""
    return K.hourly_active_users(_events(spark, root))


HOURLY_ACTIVE_USERS_SQL = _hourly_sql("en = 'e_pv' and u_ud is not null", "count(distinct u_ud)")


def hourly_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sessions active in each clock hour, per day and platform."""
    return K.hourly_sessions(_events(spark, root))


HOURLY_SESSIONS_SQL = _hourly_sql("u_sd is not null", "count(distinct u_sd)")


def hourly_session_length(spark: SparkSession, root: str) -> DataFrame:
    """Total session time inside each clock hour, per day and platform."""
    return K.hourly_session_length(_events(spark, root))


HOURLY_SESSION_LENGTH_SQL = _hourly_sql("u_sd is not null", "0").replace(
    "h as (select day, platform, hour, 0 as v from p group by all)",
    "s as (select day, platform, hour, u_sd, (epoch_ms(max(s_time)) - epoch_ms(min(s_time))) // 1000 as len from p group by all),\n"
    "h as (select day, platform, hour, sum(len) as v from s group by all)")


def location_stats(spark: SparkSession, root: str) -> DataFrame:
    """Visitors, sessions and bounce sessions per day, platform and location."""
    return K.location_stats(_events(spark, root))


LOCATION_STATS_SQL = f"""
with b as (select *, timezone('UTC', s_time)::date as day,
             case when {_BLANK.format(c='pl')} then 'unknown' else pl end as _pl from event_log where en = 'e_pv'),
bo as (select day, u_sd from b where u_sd is not null group by all having count(*) = 1),
p as (select *, _pl as platform from b union all select *, 'all' from b)
select day, platform, country, province, city, count(distinct u_ud) as active_users, count(distinct u_sd) as sessions,
  count(distinct u_sd) filter (where (day, u_sd) in (select (day, u_sd) from bo)) as bounce_sessions
from p group by day, platform, country, province, city
"""

_INBOUND_CTE = f"""
pv as (select *, timezone('UTC', s_time)::date as day from event_log where en = 'e_pv' and u_sd is not null),
s as (select day, u_sd, arg_min_null(case when {_BLANK.format(c='pl')} then 'unknown' else pl end, (s_time, row_key)) as _pl,
        arg_min_null(p_ref, (s_time, row_key)) as ref, count(*) as pvs from pv group by day, u_sd),
s2 as (select *, coalesce(nullif(lower(regexp_extract(ref, '^[A-Za-z][A-Za-z0-9+.\\-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1)), ''), 'direct')
        as inbound from s),
sp as (select *, _pl as platform from s2 union all select *, 'all' from s2)
"""


def inbound_stats(spark: SparkSession, root: str) -> DataFrame:
    """Visitors and sessions per day, platform and referring host."""
    return K.inbound_stats(_events(spark, root))


INBOUND_STATS_SQL = "with " + _INBOUND_CTE + """
select sp.day, sp.platform, sp.inbound, count(distinct pv.u_ud) as active_users, count(distinct sp.u_sd) as sessions
from sp join pv on pv.day = sp.day and pv.u_sd = sp.u_sd group by all
"""


def inbound_bounces(spark: SparkSession, root: str) -> DataFrame:
    """Bounce sessions per day, platform and referring host."""
    return K.inbound_bounces(_events(spark, root))


INBOUND_BOUNCES_SQL = "with " + _INBOUND_CTE + """
select day, platform, inbound, count(*) filter (where pvs = 1) as bounce_sessions from sp group by all
"""


def calendar_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Calendar rows at year, season, month, week and day grain for the days with events."""
    days = _events(spark, root).select(F.to_date("s_time").alias("day"))
    return K.calendar_dimension(days).select("type", "calendar", "year", "season", "month", "week", "day")


def resolve_dimension(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Get-or-create surrogate ids for the platform dimension; only new names are appended."""
    names = K.kpi_rollup(_events(spark, root)).select(F.col("platform").alias("platform_name"))
    store = store or run_folder(spark, "resolve_dimension")
    existing = snapshots.current(spark, store, "dimension_platform")
    dim = K.resolve_dimension(names, existing, "platform_name")
    paths = snapshots.commit(spark, store, {"dimension_platform": dim})
    return spark.read.parquet(paths["dimension_platform"])


def kpi_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Upsert active users of days 10-28 into new-install rows of days 1-14 of March 2026."""
    events = _events(spark, root)
    keys = ["day", "grain", "platform", "browser", "browser_version"]
    existing = (K.new_install_users(events).where(F.col("day").between("2026-03-01", "2026-03-14"))
                .withColumn("active_users", F.lit(None).cast("bigint")).withColumn("created", F.col("day")))
    updates = (K.active_users(events).where(F.col("day").between("2026-03-10", "2026-03-28"))
               .withColumn("created", F.col("day")))
    path = out or run_folder(spark, "kpi_upsert")
    existing.write.parquet(f"{path}/base")
    table = K.upsert(spark.read.parquet(f"{path}/base"), updates, keys, ["active_users"])
    table.write.parquet(f"{path}/snapshot")
    return spark.read.parquet(f"{path}/snapshot").select(*keys, "new_install_users", "active_users", "created")


KPI_UPSERT_SQL = "with n as (" + NEW_INSTALL_USERS_SQL.replace("with ", "with ", 1) + "), a as (" + ACTIVE_USERS_SQL + """)
select coalesce(n.day, a.day) as day, coalesce(n.grain, a.grain) as grain, coalesce(n.platform, a.platform) as platform,
  coalesce(n.browser, a.browser) as browser, coalesce(n.browser_version, a.browser_version) as browser_version,
  n.new_install_users, a.active_users, coalesce(n.day, a.day) as created
from (select * from n where day between date '2026-03-01' and date '2026-03-14') n
full join (select * from a where day between date '2026-03-10' and date '2026-03-28') a
  on n.day = a.day and n.grain = a.grain and n.platform = a.platform
  and n.browser is not distinct from a.browser and n.browser_version is not distinct from a.browser_version
"""


# ---- fact-table loads ------------------------------------------------------------------

def _load(spark: SparkSession, store: str, measures: DataFrame, dims: dict[str, tuple[list[str], list[str]]],
          fact: str, measure_cols: list[str]) -> DataFrame:
    """Resolve dimension ids, upsert the fact rows by ids keeping ``created``, and commit.

    Returns the stored fact table with the natural keys in place of the ids.
    """
    resolved = {}
    for dim, (natural, cols) in dims.items():
        names = measures.select(*[F.col(c).alias(n) for c, n in zip(cols, natural)])
        resolved[dim] = K.resolve_dimension(names, snapshots.current(spark, store, dim), natural)
    paths = snapshots.commit(spark, store, resolved)
    ids = {f"{dim}_id": spark.read.parquet(paths[dim]).select(*[F.col(n).alias(c) for c, n in zip(cols, natural)], F.col("id").alias(f"{dim}_id"))
           for dim, (natural, cols) in dims.items()}
    facts = measures
    for (_, cols), known in zip(dims.values(), ids.values()):
        facts = facts.join(known, [facts[c].eqNullSafe(known[c]) for c in cols]).drop(*[known[c] for c in cols])
    facts = facts.select(*ids, *measure_cols).withColumn("created", F.current_date())
    existing = snapshots.current(spark, store, fact)
    updated = facts if existing is None else K.upsert(existing, facts, list(ids), measure_cols)
    stored = spark.read.parquet(snapshots.commit(spark, store, {fact: updated})[fact])
    for id_col, known in ids.items():
        stored = stored.join(known, id_col)
    return stored.select(*[c for _, cols in dims.values() for c in cols], *measure_cols)


USER_MEASURES = ["new_install_users", "active_users", "active_members", "new_members", "sessions", "sessions_length"]
BROWSER_MEASURES = USER_MEASURES + ["pv"]


def daily_measures(events: DataFrame, unknown_platform: bool = False) -> DataFrame:
    """Every daily measure at both grains, from one scan of the events."""
    return K.daily_measures(staged(K.visits(events), "visits"), unknown_platform)


def _staged(measures: DataFrame, store: str) -> DataFrame:
    """Compute measures once; dimensions and facts are then built from the stored rows."""
    path = f"{store}/_staging/{uuid.uuid4().hex}"
    measures.write.parquet(path)
    return measures.sparkSession.read.parquet(path)


def _platform_rows(measures: DataFrame) -> DataFrame:
    any_user = reduce(lambda a, b: a | b, [F.col(m) > 0 for m in USER_MEASURES])
    return measures.where((F.col("grain") == "platform") & any_user).select("day", "platform", *USER_MEASURES)


def _browser_rows(measures: DataFrame) -> DataFrame:
    any_measure = reduce(lambda a, b: a | b, [F.col(m) > 0 for m in BROWSER_MEASURES])
    return measures.where((F.col("grain") == "browser") & any_measure).select("day", "platform", "browser", "browser_version",
                                                              *BROWSER_MEASURES)


_USER_DIMS = {"dimension_date": (["calendar"], ["day"]), "dimension_platform": (["platform_name"], ["platform"])}
_BROWSER_DIMS = dict(_USER_DIMS, dimension_browser=(["browser_name", "browser_version"], ["browser", "browser_version"]))


def daily_kpi_load(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Load the platform-grain user KPI table and the browser-grain table by dimension ids.

    The measures of both grains are computed once, staged, and split into the two loads.
    """
    events = _events(spark, root)
    store = store or run_folder(spark, "kpi_store")
    measures = _staged(daily_measures(events), store)
    _load(spark, store, _browser_rows(measures), _BROWSER_DIMS, "stats_device_browser", BROWSER_MEASURES)
    return _load(spark, store, _platform_rows(measures), _USER_DIMS, "stats_user", USER_MEASURES)


def daily_browser_kpi_load(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Load the browser-grain KPI table, with page views, by dimension ids."""
    events = _events(spark, root)
    store = store or run_folder(spark, "kpi_store")
    browser = _browser_rows(_staged(daily_measures(events), store))
    return _load(spark, store, browser, _BROWSER_DIMS, "stats_device_browser", BROWSER_MEASURES)


def _load_hourly(spark: SparkSession, events: DataFrame, store: str) -> DataFrame:
    parts = [(K.hourly_active_users(events), K.HOURLY_KPIS["active_users"]),
             (K.hourly_sessions(events), K.HOURLY_KPIS["sessions"]),
             (K.hourly_session_length(events), K.HOURLY_KPIS["session_length"])]
    rows = reduce(DataFrame.unionByName, [df.withColumn("kpi", F.lit(name)) for df, name in parts])
    rows = _staged(rows.select("day", "platform", "kpi", *K.HOURS), store)
    return _load(spark, store, rows, dict(_USER_DIMS, dimension_kpi=(["kpi_name"], ["kpi"])), "stats_hourly", K.HOURS)


def hourly_kpi_load(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Load the hourly KPI table: one row per day, platform and KPI with 24 hour columns."""
    return _load_hourly(spark, _events(spark, root), store or run_folder(spark, "kpi_store"))


_VISIT_MEASURES = ["active_users", "sessions", "bounce_sessions"]


def _load_inbound(spark: SparkSession, events: DataFrame, store: str) -> DataFrame:
    keys = ["day", "platform", "inbound"]
    rows = K.inbound_stats(events).join(K.inbound_bounces(events), keys).select(*keys, *_VISIT_MEASURES)
    return _load(spark, store, _staged(rows, store), dict(_USER_DIMS, dimension_inbound=(["inbound_name"], ["inbound"])),
                 "stats_inbound", _VISIT_MEASURES)


def inbound_kpi_load(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Load the inbound KPI table: visitors, sessions and bounce sessions per referring host."""
    return _load_inbound(spark, _events(spark, root), store or run_folder(spark, "kpi_store"))


def _load_location(spark: SparkSession, events: DataFrame, store: str) -> DataFrame:
    place = ["country", "province", "city"]
    return _load(spark, store, _staged(K.location_stats(events), store), dict(_USER_DIMS, dimension_location=(place, place)),
                 "stats_location", _VISIT_MEASURES)


def nightly_web_kpis(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """From raw tracker lines to all daily KPI tables; returns the user KPIs per day and platform.

    The log ETL stores the events by day, the line counts and the rejected lines below
    ``<store>/log``. All KPI tables are then loaded from the same events; one that was filed
    under two days counts once. A day and platform has a row if it has an event. Running the
    same lines again changes nothing.
    """
    store = store or run_folder(spark, "kpi_store")
    events = staged(beacon_log_etl(spark, root, out=f"{store}/log").drop("day").distinct(), "nightly-events")
    measures = _staged(daily_measures(events, unknown_platform=True), store)
    _load(spark, store, _browser_rows(measures), _BROWSER_DIMS, "stats_device_browser", BROWSER_MEASURES)
    for load in (_load_hourly, _load_location, _load_inbound):
        load(spark, events, store)
    users = measures.where(F.col("grain") == "platform").select("day", "platform", *USER_MEASURES)
    return _load(spark, store, users, _USER_DIMS, "stats_user", USER_MEASURES)


def _measures_sql(keys: list[str], grain: str, measures: dict[str, tuple[str, bool]]) -> str:
    """Full outer join of measure statements on the group keys, absent measures as 0.

    ``measures`` maps each measure to its statement and whether that statement has a
    ``grain`` column to select ``grain`` rows from.
    """
    ctes = ", ".join(f"m{i} as (select * from ({sql}) where {f'grain = {grain!r}' if has_grain else 'true'})"
                     for i, (sql, has_grain) in enumerate(measures.values()))
    keyset = " union ".join(f"select {', '.join(keys)} from m{i}" for i in range(len(measures)))
    joins = " ".join(
        f"left join m{i} on " + " and ".join(f"k.{c} is not distinct from m{i}.{c}" for c in keys)
        for i in range(len(measures)))
    cols = ", ".join(f"coalesce(m{i}.{name}, 0)::bigint as {name}" for i, name in enumerate(measures))
    return f"with {ctes}, k as ({keyset}) select {', '.join('k.' + c for c in keys)}, {cols} from k {joins}"


_USER_MEASURE_SQL = {"new_install_users": (NEW_INSTALL_USERS_SQL, True), "active_users": (ACTIVE_USERS_SQL, True),
                     "active_members": (ACTIVE_MEMBERS_SQL, True), "new_members": (NEW_MEMBERS_SQL, True),
                     "sessions": (SESSION_STATS_SQL, True), "sessions_length": (SESSION_STATS_SQL, True)}

DAILY_KPI_LOAD_SQL = _measures_sql(["day", "platform"], "platform", _USER_MEASURE_SQL)

DAILY_BROWSER_KPI_LOAD_SQL = _measures_sql(["day", "platform", "browser", "browser_version"], "browser",
                                           dict(_USER_MEASURE_SQL, pv=(PAGE_VIEWS_SQL, False)))

HOURLY_KPI_LOAD_SQL = " union all ".join(
    f"select day, platform, '{kpi}' as kpi, {', '.join(K.HOURS)} from ({sql})"
    for kpi, sql in [("hourly_active_user", HOURLY_ACTIVE_USERS_SQL), ("hourly_sessions", HOURLY_SESSIONS_SQL),
                     ("hourly_sessions_length", HOURLY_SESSION_LENGTH_SQL)])

INBOUND_KPI_LOAD_SQL = f"""
select s.day, s.platform, s.inbound, s.active_users, s.sessions, b.bounce_sessions
from ({INBOUND_STATS_SQL}) s join ({INBOUND_BOUNCES_SQL}) b using (day, platform, inbound)
"""
