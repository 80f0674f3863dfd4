"""Web KPIs per day over the stored event table, at the six platform and browser groupings.

Each event falls in six groups: grain ``platform`` with platform = pl and ``all``
(browser columns null), and grain ``browser`` with platform = pl and ``all``, each with
(browser, ``all``) and (browser, version). Blank dimension values become ``unknown``.
Distinct counts are exact and are taken over the expanded groups, so ``all`` rows count
distinct ids rather than summing groups. Rows are reduced to distinct (dimensions, id)
before the sixfold expansion.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.functions.network import url_host
from wayfarer.functions.values import blank_to, is_blank
from wayfarer.operators.sequence import global_rank

ALL = "all"
FEW_NAMES = 10_000
UNKNOWN = "unknown"
GROUP = ["day", "grain", "platform", "browser", "browser_version"]
HOURS = [f"hour_{h:02d}" for h in range(24)]
# KPI names of the hourly table.
HOURLY_KPIS = {"active_users": "hourly_active_user", "sessions": "hourly_sessions",
               "session_length": "hourly_sessions_length"}


def with_dimensions(events: DataFrame) -> DataFrame:
    """Add ``day`` (UTC date of s_time) and the cleaned ``_pl``, ``_br`` and ``_bv`` dimensions."""
    bv = F.when(is_blank("browser"), F.lit(UNKNOWN)).otherwise(blank_to("browser_v"))
    return (events.withColumn("day", F.to_date("s_time")).withColumn("_pl", blank_to("pl"))
            .withColumn("_br", blank_to("browser")).withColumn("_bv", bv))


def expand_groups(df: DataFrame, grains: Sequence[str] = ("platform", "browser")) -> DataFrame:
    """One row per group of each input row (two at platform grain, four at browser grain)."""
    null = F.lit(None).cast("string")
    sets = []
    if "platform" in grains:
        sets += [F.struct(F.lit("platform").alias("grain"), F.col("_pl").alias("platform"), null.alias("browser"),
                          null.alias("browser_version")),
                 F.struct(F.lit("platform").alias("grain"), F.lit(ALL).alias("platform"), null.alias("browser"),
                          null.alias("browser_version"))]
    if "browser" in grains:
        for pl in (F.col("_pl"), F.lit(ALL)):
            for bv in (F.lit(ALL), F.col("_bv")):
                sets.append(F.struct(F.lit("browser").alias("grain"), pl.alias("platform"), F.col("_br").alias("browser"),
                                     bv.alias("browser_version")))
    rest = [c for c in df.columns if c not in ("_pl", "_br", "_bv")]
    return df.select(*rest, F.explode(F.array(*sets)).alias("_g")).select(*rest, "_g.*")


def _dims(events: DataFrame, cond: Column | None) -> DataFrame:
    e = with_dimensions(events)
    return e.where(cond) if cond is not None else e


def kpi_rollup(events: DataFrame) -> DataFrame:
    """Rows per day and group (repeated rows counted)."""
    counts = _dims(events, None).groupBy("day", "_pl", "_br", "_bv").agg(F.count(F.lit(1)).alias("_n"))
    return expand_groups(counts).groupBy(*GROUP).agg(F.sum("_n").cast("bigint").alias("events"))


def distinct_per_group(events: DataFrame, cond: Column, id_col: Column, out: str,
                       grains: Sequence[str] = ("platform", "browser")) -> DataFrame:
    """Distinct non-null ``id_col`` per day and group, over rows matching ``cond``."""
    e = _dims(events, cond & id_col.isNotNull())
    ids = e.select("day", "_pl", "_br", "_bv", id_col.alias("_id")).distinct()
    return expand_groups(ids, grains).groupBy(*GROUP).agg(F.count_distinct("_id").alias(out))


def new_install_users(events: DataFrame) -> DataFrame:
    return distinct_per_group(events, F.col("en") == "e_l", F.col("u_ud"), "new_install_users")


def active_users(events: DataFrame) -> DataFrame:
    return distinct_per_group(events, F.col("en") == "e_pv", F.col("u_ud"), "active_users")


def repeat_visitors(events: DataFrame) -> DataFrame:
    """Distinct visitors with a page view who also had one on an earlier UTC day, on any platform."""
    views = events.where((F.col("en") == "e_pv") & F.col("u_ud").isNotNull())
    firsts = views.groupBy("u_ud").agg(F.min(F.to_date("s_time")).alias("_first"))
    again = views.join(firsts, "u_ud").where(F.to_date("s_time") > F.col("_first"))
    return distinct_per_group(again, F.lit(True), F.col("u_ud"), "repeat_visitors")


def active_members(events: DataFrame, id_col: str = "u_mid") -> DataFrame:
    """Distinct member ids of page views having a member id and a platform."""
    cond = (F.col("en") == "e_pv") & ~is_blank(id_col) & ~is_blank("pl")
    return distinct_per_group(events, cond, F.col(id_col), "active_members")


def member_first_days(events: DataFrame) -> DataFrame:
    """Each member's first UTC day among its page views."""
    e = events.where((F.col("en") == "e_pv") & ~is_blank("u_mid"))
    return e.groupBy("u_mid").agg(F.min(F.to_date("s_time")).alias("_first"))


def new_members(events: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Members counted on the first day they are seen; members in ``known`` are excluded."""
    firsts = member_first_days(events)
    if known is not None:
        firsts = firsts.join(known.select(F.col("member_id").alias("u_mid")), "u_mid", "left_anti")
    pv = events.where((F.col("en") == "e_pv") & ~is_blank("u_mid")).join(firsts, "u_mid")
    pv = pv.where(F.to_date("s_time") == F.col("_first"))
    return distinct_per_group(pv, F.lit(True), F.col("u_mid"), "new_members")


def member_info(events: DataFrame) -> DataFrame:
    """Each member's first and last UTC visit day, over events of every type."""
    e = events.where(~is_blank("u_mid"))
    return e.groupBy(F.col("u_mid").alias("member_id")).agg(
        F.min(F.to_date("s_time")).alias("created"), F.max(F.to_date("s_time")).alias("last_visit_date"))


def refresh_members(known: DataFrame, update: DataFrame) -> DataFrame:
    """Insert new members and refresh last visits; loading days in any order ends the same."""
    k = known.select("member_id", F.col("created").alias("_c0"), F.col("last_visit_date").alias("_l0"))
    u = update.select("member_id", F.col("created").alias("_c1"), F.col("last_visit_date").alias("_l1"))
    j = k.join(u, "member_id", "full")
    return j.select("member_id", F.least("_c0", "_c1").alias("created"), F.greatest("_l0", "_l1").alias("last_visit_date"))


def session_stats(events: DataFrame) -> DataFrame:
    """Distinct sessions and the sum of their spans (seconds) per day and group."""
    e = _dims(events, F.col("u_sd").isNotNull()).select("day", "_pl", "_br", "_bv", "u_sd", "s_time")
    spans = e.groupBy("day", "_pl", "_br", "_bv", "u_sd").agg(F.min("s_time").alias("_lo"), F.max("s_time").alias("_hi"))
    g = expand_groups(spans).groupBy(*GROUP, "u_sd").agg(F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"))
    g = g.withColumn("_len", F.expr("(unix_millis(_hi) - unix_millis(_lo)) div 1000"))
    return g.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("sessions"), F.sum("_len").cast("bigint").alias("sessions_length"))


def page_views(events: DataFrame) -> DataFrame:
    """Page views per day at browser grain."""
    pv = _dims(events, F.col("en") == "e_pv").groupBy("day", "_pl", "_br", "_bv").agg(F.count(F.lit(1)).alias("_n"))
    g = expand_groups(pv, ("browser",)).groupBy(*GROUP).agg(F.sum("_n").cast("bigint").alias("pv"))
    return g.select("day", "platform", "browser", "browser_version", "pv")


DAILY_MEASURES = ["new_install_users", "active_users", "active_members", "new_members", "sessions", "sessions_length", "pv"]


def visits(events: DataFrame) -> DataFrame:
    """Events reduced to one row per day, dimensions, visitor, member and session.

    Holds all that the daily measures need: whether there was a launch, the page views, and
    the first and last time.
    """
    return with_dimensions(events).groupBy("day", "_pl", "_br", "_bv", "u_ud", "u_mid", "u_sd").agg(
        F.max(F.coalesce(F.col("en") == "e_l", F.lit(False))).alias("_launch"), F.count_if(F.col("en") == "e_pv").alias("_pv"),
        F.min("s_time").alias("_lo"), F.max("s_time").alias("_hi"))


def daily_measures(visited: DataFrame, unknown_platform: bool = False) -> DataFrame:
    """Every daily measure at all six groupings of :func:`visits`, 0 where nothing qualifies.

    Each visit names the ids it adds to the measures, and all measures are counted together:
    first over the distinct ids of a group, then over the group. With ``unknown_platform``,
    members count as active on days when their platform is blank, too. A group has a row if it
    has an event.
    """
    dims, views = ["day", "_pl", "_br", "_bv"], F.col("_pv") > 0
    no_time, no_id = F.lit(None).cast("timestamp"), F.lit(None).cast("string")

    def entry(measure: str, key: Column, lo: Column = no_time, hi: Column = no_time, n: Column = F.lit(0).cast("bigint")) -> Column:
        return F.struct(F.lit(measure).alias("measure"), key.alias("id"), lo.alias("lo"), hi.alias("hi"), n.alias("n"))

    member = views & ~is_blank("u_mid")
    platform = F.lit(True) if unknown_platform else F.col("_pl") != UNKNOWN
    entries = F.array(
        F.when(F.col("_launch") & F.col("u_ud").isNotNull(), entry("new_install_users", F.col("u_ud"))),
        F.when(views & F.col("u_ud").isNotNull(), entry("active_users", F.col("u_ud"))),
        F.when(member & platform, entry("active_members", F.col("u_mid"))),
        F.when(F.col("u_sd").isNotNull(), entry("sessions", F.col("u_sd"), F.col("_lo"), F.col("_hi"))),
        entry("pv", no_id, n=F.col("_pv")))
    named = visited.select(*dims, F.inline(F.filter(entries, lambda e: e.isNotNull())))
    members = visited.where(member).select(*dims, "u_mid")
    firsts = members.groupBy("u_mid").agg(F.min("day").alias("day"))
    new = members.join(firsts, ["u_mid", "day"]).select(*dims, F.inline(F.array(entry("new_members", F.col("u_mid")))))
    ids = expand_groups(named.unionByName(new)).groupBy(*GROUP, "measure", "id").agg(
        F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.sum("n").alias("n"))
    length = F.expr("sum((unix_millis(hi) - unix_millis(lo)) div 1000)")
    counts = [F.count_if(F.col("measure") == m).alias(m) for m in DAILY_MEASURES[:5]]
    return ids.groupBy(*GROUP).agg(*counts, F.coalesce(length, F.lit(0)).cast("bigint").alias("sessions_length"), F.sum("n").alias("pv"))


# ---- hourly ----------------------------------------------------------------------------

def _platforms(df: DataFrame) -> DataFrame:
    """Each row twice: with its platform (blank as unknown) and with ``all``."""
    rest = [c for c in df.columns if c != "_pl"]
    return df.select(*rest, F.explode(F.array(F.col("_pl"), F.lit(ALL))).alias("platform"))


def pivot_hours(df: DataFrame, value: str, keys: Sequence[str] = ("day", "platform")) -> DataFrame:
    """``(keys, hour, value)`` rows to one row per key with 24 zero-filled hour columns."""
    return df.groupBy(*keys).agg(*[F.coalesce(F.max(F.when(F.col("hour") == h, F.col(value))), F.lit(0)).cast("bigint").alias(HOURS[h])
                                   for h in range(24)])


def _hourly_base(events: DataFrame, cond: Column) -> DataFrame:
    e = with_dimensions(events).where(cond)
    return e.withColumn("hour", F.hour("s_time"))


def hourly_active_users(events: DataFrame) -> DataFrame:
    e = _hourly_base(events, (F.col("en") == "e_pv") & F.col("u_ud").isNotNull())
    ids = _platforms(e.select("day", "_pl", "hour", "u_ud").distinct())
    return pivot_hours(ids.groupBy("day", "platform", "hour").agg(F.count_distinct("u_ud").alias("_v")), "_v")


def hourly_sessions(events: DataFrame) -> DataFrame:
    e = _hourly_base(events, F.col("u_sd").isNotNull())
    ids = _platforms(e.select("day", "_pl", "hour", "u_sd").distinct())
    return pivot_hours(ids.groupBy("day", "platform", "hour").agg(F.count_distinct("u_sd").alias("_v")), "_v")


def hourly_session_length(events: DataFrame) -> DataFrame:
    e = _hourly_base(events, F.col("u_sd").isNotNull())
    spans = e.groupBy("day", "_pl", "hour", "u_sd").agg(F.min("s_time").alias("_lo"), F.max("s_time").alias("_hi"))
    g = _platforms(spans).groupBy("day", "platform", "hour", "u_sd").agg(F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"))
    g = g.withColumn("_len", F.expr("(unix_millis(_hi) - unix_millis(_lo)) div 1000"))
    return pivot_hours(g.groupBy("day", "platform", "hour").agg(F.sum("_len").alias("_v")), "_v")


# ---- location and inbound ------------------------------------------------------------

def _session_page_views(events: DataFrame) -> DataFrame:
    """Page views per (day, session) in the whole table."""
    pv = with_dimensions(events).where((F.col("en") == "e_pv") & F.col("u_sd").isNotNull())
    return pv.groupBy("day", "u_sd").agg(F.count(F.lit(1)).alias("_pvs"))


def location_stats(events: DataFrame) -> DataFrame:
    """Visitors, sessions and bounce sessions per day, platform and location."""
    pv = with_dimensions(events).where(F.col("en") == "e_pv")
    bounces = _session_page_views(events).where(F.col("_pvs") == 1).select("day", "u_sd", F.lit(True).alias("_bounce"))
    rows = pv.select("day", "_pl", "country", "province", "city", "u_ud", "u_sd").join(bounces, ["day", "u_sd"], "left")
    rows = _platforms(rows)
    return rows.groupBy("day", "platform", "country", "province", "city").agg(
        F.count_distinct("u_ud").alias("active_users"), F.count_distinct("u_sd").alias("sessions"),
        F.count_distinct(F.when(F.col("_bounce"), F.col("u_sd"))).alias("bounce_sessions"))


def session_inbound(events: DataFrame) -> DataFrame:
    """Per (day, session): platform and referring host of its first page view, and its page views."""
    pv = with_dimensions(events).where((F.col("en") == "e_pv") & F.col("u_sd").isNotNull())
    first = pv.groupBy("day", "u_sd").agg(
        F.min_by(F.struct("_pl", "p_ref"), F.struct("s_time", "row_key")).alias("_f"), F.count(F.lit(1)).alias("_pvs"))
    inbound = F.coalesce(url_host(F.col("_f.p_ref")), F.lit("direct"))
    return first.select("day", "u_sd", F.col("_f._pl").alias("_pl"), inbound.alias("inbound"), "_pvs")


def inbound_stats(events: DataFrame) -> DataFrame:
    """Visitors and sessions per day, platform and the referring host of each session."""
    sessions = session_inbound(events)
    pv = events.where((F.col("en") == "e_pv") & F.col("u_sd").isNotNull()).withColumn("day", F.to_date("s_time"))
    visitors = pv.select("day", "u_sd", "u_ud").distinct().join(sessions.select("day", "u_sd", "_pl", "inbound"), ["day", "u_sd"])
    rows = _platforms(visitors)
    return rows.groupBy("day", "platform", "inbound").agg(F.count_distinct("u_ud").alias("active_users"),
                                                         F.count_distinct("u_sd").alias("sessions"))


def inbound_bounces(events: DataFrame) -> DataFrame:
    """Sessions with exactly one page view that day, per inbound_stats group (0 allowed)."""
    rows = _platforms(session_inbound(events))
    return rows.groupBy("day", "platform", "inbound").agg(F.count_if(F.col("_pvs") == 1).alias("bounce_sessions"))


# ---- calendar ----------------------------------------------------------------------------

def calendar_dimension(days: DataFrame, day_col: str = "day") -> DataFrame:
    """Calendar rows at day, week, month, season and year grain for the given days."""
    from wayfarer.functions.timekeys import sunday_week_number, week_sunday

    d = days.select(F.col(day_col).alias("d")).where(F.col("d").isNotNull()).distinct()
    s = week_sunday("d")
    zero = F.lit(0)

    def row(t, cal, y, q, m, w, dd):
        return F.struct(F.lit(t).alias("type"), cal.alias("calendar"), y.cast("int").alias("year"), q.cast("int").alias("season"),
                        m.cast("int").alias("month"), w.cast("int").alias("week"), dd.cast("int").alias("day"))

    d0 = F.col("d")
    rows = F.array(
        row("day", d0, F.year(d0), F.quarter(d0), F.month(d0), sunday_week_number(d0), F.dayofmonth(d0)),
        row("week", s, F.year(s), F.quarter(s), F.month(s), sunday_week_number(s), zero),
        row("month", F.trunc(d0, "month"), F.year(d0), F.quarter(d0), F.month(d0), zero, zero),
        row("season", F.trunc(d0, "quarter"), F.year(d0), F.quarter(d0), zero, zero, zero),
        row("year", F.trunc(d0, "year"), F.year(d0), zero, zero, zero, zero),
    )
    return d.select(F.explode(rows).alias("r")).select("r.*").distinct()


# ---- dimensions and upserts ----------------------------------------------------------

def resolve_dimension(names: DataFrame, existing: DataFrame | None, name_cols: str | Sequence[str],
                      id_col: str = "id") -> DataFrame:
    """Get-or-create surrogate ids: existing (name, id) pairs are kept, new names get ids
    above the current maximum, in name order.

    Many new names are numbered by a distributed sort, as a dimension such as the referring
    hosts grows with the events; up to ``FEW_NAMES`` are numbered in one task.
    """
    cols = [name_cols] if isinstance(name_cols, str) else list(name_cols)
    new = names.select(*cols).where(F.col(cols[0]).isNotNull()).distinct()
    top = 0
    base = None
    if existing is not None:
        base = existing.select(*cols, F.col(id_col).cast("int").alias(id_col))
        cond = [new[c].eqNullSafe(base[c]) for c in cols]
        new = new.join(base.select(*cols), cond, "left_anti")
        top = base.agg(F.coalesce(F.max(id_col), F.lit(0))).first()[0]
    count = new.limit(FEW_NAMES + 1).count()
    if base is not None and not count:
        return base
    if count <= FEW_NAMES:
        numbered = new.withColumn(id_col, F.row_number().over(Window.orderBy(*cols)))
    else:
        numbered = global_rank(new, [F.col(c) for c in cols], id_col)
    numbered = numbered.withColumn(id_col, (F.lit(top) + F.col(id_col)).cast("int"))
    return numbered if base is None else base.unionByName(numbered)


def upsert(existing: DataFrame, updates: DataFrame, keys: Sequence[str], measures: Sequence[str],
           created: str | None = "created") -> DataFrame:
    """Insert new keys; on a match overwrite only ``measures``, keeping ``created`` and every
    other column of the existing row. Keys compare null-safely. Applying the same updates
    twice gives the same table."""
    e = existing.alias("e")
    u = updates.withColumn("_hit", F.lit(True)).alias("u")
    cond = None
    for k in keys:
        c = F.col(f"e.{k}").eqNullSafe(F.col(f"u.{k}"))
        cond = c if cond is None else cond & c
    j = e.join(u, cond, "full")
    hit = F.coalesce(F.col("u._hit"), F.lit(False))
    out = []
    for c in existing.columns:
        if c in keys:
            out.append(F.coalesce(F.col(f"e.{c}"), F.col(f"u.{c}")).alias(c))
        elif c in measures:
            out.append(F.when(hit, F.col(f"u.{c}")).otherwise(F.col(f"e.{c}")).alias(c))
        elif c == created:
            out.append(F.coalesce(F.col(f"e.{c}"), F.col(f"u.{c}")).alias(c))
        elif c in updates.columns:
            out.append(F.coalesce(F.col(f"e.{c}"), F.col(f"u.{c}")).alias(c))
        else:
            out.append(F.col(f"e.{c}").alias(c))
    extra = [F.col(f"u.{c}").alias(c) for c in updates.columns if c not in existing.columns]
    return j.select(*out, *extra)
