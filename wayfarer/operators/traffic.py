"""Road-checkpoint analytics over the pass table.

A pass is one sighting of a car by a checkpoint (monitor) camera:
``date, monitor_id, camera_id, car, action_time, speed, road_id, area_id``.
Ties in every ranking are broken by the remaining key columns, ascending, and passes
are ordered by ``(action_time, monitor_id, camera_id)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.functions.packed import pack_entries, replace_value
from wayfarer.functions.timekeys import (date_hour_key, day_key, five_minute_key, floor_seconds,
                                         minute_key, second_text)
from wayfarer.operators.joins import broadcast_if_bounded
from wayfarer.operators.sequence import following, ordered_concat, previous_value, running_sum
from wayfarer.sources.tables import staged

PASS_COLUMNS = ["date", "monitor_id", "camera_id", "car", "action_time", "speed", "road_id", "area_id"]
PASS_ORDER = ["action_time", "monitor_id", "camera_id"]
# Total order of passes: PASS_ORDER, then the remaining columns (nulls first) for ties.
PASS_TOTAL_ORDER = PASS_ORDER + ["date", "road_id", "speed", "area_id"]

# Flow levels of a road by its pass count: above 170, 161-170, 151-160, and the rest.
FLOW_LEVELS = [(170, "A LEVEL"), (160, "B LEVEL"), (150, "C LEVEL")]
FLOW_LEVEL_OTHER = "D LEVEL"

# Speed bands in km/h: [0, 60), [60, 90), [90, 120) and 120 or more.
SPEED_BANDS = {"low": (0, 60), "normal": (60, 90), "medium": (90, 120), "high": (120, None)}


# ---- filters -------------------------------------------------------------------------

def passes_between(passes: DataFrame, start, end) -> DataFrame:
    """Passes whose ``date`` lies in ``[start, end]`` (inclusive at both ends)."""
    return passes.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def passes_for_cars(passes: DataFrame, cars: DataFrame, start, end, car_col: str = "car") -> DataFrame:
    """Passes in the date range by the plates of ``cars`` (exact text), once per pass."""
    plates = cars.select(F.col(car_col).alias("car")).where(F.col("car").isNotNull())
    return passes_between(passes, start, end).join(plates, "car", "left_semi").select(*passes.columns)


def passes_in_area(passes: DataFrame, start, end, area: str) -> DataFrame:
    """Passes in the date range whose area id is exactly ``area``."""
    return passes_between(passes, start, end).where(F.col("area_id") == area)


# ---- checkpoint summaries and health -------------------------------------------------

def monitor_hourly_flow(passes: DataFrame) -> DataFrame:
    """Passes per monitor and clock hour (UTC) of their time, all dates together."""
    hour = F.hour("action_time").alias("hour")
    return passes.groupBy("monitor_id", hour).agg(F.count(F.lit(1)).alias("passes"))


def monitor_summary(passes: DataFrame) -> DataFrame:
    """Per monitor: distinct cameras seen (sorted, comma-joined), their number, and passes."""
    return passes.groupBy("monitor_id").agg(
        F.array_sort(F.collect_set("camera_id")).alias("_cams"),
        F.count(F.lit(1)).alias("car_count"),
    ).select("monitor_id", F.array_join("_cams", ",").alias("camera_ids"),
             F.size("_cams").cast("bigint").alias("camera_count"), "car_count")


def monitor_health(passes: DataFrame, registry: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Health of each registered monitor.

    No passes: abnormal, every registered camera abnormal. As many distinct cameras seen
    as registered: normal (the ids are not compared). Otherwise abnormal, with the
    unseen registered cameras abnormal. Passes at unregistered monitors are ignored.
    With ``group``, both tables have these columns and each group is judged on its own.
    """
    keys = [*group, "monitor_id"]
    reg = (registry.select(*keys, "camera_id").distinct().groupBy(*keys)
           .agg(F.array_sort(F.collect_list("camera_id")).alias("_reg")))
    seen = (passes.select(*keys, "camera_id").join(reg.select(*keys), keys, "left_semi")
            .groupBy(*keys).agg(F.collect_set("camera_id").alias("_seen")))
    j = reg.join(seen, keys, "left")
    reg_n = F.size("_reg").cast("bigint")
    seen_n = F.when(F.col("_seen").isNull(), 0).otherwise(F.size("_seen")).cast("bigint")
    abnormal = (F.when(F.col("_seen").isNull(), F.col("_reg"))
                .when(seen_n == reg_n, F.array().cast("array<string>"))
                .otherwise(F.array_sort(F.array_except("_reg", "_seen"))))
    status = F.when(F.col("_seen").isNotNull() & (seen_n == reg_n), "normal").otherwise("abnormal")
    return j.select(*keys, reg_n.alias("registered_count"), seen_n.alias("seen_count"),
                    status.alias("status"), abnormal.alias("_abnormal"))


def monitor_camera_counts(passes: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Passes and speed-band counts per (monitor, camera): the small table the health,
    ranking and speed summaries of a report can all be derived from."""
    bands = []
    for name, (lo, hi) in SPEED_BANDS.items():
        cond = F.col("speed") >= lo
        if hi is not None:
            cond = cond & (F.col("speed") < hi)
        bands.append(F.count_if(cond).alias(name))
    return passes.groupBy(*group, "monitor_id", "camera_id").agg(F.count(F.lit(1)).alias("passes"), *bands)


def health_from_counts(counts: DataFrame, registry: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """:func:`monitor_health` computed from :func:`monitor_camera_counts`."""
    return monitor_health(counts, registry, group)


def top_monitors_from_counts(counts: DataFrame, registry: DataFrame, n: int | Column = 5, group: Sequence[str] = ()) -> DataFrame:
    """:func:`top_monitors` computed from :func:`monitor_camera_counts`, in each group; ``n`` may be a group column."""
    totals = counts.groupBy(*group, "monitor_id").agg(F.sum("passes").cast("bigint").alias("car_count"))
    totals = totals.join(registry.select("monitor_id").distinct(), "monitor_id", "left_semi")
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("car_count"), F.asc("monitor_id")))
    return totals.withColumn("rank", rank).where(F.col("rank") <= n).select(*group, "rank", "monitor_id", "car_count")


def top_speeding_from_counts(counts: DataFrame, n: int = 5, group: Sequence[str] = ()) -> DataFrame:
    """:func:`top_speeding_monitors` computed from :func:`monitor_camera_counts`, in each group."""
    bands = counts.groupBy(*group, "monitor_id").agg(*[F.sum(b).cast("bigint").alias(b) for b in SPEED_BANDS])
    order = [F.desc("high"), F.desc("medium"), F.desc("normal"), F.desc("low"), F.asc("monitor_id")]
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return bands.withColumn("rank", rank).where(F.col("rank") <= n).select(*group, "rank", "monitor_id", "high", "medium", "normal", "low")


def finish_health(health: DataFrame) -> DataFrame:
    return health.select("monitor_id", "registered_count", "seen_count", "status",
                         F.array_join("_abnormal", ",").alias("abnormal_cameras"))


def monitor_state(health: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Totals of normal and abnormal monitors and cameras, with ``monitor:cam,cam~...`` text.

    ``health`` is the output of :func:`monitor_health` (before :func:`finish_health`).
    The detail text is bounded by the registry size, not by the pass volume.
    """
    n_abn = F.size("_abnormal")
    info = F.struct(F.col("monitor_id"), F.concat(F.col("monitor_id"), F.lit(":"), F.array_join("_abnormal", ",")).alias("t"))
    agg = health.groupBy(*group).agg(
        F.count_if(F.col("status") == "normal").alias("normal_monitor_count"),
        (F.sum("registered_count") - F.sum(n_abn)).cast("bigint").alias("normal_camera_count"),
        F.count_if(F.col("status") == "abnormal").alias("abnormal_monitor_count"),
        F.sum(n_abn).cast("bigint").alias("abnormal_camera_count"),
        F.collect_list(F.when(n_abn > 0, info)).alias("_infos"),
    )
    return agg.select(*group, "normal_monitor_count", "normal_camera_count", "abnormal_monitor_count",
                      "abnormal_camera_count",
                      F.array_join(F.transform(F.array_sort("_infos"), lambda s: s["t"]), "~").alias("abnormal_monitor_camera_infos"))


def silent_cameras(registry: DataFrame, passes: DataFrame) -> DataFrame:
    """Registered (monitor, camera) pairs that recorded no pass."""
    seen = passes.select("monitor_id", "camera_id").distinct()
    return registry.select("monitor_id", "camera_id").distinct().join(seen, ["monitor_id", "camera_id"], "left_anti")


def camera_outages(registry: DataFrame, passes: DataFrame, start, end) -> DataFrame:
    """Runs of days within ``[start, end]`` on which a registered camera recorded nothing.

    A camera's outages are the gaps between the days it was seen, with the days before and
    after the range as its ends. So a camera needs one row of at most as many days as the range
    has, and a camera that was never seen has one gap. Passes of unregistered cameras are ignored.
    """
    cameras = registry.select("monitor_id", "camera_id").distinct()
    seen = passes_between(passes, start, end).groupBy("monitor_id", "camera_id").agg(F.array_sort(F.collect_set("date")).alias("_seen"))
    days = F.coalesce("_seen", F.array().cast("array<date>"))
    before, after = (F.array(F.date_add(F.lit(day).cast("date"), by)) for day, by in ((start, -1), (end, 1)))
    gap = lambda a, b: F.struct(F.date_add(a, 1).alias("outage_start"), F.date_add(b, -1).alias("outage_end"),
                                (F.date_diff(b, a) - 1).alias("days"))
    gaps = F.filter(F.zip_with(F.concat(before, days), F.concat(days, after), gap), lambda g: g["days"] > 0)
    return cameras.join(seen, ["monitor_id", "camera_id"], "left").select("monitor_id", "camera_id", F.inline(gaps))


# ---- speed ---------------------------------------------------------------------------

def speed_bands(passes: DataFrame) -> DataFrame:
    """Per monitor, passes in each speed band; null and negative speeds fall in none."""
    aggs = []
    for name, (lo, hi) in SPEED_BANDS.items():
        cond = F.col("speed") >= lo
        if hi is not None:
            cond = cond & (F.col("speed") < hi)
        aggs.append(F.count_if(cond).alias(name))
    return passes.groupBy("monitor_id").agg(*aggs)


def top_speeding_monitors(passes: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` monitors with most high, then medium, normal and low-speed passes."""
    order = [F.desc("high"), F.desc("medium"), F.desc("normal"), F.desc("low"), F.asc("monitor_id")]
    top = speed_bands(passes).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "monitor_id", "high", "medium", "normal", "low")


def fastest_passes(passes: DataFrame, monitors: DataFrame, n: int = 10, group: Sequence[str] = ()) -> DataFrame:
    """The ``n`` fastest passes (non-null speed) at each of ``monitors``.

    ``monitors`` is a ranked top-k result, so its size is bounded by k and it is broadcast.
    The per-monitor limit is applied before the shuffle as well (partial window limit),
    so a busy monitor sends at most ``n`` rows per map task.
    """
    keys = [*group, "monitor_id"]
    sel = F.broadcast(monitors.select(*keys))
    p = passes.where(F.col("speed").isNotNull()).join(sel, keys, "left_semi")
    w = Window.partitionBy(*keys).orderBy(F.desc("speed"), F.asc("action_time"), F.asc("camera_id"),
                                                  F.asc_nulls_last("car"))
    ranked = p.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(*keys, "rank", "date", "camera_id", "car", "action_time", "speed", "road_id")


def average_speed(passes: DataFrame) -> DataFrame:
    """Mean of the non-null speeds per monitor, as a double (null without speeds)."""
    return passes.groupBy("monitor_id").agg(F.avg("speed").cast("double").alias("avg_speed"))


# ---- rankings ------------------------------------------------------------------------

def top_monitors(passes: DataFrame, registry: DataFrame, n: int = 5) -> DataFrame:
    """Busiest monitors by passes, among those both registered and seen."""
    counts = passes.groupBy("monitor_id").agg(F.count(F.lit(1)).alias("car_count"))
    counts = counts.join(registry.select("monitor_id").distinct(), "monitor_id", "left_semi")
    order = [F.desc("car_count"), F.asc("monitor_id")]
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "monitor_id", "car_count")


def top_monitor_details(passes: DataFrame, top: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Every pass at the monitors of a top-k result, without area_id; the result is broadcast if it is small."""
    keys = [*group, "monitor_id"]
    return (passes.join(broadcast_if_bounded(top.select(*keys)), keys, "left_semi")
            .select(*group, "date", "monitor_id", "camera_id", "car", "action_time", "speed", "road_id"))


# ---- areas and roads -----------------------------------------------------------------

def with_area_names(passes: DataFrame, areas: DataFrame) -> DataFrame:
    """Inner join on area_id; passes in unknown areas are dropped.

    The area dimension is small and fixed; Catalyst broadcasts it from its file size.
    """
    return passes.join(areas.select("area_id", "area_name"), "area_id")


def area_road_flow(passes: DataFrame, areas: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Per (area_name, road_id): passes with a car, and the ``monitor=n|...`` breakdown.

    Aggregates by (area, road, monitor) first, so the breakdown is built from one small
    row per monitor instead of from the passes.
    """
    g = [*group, "area_name", "road_id"]
    by_monitor = with_area_names(passes, areas).groupBy(*g, "monitor_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count("car").alias("_cars"))
    return by_monitor.groupBy(*g).agg(
        F.sum("_cars").cast("bigint").alias("car_count"),
        pack_entries(F.collect_list(F.struct(F.col("monitor_id").alias("key"), F.col("_n").alias("value")))).alias("monitor_infos"),
    )


def group_value_counts(df: DataFrame, keys: Sequence[str], col: str, out: str = "value_counts") -> DataFrame:
    """Per group, a ``value=n|value=n`` frequency table of ``col`` sorted by value.

    A value written as ``id=n`` adds n to ``id``; any other value adds 1. Nulls are skipped.
    Counts are summed per (group, value) before the small per-group join.
    """
    v = F.col(col)
    has_n = v.rlike(r"^[^=]*=[0-9]+$")
    item = F.when(has_n, F.substring_index(v, "=", 1)).otherwise(v)
    n = F.when(has_n, F.substring_index(v, "=", -1).try_cast("bigint")).otherwise(F.lit(1))
    sums = df.where(v.isNotNull()).groupBy(*keys, item.alias("_item")).agg(F.sum(n).alias("_n"))
    return sums.groupBy(*keys).agg(
        pack_entries(F.collect_list(F.struct(F.col("_item").alias("key"), F.col("_n").alias("value")))).alias(out))


def flow_level(car_count) -> "F.Column":
    c = F.col(car_count) if isinstance(car_count, str) else car_count
    expr = None
    for bound, label in FLOW_LEVELS:
        expr = F.when(c > bound, label) if expr is None else expr.when(c > bound, label)
    return expr.otherwise(FLOW_LEVEL_OTHER)


def area_top_roads(flow: DataFrame, n: int = 3, group: Sequence[str] = ()) -> DataFrame:
    """Top ``n`` roads by car_count per area (ties by road_id), with rank and flow level."""
    w = Window.partitionBy(*group, "area_name").orderBy(F.desc("car_count"), F.asc("road_id"))
    ranked = flow.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(*group, "area_name", "rank", "road_id", "car_count", "monitor_infos",
                         flow_level("car_count").alias("flow_level"))


def unpack_monitor_infos(flow: DataFrame) -> DataFrame:
    """Rows of ``monitor_infos`` text: one per (area_name, road_id, monitor_id) entry."""
    from wayfarer.functions.packed import unpack_entries

    e = flow.select("area_name", "road_id", F.explode(unpack_entries("monitor_infos")).alias("e"))
    return e.select("area_name", "road_id", F.col("e.key").alias("monitor_id"),
                    F.col("e.value").try_cast("bigint").alias("passes"))


def correct_monitor_infos(flow: DataFrame, passes: DataFrame, areas: DataFrame, monitor: str) -> DataFrame:
    """The breakdown texts of :func:`area_road_flow` with one monitor's number counted without repeated passes.

    Only the number in the monitor's own entry changes. A text without the monitor stays as it is.
    """
    once = with_area_names(passes.where(F.col("monitor_id") == monitor).distinct(), areas)
    counts = once.groupBy("area_name", "road_id").agg(F.count(F.lit(1)).cast("string").alias("_n"))
    text = F.when(F.col("_n").isNull(), F.col("monitor_infos")).otherwise(replace_value("monitor_infos", monitor, F.col("_n")))
    return flow.join(counts, ["area_name", "road_id"], "left").select("area_name", "road_id", text.alias("monitor_infos"))


def pack_monitor_infos(rows: DataFrame) -> DataFrame:
    """Inverse of :func:`unpack_monitor_infos`: entries sorted by monitor and joined by ``|``."""
    return rows.groupBy("area_name", "road_id").agg(
        pack_entries(F.collect_list(F.struct(F.col("monitor_id").alias("key"), F.col("passes").alias("value")))).alias("monitor_infos"))


# ---- sets ----------------------------------------------------------------------------

def cars_in_both(passes: DataFrame, area_a: str, area_b: str, start, end) -> DataFrame:
    """Distinct cars with passes in both areas within the date range (one shuffle by car)."""
    p = passes_between(passes, start, end).where(F.col("car").isNotNull() & F.col("area_id").isin(area_a, area_b))
    g = p.groupBy("car").agg(F.max(F.col("area_id") == area_a).alias("_a"), F.max(F.col("area_id") == area_b).alias("_b"))
    return g.where(F.col("_a") & F.col("_b")).select("car")


def companion_cars(passes: DataFrame, cars: DataFrame, start, end, busy_cars: int = 10_000, parts: int = 32) -> DataFrame:
    """Cars that pass the same monitor in the same 5 minutes of the clock as one of ``cars``.

    Returns for each watched car and companion the number of such meetings and of the monitors
    where they took place. Two watched cars that meet are companions of each other. Repeated
    passes and plates change nothing; plates compare as exact text.

    The search starts from the few places and times at which a watched car was seen, and pairs
    only watched cars with others. Places and times with more than ``busy_cars`` cars are split
    by car into ``parts``, each joined to a copy of the watched cars there.
    """
    place = ["monitor_id", "_at"]
    seen = (passes_between(passes, start, end).where(F.col("car").isNotNull())
            .select("monitor_id", floor_seconds("action_time", 300).alias("_at"), "car"))
    watched = staged(seen.join(cars.select("car"), "car", "left_semi").distinct(), "watched-cars")
    near = staged(seen.join(broadcast_if_bounded(watched.select(*place).distinct()), place, "left_semi").distinct(), "cars-near-watched")
    busy = near.groupBy(*place).count().where(F.col("count") > busy_cars).select(*place, F.lit(True).alias("_busy"))
    busy = broadcast_if_bounded(busy, 100_000)
    part = F.when(F.col("_busy"), F.pmod(F.xxhash64("companion"), F.lit(parts))).otherwise(F.lit(0).cast("bigint"))
    copies = F.when(F.col("_busy"), F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint"))).otherwise(F.array(F.lit(0).cast("bigint")))
    others = near.withColumnRenamed("car", "companion").join(busy, place, "left").withColumn("_part", part).drop("_busy")
    watched = watched.join(busy, place, "left").withColumn("_part", F.explode(copies)).drop("_busy")
    pairs = watched.join(others, [*place, "_part"]).where(F.col("car") != F.col("companion"))
    by_monitor = pairs.groupBy("car", "companion", "monitor_id").agg(F.count(F.lit(1)).alias("_n"))
    return by_monitor.groupBy("car", "companion").agg(F.sum("_n").alias("meetings"), F.count(F.lit(1)).alias("monitors"))


def cloned_plates(passes: DataFrame, start, end, gap_s: int = 60) -> DataFrame:
    """Pairs of sightings of one plate at two monitors at most ``gap_s`` seconds apart.

    The earlier sighting comes first; of two at the same time, the one at the smaller monitor id.
    Repeated passes and further cameras of a monitor change nothing, and plates compare as exact text.

    Sightings meet by plate and time slot of ``gap_s`` seconds, so a plate that is seen very often
    is spread over its slots and never compared with itself over the whole period.
    """
    seen = (passes_between(passes, start, end).where(F.col("car").isNotNull())
            .select("car", "monitor_id", F.col("action_time").alias("seen_at")).distinct())
    slot = floor_seconds("seen_at", gap_s)
    first = seen.withColumn("_slot", slot)
    other = seen.select("car", F.col("monitor_id").alias("other_monitor_id"), F.col("seen_at").alias("other_seen_at"),
                        F.explode(F.array(slot, slot - F.make_dt_interval(secs=F.lit(gap_s)))).alias("_slot"))
    apart = F.unix_micros("other_seen_at") - F.unix_micros("seen_at")
    in_order = (apart > 0) | ((apart == 0) & (F.col("monitor_id") < F.col("other_monitor_id")))
    near = (F.col("monitor_id") != F.col("other_monitor_id")) & in_order & (apart <= gap_s * 1_000_000)
    return first.join(other, ["car", "_slot"]).where(near).select("car", "monitor_id", "seen_at", "other_monitor_id", "other_seen_at")


# ---- tracks and sequences ------------------------------------------------------------

def checkpoint_travel_times(passes: DataFrame, start, end, longest_s: int = 3600) -> DataFrame:
    """Trips from one monitor straight to another: their number, median and 90th percentile in seconds.

    A trip is a pass and the car's next pass, at another monitor and at most ``longest_s`` seconds later.
    A percentile is the shortest trip time that so many percent of the trips do not exceed. Repeated passes
    change nothing.

    Trips are counted by duration first. The durations of a pair of monitors are then added up second by
    second, so that no task holds all trips of a busy pair.
    """
    p = passes_between(passes, start, end).where(F.col("car").isNotNull()).select("car", *PASS_ORDER).distinct()
    p = p.withColumn("_stop", F.struct("monitor_id", "action_time"))
    p = previous_value(p, ["car"], "action_time", PASS_ORDER, "_stop", "_from")
    took = F.unix_micros("action_time") - F.unix_micros("_from.action_time")
    trips = p.where((F.col("_from.monitor_id") != F.col("monitor_id")) & (took <= longest_s * 1_000_000))
    pair = ["from_monitor", "to_monitor"]
    times = staged(trips.groupBy(F.col("_from.monitor_id").alias(pair[0]), F.col("monitor_id").alias(pair[1]),
                                 F.timestamp_micros(took).alias("_took")).agg(F.count(F.lit(1)).alias("_n")), "trip-times")
    upto = running_sum(times, pair, "_took", ["_took"], "_n", "_upto", bucket="second")
    upto = upto.join(times.groupBy(*pair).agg(F.sum("_n").alias("trips")), pair)

    def not_exceeded_by(percent: int) -> Column:
        reached = F.col("_upto") * 100 >= F.col("trips") * percent
        return F.min(F.when(reached, F.unix_micros("_took"))) / F.lit(1e6)

    return upto.groupBy(*pair, "trips").agg(not_exceeded_by(50).alias("median_seconds"), not_exceeded_by(90).alias("p90_seconds"))


def car_tracks(passes: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Per car: monitor ids of all its passes in order, comma-joined; date of the last pass."""
    p = passes.where(F.col("car").isNotNull())
    t = ordered_concat(p, [*group, "car"], "action_time", PASS_ORDER, F.col("monitor_id"), ",", out="track", last=["date"])
    return t.select(*group, "car", F.col("last_date").alias("date"), "track")


def cohort_tracks(passes: DataFrame, monitor: str = "0001", n: int = 20) -> DataFrame:
    """Timed tracks (``<monitor> at <time>-->...``) of the ``n`` smallest plates seen at ``monitor``.

    The cohort is a top-n result, bounded by n, so it is broadcast to pick the passes.
    """
    cohort = (passes.where((F.col("monitor_id") == monitor) & F.col("car").isNotNull())
              .select("car").distinct().orderBy("car").limit(n))
    p = passes.join(F.broadcast(cohort), "car", "left_semi")
    text = F.concat(F.col("monitor_id"), F.lit(" at "), second_text("action_time"))
    return ordered_concat(p, ["car"], "action_time", PASS_ORDER, text, "-->", out="track")


def cars_per_5min(passes: DataFrame) -> DataFrame:
    """Per monitor and 5-minute clock bucket: ``car=time`` entries in time order, ``|``-joined."""
    p = passes.where(F.col("car").isNotNull()).withColumn("range_start", floor_seconds("action_time", 300))
    text = F.concat(F.col("car"), F.lit("="), second_text("action_time"))
    t = ordered_concat(p, ["monitor_id", "range_start"], "action_time", ["action_time", "car"], text, "|",
                       out="cars", bucket="minute")
    return t.select("monitor_id", "range_start", (F.col("range_start") + F.expr("INTERVAL 5 MINUTES")).alias("range_end"), "cars")


def pass_time_keys(passes: DataFrame) -> DataFrame:
    """Passes with hour, day, minute and 5-minute keys, and seconds since the car's previous pass."""
    keyed = passes.select(*PASS_COLUMNS,
                          date_hour_key("action_time").alias("date_hour"), day_key("action_time").alias("day_key"),
                          minute_key("action_time").alias("minute_key"), five_minute_key("action_time").alias("five_min_key"))
    with_car = keyed.where(F.col("car").isNotNull())
    no_car = keyed.where(F.col("car").isNull()).withColumn("secs_since_prev", F.lit(None).cast("bigint"))
    prev = previous_value(with_car, ["car"], "action_time", PASS_TOTAL_ORDER, "action_time", "_prev_time")
    prev = prev.withColumn("secs_since_prev", F.unix_seconds("action_time") - F.unix_seconds("_prev_time")).drop("_prev_time")
    return prev.unionByName(no_car)


def route_prefix_counts(passes: DataFrame, route: Sequence[str], group: Sequence[str] = ()) -> DataFrame:
    """For each prefix r1..ri of ``route``: positions in all car tracks where it occurs consecutively.

    Overlapping matches count. Only passes at r1 start a match, so after the next
    monitors are attached the work is a filter and one aggregate.
    """
    route = list(route)
    k = len(route)
    tracks = passes.where(F.col("car").isNotNull()).select(*group, "car", *PASS_ORDER)
    if k > 1:
        tracks = following(tracks, [*group, "car"], "action_time", PASS_ORDER, "monitor_id", k - 1, out="_next")
    starts = tracks.where(F.col("monitor_id") == route[0])
    length = F.lit(1)
    ok = F.lit(True)
    for t in range(1, k):
        ok = ok & F.coalesce(F.try_element_at("_next", F.lit(t)) == route[t], F.lit(False))
        length = length + ok.cast("int")
    starts = starts.withColumn("_len", length)
    counts = starts.groupBy(*group).agg(*[F.count_if(F.col("_len") >= i).alias(f"c{i}") for i in range(1, k + 1)])
    stack = ", ".join(f"'{','.join(route[:i])}', {i}, c{i}" for i in range(1, k + 1))
    out = counts.selectExpr(*group, f"stack({k}, {stack}) as (prefix, steps, match_count)")
    return out.select(*group, "prefix", F.col("steps").cast("int"), F.col("match_count").cast("bigint"))


def route_prefix_counts_by_task(passes: DataFrame, routes: DataFrame) -> DataFrame:
    """:func:`route_prefix_counts` for many tasks at once, each with a route and passes of its own.

    ``passes`` has a task_id, ``routes`` one row a task: task_id and route, an array of monitors.
    A task without any match has its prefixes with 0.
    """
    longest = routes.agg(F.max(F.size("route"))).first()[0] or 1
    tracks = passes.where(F.col("car").isNotNull()).select("task_id", "car", *PASS_ORDER)
    walked = F.array("monitor_id")
    if longest > 1:
        tracks = following(tracks, ["task_id", "car"], "action_time", PASS_ORDER, "monitor_id", longest - 1, out="_next")
        walked = F.concat(walked, "_next")
    routes = broadcast_if_bounded(routes)
    starts = tracks.join(routes, "task_id").where(F.col("monitor_id") == F.col("route")[0])
    differs = F.array_position(F.zip_with("route", walked, lambda a, b: a.eqNullSafe(b)), False)
    length = F.when(differs == 0, F.size("route")).otherwise(differs - 1)
    matches = starts.groupBy("task_id", length.alias("_len")).agg(F.count(F.lit(1)).alias("_n"))
    steps = routes.withColumn("steps", F.explode(F.sequence(F.lit(1), F.size("route"))))
    steps = steps.select("task_id", "steps", F.array_join(F.slice("route", F.lit(1), F.col("steps")), ",").alias("prefix"))
    count = F.coalesce(F.sum(F.when(F.col("_len") >= F.col("steps"), F.col("_n"))), F.lit(0)).cast("bigint")
    return steps.join(matches, "task_id", "left").groupBy("task_id", "prefix", "steps").agg(count.alias("match_count"))


def route_conversion(prefix_counts: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Rate of each prefix over the one before it, half-up to 2 places on the exact ratio.

    Omits the first step and any step with a zero count on either side. The input has
    one row per route step, so the ordering window here is tiny.
    """
    w = Window.partitionBy(*group).orderBy("steps")
    p = prefix_counts.withColumn("_prev", F.lag("match_count").over(w))
    p = p.where((F.col("steps") >= 2) & (F.col("_prev") > 0) & (F.col("match_count") > 0))
    hundredths = F.expr("(200 * cast(match_count as decimal(25,0)) + _prev) div (2 * cast(_prev as decimal(25,0)))")
    rate = (hundredths.cast("decimal(20,0)") / 100).cast("decimal(10,2)")
    return p.select(*group, "prefix", rate.alias("rate"))


# ---- sampling ------------------------------------------------------------------------

def hourly_cars(passes: DataFrame) -> DataFrame:
    """Distinct plates per (date, hour of action_time)."""
    p = passes.where(F.col("car").isNotNull())
    return (p.select("date", F.hour("action_time").alias("hour"), "car").distinct()
            .groupBy("date", "hour").agg(F.count(F.lit(1)).alias("cars")))


def sample_cars(passes: DataFrame, n: int | Column, seed: int | Column = 0, group: Sequence[str] = ()) -> DataFrame:
    """Stratified sample of cars without replacement over (date, hour) strata.

    Day quota = n div distinct dates; stratum quota = min(cars_h, floor(cars_h x day quota /
    the day's sum of cars_h)). Each stratum's cars are ranked by a seeded hash, which is a
    uniform random order that does not depend on partitioning, and the first ``quota``
    are drawn. No quota exceeds ``n``, so the ranking is cut at ``n`` before the shuffle.
    With ``group``, every group has a sample of its own, and ``n`` and ``seed`` may be columns of it.
    """
    p = passes.where(F.col("car").isNotNull())
    cars = p.select(*group, "date", F.hour("action_time").alias("hour"), "car").distinct()
    strata = cars.groupBy(*group, "date", "hour").agg(F.count(F.lit(1)).alias("cars_h"))
    wd = Window.partitionBy(*group, "date")
    wg = Window.partitionBy(*group)
    n_expr = F.lit(n)
    strata = (strata.withColumn("_day_sum", F.sum("cars_h").over(wd))
              .withColumn("_days", F.size(F.collect_set("date").over(wg))))
    day_quota = F.floor(n_expr / F.col("_days"))
    quota = F.least(F.col("cars_h"), F.floor(F.col("cars_h") * day_quota / F.col("_day_sum"))).cast("bigint")
    strata = strata.select(*group, "date", "hour", quota.alias("_quota"))
    w = Window.partitionBy(*group, "date", "hour").orderBy(F.xxhash64(F.lit(seed), "date", "hour", "car"), "car")
    ranked = cars.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n)
    drawn = ranked.join(strata, [*group, "date", "hour"]).where(F.col("_r") <= F.col("_quota"))
    date_hour = F.concat(F.date_format("date", "yyyy-MM-dd"), F.lit("_"), F.lpad(F.col("hour").cast("string"), 2, "0"))
    return drawn.select(*group, "car", "date", date_hour.alias("date_hour"))


def sampled_car_details(passes: DataFrame, sample: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Every pass by a sampled car; the sample is broadcast if it is small."""
    cars = broadcast_if_bounded(sample.select(*group, "car").distinct())
    return passes.join(cars, [*group, "car"], "left_semi").select(
        *group, "date", "monitor_id", "camera_id", "car", "action_time", "speed", "road_id")
