"""Device behaviour across visits: journeys, moves, returns, residents and
companions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwellkit.operators.components import connected_components
from dwellkit.functions.times import seconds_between


def _placed(visits: DataFrame) -> DataFrame:
    return visits.where(
        F.col("zone_id").isNotNull() & F.col("mac").isNotNull() & F.col("entered_at").isNotNull()
    ).withColumn("day", F.to_date("entered_at"))


def device_journeys(visits: DataFrame) -> DataFrame:
    """Each device's zones per UTC day, in order of entry (then zone, then id).

    The ordered list is the result itself, one per device and day, so it is
    bounded by one device's visits in one day.
    """
    steps = _placed(visits).select(
        "mac", "day", F.struct("entered_at", "zone_id", "visit_id").alias("_s")
    )
    per_day = steps.groupBy("mac", "day").agg(F.sort_array(F.collect_list("_s")).alias("_steps"))
    return per_day.select(
        "mac", "day",
        F.transform("_steps", lambda s: s["zone_id"]).alias("zones"),
        F.size("_steps").cast("bigint").alias("n_visits"),
        F.col("_steps")[0]["entered_at"].alias("first_entered_at"),
    )


def zone_transitions(visits: DataFrame) -> DataFrame:
    """Moves from one zone to the next within a device's day, by pair of zones."""
    w = Window.partitionBy("mac", "day").orderBy("entered_at", "zone_id", "visit_id")
    steps = _placed(visits).select("mac", "zone_id", F.lead("zone_id").over(w).alias("_next"))
    moves = steps.where(F.col("_next").isNotNull() & (F.col("_next") != F.col("zone_id")))
    return moves.groupBy(F.col("zone_id").alias("from_zone_id"), F.col("_next").alias("to_zone_id")).agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("mac").alias("devices")
    )


def repeat_visitors(visits: DataFrame) -> DataFrame:
    """Per zone: distinct devices and those that came back on another day."""
    per_device = _placed(visits).groupBy("zone_id", "mac").agg(F.count_distinct("day").alias("_days"))
    per_zone = per_device.groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("devices"), F.count(F.when(F.col("_days") >= 2, 1)).alias("repeat_devices")
    )
    return per_zone.withColumn("repeat_share", F.col("repeat_devices") / F.col("devices"))


def resident_devices(visits: DataFrame, long_day_s: float = 14_400.0, min_days: int = 7) -> DataFrame:
    """Devices present for long hours on many days (staff, fixed equipment)."""
    v = visits.where(
        F.col("mac").isNotNull() & F.col("entered_at").isNotNull() & F.col("exited_at").isNotNull()
        & (F.col("exited_at") >= F.col("entered_at"))
    ).select("mac", F.to_date("entered_at").alias("day"),
             seconds_between(F.col("entered_at"), F.col("exited_at")).alias("_d"))
    per_day = v.groupBy("mac", "day").agg(F.sum("_d").alias("_d"))
    per_device = per_day.groupBy("mac").agg(
        F.count(F.when(F.col("_d") >= long_day_s, 1)).alias("long_days"), F.sum("_d").alias("total_dwell_s")
    )
    return per_device.where(F.col("long_days") >= min_days)


def companion_edges(visits: DataFrame, tolerance_s: int = 30, min_zones: int = 3) -> DataFrame:
    """Device pairs (mac_a < mac_b) entering and leaving together in enough zones.

    A band join on a grid of (entry, exit) cells of ``tolerance_s`` seconds
    per zone: each visit meets only the visits of the same zone in its own
    or the eight neighbouring cells, so candidates are close on both entry
    and exit, and the exact tolerances are checked after.
    """
    cell = F.lit(tolerance_s * 1_000_000)
    v = visits.where(
        F.col("zone_id").isNotNull() & F.col("mac").isNotNull()
        & F.col("entered_at").isNotNull() & F.col("exited_at").isNotNull()
    ).select("zone_id", "mac", "entered_at", "exited_at",
             F.floor(F.unix_micros("entered_at") / cell).alias("_ib"),
             F.floor(F.unix_micros("exited_at") / cell).alias("_ob"))
    around = F.array(*[F.struct((F.col("_ib") + di).alias("i"), (F.col("_ob") + do).alias("o"))
                       for di in (-1, 0, 1) for do in (-1, 0, 1)])
    a = v.select(*[F.col(c).alias(f"a_{c}") for c in ("zone_id", "mac", "entered_at", "exited_at")],
                 F.explode(around).alias("_cell")).select(
        "*", F.col("_cell.i").alias("a_ib"), F.col("_cell.o").alias("a_ob")).drop("_cell")
    b = v.select(*[F.col(c).alias(f"b_{c}") for c in ("zone_id", "mac", "entered_at", "exited_at")],
                 F.col("_ib").alias("b_ib"), F.col("_ob").alias("b_ob"))
    near = a.join(b, (F.col("a_zone_id") == F.col("b_zone_id")) & (F.col("a_ib") == F.col("b_ib"))
                  & (F.col("a_ob") == F.col("b_ob")))
    tol = float(tolerance_s)
    matches = near.where(
        (F.col("a_mac") < F.col("b_mac"))
        & (F.abs(seconds_between(F.col("a_entered_at"), F.col("b_entered_at"))) <= tol)
        & (F.abs(seconds_between(F.col("a_exited_at"), F.col("b_exited_at"))) <= tol)
    ).select(F.col("a_mac").alias("mac_a"), F.col("b_mac").alias("mac_b"), F.col("a_zone_id").alias("zone_id"))
    per_pair = matches.groupBy("mac_a", "mac_b").agg(F.count_distinct("zone_id").alias("_zones"))
    return per_pair.where(F.col("_zones") >= min_zones).select("mac_a", "mac_b")


def companion_groups(visits: DataFrame) -> DataFrame:
    """Devices grouped by repeated joint entry and exit, transitively."""
    members = connected_components(companion_edges(visits))
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return members.join(sizes, "component").select(
        F.col("node").alias("mac"), F.col("component").alias("group_id"), "group_size"
    )


def dwell_histogram(visits: DataFrame) -> DataFrame:
    """Stored dwell per zone in fixed buckets; negative legacy values apart."""
    d = F.col("dwell_s")
    bucket = (
        F.when(d < 0, "negative").when(d < 60, "0-59").when(d < 300, "60-299")
        .when(d < 900, "300-899").when(d < 3600, "900-3599").otherwise("3600+")
    )
    rows = visits.where(F.col("zone_id").isNotNull() & d.isNotNull())
    return rows.groupBy("zone_id", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("visits"))


def hourly_visit_counts(visits: DataFrame) -> DataFrame:
    """Visits, distinct devices and mean stored dwell per zone and hour of entry."""
    rows = visits.where(F.col("zone_id").isNotNull() & F.col("entered_at").isNotNull())
    return rows.groupBy("zone_id", F.date_trunc("hour", "entered_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("visits"), F.count_distinct("mac").alias("devices"), F.avg("dwell_s").alias("avg_dwell_s")
    )


def daily_zone_summary(visits: DataFrame, zones: DataFrame) -> DataFrame:
    """Daily visits, devices, total and median true dwell per known zone."""
    rows = visits.where(F.col("entered_at").isNotNull()).join(zones.select("zone_id", "zone_name"), "zone_id")
    true_dwell = F.when(F.col("exited_at").isNotNull(), seconds_between(F.col("entered_at"), F.col("exited_at")))
    rows = rows.select("zone_id", "zone_name", F.to_date("entered_at").alias("day"), "mac", true_dwell.alias("_d"))
    return rows.groupBy("zone_id", "zone_name", "day").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct("mac").alias("devices"),
        F.coalesce(F.sum("_d"), F.lit(0.0)).alias("total_dwell_s"),
        F.median("_d").alias("median_dwell_s"),
    )


def dwell_quantiles(visits: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of true dwell per zone.

    ``percentile_approx`` keeps a bounded sketch per group; with
    ``accuracy=10000`` the rank error is at most 0.01 % of the group size.
    """
    rows = visits.where(
        F.col("zone_id").isNotNull() & F.col("entered_at").isNotNull() & F.col("exited_at").isNotNull()
        & (F.col("exited_at") >= F.col("entered_at"))
    ).select("zone_id", seconds_between(F.col("entered_at"), F.col("exited_at")).alias("_d"))
    agg = rows.groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.percentile_approx("_d", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select("zone_id", "visits", F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p90_s"),
                      F.col("_q")[2].alias("p99_s"))


def visits_by_breed(visits: DataFrame, zones: DataFrame, animals: DataFrame) -> DataFrame:
    """Visits, zones and mean stored dwell per animal breed (inner joins through the zone)."""
    rows = visits.join(zones.select("zone_id", "animal_id"), "zone_id").join(animals, "animal_id")
    return rows.groupBy("breed").agg(
        F.count(F.lit(1)).alias("visits"), F.count_distinct("zone_id").alias("zones"), F.avg("dwell_s").alias("avg_dwell_s")
    )


def weekday_profile(visits: DataFrame, zones: DataFrame) -> DataFrame:
    """Per known zone and ISO weekday of entry (1 = Monday): visits, distinct
    devices, days with visits and mean true dwell, for the weekly rhythm."""
    rows = visits.where(F.col("entered_at").isNotNull()).join(zones.select("zone_id", "zone_name"), "zone_id")
    true_dwell = F.when(F.col("exited_at") >= F.col("entered_at"),
                        seconds_between(F.col("entered_at"), F.col("exited_at")))
    rows = rows.select("zone_id", "zone_name", F.to_date("entered_at").alias("_day"), "mac", true_dwell.alias("_d"))
    return rows.groupBy("zone_id", "zone_name", ((F.dayofweek("_day") + 5) % 7 + 1).alias("weekday")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct("mac").alias("devices"),
        F.count_distinct("_day").alias("days"),
        F.avg("_d").alias("avg_true_dwell_s"),
    )
