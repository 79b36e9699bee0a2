"""Occupancy of zones over time, from stored visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwellkit.functions.times import floor_to, seconds_between

_US = 1_000_000


def timed_visits(visits: DataFrame) -> DataFrame:
    """Visits with a zone and a well-ordered closed interval."""
    return visits.where(
        F.col("zone_id").isNotNull() & F.col("entered_at").isNotNull() & F.col("exited_at").isNotNull()
        & (F.col("exited_at") >= F.col("entered_at"))
    )


def _slots(start, end, step_s: int):
    """Epoch-aligned slot starts from the slot of ``start`` to that of ``end``."""
    return F.sequence(floor_to(start, step_s), floor_to(end, step_s), F.expr(f"INTERVAL {step_s} SECONDS"))


def zone_occupancy(visits: DataFrame, slot_s: int = 900) -> DataFrame:
    """Visits and distinct devices present in each zone during each slot.

    A visit is present in every slot its closed interval meets; each visit
    is expanded to those slots only (a few per visit), then counted.
    """
    present = timed_visits(visits).select(
        "zone_id", "mac", F.explode(_slots(F.col("entered_at"), F.col("exited_at"), slot_s)).alias("slot_start")
    )
    return present.groupBy("zone_id", "slot_start").agg(
        F.count(F.lit(1)).alias("visits"), F.count_distinct("mac").alias("devices")
    )


def peak_occupancy(visits: DataFrame, sub_s: int = 3600) -> DataFrame:
    """Highest simultaneous visits per zone and UTC day, and when first reached.

    Each visit is cut into per-day segments, and segments are summed into the
    number that start and that end at each instant of a zone, so that the rest
    grows with the instants and not with the visits. Intervals are closed: at
    an instant, starts count before ends do. Running sums are taken in two
    levels, first within each hour of a zone-day and then over its (at most
    24) hours, so a busy zone-day spreads over up to 24 tasks. The input is
    read once.
    """
    v = timed_visits(visits).select("zone_id", "entered_at", "exited_at")
    seg = v.select(
        "*", F.explode(F.sequence(F.to_date("entered_at"), F.to_date("exited_at"))).alias("day")
    ).select(
        "zone_id", "day",
        F.unix_micros(F.greatest(F.col("entered_at"), F.col("day").cast("timestamp"))).alias("_in"),
        F.when(F.to_date("exited_at") == F.col("day"), F.unix_micros("exited_at")).alias("_out"),
    )
    start = F.struct(F.col("_in").alias("t"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    stop = F.struct(F.col("_out").alias("t"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    events = seg.select(
        "zone_id", "day",
        F.inline(F.when(F.col("_out").isNull(), F.array(start)).otherwise(F.array(start, stop))),
    )
    instants = events.groupBy("zone_id", "day", "t").agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
    instants = instants.withColumn("_h", F.floor(F.col("t") / F.lit(sub_s * _US)))

    def earlier(window, change):
        return F.coalesce(F.sum(change).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    change = F.col("up") - F.col("down")
    occupied = F.when(F.col("up") > 0, F.struct(
        (earlier(Window.partitionBy("zone_id", "day", "_h").orderBy("t"), change) + F.col("up")).alias("n"),
        (-F.col("t")).alias("t")))
    hours = instants.select("zone_id", "day", "_h", change.alias("_change"), occupied.alias("_o")).groupBy(
        "zone_id", "day", "_h").agg(F.sum("_change").alias("_change"), F.max("_o").alias("_o"))
    before = earlier(Window.partitionBy("zone_id", "day").orderBy("_h"), F.col("_change"))
    peaks = hours.select("zone_id", "day", F.when(
        F.col("_o").isNotNull(), F.struct((before + F.col("_o.n")).alias("n"), F.col("_o.t").alias("t"))).alias("_o"))
    best = peaks.groupBy("zone_id", "day").agg(F.max("_o").alias("_o"))
    return best.select("zone_id", "day", F.col("_o.n").alias("peak"), F.timestamp_micros(-F.col("_o.t")).alias("peak_at"))


def overlap_pairs(visits: DataFrame, bucket_s: int = 3600) -> DataFrame:
    """Zone pairs where one device is recorded in both at the same instant.

    A band join: each visit is listed under the hour buckets it covers and
    joined with the same device's visits in the same bucket. A pair is kept
    only in the bucket of its first shared instant, so it counts once; no
    device's visits are ever paired all with all.
    """
    v = timed_visits(visits).where(F.col("mac").isNotNull()).select(
        "zone_id", "mac", "entered_at", "exited_at",
        F.explode(_slots(F.col("entered_at"), F.col("exited_at"), bucket_s)).alias("_b"),
    )
    a, b = v.alias("a"), v.alias("b")
    pairs = a.join(b, (F.col("a.mac") == F.col("b.mac")) & (F.col("a._b") == F.col("b._b"))
                   & (F.col("a.zone_id") < F.col("b.zone_id")))
    lo = F.greatest(F.col("a.entered_at"), F.col("b.entered_at"))
    hi = F.least(F.col("a.exited_at"), F.col("b.exited_at"))
    kept = pairs.where((lo <= hi) & (floor_to(lo, bucket_s) == F.col("a._b"))).select(
        F.col("a.zone_id").alias("zone_a"), F.col("b.zone_id").alias("zone_b"), F.col("a.mac").alias("mac"),
        seconds_between(lo, hi).alias("_s"),
    )
    return kept.groupBy("zone_a", "zone_b").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_distinct("mac").alias("devices"), F.sum("_s").alias("overlap_s")
    )
