"""Counts over raw sightings: footfall, signal distribution, lateness,
sensor silences, duplicates and record-format checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwellkit.functions.text import is_mac
from dwellkit.functions.times import seconds_between

_US = 1_000_000


def daily_unique_devices(sightings: DataFrame) -> DataFrame:
    """Exact distinct devices and sightings per (zone, UTC day)."""
    rows = sightings.where(
        F.col("zone_id").isNotNull() & F.col("mac").isNotNull() & F.col("ts").isNotNull()
    ).select("zone_id", F.to_date("ts").alias("day"), "mac")
    return rows.groupBy("zone_id", "day").agg(
        F.count_distinct("mac").alias("devices"), F.count(F.lit(1)).alias("sightings")
    )


def approx_daily_unique_devices(sightings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct devices per (zone, UTC day).

    Each task keeps a fixed-size sketch per group, so the cost does not grow
    with the number of devices; ``rsd=0.01`` keeps estimates within a few
    percent.
    """
    rows = sightings.where(
        F.col("zone_id").isNotNull() & F.col("mac").isNotNull() & F.col("ts").isNotNull()
    ).select("zone_id", F.to_date("ts").alias("day"), "mac")
    return rows.groupBy("zone_id", "day").agg(
        F.approx_count_distinct("mac", rsd).cast("double").alias("device_estimate")
    )


def top_devices(sightings: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` devices heard most often, with their counts.

    One aggregation with map-side combining (a very chatty device collapses
    to one partial row per task) and a distributed top-k; counts are exact.
    """
    counts = sightings.where(F.col("mac").isNotNull()).groupBy("mac").agg(
        F.count(F.lit(1)).cast("double").alias("sightings_estimate")
    )
    return counts.orderBy(F.col("sightings_estimate").desc(), F.col("mac")).limit(k)


def late_sightings(sightings: DataFrame) -> DataFrame:
    """Arrival delay per (zone, capture day): counts over 10 s and 60 s, maximum."""
    rows = sightings.where(F.col("ts").isNotNull()).select(
        "zone_id", F.to_date("ts").alias("day"),
        seconds_between(F.col("ts"), F.col("received_at")).alias("delay"),
    )
    return rows.groupBy("zone_id", "day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("delay") > 10, 1)).alias("late_10s"),
        F.count(F.when(F.col("delay") > 60, 1)).alias("late_60s"),
        F.max("delay").alias("max_delay_s"),
    )


def rssi_histogram(sightings: DataFrame) -> DataFrame:
    """Rows per (zone, signal strength), for calibrating the presence threshold."""
    return (
        sightings.where(F.col("zone_id").isNotNull() & F.col("rssi").isNotNull())
        .groupBy("zone_id", "rssi").agg(F.count(F.lit(1)).alias("n"))
    )


def silence_gaps(sightings: DataFrame, min_gap_s: int = 300) -> DataFrame:
    """Periods longer than ``min_gap_s`` in which a zone's sensor sent nothing.

    A gap longer than the bucket width always runs from the last row of one
    non-empty bucket to the first row of the next, so only per-bucket
    minimum and maximum arrival times are needed. The per-zone ordering then
    runs over at most one row per bucket, never over the raw rows of a zone.
    """
    bucket = F.floor(F.unix_micros("received_at") / F.lit(min_gap_s * _US))
    bounds = (
        sightings.where(F.col("zone_id").isNotNull() & F.col("received_at").isNotNull())
        .groupBy("zone_id", bucket.alias("_b"))
        .agg(F.min("received_at").alias("_first"), F.max("received_at").alias("_last"))
    )
    wz = Window.partitionBy("zone_id").orderBy("_b")
    pairs = bounds.select(
        "zone_id", F.col("_last").alias("gap_start"), F.lead("_first").over(wz).alias("gap_end")
    )
    return pairs.select(
        "zone_id", "gap_start", "gap_end", seconds_between(F.col("gap_start"), F.col("gap_end")).alias("gap_s")
    ).where(F.col("gap_s") > min_gap_s)


def dedupe_sightings(sightings: DataFrame) -> DataFrame:
    """One row per reading (zone, device, signal, capture time); NULLs match.

    Exact copies and re-sent readings collapse; the earliest arrival is kept.
    """
    return sightings.groupBy("zone_id", "mac", "rssi", "ts").agg(
        F.min("received_at").alias("received_at"), F.count(F.lit(1)).alias("copies")
    )


def quarantine_reasons(sightings: DataFrame, zones: DataFrame) -> DataFrame:
    """Each sighting with the first record rule it breaks, NULL when clean.

    Rules in order: a NULL field, a malformed address, a signal outside a
    signed byte, a zone missing from the zone list. The zone list is a
    dimension; Spark broadcasts it when its size estimate is small.
    """
    known = zones.select(F.col("zone_id").alias("_zone"), F.lit(True).alias("_known")).distinct()
    joined = sightings.join(known, sightings["zone_id"] == known["_zone"], "left")
    reason = (
        F.when(
            F.col("zone_id").isNull() | F.col("mac").isNull() | F.col("rssi").isNull() | F.col("ts").isNull(),
            "null_field",
        )
        .when(~is_mac(F.col("mac")), "bad_mac")
        .when((F.col("rssi") < -128) | (F.col("rssi") > 127), "bad_rssi")
        .when(F.col("_known").isNull(), "unknown_zone")
    )
    return joined.select("zone_id", "mac", "rssi", "ts", "received_at", reason.alias("reason"))


def sensor_health(sightings: DataFrame, zones: DataFrame, late_s: int = 60, outage_s: int = 300) -> DataFrame:
    """Daily delivery health per zone sensor, by UTC day of arrival.

    Every zone, listed or sending, has a row for every day from the first
    arrival to the last: rows delivered, distinct devices, rows failing the
    record format (a NULL field, a malformed address or a signal outside a
    signed byte), rows arriving more than ``late_s`` seconds after capture,
    and the longest silence over ``outage_s`` seconds (NULL when there is
    none). Silence counts from the day's start and up to its end; the first
    and last day start and end with the first and last arrival of any sensor.
    As in ``silence_gaps``, a silence always runs between per-bucket last and
    first arrivals, so the per-zone-day ordering runs over buckets, never
    over rows.
    """
    rows = sightings.where(F.col("zone_id").isNotNull() & F.col("received_at").isNotNull()).select(
        "zone_id", "mac", "rssi", "ts", "received_at", F.to_date("received_at").alias("day")
    )
    bad = (F.col("mac").isNull() | F.col("rssi").isNull() | F.col("ts").isNull() | ~is_mac(F.col("mac"))
           | (F.col("rssi") < -128) | (F.col("rssi") > 127))
    late = F.coalesce(seconds_between(F.col("ts"), F.col("received_at")) > late_s, F.lit(False))
    counts = rows.groupBy("zone_id", "day").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.count_distinct("mac").alias("devices"),
        F.count(F.when(bad, 1)).alias("bad_rows"),
        F.count(F.when(late, 1)).alias("late_rows"),
    )
    bucket = F.floor(F.unix_micros("received_at") / F.lit(outage_s * _US))
    bounds = rows.groupBy("zone_id", "day", bucket.alias("_b")).agg(
        F.min("received_at").alias("_first"), F.max("received_at").alias("_last"))
    first, last = rows.agg(F.min(F.unix_micros("received_at")), F.max(F.unix_micros("received_at"))).first()
    first, last = (F.timestamp_micros(F.lit(t).cast("bigint")) for t in (first, last))
    sensors = zones.where(F.col("zone_id").isNotNull()).select("zone_id").union(rows.select("zone_id")).distinct()
    days = sensors.select("zone_id", F.explode(F.sequence(F.to_date(first), F.to_date(last))).alias("day"))
    opening = F.greatest(F.col("day").cast("timestamp"), first)
    closing = F.least(F.date_add("day", 1).cast("timestamp"), last)
    edges = days.select("zone_id", "day", F.inline(F.array(*[
        F.struct(F.lit(b).cast("bigint").alias("_b"), t.alias("_first"), t.alias("_last"))
        for b, t in ((-(1 << 62), opening), (1 << 62, closing))])))
    wd = Window.partitionBy("zone_id", "day").orderBy("_b")
    gaps = bounds.unionByName(edges).select(
        "zone_id", "day", seconds_between(F.lag("_last").over(wd), F.col("_first")).alias("_g"))
    longest = gaps.groupBy("zone_id", "day").agg(
        F.max(F.when(F.col("_g") > outage_s, F.col("_g"))).alias("longest_silence_s"))
    numbers = [F.coalesce(c, F.lit(0)).alias(c) for c in ("sightings", "devices", "bad_rows", "late_rows")]
    return longest.join(counts, ["zone_id", "day"], "left").select("zone_id", "day", *numbers, "longest_silence_s")
