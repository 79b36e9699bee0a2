"""Per-window signal statistics and the presence test.

A phone probing near a sensor is heard several times within seconds. The
statistics for one (zone, device) in one 10-second window -- mean RSSI in
dBm and number of sightings -- decide whether the device was really there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellkit.defaults import MIN_COUNT, MIN_RSSI, WINDOW_S
from dwellkit.functions.times import floor_to

STATS_COLUMNS = ["zone_id", "mac", "window_start", "window_end", "avg_rssi", "n_sightings"]


def usable_sightings(sightings: DataFrame, time_col: str = "ts") -> DataFrame:
    """Drop rows that cannot be placed: NULL zone, device, signal or time."""
    return sightings.where(
        F.col("zone_id").isNotNull() & F.col("mac").isNotNull()
        & F.col("rssi").isNotNull() & F.col(time_col).isNotNull()
    )


def window_start(ts: Column, window_s: int = WINDOW_S) -> Column:
    """Start of the epoch-aligned tumbling window holding ``ts``."""
    return floor_to(ts, window_s)


def signal_stats(sightings: DataFrame, time_col: str = "ts", window_s: int = WINDOW_S,
                 totals: bool = False) -> DataFrame:
    """Mean RSSI and sighting count per (zone, device, 10-second window).

    Repeated and re-sent rows each count, as the sensors sent them. The
    aggregate is (sum, count) with map-side partial aggregation, so a device
    heard very often only adds partial rows, never a hot shuffle partition.
    With ``totals``, ``rssi_sum`` is the sum that the mean was made from.
    """
    rows = usable_sightings(sightings, time_col).select(
        "zone_id", "mac", "rssi", window_start(F.col(time_col), window_s).alias("window_start")
    )
    return (
        rows.groupBy("zone_id", "mac", "window_start")
        .agg(F.avg("rssi").alias("avg_rssi"), F.count(F.lit(1)).alias("n_sightings"),
             *([F.sum("rssi").alias("rssi_sum")] if totals else []))
        .withColumn("window_end", F.col("window_start") + F.expr(f"INTERVAL {window_s} SECONDS"))
        .select(*STATS_COLUMNS, *(["rssi_sum"] if totals else []))
    )


def passes(min_rssi: float = MIN_RSSI, min_count: int = MIN_COUNT) -> Column:
    """Inclusive presence test: mean >= min_rssi and count >= min_count."""
    return (F.col("avg_rssi") >= F.lit(float(min_rssi))) & (F.col("n_sightings") >= F.lit(min_count))


def presence_filter(stats: DataFrame, min_rssi: float = MIN_RSSI, min_count: int = MIN_COUNT) -> DataFrame:
    """Keep windows strong and busy enough to mean the device is present."""
    return stats.where(passes(min_rssi, min_count))
