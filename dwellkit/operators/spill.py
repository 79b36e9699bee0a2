"""Visits that a neighbouring zone's sensor overheard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellkit.defaults import GAP_S, MIN_WINDOWS
from dwellkit.functions.times import floor_to
from dwellkit.operators.sessions import sessionize
from dwellkit.operators.signal import passes, signal_stats


def visits_with_signal(sightings: DataFrame) -> DataFrame:
    """``zone_id, mac, entered_at, exited_at, mean_rssi`` of every visit; the mean
    is over all sightings in its passing windows."""
    windows = signal_stats(sightings, totals=True).where(passes())
    sessions = sessionize(windows, totals=("rssi_sum", "n_sightings")).where(F.col("n_windows") >= MIN_WINDOWS)
    return sessions.select("zone_id", "mac", "entered_at", F.col("last_seen_at").alias("exited_at"),
                           (F.col("rssi_sum") / F.col("n_sightings")).alias("mean_rssi"))


def spill_sources(visits: DataFrame, slot_s: int = GAP_S) -> DataFrame:
    """``visits`` with ``spill_from``: the zone with the strongest signal among
    the same device's stronger visits elsewhere that share half of the visit's
    time or more; null if there is none. Equal signals go to the smaller zone.

    What shares half of a visit's time covers its middle. So each visit looks
    only at those that are there in the ``slot_s`` seconds around its middle.
    As visits of one device to one zone lie ``GAP_S`` seconds apart or more, these
    are at most two for each zone, however many visits a device has. A visit is
    listed in no more slots than it has passing windows, give or take two.
    """
    us = F.unix_micros
    middle = F.timestamp_micros(us("entered_at") + F.floor((us("exited_at") - us("entered_at")) / 2))
    v = visits.withColumn("_slot", floor_to(middle, slot_s)).alias("v")
    first, last = floor_to(F.col("entered_at"), slot_s), floor_to(F.col("exited_at"), slot_s)
    w = visits.withColumn("_slot", F.explode(F.sequence(first, last, F.expr(f"INTERVAL {slot_s} SECONDS")))).alias("w")
    shared = F.least(us("v.exited_at"), us("w.exited_at")) - F.greatest(us("v.entered_at"), us("w.entered_at"))
    pairs = v.join(w, (F.col("v.mac") == F.col("w.mac")) & (F.col("v._slot") == F.col("w._slot")) & (F.col("v.zone_id") != F.col("w.zone_id"))
                   & (F.col("w.mean_rssi") > F.col("v.mean_rssi")) & (shared * 2 >= us("v.exited_at") - us("v.entered_at")), "left")
    strongest = F.max(F.when(F.col("w.zone_id").isNotNull(), F.struct(F.col("w.mean_rssi"), -F.col("w.zone_id"))))
    names = ["zone_id", "mac", "entered_at", "exited_at", "mean_rssi"]
    found = pairs.groupBy(*[F.col(f"v.{n}").alias(n) for n in names]).agg(strongest.alias("_w"))
    return found.select(*names, (-F.col("_w.col2")).alias("spill_from"))
