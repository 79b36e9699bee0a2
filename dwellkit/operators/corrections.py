"""What late sightings change in the visits that a live job stored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellkit.defaults import MIN_COUNT, MIN_RSSI, WATERMARK_S, WINDOW_S
from dwellkit.functions.ids import visit_id
from dwellkit.functions.times import seconds_between
from dwellkit.operators.sessions import label_windows, sessionize, visits_from_sessions
from dwellkit.operators.signal import usable_sightings, window_start

VISIT = ["zone_id", "mac", "entered_at"]
_WINDOW = ["zone_id", "mac", "window_end"]
_SESSION = ["zone_id", "mac", "session_start"]


def on_time(delay_s: int = WATERMARK_S) -> Column:
    """Whether a sighting arrived soon enough for a live job to count it."""
    return F.unix_micros("received_at") - F.unix_micros("ts") <= delay_s * 1_000_000


def windows_by_arrival(sightings: DataFrame, delay_s: int = WATERMARK_S) -> DataFrame:
    """Windows that pass the presence test: ``passes`` with all sightings,
    ``passes_live`` with those that were on time. Both histories share one scan
    and one aggregation."""
    start = window_start(F.col("ts"), WINDOW_S)
    rows = usable_sightings(sightings).select("zone_id", "mac", "rssi", F.when(on_time(delay_s), F.col("rssi")).alias("soon"),
                                              (start + F.expr(f"INTERVAL {WINDOW_S} SECONDS")).alias("window_end"))

    def strong(rssi: str) -> Column:
        return F.coalesce((F.avg(rssi) >= MIN_RSSI) & (F.count(rssi) >= MIN_COUNT), F.lit(False))

    stats = rows.groupBy(*_WINDOW).agg(strong("rssi").alias("passes"), strong("soon").alias("passes_live"))
    return stats.where(F.col("passes") | F.col("passes_live"))


def visit_corrections(windows: DataFrame) -> DataFrame:
    """``zone_id, mac, entered_at, change, live_exited_at, true_exited_at``: the
    visits to ``add``, ``remove`` or ``update`` in a live history so that it
    becomes the true one. ``windows`` are as from :func:`windows_by_arrival`, in
    a written table, as they are read several times.

    Windows of both histories together form runs without a long silence. No
    session of either history reaches beyond its run, so only runs with a
    window that late sightings changed are sessionized again for both.
    """
    labelled = label_windows(windows)
    changed = windows.where(F.col("passes") != F.col("passes_live")).select(*_WINDOW)
    touched = labelled.join(changed, _WINDOW, "left_semi").select(*_SESSION).distinct()
    again = labelled.join(touched, _SESSION, "left_semi").join(windows, _WINDOW)

    def visits(side: str, exit_name: str) -> DataFrame:
        found = visits_from_sessions(sessionize(again.where(side)))
        return found.select(*VISIT, F.col("exited_at").alias(exit_name))

    both = visits("passes_live", "live_exited_at").join(visits("passes", "true_exited_at"), VISIT, "full")
    change = F.when(F.col("live_exited_at").isNull(), "add").when(F.col("true_exited_at").isNull(), "remove").when(
        F.col("live_exited_at") != F.col("true_exited_at"), "update")
    return both.select(*VISIT, change.alias("change"), "live_exited_at", "true_exited_at").where(F.col("change").isNotNull())


def corrected(visits: DataFrame, corrections: DataFrame) -> DataFrame:
    """Stored ``visits`` after ``corrections``. Applying them again changes nothing."""
    key = visit_id(F.col("zone_id"), F.col("mac"), F.col("entered_at"))
    right = corrections.where(F.col("change") != "remove").select(
        key.alias("visit_id"), *VISIT, F.col("true_exited_at").alias("exited_at"),
        seconds_between(F.col("entered_at"), F.col("true_exited_at")).alias("dwell_s"))
    return visits.join(corrections.select(*VISIT), VISIT, "left_anti").select(*right.columns).unionByName(right)
