"""Periods in which a zone holds at least a given number of devices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwellkit.defaults import GAP_S

_HOUR_US = 3_600_000_000


def presence_spans(windows: DataFrame, gap_s: int = GAP_S) -> DataFrame:
    """``zone_id, mac, since, until`` (microseconds): a device is present from the
    end of each passing window until ``gap_s`` later, that instant excluded."""
    end = F.unix_micros("window_end")
    return windows.select("zone_id", "mac", end.alias("since"), (end + gap_s * 1_000_000).alias("until"))


def joined_spans(spans: DataFrame) -> DataFrame:
    """Spans of one device in a zone that touch or overlap, as one."""
    order = Window.partitionBy("zone_id", "mac").orderBy("since", "until")
    before = F.max("until").over(order.rowsBetween(Window.unboundedPreceding, -1))
    marked = spans.withColumn("_new", F.when(F.col("since") <= before, 0).otherwise(1))
    return marked.withColumn("_run", F.sum("_new").over(order)).groupBy("zone_id", "mac", "_run").agg(
        F.min("since").alias("since"), F.max("until").alias("until")).drop("_run")


def crowded_periods(spans: DataFrame, capacity: int) -> DataFrame:
    """``zone_id, started_at, ended_at, peak, devices`` of every unbroken period
    with ``capacity`` devices or more in a zone, from joined spans.

    Changes are summed per instant first. As windows end on a ten-second grid, the
    instants of a zone that are put in order grow with time, not with its visitors.
    """
    changes = spans.select("zone_id", F.inline(F.array(
        F.struct(F.col("since").alias("t"), F.lit(1).alias("change")), F.struct(F.col("until").alias("t"), F.lit(-1).alias("change")))))
    order = Window.partitionBy("zone_id").orderBy("t")
    steps = changes.groupBy("zone_id", "t").agg(F.sum("change").alias("change")).withColumn("n", F.sum("change").over(order))
    now, before = F.col("n") >= capacity, F.col("n") - F.col("change") >= capacity
    steps = steps.withColumn("_period", F.sum(F.when(now & ~before, 1).otherwise(0)).over(order))
    periods = steps.where(now | before).groupBy("zone_id", "_period").agg(
        F.min("t").alias("start"), F.max("t").alias("end"), F.max("n").alias("peak")).drop("_period")

    hours = lambda a, b: F.explode(F.sequence(F.floor(F.col(a) / _HOUR_US), F.floor((F.col(b) - 1) / _HOUR_US))).alias("hour")
    there = periods.select("zone_id", "start", "end", "peak", hours("start", "end")).join(
        spans.select("zone_id", "mac", "since", "until", hours("since", "until")), ["zone_id", "hour"])
    met = there.where((F.col("since") < F.col("end")) & (F.col("until") > F.col("start")))
    return met.groupBy("zone_id", "start", "end", "peak").agg(F.count_distinct("mac").alias("devices")).select(
        "zone_id", F.timestamp_micros("start").alias("started_at"), F.timestamp_micros("end").alias("ended_at"), "peak", "devices")
