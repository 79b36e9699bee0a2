"""Visits of several origins as one set."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellkit.functions.ids import visit_id
from dwellkit.functions.times import seconds_between
from dwellkit.operators.messages import MAX_MAC_LENGTH

_FIELDS = ["zone_id", "mac", "entered_at", "exited_at"]


def checked_visits(sources: dict[str, DataFrame], zones: DataFrame) -> DataFrame:
    """All rows of ``sources`` with their ``source``, the ``reason`` why a row
    cannot be a stored visit, and ``accepted`` where there is none."""
    every = reduce(DataFrame.unionByName, [rows.select(F.lit(name).alias("source"), *_FIELDS) for name, rows in sources.items()])
    known = zones.select("zone_id", F.lit(True).alias("_known")).distinct()
    reason = (
        F.when(F.col("zone_id").isNull(), "no_zone").when(F.col("_known").isNull(), "unknown_zone")
        .when(F.col("mac").isNull(), "no_mac").when(F.char_length("mac") > MAX_MAC_LENGTH, "mac_too_long")
        .when(F.col("entered_at").isNull(), "no_entry").when(F.col("exited_at").isNull(), "no_exit")
    )
    return every.join(known, "zone_id", "left").select("source", *_FIELDS, reason.alias("reason"), reason.isNull().alias("accepted"))


def merged_visits(accepted: DataFrame) -> DataFrame:
    """One row for each zone, device and entry, with the latest exit, the time
    between as dwell, and the number of rows merged as ``copies``."""
    one = accepted.groupBy("zone_id", "mac", "entered_at").agg(F.max("exited_at").alias("exited_at"), F.count(F.lit(1)).alias("copies"))
    return one.select(
        visit_id(F.col("zone_id"), F.col("mac"), F.col("entered_at")).alias("visit_id"), *_FIELDS,
        seconds_between(F.col("entered_at"), F.col("exited_at")).alias("dwell_s"), "copies")
