"""The ways that devices take from zone to zone within a day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _without_repeats(zones: Column) -> Column:
    """Consecutive equal items as one."""
    return F.filter(zones, lambda z, i: (i == 0) | (z != F.get(zones, i - 1)))


def zone_paths(visits: DataFrame) -> DataFrame:
    """``day, path, devices, path_rank``: distinct devices on every path of two or
    three consecutive stops, per UTC day of entry.

    A device-day is split by hour, and every hour is put in order alone. All that
    an hour needs from before is the last two stops, which come from the ends
    of the (at most 23) hours before it. A path taken again in another
    hour, or stored twice, counts once.
    """
    known = visits.where(F.col("zone_id").isNotNull() & F.col("mac").isNotNull() & F.col("entered_at").isNotNull())
    rows = known.select("mac", F.to_date("entered_at").alias("day"), F.hour("entered_at").alias("hour"), "entered_at", "zone_id").distinct()
    hours = rows.groupBy("mac", "day", "hour").agg(F.sort_array(F.collect_list(F.struct("entered_at", "zone_id"))).alias("v"))
    hours = hours.withColumn("v", F.col("v.zone_id")).withColumn("stops", _without_repeats(F.col("v")))
    before = Window.partitionBy("mac", "day").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    ends = hours.withColumn("ends", F.flatten(F.collect_list(F.slice("stops", F.greatest(F.lit(1), F.size("stops") - 1), 2)).over(before)))
    ends = ends.withColumn("ends", _without_repeats(F.col("ends")))
    last_two = F.slice("ends", F.greatest(F.lit(1), F.size("ends") - 1), 2)
    ends = ends.withColumn("all", F.concat(last_two, "stops")).withColumn("all", _without_repeats(F.col("all")))

    def runs(n: int) -> Column:
        found = F.transform(F.sequence(F.lit(1), F.size("all") - n + 1), lambda i: F.slice("all", i, n))
        return F.when(F.size("all") >= n, found).otherwise(F.array().cast("array<array<int>>"))

    taken = ends.select("mac", "day", F.explode(F.concat(runs(2), runs(3))).alias("path")).distinct()
    counted = taken.groupBy("day", "path").agg(F.count(F.lit(1)).alias("devices"))
    rank = F.rank().over(Window.partitionBy("day", F.size("path")).orderBy(F.desc("devices")))
    return counted.withColumn("path_rank", rank.cast("bigint"))
