"""Expected visits per zone and hour, from the rhythm of the weeks before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEEK_H = 168


def hourly_visits(visits: DataFrame, start: str, weeks: int) -> DataFrame:
    """``zone_id, h, n``: visits that entered in hour ``h`` after ``start``, from
    ``weeks`` weeks before the last visit before ``start`` (negative ``h``) to one
    week after ``start``. Rows without zone or entry do not count."""
    h = F.floor((F.unix_micros("entered_at") - F.unix_micros(F.lit(start).cast("timestamp"))) / F.lit(3_600_000_000)).cast("int")
    known = visits.where(F.col("zone_id").isNotNull() & F.col("entered_at").isNotNull())
    rows = known.select("zone_id", h.alias("h")).where(F.col("h") < WEEK_H)
    last = rows.where("h < 0").agg(F.max("h")).first()[0]
    return rows.where(F.col("h") > (last or 0) - weeks * WEEK_H).groupBy("zone_id", "h").agg(F.count(F.lit(1)).alias("n"))


def _slot(h: Column) -> Column:
    return F.pmod(h, F.lit(WEEK_H))


def forecast_visits(hourly: DataFrame, zones: DataFrame, start: str) -> DataFrame:
    """``zone_id, hour, forecast, visits, plain`` for every zone and each hour of
    the week from ``start``. ``plain`` is the mean of the same hour in the three weeks before.

    All zones share one weekly rhythm, of which each has its part. Where zones
    differ from it by more than chance, a zone's own count in that hour of the week
    draws the forecast towards it, the more so the larger the differences are
    (a gamma prior on rates, whose width follows from all counts).
    """
    past = hourly.where("h < 0")
    first, last, total = past.agg(F.min("h"), F.max("h"), F.sum("n")).first()
    grid = zones.where(F.col("zone_id").isNotNull()).select("zone_id").distinct().select(
        "zone_id", F.explode(F.sequence(F.lit(0), F.lit(WEEK_H - 1))).alias("h"))
    own = past.groupBy("zone_id", _slot(F.col("h")).alias("h")).agg(
        F.sum("n").alias("own"), (F.sum(F.when(F.col("h") >= -3 * WEEK_H, F.col("n"))) / 3).alias("plain"))
    every = past.groupBy(_slot(F.col("h")).alias("h")).agg(F.sum("n").alias("every"))
    part = past.groupBy("zone_id").agg((F.sum("n") / F.lit(total or 1)).alias("part"))
    # How often this hour of the week lies between the first and the last hour with visits.
    times = F.floor((F.lit(last) - F.col("h")) / WEEK_H) - F.floor((F.lit(first) - 1 - F.col("h")) / WEEK_H)
    seen = hourly.where("h >= 0").select("zone_id", "h", F.col("n").alias("visits"))
    rows = grid.join(own, ["zone_id", "h"], "left").join(every, "h", "left").join(part, "zone_id", "left").join(seen, ["zone_id", "h"], "left")
    rows = rows.na.fill(0).withColumn("times", F.coalesce(times, F.lit(0))).withColumn("expected", F.col("every") * F.col("part"))
    excess = rows.agg(F.try_divide(F.sum((F.col("own") - F.col("expected")) ** 2 - F.col("own")), F.sum(F.col("expected") ** 2))).first()[0]
    spread = F.lit(max(0.0, excess or 0.0))
    drawn = F.col("expected") * (1 + spread * F.col("own")) / (1 + spread * F.col("expected"))
    hour = F.timestamp_micros(F.unix_micros(F.lit(start).cast("timestamp")) + F.col("h") * F.lit(3_600_000_000))
    return rows.select("zone_id", hour.alias("hour"), F.when(F.col("times") > 0, drawn / F.col("times")).otherwise(0.0).alias("forecast"), "visits", "plain")


def forecast_error(forecast: DataFrame) -> DataFrame:
    """Summed squared differences to the visits: ``error`` of the forecast, and
    ``plain_error`` of the plain average."""
    off = lambda c: F.sum((F.col(c) - F.col("visits")) ** 2)
    return forecast.agg(off("forecast").alias("error"), off("plain").alias("plain_error"))
