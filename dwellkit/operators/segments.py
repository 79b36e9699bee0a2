"""Typical days: visitor days grouped by how they divide their time among zones."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellkit.sources.sinks import stored

STARTS = 2


def day_profiles(visits: DataFrame) -> DataFrame:
    """``mac, day, profile``: the share of its time that a device spent in each zone
    on a day of entry, as an array over all zones in ascending order.

    Visits without zone or device, or that do not end after they begin, do not count.
    """
    usable = visits.where(F.col("zone_id").isNotNull() & F.col("mac").isNotNull() & (F.col("exited_at") > F.col("entered_at")))
    spent = usable.groupBy("mac", F.to_date("entered_at").alias("day"), "zone_id").agg(
        F.sum(F.unix_micros("exited_at") - F.unix_micros("entered_at")).alias("us"))
    spent = stored(spent, "zone_time")
    zones = [r[0] for r in spent.select("zone_id").distinct().orderBy("zone_id").collect()]  # as many as there are sensors
    days = spent.groupBy("mac", "day").agg(F.sum("us").alias("all"), F.map_from_entries(F.collect_list(F.struct("zone_id", "us"))).alias("by_zone"))
    share = lambda z: F.coalesce(F.try_element_at("by_zone", z), F.lit(0)) / F.col("all")
    return days.select("mac", "day", F.transform(F.array(*[F.lit(z) for z in zones]).cast("array<int>"), share).alias("profile"))


def _nearest(centres: list[list[float]]) -> Column:
    """``distance`` (squared) and ``segment`` of the centre nearest to ``profile``."""
    def distance(centre: list[float]) -> Column:
        parts = F.zip_with("profile", F.array(*[F.lit(float(x)) for x in centre]), lambda a, b: (a - b) * (a - b))
        return F.aggregate(parts, F.lit(0.0), lambda a, b: a + b)

    return F.array_min(F.array(*[F.struct(distance(c).alias("distance"), F.lit(i).alias("segment")) for i, c in enumerate(centres, 1)]))


def segment_days(days: DataFrame, k: int) -> DataFrame:
    """Add ``segment``, from 1 to ``k``: the nearest of ``k`` centres (k-means).

    Equal profiles are one weighted point, so common ones cost nothing. The better
    of two starts counts. A centre that no day is nearest to moves to the profile
    farthest from its own.
    """
    points = stored(days.groupBy("profile").agg(F.count(F.lit(1)).cast("double").alias("weight")), "profiles")
    few = [r.profile for r in points.select("profile").limit(k + 1).collect()]
    if len(few) <= k:
        return days.withColumn("segment", _nearest(few)["segment"] if few else F.lit(None).cast("int"))
    vectors = points.select("weight", array_to_vector("profile").alias("features")).persist()
    means = KMeans(k=k, weightCol="weight", maxIter=100, tol=1e-6)
    best = min((means.copy({means.seed: seed}).fit(vectors) for seed in range(STARTS)), key=lambda m: m.summary.trainingCost)
    vectors.unpersist()
    centres = [list(c) for c in best.clusterCenters()]
    centres += [centres[0]] * (k - len(centres))
    for _ in range(k):
        near = points.select("profile", _nearest(centres).alias("n")).groupBy("n.segment").agg(F.max(F.struct("n.distance", "profile")).alias("far"))
        far = {r.segment: r.far for r in near.collect()}
        free = [i for i in range(k) if i + 1 not in far]
        if not free:
            break
        centres[free[0]] = max(far.values()).profile
    return days.withColumn("segment", _nearest(centres)["segment"])


def segment_means(segmented: DataFrame) -> DataFrame:
    """``segment, visitor_days, profile``: each segment's size and mean profile."""
    size = segmented.groupBy("segment").agg(F.count(F.lit(1)).alias("visitor_days"))
    each = segmented.select("segment", F.posexplode("profile").alias("i", "share")).groupBy("segment", "i").agg(F.avg("share").alias("share"))
    means = each.groupBy("segment").agg(F.transform(F.sort_array(F.collect_list(F.struct("i", "share"))), lambda x: x["share"]).alias("profile"))
    return size.join(means, "segment")
