"""Answer logged report requests with the JSON the reporting API returns.

All requests are answered together, instead of one query per request.
Range requests are answered from running totals, so a long range costs no
more than a short one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwellkit.functions.text import json_object
from dwellkit.functions.times import parse_text_or_date
from dwellkit.operators.reports import (
    COUNT_BY_ZONE_KEYS,
    COUNT_FOR_ZONE_KEYS,
    DWELL_KEYS,
    envelope,
    whole_seconds,
)

# The four report endpoints of the API.
COUNT_BY_ZONE = "/recintos"
COUNT_FOR_ZONE = "/recinto/tempo"
DWELL_BY_ZONE = "/recintos/mediapermanencia"
DWELL_FOR_ZONE = "/recinto/mediapermanencia"
ENDPOINTS = (COUNT_BY_ZONE, COUNT_FOR_ZONE, DWELL_BY_ZONE, DWELL_FOR_ZONE)

#: Stands for zones whose number is too large for any table.
NO_ZONE = -1
_MINUTE_US = 60_000_000
#: Slots of 2 ** 33 minutes hold all of time.
_LEVELS = 33
_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parse_requests(requests: DataFrame) -> DataFrame:
    """Typed request arguments and a status: ok, bad_request or not_found.

    ``recinto`` must be an integer or a string of digits of any size; ``inicio`` and
    ``fim`` are ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd`` (midnight). The
    body must be a JSON object for every endpoint but the all-zones dwell
    report, which takes no arguments.
    """
    staged = requests.select(
        "request_id", "endpoint", json_object("body").alias("_v")
    ).select(
        "*",
        F.coalesce(F.expr("schema_of_variant(_v)").startswith("OBJECT"), F.lit(False)).alias("_obj"),
        F.expr("schema_of_variant(variant_get(_v, '$.recinto', 'variant'))").alias("_zt"),
        F.expr("try_variant_get(_v, '$.recinto', 'string')").alias("_zs"),
        F.expr("try_variant_get(_v, '$.inicio', 'string')").alias("_s"),
        F.expr("schema_of_variant(variant_get(_v, '$.inicio', 'variant'))").alias("_st"),
        F.expr("try_variant_get(_v, '$.fim', 'string')").alias("_e"),
        F.expr("schema_of_variant(variant_get(_v, '$.fim', 'variant'))").alias("_et"),
    )
    zone = (
        F.when(F.col("_zt").isin(*_INTEGRAL) | F.col("_zt").rlike(r"\ADECIMAL\([0-9]+,0\)\z")
               | ((F.col("_zt") == "STRING") & F.col("_zs").rlike(r"\A[0-9]+\z")),
               F.coalesce(F.expr("try_cast(_zs AS BIGINT)"), F.lit(NO_ZONE)))
    )
    start = F.when(F.col("_st") == "STRING", parse_text_or_date(F.col("_s")))
    end = F.when(F.col("_et") == "STRING", parse_text_or_date(F.col("_e")))
    typed = staged.select("request_id", "endpoint", "_obj", zone.alias("zone"),
                          start.alias("start"), end.alias("end"))
    has_range = F.col("start").isNotNull() & F.col("end").isNotNull()
    has_zone = F.col("zone").isNotNull()
    valid = (
        F.when(F.col("endpoint") == COUNT_BY_ZONE, F.col("_obj") & has_range)
        .when(F.col("endpoint") == COUNT_FOR_ZONE, F.col("_obj") & has_range & has_zone)
        .when(F.col("endpoint") == DWELL_FOR_ZONE, F.col("_obj") & has_zone)
        .when(F.col("endpoint") == DWELL_BY_ZONE, F.lit(True))
    )
    status = (
        F.when(~F.coalesce(F.col("endpoint").isin(*ENDPOINTS), F.lit(False)), "not_found")
        .when(valid, "ok")
        .otherwise("bad_request")
    )
    return typed.select("request_id", "endpoint", "zone", "start", "end", status.alias("status"))


def range_counts(ranges: DataFrame, visits: DataFrame) -> DataFrame:
    """Visits per (request, zone) contained in each request's range.

    ``ranges`` has request_id, zone (NULL for all zones), start and end. Visits
    inside a range are those that ended by its end, less those that began before
    its start, plus those that did both the other way round: they began before it and
    ended after it. The first two are running totals over time; the third
    are looked up, and only visits longer than the range can be among them. So the
    cost does not grow with the length of a range. A reversed range can only hold visits
    whose exit precedes their entry; these are looked up as well.
    """
    v = visits.where(F.col("zone_id").isNotNull() & F.col("entered_at").isNotNull() & F.col("exited_at").isNotNull()).select(
        "zone_id", F.unix_micros("entered_at").alias("enter"), F.unix_micros("exited_at").alias("exit"))
    r = ranges.where(F.col("start").isNotNull() & F.col("end").isNotNull()).select(
        "request_id", "zone", F.unix_micros("start").alias("start"), F.unix_micros("end").alias("end"))
    parts = _totals(r.where(F.col("start") <= F.col("end")), v).unionByName(_around(r, v))
    return parts.groupBy("request_id", "zone_id").agg(F.sum("n").alias("visit_count")).where(F.col("visit_count") > 0)


def _totals(r: DataFrame, v: DataFrame) -> DataFrame:
    """``request_id, zone_id, n``: exits up to each range's end, and, negative,
    entries before its start.

    Instants are summed before they are ordered, within each hour of a zone; a zone's
    hours are then added up. Questions stand among the instants they ask about.
    """
    zones = F.array(*[F.lit(z[0]) for z in v.select("zone_id").distinct().collect()]).cast("array<int>")  # as many as there are sensors
    at = lambda kind, t, turn: F.struct(F.lit(kind).alias("kind"), F.col(t).alias("t"), F.lit(turn).alias("turn"))
    # At the same instant, an exit still counts for a range's end, an entry does not for its start.
    happened = v.select("zone_id", F.inline(F.array(at(1, "exit", 0), at(-1, "enter", 1)))).groupBy("zone_id", "kind", "t", "turn").agg(
        F.count(F.lit(1)).alias("n")).withColumn("request_id", F.lit(None).cast("bigint"))
    asked = r.select("request_id", F.explode(F.when(F.col("zone").isNull(), zones).otherwise(
        F.filter(zones, lambda z: z == F.col("zone")))).alias("zone_id"), "start", "end")
    asked = asked.select("request_id", "zone_id", F.inline(F.array(at(1, "end", 1), at(-1, "start", 0)))).withColumn("n", F.lit(0).cast("bigint"))
    rows = happened.unionByName(asked).withColumn("hour", F.floor(F.col("t") / F.lit(3_600_000_000)))
    own, hour = ["zone_id", "kind"], ["zone_id", "kind", "hour"]
    before = rows.groupBy(*hour).agg(F.sum("n").alias("n")).select(*hour, F.coalesce(
        F.sum("n").over(Window.partitionBy(*own).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    within = F.sum("n").over(Window.partitionBy(*hour).orderBy("t", "turn"))
    answers = rows.withColumn("within", within).where(F.col("request_id").isNotNull()).join(before, hour)
    return answers.select("request_id", "zone_id", (F.col("kind") * (F.col("before") + F.col("within"))).alias("n"))


def _around(r: DataFrame, v: DataFrame) -> DataFrame:
    """``request_id, zone_id, n``: one for each visit that reaches beyond a range on
    both sides, or, where both are reversed, that holds it.

    A visit is listed under slots as long as itself, so under two at most, and a
    range looks in one slot of every length from its own upwards.
    """
    def spans(rows: DataFrame, a: str, b: str) -> DataFrame:
        lo, hi = F.least(a, b), F.greatest(a, b)
        level = F.greatest(F.lit(0), F.floor(F.log2((hi - lo) / F.lit(_MINUTE_US) + 1e-9)) + 1).cast("int")
        return rows.withColumns({"back": F.col(b) < F.col(a), "lo": lo, "hi": hi, "level": level})

    slot = lambda t: F.floor(F.col(t) / (F.lit(_MINUTE_US) * F.pow(F.lit(2.0), F.col("level"))))
    held = spans(v, "enter", "exit").select("zone_id", "back", "lo", "hi", "level", F.explode(F.sequence(slot("lo"), slot("hi"))).alias("slot"))
    asked = spans(r, "start", "end").select("request_id", "zone", "back", F.col("lo").alias("from"), F.col("hi").alias("to"),
                                            F.explode(F.sequence("level", F.greatest("level", F.lit(_LEVELS)))).alias("level"))
    met = held.join(asked.withColumn("slot", slot("from")), ["back", "level", "slot"])
    beyond = F.when(F.col("back"), (F.col("lo") <= F.col("from")) & (F.col("hi") >= F.col("to"))).otherwise(
        (F.col("lo") < F.col("from")) & (F.col("hi") > F.col("to")))
    return met.where(beyond & (F.col("zone").isNull() | (F.col("zone") == F.col("zone_id")))).select(
        "request_id", "zone_id", F.lit(1).cast("bigint").alias("n"))


def answer_requests(requests: DataFrame, visits: DataFrame, zones: DataFrame) -> DataFrame:
    """request_id, status and the JSON response (NULL unless status is ok)."""
    return answer_parsed_requests(parse_requests(requests), visits, zones)


def answer_parsed_requests(parsed: DataFrame, visits: DataFrame, zones: DataFrame) -> DataFrame:
    """As ``answer_requests``, from the output of ``parse_requests``.

    Every endpoint reads the parsed requests, so a job should pass them from
    a written table rather than parse the JSON bodies once per endpoint.
    """
    ok = parsed.where(F.col("status") == "ok")
    names = zones.select("zone_id", "zone_name")

    # Visits per zone in range, for both range endpoints at once.
    ranges = ok.where(F.col("endpoint").isin(COUNT_BY_ZONE, COUNT_FOR_ZONE)).select(
        "request_id", F.when(F.col("endpoint") == COUNT_FOR_ZONE, F.col("zone")).alias("zone"), "start", "end"
    )
    counts = range_counts(ranges, visits).join(names, "zone_id")

    by_zone_req = ok.where(F.col("endpoint") == COUNT_BY_ZONE).select("request_id")
    by_zone_rows = counts.join(by_zone_req, "request_id").select("request_id", "zone_name", "visit_count").distinct()
    by_zone = by_zone_req.join(
        envelope(by_zone_rows, ("zone_name", "visit_count"), COUNT_BY_ZONE_KEYS, ("request_id",)),
        "request_id", "left",
    ).select("request_id", F.coalesce("response", F.lit('{"dados":[]}')).alias("response"))

    for_zone_req = ok.where(F.col("endpoint") == COUNT_FOR_ZONE).select("request_id")
    for_zone_rows = for_zone_req.join(counts, "request_id", "left").select(
        "request_id", "zone_name", "visit_count"
    )
    for_zone = envelope(for_zone_rows, ("zone_name", "visit_count"), COUNT_FOR_ZONE_KEYS, ("request_id",))

    # Mean dwell per zone does not depend on a range: one aggregate serves
    # both dwell endpoints.
    per_zone = visits.join(names, "zone_id").groupBy("zone_id", "zone_name").agg(F.avg("dwell_s").alias("_mean"))
    dwell_one_req = ok.where(F.col("endpoint") == DWELL_FOR_ZONE).select("request_id", F.col("zone").alias("zone_id"))
    dwell_one_rows = dwell_one_req.join(per_zone, "zone_id", "left").select(
        "request_id", "zone_name", whole_seconds(F.col("_mean")).alias("avg_dwell_s")
    )
    dwell_one = envelope(dwell_one_rows, ("zone_name", "avg_dwell_s"), DWELL_KEYS, ("request_id",))

    all_rows = per_zone.select("zone_name", "_mean").distinct().select(
        "zone_name", whole_seconds(F.col("_mean")).alias("avg_dwell_s")
    )
    all_zones = envelope(all_rows, ("zone_name", "avg_dwell_s"), DWELL_KEYS).select(
        F.lit(DWELL_BY_ZONE).alias("endpoint"), "response"
    )
    dwell_all = ok.where(F.col("endpoint") == DWELL_BY_ZONE).select("request_id", "endpoint").join(
        all_zones, "endpoint"
    ).select("request_id", "response")

    answers = by_zone.unionByName(for_zone).unionByName(dwell_one).unionByName(dwell_all)
    return parsed.select("request_id", "status").join(answers, "request_id", "left").select(
        "request_id", "status", F.when(F.col("status") == "ok", F.col("response")).alias("response")
    )
