"""Jobs over the stored ``visits`` table (with ``zones`` and ``animals``)."""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellkit.functions.pseudonyms import daily_pseudonym
from dwellkit.operators import forecast, journeys, occupancy, paths, quality, segments
from dwellkit.runtime import job_dir, use_utc
from dwellkit.sources.sinks import replace_visits, stored, written
from dwellkit.sources.tables import read_table


def _visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "visits")


_TIMED = """
timed AS (
  SELECT * FROM visits
  WHERE zone_id IS NOT NULL AND entered_at IS NOT NULL AND exited_at IS NOT NULL
    AND exited_at >= entered_at)"""


def zone_occupancy_15min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits and devices present in each zone during each quarter hour."""
    return occupancy.zone_occupancy(_visits(spark, tables_dir), 900)


ZONE_OCCUPANCY_15MIN_SQL = "WITH" + _TIMED + """,
slots AS (
  SELECT t.zone_id, t.mac, s AS slot_us
  FROM timed t, LATERAL (SELECT unnest(range(
      (epoch_us(t.entered_at) // 900000000) * 900000000,
      (epoch_us(t.exited_at) // 900000000) * 900000000 + 1, 900000000)) AS s))
SELECT zone_id, TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(slot_us) AS slot_start,
       count(*) AS visits, count(DISTINCT mac) AS devices
FROM slots GROUP BY zone_id, slot_us"""


def peak_occupancy_by_zone_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest simultaneous visits per zone and day, and when first reached."""
    return occupancy.peak_occupancy(_visits(spark, tables_dir))


PEAK_OCCUPANCY_BY_ZONE_DAY_SQL = "WITH" + _TIMED + """,
seg AS (
  SELECT t.zone_id, d AS day,
         greatest(epoch_us(t.entered_at), epoch_us(CAST(d AS TIMESTAMP))) AS t_in,
         CASE WHEN CAST(timezone('UTC', t.exited_at) AS DATE) = d THEN epoch_us(t.exited_at) END AS t_out
  FROM timed t, LATERAL (SELECT unnest(range(CAST(timezone('UTC', t.entered_at) AS DATE),
                                             CAST(timezone('UTC', t.exited_at) AS DATE) + INTERVAL 1 DAY,
                                             INTERVAL 1 DAY))::DATE AS d)),
ev AS (
  SELECT zone_id, day, t_in AS t, 0 AS o, 1 AS delta FROM seg
  UNION ALL
  SELECT zone_id, day, t_out, 1, -1 FROM seg WHERE t_out IS NOT NULL),
run AS (
  SELECT zone_id, day, t, delta,
         sum(delta) OVER (PARTITION BY zone_id, day ORDER BY t, o ROWS UNBOUNDED PRECEDING) AS occ
  FROM ev),
best AS (SELECT zone_id, day, max(occ) AS peak FROM run WHERE delta = 1 GROUP BY ALL)
SELECT b.zone_id, b.day, b.peak,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(min(r.t)) AS peak_at
FROM best b JOIN run r ON r.zone_id = b.zone_id AND r.day = b.day AND r.occ = b.peak AND r.delta = 1
GROUP BY b.zone_id, b.day, b.peak"""


def zone_overlap_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone pairs where one device is recorded in both at the same instant."""
    return occupancy.overlap_pairs(_visits(spark, tables_dir))


ZONE_OVERLAP_PAIRS_SQL = "WITH" + _TIMED + """
SELECT a.zone_id AS zone_a, b.zone_id AS zone_b, count(*) AS pairs, count(DISTINCT a.mac) AS devices,
       sum((epoch_us(least(a.exited_at, b.exited_at)) - epoch_us(greatest(a.entered_at, b.entered_at))) / 1e6)
         AS overlap_s
FROM timed a JOIN timed b
  ON a.mac = b.mac AND a.zone_id < b.zone_id
 AND greatest(a.entered_at, b.entered_at) <= least(a.exited_at, b.exited_at)
WHERE a.mac IS NOT NULL
GROUP BY 1, 2"""


def hourly_visit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits, devices and mean stored dwell per zone and hour of entry."""
    return journeys.hourly_visit_counts(_visits(spark, tables_dir))


HOURLY_VISIT_COUNTS_SQL = """
SELECT zone_id, timezone('UTC', date_trunc('hour', timezone('UTC', entered_at))) AS hour, count(*) AS visits,
       count(DISTINCT mac) AS devices, avg(dwell_s) AS avg_dwell_s
FROM visits WHERE zone_id IS NOT NULL AND entered_at IS NOT NULL GROUP BY 1, 2"""


def daily_zone_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily visits, devices and true dwell per known zone."""
    visits = _visits(spark, tables_dir)
    return journeys.daily_zone_summary(visits, read_table(spark, tables_dir, "zones"))


DAILY_ZONE_SUMMARY_SQL = """
WITH v AS (
  SELECT v.zone_id, z.zone_name, CAST(timezone('UTC', v.entered_at) AS DATE) AS day, v.mac,
         CASE WHEN v.exited_at IS NOT NULL THEN (epoch_us(v.exited_at) - epoch_us(v.entered_at)) / 1e6 END AS d
  FROM visits v JOIN zones z ON v.zone_id = z.zone_id WHERE v.entered_at IS NOT NULL)
SELECT zone_id, zone_name, day, count(*) AS visits, count(DISTINCT mac) AS devices,
       coalesce(sum(d), 0) AS total_dwell_s, quantile_cont(d, 0.5) AS median_dwell_s
FROM v GROUP BY 1, 2, 3"""


def dwell_quantiles_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of true dwell per zone."""
    return journeys.dwell_quantiles(_visits(spark, tables_dir))


def repeat_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone, devices and those that came back on another day."""
    return journeys.repeat_visitors(_visits(spark, tables_dir))


REPEAT_VISITORS_SQL = """
WITH d AS (
  SELECT zone_id, mac, count(DISTINCT CAST(timezone('UTC', entered_at) AS DATE)) AS days
  FROM visits WHERE zone_id IS NOT NULL AND mac IS NOT NULL AND entered_at IS NOT NULL GROUP BY 1, 2)
SELECT zone_id, count(*) AS devices, count(*) FILTER (WHERE days >= 2) AS repeat_devices,
       (count(*) FILTER (WHERE days >= 2)) / count(*) AS repeat_share
FROM d GROUP BY 1"""


def zone_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves between zones within a device's day."""
    return journeys.zone_transitions(_visits(spark, tables_dir))


ZONE_TRANSITIONS_SQL = """
WITH o AS (
  SELECT mac, zone_id,
         lead(zone_id) OVER (PARTITION BY mac, CAST(timezone('UTC', entered_at) AS DATE)
                             ORDER BY entered_at, zone_id, visit_id) AS nxt
  FROM visits WHERE zone_id IS NOT NULL AND mac IS NOT NULL AND entered_at IS NOT NULL)
SELECT zone_id AS from_zone_id, nxt AS to_zone_id, count(*) AS transitions, count(DISTINCT mac) AS devices
FROM o WHERE nxt IS NOT NULL AND nxt <> zone_id GROUP BY 1, 2"""


def device_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's ordered zones per day."""
    return journeys.device_journeys(_visits(spark, tables_dir))


DEVICE_JOURNEYS_SQL = """
SELECT mac, CAST(timezone('UTC', entered_at) AS DATE) AS day,
       list(zone_id ORDER BY entered_at, zone_id, visit_id) AS zones,
       count(*) AS n_visits, min(entered_at) AS first_entered_at
FROM visits WHERE zone_id IS NOT NULL AND mac IS NOT NULL AND entered_at IS NOT NULL GROUP BY 1, 2"""


def dwell_histogram_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored visit lengths per zone in fixed buckets."""
    return journeys.dwell_histogram(_visits(spark, tables_dir))


DWELL_HISTOGRAM_BY_ZONE_SQL = """
SELECT zone_id,
  CASE WHEN dwell_s < 0 THEN 'negative' WHEN dwell_s < 60 THEN '0-59' WHEN dwell_s < 300 THEN '60-299'
       WHEN dwell_s < 900 THEN '300-899' WHEN dwell_s < 3600 THEN '900-3599' ELSE '3600+' END AS bucket,
  count(*) AS visits
FROM visits WHERE zone_id IS NOT NULL AND dwell_s IS NOT NULL GROUP BY 1, 2"""


def visits_by_breed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits and mean stored dwell per animal breed."""
    visits = _visits(spark, tables_dir)
    return journeys.visits_by_breed(visits, read_table(spark, tables_dir, "zones"),
                                    read_table(spark, tables_dir, "animals"))


VISITS_BY_BREED_SQL = """
SELECT a.breed, count(*) AS visits, count(DISTINCT v.zone_id) AS zones, avg(v.dwell_s) AS avg_dwell_s
FROM visits v JOIN zones z ON v.zone_id = z.zone_id JOIN animals a ON z.animal_id = a.animal_id
GROUP BY 1"""


def resident_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices present four hours or more a day on at least seven days."""
    return journeys.resident_devices(_visits(spark, tables_dir))


RESIDENT_DEVICES_SQL = """
WITH v AS (
  SELECT mac, CAST(timezone('UTC', entered_at) AS DATE) AS day,
         (epoch_us(exited_at) - epoch_us(entered_at)) / 1e6 AS d
  FROM visits WHERE mac IS NOT NULL AND entered_at IS NOT NULL AND exited_at IS NOT NULL
    AND exited_at >= entered_at),
dd AS (SELECT mac, day, sum(d) AS d FROM v GROUP BY 1, 2)
SELECT mac, count(*) FILTER (WHERE d >= 14400) AS long_days, sum(d) AS total_dwell_s
FROM dd GROUP BY 1 HAVING count(*) FILTER (WHERE d >= 14400) >= 7"""


def companion_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices that repeatedly enter and leave zones together, grouped transitively."""
    return journeys.companion_groups(_visits(spark, tables_dir))


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the stored tables that break keys, not-null rules or length limits."""
    use_utc(spark)
    return quality.constraint_violations(
        read_table(spark, tables_dir, "visits"), read_table(spark, tables_dir, "zones"),
        read_table(spark, tables_dir, "animals"),
    )


def _violations_sql(table: str, key: str, column: str, max_len: int) -> str:
    return f"""
SELECT '{table}' AS table_name, 'key_null' AS rule, '{key}' AS column_name, CAST({key} AS BIGINT) AS key_value
FROM {table} WHERE {key} IS NULL
UNION ALL
SELECT '{table}', 'key_repeated', '{key}', CAST({key} AS BIGINT) FROM {table}
WHERE {key} IN (SELECT {key} FROM {table} WHERE {key} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT '{table}', 'not_null', '{column}', CAST({key} AS BIGINT) FROM {table} WHERE {column} IS NULL
UNION ALL
SELECT '{table}', 'too_long', '{column}', CAST({key} AS BIGINT) FROM {table} WHERE length({column}) > {max_len}"""


CONSTRAINT_VIOLATIONS_SQL = "\nUNION ALL".join(
    _violations_sql(t, k, c, n) for t, k, c, n in (
        ("visits", "visit_id", "mac", 45), ("zones", "zone_id", "zone_name", 120),
        ("animals", "animal_id", "breed", 120))
)


def orphan_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits in unknown zones and zones naming unknown animals."""
    use_utc(spark)
    return quality.orphan_rows(
        read_table(spark, tables_dir, "visits"), read_table(spark, tables_dir, "zones"),
        read_table(spark, tables_dir, "animals"),
    )


ORPHAN_ROWS_SQL = """
SELECT 'visits' AS table_name, CAST(visit_id AS BIGINT) AS key_value, 'zone_id' AS fk_column,
       CAST(zone_id AS BIGINT) AS fk_value
FROM visits WHERE zone_id IS NOT NULL AND zone_id NOT IN (SELECT zone_id FROM zones)
UNION ALL
SELECT 'zones', CAST(zone_id AS BIGINT), 'animal_id', CAST(animal_id AS BIGINT)
FROM zones WHERE animal_id IS NOT NULL AND animal_id NOT IN (SELECT animal_id FROM animals)"""


def dwell_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored dwell values that are missing or computed from time of day."""
    return quality.dwell_audit(_visits(spark, tables_dir))


DWELL_AUDIT_SQL = """
WITH v AS (
  SELECT visit_id, dwell_s, (epoch_us(exited_at) - epoch_us(entered_at)) / 1e6 AS t,
         CAST(epoch(exited_at) AS BIGINT) % 86400 - CAST(epoch(entered_at) AS BIGINT) % 86400 AS tod
  FROM visits WHERE entered_at IS NOT NULL AND exited_at IS NOT NULL)
SELECT visit_id, dwell_s, t AS true_dwell_s,
  CASE WHEN dwell_s IS NULL THEN 'missing' WHEN dwell_s = t THEN 'ok'
       WHEN dwell_s = tod THEN 'time_of_day' ELSE 'other' END AS status
FROM v"""


def dedupe_stored_visits(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Visits stored more than once collapsed to one row each.

    They replace what the visit store (``store`` if given) holds, in one step, so
    that reports read them from there. The input table is never overwritten.
    """
    out = job_dir(spark, "dedupe_stored_visits", tables_dir)
    deduped = written(quality.dedupe_stored_visits(_visits(spark, tables_dir)), f"{out}/visits")
    rows = deduped.withColumn("visit_id", F.col("visit_id").cast("string"))
    replace_visits(spark, rows, store or job_dir(spark, "stored_visits", tables_dir, fresh=False))
    return deduped


DEDUPE_STORED_VISITS_SQL = """
SELECT min(visit_id) AS visit_id, zone_id, mac, entered_at, exited_at, dwell_s, count(*) AS copies
FROM visits GROUP BY zone_id, mac, entered_at, exited_at, dwell_s"""


def ambiguous_zone_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zones whose names collide once case, outer spaces and Unicode form are ignored."""
    return quality.ambiguous_zone_names(read_table(spark, tables_dir, "zones"))


def weekday_profile_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits, devices, active days and mean true dwell per zone and weekday."""
    visits = _visits(spark, tables_dir)
    return journeys.weekday_profile(visits, read_table(spark, tables_dir, "zones"))


WEEKDAY_PROFILE_BY_ZONE_SQL = """
WITH v AS (
  SELECT v.zone_id, z.zone_name, CAST(timezone('UTC', v.entered_at) AS DATE) AS day, v.mac,
         CASE WHEN v.exited_at >= v.entered_at THEN (epoch_us(v.exited_at) - epoch_us(v.entered_at)) / 1e6 END AS d
  FROM visits v JOIN zones z ON v.zone_id = z.zone_id WHERE v.entered_at IS NOT NULL)
SELECT zone_id, zone_name, CAST(isodow(day) AS INTEGER) AS weekday, count(*) AS visits,
       count(DISTINCT mac) AS devices, count(DISTINCT day) AS days, avg(d) AS avg_true_dwell_s
FROM v GROUP BY 1, 2, 3"""


def zone_flow_sankey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices on every two- and three-zone path per day, to draw how visitors
    move through the zoo."""
    return paths.zone_paths(_visits(spark, tables_dir))


ZONE_FLOW_SANKEY_SQL = """
WITH v AS (
  SELECT mac, CAST(timezone('UTC', entered_at) AS DATE) AS day, zone_id, entered_at, visit_id,
         lag(zone_id) OVER (PARTITION BY mac, CAST(timezone('UTC', entered_at) AS DATE) ORDER BY entered_at, zone_id, visit_id) AS before
  FROM visits WHERE zone_id IS NOT NULL AND mac IS NOT NULL AND entered_at IS NOT NULL),
stops AS (
  SELECT mac, day, zone_id AS c, lag(zone_id) OVER w AS b, lag(zone_id, 2) OVER w AS a
  FROM v WHERE before IS DISTINCT FROM zone_id WINDOW w AS (PARTITION BY mac, day ORDER BY entered_at, zone_id, visit_id)),
taken AS (
  SELECT mac, day, [b, c] AS path FROM stops WHERE b IS NOT NULL
  UNION SELECT mac, day, [a, b, c] FROM stops WHERE a IS NOT NULL),
counted AS (SELECT day, path, count(*) AS devices FROM taken GROUP BY day, path)
SELECT day, path, devices, rank() OVER (PARTITION BY day, len(path) ORDER BY devices DESC) AS path_rank FROM counted"""


def anonymous_visit_export(spark: SparkSession, tables_dir: str, secret: str | None = None, out: str | None = None) -> DataFrame:
    """Visits for outside analysis, with pseudonyms in place of device addresses.

    A device's pseudonym changes every day and follows from ``secret``. Without one,
    a random secret is used and forgotten, so that nobody can link the export to
    addresses or to another export. Rows are written to ``out`` if given.
    """
    rows = _visits(spark, tables_dir).where(F.col("entered_at").isNotNull())
    name = daily_pseudonym(secret or token_hex(32), F.col("mac"), F.col("entered_at"))
    export = rows.select("zone_id", name.alias("pseudonym"), "entered_at", "exited_at")
    return written(export, out or job_dir(spark, "anonymous_visit_export", tables_dir))


def visit_forecast(spark: SparkSession, tables_dir: str, start: str = "2026-05-25 00:00:00", weeks: int = 8, out: str | None = None) -> DataFrame:
    """Expected visits of every zone in each hour of the week from ``start``, to
    plan staff and feeding times, beside those that came.

    Learned from the last ``weeks`` weeks with visits before ``start``, which may lie
    after all stored visits. ``out`` gets the forecast and, as ``error``, its squared
    error beside that of a plain average.
    """
    out = out or job_dir(spark, "visit_forecast", tables_dir)
    hourly = stored(forecast.hourly_visits(_visits(spark, tables_dir), start, weeks), "hourly_visits")
    found = written(forecast.forecast_visits(hourly, read_table(spark, tables_dir, "zones"), start), f"{out}/forecast")
    written(forecast.forecast_error(found), f"{out}/error")
    return found.drop("plain")


def visitor_segments(spark: SparkSession, tables_dir: str, k: int = 6, out: str | None = None) -> DataFrame:
    """Typical kinds of zoo day: every device's days, in ``k`` groups by how they
    divide their time among zones, for tours, signs and tickets.

    ``out`` gets the days with their profiles and, as ``means``, each group's size
    and mean profile.
    """
    out = out or job_dir(spark, "visitor_segments", tables_dir)
    days = written(segments.segment_days(segments.day_profiles(_visits(spark, tables_dir)), int(k)), f"{out}/days")
    written(segments.segment_means(days), f"{out}/means")
    return days.select("mac", "day", "segment")
