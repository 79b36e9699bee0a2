"""Jobs over the typed ``sightings`` table.

Each job takes a SparkSession and the directory holding the tables and
returns a DataFrame. Where a result can be stated exactly in SQL, a DuckDB
statement over the same tables sits beside the job as ``<JOB>_SQL``; the
tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellkit.operators import footfall
from dwellkit.operators.sessions import (
    gap_histogram,
    open_sessions as open_session_snapshots,
    passerby_ratio,
    sessionize as sessionize_windows,
    sessions_with_exit,
)
from dwellkit.operators.signal import presence_filter as keep_present, signal_stats as window_stats
from dwellkit.operators.visits import passing_windows, threshold_sweep, visits_from_sightings
from dwellkit.runtime import job_dir, use_utc
from dwellkit.sources.sinks import append_new_visits, read_visit_store, write_lines, written
from dwellkit.sources.tables import read_table

# --- shared SQL building blocks (DuckDB) -----------------------------------
# Times are handled as epoch microseconds; UTC_TS turns them back into
# timestamps with time zone.
_USABLE = """
usable AS (
  SELECT zone_id, mac, rssi, epoch_us(ts) AS t FROM sightings
  WHERE zone_id IS NOT NULL AND mac IS NOT NULL AND rssi IS NOT NULL AND ts IS NOT NULL)"""

_WINDOWS = _USABLE + """,
windows AS (
  SELECT zone_id, mac, (t // 10000000) * 10000000 AS ws,
         avg(rssi) AS avg_rssi, count(*) AS n_sightings
  FROM usable GROUP BY ALL)"""


def _sessions_sql(min_rssi: str = "-80.0", min_count: str = "3") -> str:
    return _WINDOWS + f""",
passing AS (
  SELECT zone_id, mac, ws + 10000000 AS te FROM windows
  WHERE avg_rssi >= {min_rssi} AND n_sightings >= {min_count}),
marked AS (
  SELECT *, CASE WHEN lag(te) OVER k IS NULL OR te - lag(te) OVER k >= 60000000
                 THEN 1 ELSE 0 END AS brk
  FROM passing WINDOW k AS (PARTITION BY zone_id, mac ORDER BY te)),
numbered AS (
  SELECT *, sum(brk) OVER (PARTITION BY zone_id, mac ORDER BY te
                           ROWS UNBOUNDED PRECEDING) AS sid FROM marked),
sessions AS (
  SELECT zone_id, mac, min(te) AS en, max(te) AS ex, count(*) AS n_windows
  FROM numbered GROUP BY zone_id, mac, sid)"""


def _ts(expr: str) -> str:
    return f"(TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds({expr}))"


_VISIT_ID = "sha256(concat_ws('|', CAST(zone_id AS VARCHAR), mac, CAST(en AS VARCHAR)))"


# --- jobs ------------------------------------------------------------------

def signal_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean RSSI and sighting count per zone, device and 10-second window."""
    use_utc(spark)
    return window_stats(read_table(spark, tables_dir, "sightings"))


SIGNAL_STATS_SQL = "WITH" + _WINDOWS + f"""
SELECT zone_id, mac, {_ts('ws')} AS window_start, {_ts('ws + 10000000')} AS window_end,
       avg_rssi, n_sightings
FROM windows"""


def presence_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The windows strong (mean >= -80 dBm) and busy (>= 3 sightings) enough."""
    use_utc(spark)
    return keep_present(window_stats(read_table(spark, tables_dir, "sightings")))


PRESENCE_FILTER_SQL = SIGNAL_STATS_SQL + "\nWHERE avg_rssi >= -80.0 AND n_sightings >= 3"


def sessionize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions of passing windows per (zone, device), split by 60 s silences."""
    use_utc(spark)
    windows = passing_windows(read_table(spark, tables_dir, "sightings"))
    return sessions_with_exit(sessionize_windows(windows))


SESSIONIZE_SQL = "WITH" + _sessions_sql() + f"""
SELECT zone_id, mac, {_ts('en')} AS entered_at,
       CASE WHEN n_windows >= 2 THEN {_ts('ex')} END AS exited_at, n_windows
FROM sessions"""


def _visits_sql(min_count: str, dwell: str) -> str:
    return "WITH" + _sessions_sql(min_count=min_count) + f"""
SELECT {_VISIT_ID} AS visit_id, zone_id, mac, {_ts('en')} AS entered_at, {_ts('ex')} AS exited_at,
       {dwell} AS dwell_s
FROM sessions WHERE n_windows >= 2"""


def compute_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits from the sightings table with the default presence model (no writes)."""
    use_utc(spark)
    return visits_from_sightings(read_table(spark, tables_dir, "sightings"))


def visits_backfill(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Rebuild visits from sightings by capture time and store them, in
    ``store`` if given; reports and message ingest can use the same store.

    The visits are written once to a staging table (which also cuts the
    lineage), appended to the visit store partitioned by entry date while
    skipping ids already stored, and returned from the staging table.
    """
    visits = compute_visits(spark, tables_dir)
    staging = job_dir(spark, "visits_backfill_staging", tables_dir)
    visits.write.parquet(staging)
    staged = spark.read.parquet(staging)
    append_new_visits(spark, staged, store or job_dir(spark, "visit_store", tables_dir, fresh=False))
    return staged


VISITS_BACKFILL_SQL = _visits_sql("3", "(ex - en) / 1e6")


def stored_backfill_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the visit store holds for this input directory."""
    return read_visit_store(spark, job_dir(spark, "visit_store", tables_dir, fresh=False))


def as_run_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits as the deployed system produced them: no count test, time-of-day dwell."""
    use_utc(spark)
    visits = visits_from_sightings(read_table(spark, tables_dir, "sightings"), min_count=1, time_of_day=True)
    return visits.drop("visit_id")


AS_RUN_VISITS_SQL = "WITH" + _sessions_sql(min_count="1") + f"""
SELECT zone_id, mac, {_ts('en')} AS entered_at, {_ts('ex')} AS exited_at,
       CAST((ex // 1000000) % 86400 - (en // 1000000) % 86400 AS DOUBLE) AS dwell_s
FROM sessions WHERE n_windows >= 2"""


def passerby_ratio_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone, sessions that became visits versus one-window passers-by."""
    use_utc(spark)
    windows = passing_windows(read_table(spark, tables_dir, "sightings"))
    return passerby_ratio(sessionize_windows(windows))


PASSERBY_RATIO_BY_ZONE_SQL = "WITH" + _sessions_sql() + """
SELECT zone_id, count(*) AS sessions,
       count(*) FILTER (WHERE n_windows >= 2) AS visits,
       count(*) FILTER (WHERE n_windows = 1) AS passersby,
       (count(*) FILTER (WHERE n_windows = 1)) / count(*) AS passerby_share
FROM sessions GROUP BY zone_id"""


def session_gap_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of silences between a device's passing windows, capped at 600 s."""
    use_utc(spark)
    return gap_histogram(passing_windows(read_table(spark, tables_dir, "sightings")))


SESSION_GAP_HISTOGRAM_SQL = "WITH" + _sessions_sql() + """,
gaps AS (SELECT te - lag(te) OVER (PARTITION BY zone_id, mac ORDER BY te) AS g FROM passing)
SELECT CAST(least(g / 1000000, 600) AS BIGINT) AS gap_s, count(*) AS pairs
FROM gaps WHERE g IS NOT NULL GROUP BY 1"""


def presence_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visit counts, devices and dwell for ten presence-threshold settings."""
    use_utc(spark)
    return threshold_sweep(read_table(spark, tables_dir, "sightings"))


def _sweep_sql() -> str:
    parts = []
    for r in (-90, -85, -80, -75, -70):
        for c in (1, 3):
            parts.append(
                "(WITH" + _sessions_sql(f"{r}.0", str(c)) + f"""
 SELECT {r} AS min_rssi, {c} AS min_count,
        count(*) FILTER (WHERE n_windows >= 2) AS visits,
        count(DISTINCT mac) FILTER (WHERE n_windows >= 2) AS devices,
        coalesce(sum((ex - en) / 1e6) FILTER (WHERE n_windows >= 2), 0) AS total_dwell_s
 FROM sessions)"""
            )
    return "\nUNION ALL\n".join(parts)


PRESENCE_THRESHOLD_SWEEP_SQL = _sweep_sql()


# Hourly snapshots cover the data's month.
SNAPSHOT_FIRST = "2026-05-04 01:00:00"
SNAPSHOT_LAST = "2026-06-01 00:00:00"


def open_sessions(spark: SparkSession, tables_dir: str, first: str = SNAPSHOT_FIRST,
                  last: str = SNAPSHOT_LAST) -> DataFrame:
    """Hourly snapshots, from ``first`` to ``last``, of devices present per zone, with seconds left before timeout."""
    use_utc(spark)
    windows = passing_windows(read_table(spark, tables_dir, "sightings"))
    return open_session_snapshots(windows, first, last)


OPEN_SESSIONS_SQL = "WITH" + _sessions_sql() + f""",
grid AS (
  SELECT epoch_us(g) AS a FROM generate_series(TIMESTAMPTZ '{SNAPSHOT_FIRST}+00',
                                               TIMESTAMPTZ '{SNAPSHOT_LAST}+00',
                                               INTERVAL 1 HOUR) AS s(g)),
labeled AS (
  SELECT n.zone_id, n.mac, n.te, s.en,
         row_number() OVER (PARTITION BY n.zone_id, n.mac, n.sid ORDER BY n.te) AS pos
  FROM numbered n JOIN sessions s USING (zone_id, mac)
  WHERE n.te BETWEEN s.en AND s.ex),
snap AS (
  SELECT g.a, l.zone_id, l.mac, l.en, max(l.te) AS last_te, max(l.pos) AS n_windows
  FROM grid g JOIN labeled l ON l.te <= g.a AND g.a - l.te < 60000000
  GROUP BY ALL)
SELECT {_ts('a')} AS as_of, zone_id, mac, {_ts('en')} AS entered_at,
       CASE WHEN n_windows >= 2 THEN {_ts('last_te')} END AS exited_at,
       n_windows, CAST(60 - (a - last_te) / 1000000 AS BIGINT) AS seconds_left
FROM snap"""


def daily_unique_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact footfall: distinct devices and sightings per zone and day."""
    use_utc(spark)
    return footfall.daily_unique_devices(read_table(spark, tables_dir, "sightings"))


DAILY_UNIQUE_DEVICES_SQL = """
SELECT zone_id, CAST(timezone('UTC', ts) AS DATE) AS day,
       count(DISTINCT mac) AS devices, count(*) AS sightings
FROM sightings WHERE zone_id IS NOT NULL AND mac IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL"""


def approx_daily_unique_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based distinct devices per zone and day."""
    use_utc(spark)
    return footfall.approx_daily_unique_devices(read_table(spark, tables_dir, "sightings"))


def approx_top_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty devices heard most often, in one aggregation pass."""
    return footfall.top_devices(read_table(spark, tables_dir, "sightings"), 20)


def late_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival delays per zone and capture day, to choose a watermark delay."""
    use_utc(spark)
    return footfall.late_sightings(read_table(spark, tables_dir, "sightings"))


LATE_SIGHTINGS_SQL = """
WITH d AS (
  SELECT zone_id, CAST(timezone('UTC', ts) AS DATE) AS day,
         (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS delay
  FROM sightings WHERE ts IS NOT NULL)
SELECT zone_id, day, count(*) AS n_rows,
       count(*) FILTER (WHERE delay > 10) AS late_10s,
       count(*) FILTER (WHERE delay > 60) AS late_60s,
       max(delay) AS max_delay_s
FROM d GROUP BY ALL"""


def rssi_histogram_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signal-strength distribution per zone."""
    return footfall.rssi_histogram(read_table(spark, tables_dir, "sightings"))


RSSI_HISTOGRAM_BY_ZONE_SQL = """
SELECT zone_id, rssi, count(*) AS n FROM sightings
WHERE zone_id IS NOT NULL AND rssi IS NOT NULL GROUP BY ALL"""


def sensor_silence_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods over five minutes in which a zone's sensor delivered nothing."""
    use_utc(spark)
    return footfall.silence_gaps(read_table(spark, tables_dir, "sightings"), 300)


SENSOR_SILENCE_GAPS_SQL = """
WITH o AS (
  SELECT zone_id, received_at AS gap_start,
         lead(received_at) OVER (PARTITION BY zone_id ORDER BY received_at) AS gap_end
  FROM sightings WHERE zone_id IS NOT NULL)
SELECT zone_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_s
FROM o WHERE (epoch_us(gap_end) - epoch_us(gap_start)) > 300000000"""


def dedupe_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per reading, with its earliest arrival and number of copies."""
    return footfall.dedupe_sightings(read_table(spark, tables_dir, "sightings"))


DEDUPE_SIGHTINGS_SQL = """
SELECT zone_id, mac, rssi, ts, min(received_at) AS received_at, count(*) AS copies
FROM sightings GROUP BY zone_id, mac, rssi, ts"""


def sighting_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label each sighting with the first record rule it breaks.

    The labelled rows are written once: ``clean=true`` holds the clean ones and
    ``clean=false`` the quarantine, with reasons.
    """
    use_utc(spark)
    labeled = footfall.quarantine_reasons(
        read_table(spark, tables_dir, "sightings"), read_table(spark, tables_dir, "zones")
    )
    out = job_dir(spark, "sighting_quarantine", tables_dir)
    return written(labeled.withColumn("clean", F.col("reason").isNull()), f"{out}/sightings", "clean").drop("clean")


SIGHTING_QUARANTINE_SQL = """
SELECT s.zone_id, s.mac, s.rssi, s.ts, s.received_at,
  CASE WHEN s.zone_id IS NULL OR s.mac IS NULL OR s.rssi IS NULL OR s.ts IS NULL THEN 'null_field'
       WHEN NOT regexp_full_match(s.mac, '[0-9a-f]{2}(:[0-9a-f]{2}){5}') THEN 'bad_mac'
       WHEN s.rssi < -128 OR s.rssi > 127 THEN 'bad_rssi'
       WHEN s.zone_id NOT IN (SELECT zone_id FROM zones) THEN 'unknown_zone'
  END AS reason
FROM sightings s"""


def sightings_to_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed sightings in the sensors' ``zone mac rssi`` line format, written as text."""
    from dwellkit.operators.lines import to_lines

    lines = to_lines(read_table(spark, tables_dir, "sightings"))
    out = job_dir(spark, "sightings_to_lines", tables_dir)
    lines.write.parquet(f"{out}/rows")
    result = spark.read.parquet(f"{out}/rows")
    write_lines(result, "line", f"{out}/text")
    return result


SIGHTINGS_TO_LINES_SQL = """
SELECT ts, CAST(zone_id AS VARCHAR) || ' ' || mac || ' ' || CAST(rssi AS VARCHAR) AS line
FROM sightings WHERE zone_id IS NOT NULL AND mac IS NOT NULL AND rssi IS NOT NULL"""


def mac_randomization_linking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map each random device address to the phone it belongs to.

    Uses sighting hand-overs (one address going silent as another appears
    in the same zone with a similar signal) and the networks each address
    probed for in the captures.
    """
    from dwellkit.operators.frames import probe_ssids
    from dwellkit.operators.linking import link_addresses

    use_utc(spark)
    return link_addresses(read_table(spark, tables_dir, "sightings"),
                          probe_ssids(read_table(spark, tables_dir, "captures")))


def sensor_health_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily delivery health of each zone's sensor: traffic, devices,
    malformed and late rows, and the longest outage over five minutes. Days
    on which a sensor sent nothing are outages too."""
    use_utc(spark)
    return footfall.sensor_health(read_table(spark, tables_dir, "sightings"), read_table(spark, tables_dir, "zones"))


SENSOR_HEALTH_DAILY_SQL = """
WITH r AS (
  SELECT zone_id, mac, rssi, ts, received_at, CAST(timezone('UTC', received_at) AS DATE) AS day
  FROM sightings WHERE zone_id IS NOT NULL AND received_at IS NOT NULL),
span AS (SELECT min(epoch_us(received_at)) AS first_us, max(epoch_us(received_at)) AS last_us,
                min(day) AS first_day, max(day) AS last_day FROM r),
days AS (
  SELECT zone_id, CAST(d AS DATE) AS day
  FROM (SELECT zone_id FROM zones WHERE zone_id IS NOT NULL UNION SELECT zone_id FROM r),
       (SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS d FROM span)),
moments AS (
  SELECT zone_id, day, epoch_us(received_at) AS t FROM r
  UNION ALL SELECT zone_id, day, greatest(epoch_us(CAST(day AS TIMESTAMP)), first_us) FROM days, span
  UNION ALL SELECT zone_id, day, least(epoch_us(CAST(day + 1 AS TIMESTAMP)), last_us) FROM days, span),
g AS (SELECT zone_id, day, (t - lag(t) OVER (PARTITION BY zone_id, day ORDER BY t)) / 1e6 AS gap FROM moments)
SELECT l.zone_id, l.day, coalesce(c.sightings, 0) AS sightings, coalesce(c.devices, 0) AS devices,
       coalesce(c.bad_rows, 0) AS bad_rows, coalesce(c.late_rows, 0) AS late_rows, l.longest_silence_s FROM (
  SELECT zone_id, day, count(*) AS sightings, count(DISTINCT mac) AS devices,
         count(*) FILTER (WHERE mac IS NULL OR rssi IS NULL OR ts IS NULL
                          OR NOT regexp_full_match(mac, '[0-9a-f]{2}(:[0-9a-f]{2}){5}')
                          OR rssi < -128 OR rssi > 127) AS bad_rows,
         count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(ts)) / 1e6 > 60) AS late_rows
  FROM r GROUP BY ALL) c
RIGHT JOIN (SELECT zone_id, day, max(gap) FILTER (WHERE gap > 300) AS longest_silence_s FROM g GROUP BY ALL) l
  USING (zone_id, day)"""
