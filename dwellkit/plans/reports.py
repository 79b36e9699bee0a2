"""The zone reports over stored visits, and answers to logged report requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwellkit.operators import reports
from dwellkit.operators.requests import answer_parsed_requests, parse_requests
from dwellkit.runtime import job_dir, use_utc
from dwellkit.sources.sinks import read_visit_store_with_dates
from dwellkit.sources.tables import read_table

# Defaults of the report arguments: one week of May 2026 and zone 3.
RANGE_START = "2026-05-09 00:00:00"
RANGE_END = "2026-05-16 00:00:00"
REPORT_ZONE = 3


def _visits_zones(spark: SparkSession, tables_dir: str, store: str | None = None):
    """Visits of the table ``visits`` or of a visit store that the jobs filled, and the zones."""
    use_utc(spark)
    visits = read_visit_store_with_dates(spark, store) if store else read_table(spark, tables_dir, "visits")
    return visits, read_table(spark, tables_dir, "zones")


def _with_json(spark: SparkSession, tables_dir: str, job: str, rows: DataFrame,
               value_cols: tuple[str, str], keys: tuple[str, str]) -> DataFrame:
    """Materialize report rows, write their JSON envelope, return the rows."""
    out = job_dir(spark, job, tables_dir)
    rows.write.parquet(f"{out}/rows")
    result = spark.read.parquet(f"{out}/rows")
    reports.envelope(result, value_cols, keys).write.text(f"{out}/json")
    return result


def visits_within(spark: SparkSession, tables_dir: str, start: str = RANGE_START, end: str = RANGE_END,
                  store: str | None = None) -> DataFrame:
    """Stored visits wholly inside the report range."""
    visits, _ = _visits_zones(spark, tables_dir, store)
    return reports.visits_within(visits, start, end)


VISITS_WITHIN_SQL = f"""
SELECT * FROM visits
WHERE entered_at >= TIMESTAMPTZ '{RANGE_START}+00' AND exited_at <= TIMESTAMPTZ '{RANGE_END}+00'"""


def visits_in_zone(spark: SparkSession, tables_dir: str, zone: int = REPORT_ZONE,
                   store: str | None = None) -> DataFrame:
    """Stored visits of the report zone."""
    visits, _ = _visits_zones(spark, tables_dir, store)
    return reports.visits_in_zone(visits, zone)


VISITS_IN_ZONE_SQL = f"SELECT * FROM visits WHERE zone_id = {REPORT_ZONE}"


def visits_with_zone(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Every visit in a known zone with the zone's name and animal."""
    visits, zones = _visits_zones(spark, tables_dir, store)
    return reports.visits_with_zone(visits, zones)


VISITS_WITH_ZONE_SQL = """
SELECT v.*, z.zone_name, z.animal_id FROM visits v JOIN zones z ON v.zone_id = z.zone_id"""


def visit_count_by_zone(spark: SparkSession, tables_dir: str,
                        start: str = RANGE_START, end: str = RANGE_END, store: str | None = None) -> DataFrame:
    """The population report: visits per zone in the range, with its JSON."""
    visits, zones = _visits_zones(spark, tables_dir, store)
    rows = reports.visit_count_by_zone(visits, zones, start, end)
    return _with_json(spark, tables_dir, "visit_count_by_zone", rows, ("zone_name", "visit_count"),
                      reports.COUNT_BY_ZONE_KEYS)


VISIT_COUNT_BY_ZONE_SQL = f"""
SELECT DISTINCT zone_name, visit_count FROM (
  SELECT z.zone_id, z.zone_name, count(*) AS visit_count
  FROM visits v JOIN zones z ON v.zone_id = z.zone_id
  WHERE v.entered_at >= TIMESTAMPTZ '{RANGE_START}+00' AND v.exited_at <= TIMESTAMPTZ '{RANGE_END}+00'
  GROUP BY z.zone_id, z.zone_name)"""


def visit_count_for_zone(spark: SparkSession, tables_dir: str, zone: int = REPORT_ZONE,
                         start: str = RANGE_START, end: str = RANGE_END, store: str | None = None) -> DataFrame:
    """Visits of the report zone in the range: always one row, with its JSON."""
    visits, zones = _visits_zones(spark, tables_dir, store)
    rows = reports.visit_count_for_zone(visits, zones, zone, start, end)
    return _with_json(spark, tables_dir, "visit_count_for_zone", rows, ("zone_name", "visit_count"),
                      reports.COUNT_FOR_ZONE_KEYS)


VISIT_COUNT_FOR_ZONE_SQL = f"""
SELECT max(z.zone_name) AS zone_name, CASE WHEN count(*) > 0 THEN count(*) END AS visit_count
FROM visits v JOIN zones z ON v.zone_id = z.zone_id
WHERE v.zone_id = {REPORT_ZONE}
  AND v.entered_at >= TIMESTAMPTZ '{RANGE_START}+00' AND v.exited_at <= TIMESTAMPTZ '{RANGE_END}+00'"""


def avg_dwell_by_zone(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Mean stored dwell per zone over all history in whole seconds, with its JSON."""
    visits, zones = _visits_zones(spark, tables_dir, store)
    rows = reports.avg_dwell_by_zone(visits, zones)
    return _with_json(spark, tables_dir, "avg_dwell_by_zone", rows, ("zone_name", "avg_dwell_s"),
                      reports.DWELL_KEYS)


AVG_DWELL_BY_ZONE_SQL = """
SELECT zone_name, CAST(trunc(m) AS BIGINT) AS avg_dwell_s FROM (
  SELECT DISTINCT zone_name, m FROM (
    SELECT z.zone_id, z.zone_name, avg(v.dwell_s) AS m
    FROM visits v JOIN zones z ON v.zone_id = z.zone_id
    GROUP BY z.zone_id, z.zone_name))"""


def avg_dwell_for_zone(spark: SparkSession, tables_dir: str, zone: int = REPORT_ZONE,
                       store: str | None = None) -> DataFrame:
    """Mean stored dwell of the report zone: always one row, with its JSON."""
    visits, zones = _visits_zones(spark, tables_dir, store)
    rows = reports.avg_dwell_for_zone(visits, zones, zone)
    return _with_json(spark, tables_dir, "avg_dwell_for_zone", rows, ("zone_name", "avg_dwell_s"),
                      reports.DWELL_KEYS)


AVG_DWELL_FOR_ZONE_SQL = f"""
SELECT max(z.zone_name) AS zone_name, CAST(trunc(avg(v.dwell_s)) AS BIGINT) AS avg_dwell_s
FROM visits v JOIN zones z ON v.zone_id = z.zone_id
WHERE v.zone_id = {REPORT_ZONE}"""


def report_request_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON response for every logged report request.

    The request bodies are parsed once into a table under the job's folder;
    all four endpoints are then answered from it together.
    """
    use_utc(spark)
    out = job_dir(spark, "report_request_answers", tables_dir)
    parse_requests(read_table(spark, tables_dir, "report_requests")).write.parquet(f"{out}/parsed")
    return answer_parsed_requests(
        spark.read.parquet(f"{out}/parsed"),
        read_table(spark, tables_dir, "visits"),
        read_table(spark, tables_dir, "zones"),
    )
