"""Jobs over the raw sensor feed (``sensor_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellkit.operators.lines import parse_lines
from dwellkit.runtime import job_dir
from dwellkit.sources.sinks import written
from dwellkit.sources.tables import read_table


def parse_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse feed lines into zone, device and RSSI, flagging unreadable lines.

    All rows are written once: ``accepted=true`` holds typed sightings (arrival
    time standing in for capture time, which the lines do not carry) and
    ``accepted=false`` the rejected lines with their arrival time.
    """
    parsed = parse_lines(read_table(spark, tables_dir, "sensor_lines")).withColumn("ts", F.col("received_at"))
    return written(parsed, f"{job_dir(spark, 'parse_sightings', tables_dir)}/lines", "accepted").drop("ts")


PARSE_SIGHTINGS_SQL = r"""
WITH t AS (
  SELECT received_at, line, string_split(line, ' ') AS tok FROM sensor_lines),
p AS (
  SELECT received_at, line,
    CASE WHEN len(tok) >= 3 AND regexp_full_match(tok[1], '[0-9]+') THEN TRY_CAST(tok[1] AS INTEGER) END AS z,
    CASE WHEN len(tok) >= 3 AND length(tok[2]) > 0 THEN tok[2] END AS m,
    CASE WHEN len(tok) >= 3 AND regexp_full_match(regexp_replace(tok[3], '\s+$', ''), '[+-]?[0-9]+')
         THEN TRY_CAST(regexp_replace(tok[3], '\s+$', '') AS INTEGER) END AS r
  FROM t)
SELECT received_at, line,
  CASE WHEN z IS NOT NULL AND m IS NOT NULL AND r IS NOT NULL THEN z END AS zone_id,
  CASE WHEN z IS NOT NULL AND m IS NOT NULL AND r IS NOT NULL THEN m END AS mac,
  CASE WHEN z IS NOT NULL AND m IS NOT NULL AND r IS NOT NULL THEN r END AS rssi,
  (z IS NOT NULL AND m IS NOT NULL AND r IS NOT NULL) AS accepted
FROM p"""
