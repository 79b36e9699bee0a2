"""Jobs over raw sniffer ``captures``: the sensors' decoding done in bulk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwellkit.operators import frames, rotation
from dwellkit.runtime import job_dir, use_utc
from dwellkit.sources.sinks import write_lines, written
from dwellkit.sources.tables import read_table


def decode_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Radio header and frame-control fields of every raw capture."""
    return frames.decode_frames(read_table(spark, tables_dir, "captures"))


def _byte(n: int) -> str:
    """DuckDB: byte ``n`` (0-based) of ``frame`` as 0..255, NULL when absent."""
    return f"CASE WHEN octet_length(frame) > {n} THEN ('0x' || substr(hex(frame), {2 * n + 1}, 2))::INTEGER END"


_BYTES = f"""
WITH b AS (
  SELECT zone_id, ts, frame, octet_length(frame) AS frame_len,
    {_byte(0)} AS b0, {_byte(12)} AS b12, {_byte(13)} AS b13, {_byte(37)} AS b37
  FROM captures)"""

_SIGNED_B0 = "(CASE WHEN b0 >= 128 THEN b0 - 256 ELSE b0 END)"
_MAC = "lower(" + " || ':' || ".join(f"substr(hex(frame), {45 + 2 * i}, 2)" for i in range(6)) + ")"

DECODE_FRAMES_SQL = _BYTES + f"""
SELECT zone_id, ts, CAST(frame_len AS INTEGER) AS frame_len,
       CAST({_SIGNED_B0} AS INTEGER) AS rssi,
       CAST(b12 & 3 AS INTEGER) AS version, (b12 >> 2) & 3 AS frame_type, (b12 >> 4) & 15 AS frame_subtype,
       b13 & 1 AS to_ds, (b13 >> 1) & 1 AS from_ds
FROM b"""


def probe_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the captures that are probe requests, unchanged."""
    return frames.probe_requests(read_table(spark, tables_dir, "captures"))


PROBE_REQUESTS_SQL = _BYTES + """
SELECT zone_id, ts, frame FROM b WHERE (b12 & 252) = 64"""



def extract_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probe requests as typed sightings: zone, time, sender address, signal."""
    return frames.extract_sightings(read_table(spark, tables_dir, "captures"))


EXTRACT_SIGHTINGS_SQL = _BYTES + f"""
SELECT zone_id, ts, {_MAC} AS mac, CAST({_SIGNED_B0} AS INTEGER) AS rssi
FROM b WHERE (b12 & 252) = 64 AND frame_len >= 28"""


def probe_ssids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The network name each probe request asks for (NULL when not UTF-8)."""
    return frames.probe_ssids(read_table(spark, tables_dir, "captures"))


def capture_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probe requests as sensor feed lines, also written as plain text."""
    lines = frames.capture_lines(read_table(spark, tables_dir, "captures"))
    out = job_dir(spark, "capture_lines", tables_dir)
    lines.write.parquet(f"{out}/rows")
    result = spark.read.parquet(f"{out}/rows")
    write_lines(result, "line", f"{out}/text")
    return result


CAPTURE_LINES_SQL = _BYTES + f"""
SELECT zone_id, ts, CAST(zone_id AS VARCHAR) || ' ' || {_MAC} || ' ' || CAST({_SIGNED_B0} AS VARCHAR) AS line
FROM b WHERE (b12 & 252) = 64 AND frame_len >= 28"""


def frame_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured frames per zone, hour, frame type and subtype."""
    use_utc(spark)
    return frames.frame_type_mix(read_table(spark, tables_dir, "captures"))


FRAME_TYPE_MIX_SQL = _BYTES + """
SELECT zone_id, timezone('UTC', date_trunc('hour', timezone('UTC', ts))) AS hour,
       (b12 >> 2) & 3 AS frame_type, (b12 >> 4) & 15 AS frame_subtype, count(*) AS frames
FROM b WHERE frame_len >= 13 GROUP BY ALL"""


def ssid_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone, the five network names requested by the most distinct devices."""
    return frames.ssid_popularity(read_table(spark, tables_dir, "captures"), 5)


def rotating_address_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phone behind each address, followed through its address changes. The
    phones and addresses of every zone and day are written as a table."""
    use_utc(spark)
    traces = read_table(spark, tables_dir, "probe_traces")
    found = rotation.phones(traces)
    written(rotation.phones_by_zone(traces, found), job_dir(spark, "phones_by_zone", tables_dir))
    return found
