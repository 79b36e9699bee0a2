"""Jobs that keep the visit store right: one store for visits of every origin,
nightly corrections, visits that another zone overheard, and the erasure of devices."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellkit.operators.corrections import corrected, on_time, visit_corrections, windows_by_arrival
from dwellkit.operators.erasure import names_device, read_addresses
from dwellkit.operators.merging import checked_visits, merged_visits
from dwellkit.operators.messages import first_copies, validate_for_store
from dwellkit.operators.spill import spill_sources, visits_with_signal
from dwellkit.operators.visits import visits_from_sightings
from dwellkit.plans.messages import VISIT_MESSAGE_INGEST_SQL
from dwellkit.plans.sightings import VISITS_BACKFILL_SQL, _sessions_sql, _ts
from dwellkit.runtime import job_dir, use_utc
from dwellkit.sources.sinks import append_new_visits, current_store, read_visit_store, replace_visits, store_exists, written
from dwellkit.sources.tables import read_table


def visit_store_merge(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Unite stored visits, posted messages and visits rebuilt from sightings in
    the store that reports read, each visit once with its true dwell.

    Rows that cannot enter are quarantined with their source and a reason. The
    store (``store`` if given) is replaced in one step, and left alone if it
    holds just these visits already.
    """
    use_utc(spark)
    zones = read_table(spark, tables_dir, "zones")
    messages = validate_for_store(read_table(spark, tables_dir, "visit_messages"), zones)
    sources = {
        "visits": read_table(spark, tables_dir, "visits"),
        "messages": first_copies(messages.where(F.col("reason").isNull())),
        "sightings": visits_from_sightings(read_table(spark, tables_dir, "sightings")),
    }
    out = job_dir(spark, "visit_store_merge", tables_dir)
    # Written once; the refused rows are the quarantine.
    checked = written(checked_visits(sources, zones), f"{out}/checked", "accepted")
    merged = written(merged_visits(checked.where("accepted")), f"{out}/merged")
    replace_visits(spark, merged, store or job_dir(spark, "merged_visit_store", tables_dir, fresh=False))
    return merged


VISIT_STORE_MERGE_SQL = f"""
WITH every AS (
  SELECT zone_id, mac, entered_at, exited_at FROM visits
  UNION ALL SELECT zone_id, mac, entered_at, exited_at FROM ({VISIT_MESSAGE_INGEST_SQL})
  UNION ALL SELECT zone_id, mac, entered_at, exited_at FROM ({VISITS_BACKFILL_SQL})),
merged AS (
  SELECT zone_id, mac, entered_at, max(exited_at) AS exited_at, count(*) AS copies FROM every
  WHERE zone_id IN (SELECT zone_id FROM zones) AND length(mac) <= 45
    AND entered_at IS NOT NULL AND exited_at IS NOT NULL
  GROUP BY zone_id, mac, entered_at)
SELECT sha256(concat_ws('|', CAST(zone_id AS VARCHAR), mac, CAST(epoch_us(entered_at) AS VARCHAR))) AS visit_id,
       zone_id, mac, entered_at, exited_at, (epoch_us(exited_at) - epoch_us(entered_at)) / 1e6 AS dwell_s, copies
FROM merged"""


def late_visit_corrections(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """What late sightings change in the visits that a live job stored, applied
    to its store.

    Without ``store``, a store of the visits that sightings on time give stands
    in for the live job's. The corrected visits replace it in one step; a second
    run changes nothing.
    """
    use_utc(spark)
    sightings = read_table(spark, tables_dir, "sightings")
    out = job_dir(spark, "late_visit_corrections", tables_dir)
    windows = written(windows_by_arrival(sightings), f"{out}/windows")
    corrections = written(visit_corrections(windows), f"{out}/corrections")

    store = store or job_dir(spark, "live_visit_store", tables_dir, fresh=False)
    if not store_exists(spark, store):
        append_new_visits(spark, visits_from_sightings(sightings.where(on_time())), store)
    replace_visits(spark, written(corrected(read_visit_store(spark, store), corrections), f"{out}/corrected"), store)
    return corrections


_LIVE_SQL = VISITS_BACKFILL_SQL.replace(
    "FROM sightings", "FROM (SELECT * FROM sightings WHERE epoch_us(received_at) - epoch_us(ts) <= 10000000)")

LATE_VISIT_CORRECTIONS_SQL = f"""
WITH live AS ({_LIVE_SQL}), history AS ({VISITS_BACKFILL_SQL})
SELECT zone_id, mac, entered_at,
       CASE WHEN l.exited_at IS NULL THEN 'add' WHEN h.exited_at IS NULL THEN 'remove' ELSE 'update' END AS change,
       l.exited_at AS live_exited_at, h.exited_at AS true_exited_at
FROM live l FULL JOIN history h USING (zone_id, mac, entered_at)
WHERE l.exited_at IS DISTINCT FROM h.exited_at"""


def fence_spill_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every visit, with the zone it was overheard from if the device was really
    next door. The other visits are written as a table for visitor counts."""
    use_utc(spark)
    out = job_dir(spark, "fence_spill_visits", tables_dir)
    visits = written(visits_with_signal(read_table(spark, tables_dir, "sightings")), f"{out}/visits")
    found = spill_sources(visits).withColumn("spill", F.col("spill_from").isNotNull())
    # Written once: ``spill=false`` holds the visits to count.
    return written(found, f"{out}/checked", "spill").drop("spill")


FENCE_SPILL_VISITS_SQL = "WITH" + _sessions_sql().replace(
    "avg(rssi) AS avg_rssi", "sum(rssi) AS total, avg(rssi) AS avg_rssi").replace(
    "SELECT zone_id, mac, ws + 10000000 AS te", "SELECT zone_id, mac, total, n_sightings, ws + 10000000 AS te").replace(
    "count(*) AS n_windows", "count(*) AS n_windows, sum(total) / sum(n_sightings) AS mean_rssi") + f""",
v AS (SELECT * FROM sessions WHERE n_windows >= 2),
w AS (
  SELECT v.zone_id, v.mac, v.en, arg_max(o.zone_id, (o.mean_rssi, -o.zone_id)) AS spill_from
  FROM v JOIN v o ON v.mac = o.mac AND v.zone_id <> o.zone_id AND o.mean_rssi > v.mean_rssi
    AND 2 * (least(v.ex, o.ex) - greatest(v.en, o.en)) >= v.ex - v.en
  GROUP BY v.zone_id, v.mac, v.en)
SELECT v.zone_id, v.mac, {_ts('v.en')} AS entered_at, {_ts('v.ex')} AS exited_at, v.mean_rssi, w.spill_from
FROM v LEFT JOIN w USING (zone_id, mac, en)"""


#: Tables that hold device addresses.
DEVICE_TABLES = ("sightings", "sensor_lines", "captures", "visits", "visit_messages", "probe_traces")
#: Example of a list of requests: one phone, and all addresses with the same end.
EXAMPLE_REQUESTS = ("a6:ff:0c:11:7f:02", "*:*:*:*:*:05")


def device_erasure(spark: SparkSession, tables_dir: str, addresses: str | Iterable[str] = EXAMPLE_REQUESTS,
                   store: str | None = None, out: str | None = None) -> DataFrame:
    """Erase all that is stored about the phones of people who ask for it.

    The rows that remain of each table are written to ``out``, which then is a
    directory of tables like ``tables_dir``; replace the old one with it. The devices
    leave the visit store too (``store``, or the one that ``visit_store_merge`` fills),
    in one step. Its earlier versions still hold them until you remove the folder's
    older ``_versions``. Returns how many rows each table had and lost.
    """
    use_utc(spark)
    listed = read_addresses(addresses)
    out = out or job_dir(spark, "device_erasure", tables_dir)
    counts = []
    for name in DEVICE_TABLES:
        rows = read_table(spark, tables_dir, name)
        kept = written(rows.where(~names_device(rows, listed)), f"{out}/{name}.parquet")
        before = rows.count()
        counts.append((name, before, before - kept.count()))

    store = store or job_dir(spark, "merged_visit_store", tables_dir, fresh=False)
    if store_exists(spark, store):
        visits = read_visit_store(spark, store)
        replace_visits(spark, written(visits.where(~names_device(visits, listed)), f"{out}/_visit_store"), store)
    return spark.createDataFrame(counts, "table_name string, rows_before bigint, rows_erased bigint")


_LISTED_SQL = "'a6:ff:0c:11:7f:02|([0-9a-f]{2}:){5}05'"
_SENDER_SQL = "CASE WHEN octet_length(frame) >= 28 THEN regexp_replace(lower(substr(hex(frame), 45, 12)), '(..)(..)(..)(..)(..)(..)', '\\1:\\2:\\3:\\4:\\5:\\6') END"

DEVICE_ERASURE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows_before, count(*) FILTER (regexp_matches(lower({text}), {_LISTED_SQL})) AS rows_erased FROM {name}"
    for name, text in {
        "sightings": "mac", "sensor_lines": "line", "captures": _SENDER_SQL, "visits": "mac", "visit_messages": "body",
        "probe_traces": "concat_ws(' ', mac, ssid)"}.items())
