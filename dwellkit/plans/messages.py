"""Jobs for finished-visit messages: export, parsing and ingest to the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellkit.operators.messages import (
    first_copies,
    messages_to_visits,
    validate_for_store,
    visits_to_messages,
)
from dwellkit.runtime import job_dir, use_utc
from dwellkit.sources.sinks import append_new_visits, read_visit_store, write_lines, written
from dwellkit.sources.tables import read_table


def visits_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored visit as the message a session processor posts, as JSON lines."""
    use_utc(spark)
    messages = visits_to_messages(read_table(spark, tables_dir, "visits"))
    out = job_dir(spark, "visits_to_json", tables_dir)
    messages.write.parquet(f"{out}/rows")
    result = spark.read.parquet(f"{out}/rows")
    write_lines(result, "message", f"{out}/jsonl")
    return result


def visits_from_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posted messages parsed into typed visit fields. They are written once, with
    the unreadable ones apart under ``valid=false``."""
    use_utc(spark)
    parsed = messages_to_visits(read_table(spark, tables_dir, "visit_messages"))
    return written(parsed, f"{job_dir(spark, 'visits_from_json', tables_dir)}/messages", "valid")


VISITS_FROM_JSON_SQL = r"""
WITH m AS (
  SELECT received_at, body, TRY_CAST(trim(body) AS JSON) AS j FROM visit_messages),
f AS (
  SELECT received_at, body,
    CASE WHEN json_type(j) = 'OBJECT' THEN
      CASE WHEN json_type(j, '$.idRecinto') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.idRecinto' AS INTEGER)
           WHEN json_type(j, '$.idRecinto') = 'VARCHAR' AND regexp_full_match(j->>'$.idRecinto', '[0-9]+')
             THEN TRY_CAST(j->>'$.idRecinto' AS INTEGER) END END AS z,
    CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.mac') = 'VARCHAR' AND length(j->>'$.mac') > 0
         THEN j->>'$.mac' END AS m,
    CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.momentoChegada') = 'VARCHAR'
          AND regexp_full_match(j->>'$.momentoChegada', '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN TRY_CAST(TRY_STRPTIME(j->>'$.momentoChegada', '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS t_in,
    CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.momentoSaida') = 'VARCHAR'
          AND regexp_full_match(j->>'$.momentoSaida', '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN TRY_CAST(TRY_STRPTIME(j->>'$.momentoSaida', '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS t_out,
    CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.tempoPermanencia') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN TRY_CAST(j->>'$.tempoPermanencia' AS DOUBLE) END AS d
  FROM m),
v AS (
  SELECT *, (z IS NOT NULL AND m IS NOT NULL AND t_in IS NOT NULL AND t_out IS NOT NULL AND d IS NOT NULL) AS ok
  FROM f)
SELECT received_at, body,
  CASE WHEN ok THEN z END AS zone_id, CASE WHEN ok THEN m END AS mac,
  CASE WHEN ok THEN timezone('UTC', t_in) END AS entered_at, CASE WHEN ok THEN timezone('UTC', t_out) END AS exited_at,
  CASE WHEN ok THEN d END AS dwell_s, ok AS valid
FROM v"""


def visit_message_ingest(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Validate posted messages and store each distinct finished visit once.

    Invalid messages go to a quarantine table with a reason. Valid ones are
    reduced to the first copy per (zone, device, entry) and appended to the
    visit store (``store`` if given), skipping ids it already holds, so a
    re-run adds nothing.
    """
    use_utc(spark)
    checked = validate_for_store(read_table(spark, tables_dir, "visit_messages"),
                                 read_table(spark, tables_dir, "zones"))
    out = job_dir(spark, "visit_message_ingest", tables_dir)
    checked.write.parquet(f"{out}/checked")
    staged = spark.read.parquet(f"{out}/checked")
    staged.where(F.col("reason").isNotNull()).select("received_at", "body", "reason").write.parquet(
        f"{out}/quarantine"
    )
    visits = first_copies(staged.where(F.col("reason").isNull()))
    visits.write.parquet(f"{out}/visits")
    result = spark.read.parquet(f"{out}/visits")
    append_new_visits(spark, result, store or job_dir(spark, "message_visit_store", tables_dir, fresh=False))
    return result


VISIT_MESSAGE_INGEST_SQL = """
WITH p AS (""" + VISITS_FROM_JSON_SQL.replace("\n", "\n  ") + """),
k AS (
  SELECT p.* FROM p JOIN zones z ON p.zone_id = z.zone_id WHERE p.valid AND length(p.mac) <= 45),
r AS (
  SELECT *, row_number() OVER (PARTITION BY zone_id, mac, entered_at ORDER BY received_at, body) AS rn FROM k)
SELECT sha256(concat_ws('|', CAST(zone_id AS VARCHAR), mac, CAST(epoch_us(entered_at) AS VARCHAR))) AS visit_id,
       zone_id, mac, entered_at, exited_at, dwell_s
FROM r WHERE rn = 1"""


def stored_message_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the message visit store holds for this input directory."""
    return read_visit_store(spark, job_dir(spark, "message_visit_store", tables_dir, fresh=False))
