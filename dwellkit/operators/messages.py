"""Finished-visit messages: the JSON a session processor posts to the store.

A message is a flat JSON object. Bodies are parsed into Spark's VARIANT
type, so the JSON type of each field (string, integer, number) can be
checked on the JVM without a Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellkit.functions.text import json_object
from dwellkit.functions.ids import visit_id
from dwellkit.functions.times import parse_text, to_text

# Field names of a visit message, as posted by the session processor.
ZONE_FIELD = "idRecinto"
MAC_FIELD = "mac"
ENTERED_FIELD = "momentoChegada"
EXITED_FIELD = "momentoSaida"
DWELL_FIELD = "tempoPermanencia"

_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_NUMERIC = _INTEGRAL + ("FLOAT", "DOUBLE")
MAX_MAC_LENGTH = 45


def visits_to_messages(visits: DataFrame) -> DataFrame:
    """visit_id and the message for each visit; NULLs are written as null."""
    body = F.struct(
        F.col("zone_id").alias(ZONE_FIELD),
        F.col("mac").alias(MAC_FIELD),
        to_text(F.col("entered_at")).alias(ENTERED_FIELD),
        to_text(F.col("exited_at")).alias(EXITED_FIELD),
        F.col("dwell_s").alias(DWELL_FIELD),
    )
    return visits.select("visit_id", F.to_json(body, {"ignoreNullFields": "false"}).alias("message"))


def _kind(name: str) -> Column:
    return F.expr(f"schema_of_variant(variant_get(_v, '$.{name}', 'variant'))")


def _get(name: str, type_: str) -> Column:
    return F.expr(f"try_variant_get(_v, '$.{name}', '{type_}')")


def parse_messages(messages: DataFrame, body_col: str = "body") -> DataFrame:
    """Typed visit fields and a validity flag (with a reason when invalid).

    Valid: a JSON object whose ``mac`` is a non-empty string, both times are
    ``yyyy-MM-dd HH:mm:ss`` strings, the zone is an integer or a string of
    digits and the dwell is a number. Extra fields are ignored.
    """
    staged = messages.select("*", json_object(body_col).alias("_v"))
    zone_kind, zone_text = _kind(ZONE_FIELD), _get(ZONE_FIELD, "string")
    zone = (
        F.when(zone_kind.isin(*_INTEGRAL), _get(ZONE_FIELD, "int"))
        .when((zone_kind == "STRING") & zone_text.rlike(r"\A[0-9]+\z"), zone_text.try_cast("int"))
    )
    mac = F.when(_kind(MAC_FIELD) == "STRING", _get(MAC_FIELD, "string"))
    entered = F.when(_kind(ENTERED_FIELD) == "STRING", parse_text(_get(ENTERED_FIELD, "string")))
    exited = F.when(_kind(EXITED_FIELD) == "STRING", parse_text(_get(EXITED_FIELD, "string")))
    dwell_kind = _kind(DWELL_FIELD)
    dwell = F.when(dwell_kind.isin(*_NUMERIC) | dwell_kind.startswith("DECIMAL"), _get(DWELL_FIELD, "double"))
    typed = staged.select(
        *messages.columns,
        F.coalesce(F.expr("schema_of_variant(_v)").startswith("OBJECT"), F.lit(False)).alias("_obj"),
        zone.alias("_zone"), mac.alias("_mac"), entered.alias("_in"), exited.alias("_out"), dwell.alias("_dwell"),
    )
    reason = (
        F.when(~F.col("_obj"), "not_json_object")
        .when(F.col("_zone").isNull(), "bad_zone")
        .when(F.col("_mac").isNull() | (F.length("_mac") == 0), "bad_mac")
        .when(F.col("_in").isNull() | F.col("_out").isNull(), "bad_time")
        .when(F.col("_dwell").isNull(), "bad_dwell")
    )
    return typed.select(*messages.columns, "_zone", "_mac", "_in", "_out", "_dwell", reason.alias("reason"))


def messages_to_visits(messages: DataFrame, body_col: str = "body") -> DataFrame:
    """Each message with its typed fields, NULL when invalid, and ``valid``."""
    parsed = parse_messages(messages, body_col)
    ok = F.col("reason").isNull()
    return parsed.select(
        *messages.columns,
        F.when(ok, F.col("_zone")).alias("zone_id"),
        F.when(ok, F.col("_mac")).alias("mac"),
        F.when(ok, F.col("_in")).alias("entered_at"),
        F.when(ok, F.col("_out")).alias("exited_at"),
        F.when(ok, F.col("_dwell")).alias("dwell_s"),
        ok.alias("valid"),
    )


def validate_for_store(messages: DataFrame, zones: DataFrame) -> DataFrame:
    """Messages with the stricter store rules: known zone, mac of 1-45 characters.

    Adds ``reason`` (NULL when storable) and the typed fields.
    """
    parsed = parse_messages(messages)
    known = zones.select(F.col("zone_id").alias("_known")).distinct()
    joined = parsed.join(known, parsed["_zone"] == known["_known"], "left")
    reason = (
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.char_length("_mac") > MAX_MAC_LENGTH, "mac_too_long")
        .when(F.col("_known").isNull(), "unknown_zone")
    )
    return joined.select(*messages.columns, "_zone", "_mac", "_in", "_out", "_dwell", reason.alias("reason"))


def first_copies(valid: DataFrame) -> DataFrame:
    """One visit per (zone, mac, entry): the copy received first, ties by body.

    An aggregation with ``min`` over a struct, so a message repeated any
    number of times reduces map-side instead of filling one task.
    """
    first = F.min(F.struct("received_at", "body", "_out", "_dwell"))
    agg = valid.groupBy("_zone", "_mac", "_in").agg(first.alias("_f"))
    return agg.select(
        visit_id(F.col("_zone"), F.col("_mac"), F.col("_in")).alias("visit_id"),
        F.col("_zone").alias("zone_id"), F.col("_mac").alias("mac"), F.col("_in").alias("entered_at"),
        F.col("_f._out").alias("exited_at"), F.col("_f._dwell").alias("dwell_s"),
    )
