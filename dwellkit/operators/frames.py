"""Raw 802.11 captures to sightings: what the sensors do, in bulk."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwellkit.functions import frames as fr


def decode_frames(captures: DataFrame) -> DataFrame:
    """Radio header and frame-control fields of every capture."""
    f = F.col("frame")
    return captures.select(
        "zone_id", "ts",
        fr.frame_len(f).alias("frame_len"),
        fr.signed_byte(f, fr.RSSI_OFFSET).alias("rssi"),
        fr.version(f).alias("version"),
        fr.frame_type(f).alias("frame_type"),
        fr.frame_subtype(f).alias("frame_subtype"),
        fr.to_ds(f).alias("to_ds"),
        fr.from_ds(f).alias("from_ds"),
    )


def probe_requests(captures: DataFrame) -> DataFrame:
    """Captures that are probe requests (type 0, subtype 4), unchanged."""
    return captures.where(fr.is_probe_request(F.col("frame")))


def extract_sightings(captures: DataFrame) -> DataFrame:
    """Probe requests long enough to hold the sender, as typed sightings."""
    f = F.col("frame")
    kept = probe_requests(captures).where(fr.frame_len(f) >= fr.SENDER_OFFSET + 6)
    return kept.select(
        "zone_id", "ts",
        fr.format_mac(f).alias("mac"),
        fr.signed_byte(f, fr.RSSI_OFFSET).alias("rssi"),
    )


def timed_sightings(captures: DataFrame) -> DataFrame:
    """Every capture with its zone and time; sender and signal are NULL unless
    it is a sighting (see ``extract_sightings``)."""
    f = F.col("frame")
    heard = fr.is_probe_request(f) & (fr.frame_len(f) >= fr.SENDER_OFFSET + 6)
    return captures.select(
        "zone_id", "ts",
        F.when(heard, fr.format_mac(f)).alias("mac"),
        F.when(heard, fr.signed_byte(f, fr.RSSI_OFFSET)).alias("rssi"),
    )


def capture_lines(captures: DataFrame) -> DataFrame:
    """Probe requests as the feed lines a sensor would publish."""
    s = extract_sightings(captures)
    return s.select(
        "zone_id", "ts",
        F.concat_ws(" ", F.col("zone_id").cast("string"), "mac", F.col("rssi").cast("string")).alias("line"),
    )


def probe_ssids(captures: DataFrame) -> DataFrame:
    """The network name each probe request asks for."""
    f = F.col("frame")
    kept = probe_requests(captures).where(fr.frame_len(f) >= fr.SSID_OFFSET)
    return kept.select(
        "zone_id", "ts",
        fr.format_mac(f).alias("mac"),
        fr.ssid_length(f).alias("ssid_length"),
        fr.ssid(f).alias("ssid"),
    )


def frame_type_mix(captures: DataFrame) -> DataFrame:
    """Frames per zone, hour, type and subtype."""
    f = F.col("frame")
    rows = captures.where(fr.frame_len(f) >= fr.FRAME_CONTROL_OFFSET + 1).select(
        "zone_id",
        F.date_trunc("hour", "ts").alias("hour"),
        fr.frame_type(f).alias("frame_type"),
        fr.frame_subtype(f).alias("frame_subtype"),
    )
    return rows.groupBy("zone_id", "hour", "frame_type", "frame_subtype").agg(
        F.count(F.lit(1)).alias("frames")
    )


def ssid_popularity(captures: DataFrame, top: int = 5, slices: int = 64) -> DataFrame:
    """Per zone, the ``top`` network names requested by the most devices.

    Distinct (zone, SSID, device) triples are counted per (zone, SSID) -- a
    two-level aggregation with no collection of device lists -- and only the
    per-zone ranking runs over the (small) per-SSID table.
    """
    names = probe_ssids(captures).where(F.col("ssid").isNotNull() & (F.length("ssid") > 0))
    per_ssid = (
        names.select("zone_id", "ssid", "mac").distinct()
        .groupBy("zone_id", "ssid").agg(F.count(F.lit(1)).alias("devices"))
    )
    order = (F.col("devices").desc(), F.col("ssid").cast("binary"))
    # Rank in two levels: the top entries of each hashed slice of a zone's
    # SSIDs, then the zone's top among those few, so a zone with a huge
    # number of SSIDs never lands in one task.
    sliced = per_ssid.withColumn("_slice", F.pmod(F.xxhash64("ssid"), F.lit(slices)))
    w_slice = Window.partitionBy("zone_id", "_slice").orderBy(*order)
    heads = sliced.select("*", F.row_number().over(w_slice).alias("_r")).where(F.col("_r") <= top)
    w_zone = Window.partitionBy("zone_id").orderBy(*order)
    ranked = heads.select("zone_id", "ssid", "devices", F.row_number().over(w_zone).alias("position"))
    return ranked.where(F.col("position") <= top).select("zone_id", "position", "ssid", "devices")
