"""Declared schemas of the stored tables and readers for them.

Every table is read with its declared schema, so nothing is inferred and a
stream over the same folder sees the same types as a batch read. Tables live
as ``<name>.parquet`` (a file or a folder of part files) under one directory.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SIGHTINGS = T.StructType([
    T.StructField("zone_id", T.IntegerType()),
    T.StructField("mac", T.StringType()),
    T.StructField("rssi", T.IntegerType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

SENSOR_LINES = T.StructType([
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

CAPTURES = T.StructType([
    T.StructField("zone_id", T.IntegerType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("frame", T.BinaryType()),
])

VISITS = T.StructType([
    T.StructField("visit_id", T.LongType()),
    T.StructField("zone_id", T.IntegerType()),
    T.StructField("mac", T.StringType()),
    T.StructField("entered_at", T.TimestampType()),
    T.StructField("exited_at", T.TimestampType()),
    T.StructField("dwell_s", T.DoubleType()),
])

VISIT_MESSAGES = T.StructType([
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

REPORT_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

PROBE_TRACES = T.StructType([
    T.StructField("zone_id", T.IntegerType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("mac", T.StringType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("elements", T.ArrayType(T.IntegerType())),
    T.StructField("ssid", T.StringType()),
])

ZONES = T.StructType([
    T.StructField("zone_id", T.IntegerType()),
    T.StructField("zone_name", T.StringType()),
    T.StructField("animal_id", T.IntegerType()),
])

ANIMALS = T.StructType([
    T.StructField("animal_id", T.IntegerType()),
    T.StructField("breed", T.StringType()),
])

EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

NATION = T.StructType([
    T.StructField("n_nationkey", T.IntegerType()),
    T.StructField("n_name", T.StringType()),
    T.StructField("n_regionkey", T.IntegerType()),
])

# Visits as the pipeline produces them: the key is a hash, not a counter.
DERIVED_VISITS = T.StructType([
    T.StructField("visit_id", T.StringType()),
    T.StructField("zone_id", T.IntegerType()),
    T.StructField("mac", T.StringType()),
    T.StructField("entered_at", T.TimestampType()),
    T.StructField("exited_at", T.TimestampType()),
    T.StructField("dwell_s", T.DoubleType()),
])

# Closed 10-second windows as the window-statistics table stores them.
WINDOW_STATS = T.StructType([
    T.StructField("zone_id", T.IntegerType()),
    T.StructField("mac", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("avg_rssi", T.DoubleType()),
    T.StructField("n_sightings", T.LongType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "sightings": SIGHTINGS,
    "sensor_lines": SENSOR_LINES,
    "captures": CAPTURES,
    "visits": VISITS,
    "visit_messages": VISIT_MESSAGES,
    "report_requests": REPORT_REQUESTS,
    "probe_traces": PROBE_TRACES,
    "zones": ZONES,
    "animals": ANIMALS,
    "events": EVENTS,
    "nation": NATION,
}


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` under ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch scan of one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files at ``path`` (a folder, a glob or one file).

    A file source watches a folder for new files. A single file is turned
    into a glob that matches only it, because the file source needs a
    pattern or folder rather than a plain file path.
    """
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if store.exists(where) and store.getFileStatus(where).isFile():
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_table_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Stream one stored table with its declared schema."""
    return read_stream(spark, table_path(tables_dir, name), SCHEMAS[name])


def read_text_feed(spark: SparkSession, path: str, stream: bool = True) -> DataFrame:
    """Feed lines from plain-text files, one sighting line per text line.

    The lines carry no time of their own, so the arrival time is the file's
    modification time (the moment the collector wrote it). Returns the
    ``sensor_lines`` columns: ``received_at``, ``line``.
    """
    reader = spark.readStream if stream else spark.read
    df = reader.format("text").load(path)
    return df.select(F.col("_metadata.file_modification_time").alias("received_at"), F.col("value").alias("line"))


def read_kafka_feed(spark: SparkSession, servers: str, topic: str, **options: str) -> DataFrame:
    """Feed lines from a Kafka topic (needs Spark's Kafka connector).

    The record timestamp is the arrival time and the value is the line.
    Extra ``options`` go to the Kafka source (for example
    ``startingOffsets``).
    """
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load().select(F.col("timestamp").alias("received_at"),
                                F.col("value").cast("string").alias("line"))
