"""Streaming jobs over a directory of tables, run to the end of the input.

Each job streams a table with its declared schema into checkpointed sinks
under a fresh folder of the checkpoint root, runs with an ``availableNow``
trigger (all input available now, in as many micro-batches as the source
gives), saves the queries' progress metrics (including rows dropped behind
the watermark) and returns the sink's content.

With ``folder``, a job keeps its sinks and checkpoints there and goes on where
its last run on that folder stopped, without losing or repeating rows. With
``follow`` it waits for further input until it is stopped.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellkit.operators import reports
from dwellkit.plans.reports import RANGE_END, RANGE_START
from dwellkit.runtime import job_dir, use_utc
from dwellkit.sources.sinks import read_visit_store, read_visit_store_with_dates, store_exists, written
from dwellkit.sources.tables import DERIVED_VISITS, read_table, read_table_stream
from dwellkit.streaming import jobs


def _run(spark: SparkSession, out: str, queries: dict, on_batch=None) -> None:
    """Run queries to their end; counts are saved whenever a batch has ended."""
    def save() -> None:
        jobs.save_metrics(spark, f"{out}/_metrics", queries)
        if on_batch:
            on_batch()

    jobs.run_to_end(*queries.values(), on_batch=save)


def window_stats_stream(spark: SparkSession, tables_dir: str, folder: str | None = None,
                        follow: bool = False) -> DataFrame:
    """Raw feed lines to a replayable table of closed 10-second window statistics."""
    use_utc(spark)
    out = folder or job_dir(spark, "window_stats_stream", tables_dir)
    _run(spark, out, jobs.window_stats_query(
        read_table_stream(spark, tables_dir, "sensor_lines"), out, available_now=not follow))
    return spark.read.parquet(f"{out}/window_stats")


def visits_stream(spark: SparkSession, tables_dir: str, folder: str | None = None,
                  follow: bool = False) -> DataFrame:
    """Raw feed lines in, one stored row per finished visit out."""
    use_utc(spark)
    out = folder or job_dir(spark, "visits_stream", tables_dir)
    _run(spark, out, jobs.visits_from_lines_query(
        read_table_stream(spark, tables_dir, "sensor_lines"), out, available_now=not follow))
    return read_visit_store(spark, f"{out}/visit_store")


def sightings_visits_stream(spark: SparkSession, tables_dir: str, folder: str | None = None,
                            follow: bool = False) -> DataFrame:
    """Typed sightings in, visits by capture time out, late rows bounded by a watermark."""
    use_utc(spark)
    out = folder or job_dir(spark, "sightings_visits_stream", tables_dir)
    _run(spark, out, jobs.visits_from_sightings_query(
        read_table_stream(spark, tables_dir, "sightings"), out, available_now=not follow))
    return read_visit_store(spark, f"{out}/visit_store")


def window_stats_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The session stage on its own: stored window statistics, read as a stream, to visits."""
    use_utc(spark)
    out = job_dir(spark, "window_stats_visits", tables_dir)
    _run(spark, f"{out}/stats", jobs.window_stats_query(read_table_stream(spark, tables_dir, "sensor_lines"),
                                                        f"{out}/stats"))
    stats = jobs.read_window_stats_stream(spark, f"{out}/stats/window_stats")
    _run(spark, f"{out}/sessions", jobs.visits_from_window_stats_query(stats, f"{out}/sessions"))
    return read_visit_store(spark, f"{out}/sessions/visit_store")


def visit_message_stream(spark: SparkSession, tables_dir: str, folder: str | None = None,
                         follow: bool = False) -> DataFrame:
    """Posted messages in, each finished visit stored once, bad messages quarantined."""
    use_utc(spark)
    out = folder or job_dir(spark, "visit_message_stream", tables_dir)
    queries = jobs.message_ingest_query(read_table_stream(spark, tables_dir, "visit_messages"),
                                        read_table(spark, tables_dir, "zones"), out, available_now=not follow)
    _run(spark, out, queries)
    return read_visit_store(spark, f"{out}/visit_store")


def zone_counts_stream(spark: SparkSession, tables_dir: str, folder: str | None = None,
                       follow: bool = False) -> DataFrame:
    """Live visits and total dwell per zone and day as visits are stored."""
    use_utc(spark)
    out = folder or job_dir(spark, "zone_counts_stream", tables_dir)
    _run(spark, out, jobs.zone_counts_query(
        read_table_stream(spark, tables_dir, "visits"), out, available_now=not follow))
    return jobs.latest_counts(spark, out)


def capture_lines_stream(spark: SparkSession, tables_dir: str, folder: str | None = None,
                         follow: bool = False) -> DataFrame:
    """Raw captures decoded continuously into sensor feed lines."""
    use_utc(spark)
    out = folder or job_dir(spark, "capture_lines_stream", tables_dir)
    _run(spark, out, jobs.capture_lines_query(
        read_table_stream(spark, tables_dir, "captures"), out, available_now=not follow))
    return spark.read.parquet(f"{out}/lines")


def live_presence_stream(spark: SparkSession, tables_dir: str, folder: str | None = None,
                         follow: bool = False) -> DataFrame:
    """The live list of devices present per zone, with entry time and seconds left.

    Closed windows from the sightings stream go to a table, which a second query
    follows to keep the list. The result is the list as of the last time that
    any device was found present; while the job runs, ``live_presence`` reads it
    after every batch.
    """
    use_utc(spark)
    out = folder or job_dir(spark, "live_presence_stream", tables_dir)
    windows = jobs.window_stats_from_sightings_query(read_table_stream(spark, tables_dir, "sightings"), f"{out}/stats", available_now=not follow)
    if not follow:
        _run(spark, f"{out}/stats", windows)
    present = jobs.presence_query(jobs.read_window_stats_stream(spark, f"{out}/stats/window_stats"), out, available_now=not follow)
    _run(spark, out, windows | present if follow else present)
    return jobs.live_presence(spark, out)


def capture_visits_stream(spark: SparkSession, tables_dir: str, folder: str | None = None,
                          follow: bool = False) -> DataFrame:
    """Raw sniffer captures in, stored visits out, continuously and by capture time."""
    use_utc(spark)
    out = folder or job_dir(spark, "capture_visits_stream", tables_dir)
    _run(spark, out, jobs.visits_from_captures_query(
        read_table_stream(spark, tables_dir, "captures"), out, available_now=not follow))
    return read_visit_store(spark, f"{out}/visit_store")


def feed_to_reports_stream(spark: SparkSession, tables_dir: str, folder: str | None = None, follow: bool = False,
                           start: str = RANGE_START, end: str = RANGE_END, zone: int | None = None,
                           store: str | None = None, refresh_s: float = 60.0) -> DataFrame:
    """The whole system as one lasting job: feed lines in, finished visits stored,
    and both zone reports answered from that store.

    Lines are read once into a landing table, which keeps rejected ones apart;
    visits are made from there and added to ``store`` (by default in the job's folder).
    The reports cover visits that ended 90 seconds or more before the last
    line, as later ones may go on. They are also written as JSON, anew
    every ``refresh_s`` seconds while the job follows its input.
    """
    use_utc(spark)
    out = folder or job_dir(spark, "feed_to_reports_stream", tables_dir)
    store = store or f"{out}/visit_store"
    zones = read_table(spark, tables_dir, "zones")
    landing = jobs.landing_query(read_table_stream(spark, tables_dir, "sensor_lines"), out, available_now=not follow)
    if not follow:
        _run(spark, f"{out}/landing", landing)
    landed = jobs.read_landed_stream(spark, out)
    visits = jobs.landed_visits_query(landed, store, out, available_now=not follow)
    answered = time.monotonic()

    def refresh() -> None:
        nonlocal answered
        if follow and time.monotonic() - answered >= refresh_s:
            _answer(spark, out, store, zones, start, end, zone)
            answered = time.monotonic()

    _run(spark, out, visits if not follow else landing | visits, refresh)
    return _answer(spark, out, store, zones, start, end, zone)


def crowding_alerts_stream(spark: SparkSession, tables_dir: str, folder: str | None = None, follow: bool = False,
                           capacity: int = 3) -> DataFrame:
    """Alerts while a zone holds ``capacity`` devices or more, straight from the feed.

    A row appears in ``raised`` in the job's folder as soon as a zone is crowded. The result
    are the periods that ended 90 seconds or more before the last line, with
    the most devices at once and all that were there.
    """
    use_utc(spark)
    out = folder or job_dir(spark, "crowding_alerts_stream", tables_dir)
    landing = jobs.landing_query(read_table_stream(spark, tables_dir, "sensor_lines"), out, available_now=not follow)
    if not follow:
        _run(spark, f"{out}/landing", landing)
    crowding = jobs.crowding_query(jobs.read_landed_stream(spark, out), out, int(capacity), available_now=not follow)
    _run(spark, out, landing | crowding if follow else crowding)
    return jobs.ended_crowds(spark, out, int(capacity), F.timestamp_micros(F.lit(_last_line(spark, out)).cast("bigint") - 90_000_000))


def _last_line(spark: SparkSession, out: str) -> int | None:
    """When the last landed line arrived, in microseconds; only its day is read."""
    landed = spark.read.schema(jobs.LANDED).parquet(f"{out}/landed")
    last_day = landed.agg(F.max("day")).first()[0]
    return landed.where(F.col("day") == F.lit(last_day)).agg(F.max(F.unix_micros("received_at"))).first()[0]


def _answer(spark: SparkSession, out: str, store: str, zones: DataFrame, start: str, end: str, zone: int | None) -> DataFrame:
    """Both reports from the store as ``report, zone_name, value``, in a new folder
    together with their JSON."""
    visits = read_visit_store_with_dates(spark, store) if store_exists(spark, store) else spark.createDataFrame([], DERIVED_VISITS)
    ended = visits.where(F.unix_micros("exited_at") <= F.lit(_last_line(spark, out)).cast("bigint") - 90_000_000)
    if zone is None:
        population, dwell = reports.visit_count_by_zone(ended, zones, start, end), reports.avg_dwell_by_zone(ended, zones)
    else:
        population, dwell = reports.visit_count_for_zone(ended, zones, zone, start, end), reports.avg_dwell_for_zone(ended, zones, zone)
    both = population.select(F.lit("population").alias("report"), "zone_name", F.col("visit_count").alias("value")).unionByName(
        dwell.select(F.lit("dwell").alias("report"), "zone_name", F.col("avg_dwell_s").alias("value")))
    folder = f"{out}/reports/{time.time_ns()}"
    rows = written(both, f"{folder}/rows")
    keys = {"population": reports.COUNT_BY_ZONE_KEYS if zone is None else reports.COUNT_FOR_ZONE_KEYS, "dwell": reports.DWELL_KEYS}
    for name, own in keys.items():
        reports.envelope(rows.where(F.col("report") == name), ("zone_name", "value"), own).write.text(f"{folder}/{name}_json")
    return rows
