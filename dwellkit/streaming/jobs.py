"""Structured Streaming versions of the presence jobs.

Every query is checkpointed, so a restart after a stop (or a lost executor)
neither loses nor repeats output: file sinks commit each micro-batch once,
and live tables have a version per batch id, so a retried batch overwrites
only its own earlier attempt inside the query's output folder. Event time drives windows and sessions; a watermark bounds state
and drops rows that arrive after their window has closed (counted in each
query's progress, which the jobs save next to their output).
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dwellkit.defaults import GAP_S, MIN_COUNT, MIN_RSSI, MIN_WINDOWS, WATERMARK_S, WINDOW_S
from dwellkit.functions.ids import visit_id
from dwellkit.functions.times import seconds_between
from dwellkit.operators.crowding import crowded_periods, joined_spans, presence_spans
from dwellkit.operators.frames import capture_lines, timed_sightings
from dwellkit.operators.lines import parse_lines
from dwellkit.operators.messages import validate_for_store
from dwellkit.operators.sessions import sessionize
from dwellkit.operators.signal import passes, presence_filter
from dwellkit.sources.sinks import Snapshots, append_new_visits, with_entry_date
from dwellkit.sources.tables import SENSOR_LINES, SIGHTINGS, WINDOW_STATS

def _session_gap(gap_s: int) -> str:
    """Spark merges session windows that touch exactly at the gap; a gap of
    ``gap_s`` must split, so the session gap is one microsecond shorter."""
    return f"{gap_s * 1_000_000 - 1} microseconds"


def _plus_1us(ts: Column) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + 1)


# --- stream transformations ------------------------------------------------

def above_watermark(event_time: Column, condition: Column) -> Column:
    """``condition`` as one predicate that mentions the event time.

    Catalyst moves filter conjuncts that do not reference the event-time
    column below the watermark node. The watermark would then follow only
    the rows that pass, and stall while there are none, leaving windows and
    sessions open. Tying the test to the event time (a no-op
    ``unix_micros(t) * 0``) keeps it above the watermark, so the watermark
    follows every row read.
    """
    return F.unix_micros(event_time) * F.lit(0) + F.when(condition, F.lit(1)).otherwise(F.lit(0)) == F.lit(1)


def stream_window_stats(rows: DataFrame, time_col: str, window_s: int = WINDOW_S,
                        watermark_s: int = WATERMARK_S) -> DataFrame:
    """Closed 10-second windows per (zone, device).

    Rows that lack a zone, device or signal count in no window, but they move
    the watermark like any other, so that they close what came before.
    """
    usable = F.col("zone_id").isNotNull() & F.col("mac").isNotNull() & F.col("rssi").isNotNull()
    timed = rows.withWatermark(time_col, f"{watermark_s} seconds").where(above_watermark(F.col(time_col), usable))
    agg = timed.groupBy(F.window(time_col, f"{window_s} seconds"), "zone_id", "mac").agg(
        F.avg("rssi").alias("avg_rssi"), F.count(F.lit(1)).alias("n_sightings")
    )
    return agg.select(
        "zone_id", "mac", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "avg_rssi", "n_sightings", F.window_time("window").alias("_seen"),
    )


def passes_above_watermark(event_time: Column, min_rssi: float = MIN_RSSI,
                           min_count: int = MIN_COUNT) -> Column:
    """The presence test, kept above the watermark."""
    return above_watermark(event_time, passes(min_rssi, min_count))


def stream_visits_from_windows(windows: DataFrame, seen_col: str = "_seen", min_rssi: float = MIN_RSSI,
                               min_count: int = MIN_COUNT, gap_s: int = GAP_S,
                               min_windows: int = MIN_WINDOWS) -> DataFrame:
    """Sessions of passing windows, emitted once the watermark closes them.

    ``seen_col`` is the windows' event time, one microsecond before their
    end (the ``window_time`` of a window aggregate), so entry and exit are
    that plus one microsecond.
    """
    passing = windows.where(passes_above_watermark(F.col(seen_col), min_rssi, min_count))
    sessions = passing.groupBy("zone_id", "mac", F.session_window(seen_col, _session_gap(gap_s))).agg(
        F.min(seen_col).alias("_first"), F.max(seen_col).alias("_last"), F.count(F.lit(1)).alias("n_windows")
    )
    visits = sessions.where(F.col("n_windows") >= min_windows).select(
        "zone_id", "mac", _plus_1us(F.col("_first")).alias("entered_at"), _plus_1us(F.col("_last")).alias("exited_at")
    )
    return visits.select(
        visit_id(F.col("zone_id"), F.col("mac"), F.col("entered_at")).alias("visit_id"),
        "zone_id", "mac", "entered_at", "exited_at",
        seconds_between(F.col("entered_at"), F.col("exited_at")).alias("dwell_s"),
    )


def split_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Feed lines -> (typed rows, rejected lines with arrival time). Rejected
    lines are among the typed rows too, without fields: they tell the time."""
    parsed = parse_lines(lines)
    typed = parsed.select("zone_id", "mac", "rssi", "received_at")
    rejected = parsed.where(~F.col("accepted")).select("received_at", "line")
    return typed, rejected


# --- running queries ---------------------------------------------------------

def _start_file_sink(df: DataFrame, path: str, checkpoint: str, partition_by: str | tuple[str, ...] | None = None,
                     available_now: bool = True) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(partition_by if isinstance(partition_by, str) else list(partition_by))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.outputMode("append").start()


@dataclass
class _Totals:
    """What a run of a query has done so far, and the last report counted."""

    batches: int = 0
    input_rows: int = 0
    rows_dropped_by_watermark: int = 0
    last: tuple[int, str] = (-1, "")


_SEEN: dict[str, _Totals] = {}


def _note_progress(query: StreamingQuery) -> _Totals:
    """Add up the batches reported since the last call. Spark keeps only the last
    hundred reports, so this has to run in between."""
    seen = _SEEN.setdefault(str(query.runId), _Totals())
    for p in query.recentProgress:
        p = p if isinstance(p, dict) else json.loads(p.json)
        report = p["batchId"], p["timestamp"]
        if report > seen.last:
            seen.last = report
            seen.batches += 1
            seen.input_rows += int(p.get("numInputRows", 0))
            seen.rows_dropped_by_watermark += sum(int(op.get("numRowsDroppedByWatermark", 0)) for op in p.get("stateOperators", []))
    return seen


def save_metrics(spark: SparkSession, path: str, queries: dict[str, StreamingQuery]) -> dict:
    """Write each query's number of batches, rows and late rows as a small JSON
    file, beside those of earlier runs. A run has two files that take turns, so one is
    always whole: the one with more batches counts."""
    found = {name: _note_progress(q) for name, q in queries.items()}
    metrics = {name: {k: v for k, v in asdict(t).items() if k != "last"} for name, t in found.items()}
    run = "-".join(sorted(str(q.runId)[:8] for q in queries.values()))
    turn = sum(t.batches for t in found.values()) % 2
    spark.createDataFrame([(json.dumps(metrics),)], "value string").coalesce(1).write.mode("overwrite").text(f"{path}/run={run}/turn={turn}")
    return metrics


def run_to_end(*queries: StreamingQuery, poll_s: float = 1.0, on_batch: Callable[[], object] | None = None) -> None:
    """Wait for queries to finish, noting their progress; ``on_batch`` is called
    when one of them has ended a batch. A query's failure is raised again."""
    waiting, before = list(queries), None
    while waiting:
        waiting = [q for q in waiting if not q.awaitTermination(poll_s / len(waiting))]
        now = [_note_progress(q).last for q in queries]
        if on_batch and now != before:
            on_batch()
        before = now
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def landing_query(lines: DataFrame, out: str, available_now: bool = True) -> dict[str, StreamingQuery]:
    """Feed lines, parsed once, in the table ``landed`` by day of arrival and by
    whether they could be read: rejected lines are a part of it, not a copy."""
    parsed = parse_lines(lines).withColumn("day", F.to_date("received_at"))
    return {"landing": _start_file_sink(parsed, f"{out}/landed", f"{out}/_checkpoints/landing", ("day", "accepted"), available_now)}


LANDED = T.StructType(SENSOR_LINES.fields + SIGHTINGS.fields[:3] + [T.StructField("day", T.DateType()), T.StructField("accepted", T.BooleanType())])


def read_landed_stream(spark: SparkSession, out: str) -> DataFrame:
    """Stream the landing table, also before its first batch."""
    return _follow(spark, f"{out}/landed", LANDED)


def _follow(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(path)
    return spark.readStream.schema(schema).parquet(folder)


def landed_visits_query(landed: DataFrame, store: str, out: str, available_now: bool = True) -> dict[str, StreamingQuery]:
    """Landed lines -> visits in ``store``, which batch jobs may write to as well
    while this job is stopped. A batch that runs again after a failure finds its visits stored and adds none."""
    visits = stream_visits_from_windows(stream_window_stats(landed.select("zone_id", "mac", "rssi", "received_at"), "received_at"))

    def add(batch: DataFrame, _: int) -> None:
        batch = batch.persist()
        append_new_visits(batch.sparkSession, batch, store)
        batch.unpersist()

    writer = visits.writeStream.outputMode("append").option("checkpointLocation", f"{out}/_checkpoints/visits")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return {"visits": writer.foreachBatch(add).start()}


def window_stats_query(lines: DataFrame, out: str, available_now: bool = True) -> dict[str, StreamingQuery]:
    """Feed lines -> closed window statistics table, plus quarantined lines."""
    typed, rejected = split_lines(lines)
    stats = stream_window_stats(typed, "received_at").drop("_seen")
    return {
        "window_stats": _start_file_sink(stats, f"{out}/window_stats", f"{out}/_checkpoints/window_stats",
                                         available_now=available_now),
        "rejected_lines": _start_file_sink(rejected, f"{out}/rejected_lines", f"{out}/_checkpoints/rejected",
                                           available_now=available_now),
    }


def visits_from_lines_query(lines: DataFrame, out: str, available_now: bool = True) -> dict[str, StreamingQuery]:
    """Feed lines -> visits appended to the visit store, plus quarantined lines.

    One query holds both stateful steps (window statistics, then sessions);
    idle sessions close when later rows move the watermark.
    """
    typed, rejected = split_lines(lines)
    visits = with_entry_date(stream_visits_from_windows(stream_window_stats(typed, "received_at")))
    return {
        "visits": _start_file_sink(visits, f"{out}/visit_store", f"{out}/_checkpoints/visits", "entry_date",
                                   available_now),
        "rejected_lines": _start_file_sink(rejected, f"{out}/rejected_lines", f"{out}/_checkpoints/rejected",
                                           available_now=available_now),
    }


def visits_from_sightings_query(sightings: DataFrame, out: str, available_now: bool = True) -> dict[str, StreamingQuery]:
    """Typed sightings (capture time) -> visits appended to the visit store."""
    windows = stream_window_stats(sightings.select("zone_id", "mac", "rssi", "ts"), "ts")
    visits = with_entry_date(stream_visits_from_windows(windows))
    return {"visits": _start_file_sink(visits, f"{out}/visit_store", f"{out}/_checkpoints/visits", "entry_date",
                                       available_now)}


def visits_from_window_stats_query(stats: DataFrame, out: str, watermark_s: int = WATERMARK_S,
                                   available_now: bool = True) -> dict[str, StreamingQuery]:
    """Stored window statistics (read as a stream) -> visits in the visit store.

    Event time is the window end; a copy one microsecond earlier plays the
    role of ``window_time`` so sessions match the single-query version.
    """
    timed = stats.withColumn("_seen", F.timestamp_micros(F.unix_micros("window_end") - 1)).withWatermark(
        "_seen", f"{watermark_s} seconds"
    )
    visits = with_entry_date(stream_visits_from_windows(timed))
    return {"visits": _start_file_sink(visits, f"{out}/visit_store", f"{out}/_checkpoints/visits", "entry_date",
                                       available_now)}


def message_ingest_query(messages: DataFrame, zones: DataFrame, out: str, watermark_s: int = 600,
                         available_now: bool = True) -> dict[str, StreamingQuery]:
    """Posted messages -> validated visits stored once, plus quarantine.

    Zones is a static table (a stream-static join). Repeats of a visit are
    dropped while the watermark has not passed the first copy's arrival
    plus the delay; the dedup state is checkpointed, so it survives restarts.
    """
    checked = validate_for_store(messages, zones)
    valid = checked.where(F.col("reason").isNull()).withWatermark("received_at", f"{watermark_s} seconds")
    first = valid.dropDuplicatesWithinWatermark(["_zone", "_mac", "_in"])
    visits = first.select(
        visit_id(F.col("_zone"), F.col("_mac"), F.col("_in")).alias("visit_id"),
        F.col("_zone").alias("zone_id"), F.col("_mac").alias("mac"), F.col("_in").alias("entered_at"),
        F.col("_out").alias("exited_at"), F.col("_dwell").alias("dwell_s"),
    )
    bad = checked.where(F.col("reason").isNotNull()).select("received_at", "body", "reason")
    return {
        "visits": _start_file_sink(with_entry_date(visits), f"{out}/visit_store", f"{out}/_checkpoints/visits",
                                   "entry_date", available_now),
        "quarantine": _start_file_sink(bad, f"{out}/quarantine", f"{out}/_checkpoints/quarantine",
                                       available_now=available_now),
    }


ZONE_COUNTS = T.StructType([
    T.StructField("zone_id", T.IntegerType()), T.StructField("day", T.DateType()), T.StructField("visits", T.LongType()),
    T.StructField("total_dwell_s", T.DoubleType()), T.StructField("late", T.LongType()), T.StructField("latest", T.TimestampType()),
])


def zone_counts_query(visits: DataFrame, out: str, watermark_s: int = 3600,
                      available_now: bool = True) -> dict[str, StreamingQuery]:
    """Live visits and total dwell per (zone, UTC day), updated every batch.

    Each batch is added to the counts of the batch before, which are the only
    state. A visit that entered more than ``watermark_s`` before the latest entry of
    earlier batches is not added, but counted as ``late``, also while its day is still open.
    """
    counts = Snapshots(f"{out}/counts")

    def add(batch: DataFrame, batch_id: int) -> None:
        before = counts.newest(batch.sparkSession, ZONE_COUNTS, batch_id)
        latest = before.agg(F.max("latest")).first()[0]
        soon = F.lit(True) if latest is None else F.unix_micros("entered_at") >= F.unix_micros(F.lit(latest).cast("timestamp")) - watermark_s * 1_000_000
        rows = batch.where(F.col("zone_id").isNotNull() & F.col("entered_at").isNotNull()).select(
            "zone_id", F.to_date("entered_at").alias("day"), F.when(soon, 1).otherwise(0).cast("bigint").alias("visits"),
            F.when(soon, F.col("dwell_s")).alias("total_dwell_s"), F.when(soon, 0).otherwise(1).cast("bigint").alias("late"),
            F.col("entered_at").alias("latest"))
        sums = [F.sum("visits").alias("visits"), F.coalesce(F.sum("total_dwell_s"), F.lit(0.0)).alias("total_dwell_s"),
                F.sum("late").alias("late"), F.max("latest").alias("latest")]
        counts.write(before.unionByName(rows).groupBy("zone_id", "day").agg(*sums), batch_id)

    writer = visits.writeStream.option("checkpointLocation", f"{out}/_checkpoints/counts")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return {"zone_counts": writer.foreachBatch(add).start()}


def latest_counts(spark: SparkSession, out: str) -> DataFrame:
    """The current (zone, day) counts."""
    return _counts(spark, out).where(F.col("visits") > 0).select("zone_id", "day", "visits", "total_dwell_s")


def late_visits(spark: SparkSession, out: str) -> int:
    """Number of visits that came too late to be counted."""
    return _counts(spark, out).agg(F.coalesce(F.sum("late"), F.lit(0))).first()[0]


def _counts(spark: SparkSession, out: str) -> DataFrame:
    return Snapshots(f"{out}/counts").newest(spark, ZONE_COUNTS)


def capture_lines_query(captures: DataFrame, out: str, available_now: bool = True) -> dict[str, StreamingQuery]:
    """Raw captures -> feed lines; stateless, so lateness never drops a row."""
    return {"lines": _start_file_sink(capture_lines(captures), f"{out}/lines", f"{out}/_checkpoints/lines",
                                      available_now=available_now)}


def window_stats_from_sightings_query(sightings: DataFrame, out: str,
                                      available_now: bool = True) -> dict[str, StreamingQuery]:
    """Typed sightings (capture time) -> closed window statistics table."""
    stats = stream_window_stats(sightings.select("zone_id", "mac", "rssi", "ts"), "ts")
    return {"window_stats": _start_file_sink(stats.drop("_seen"), f"{out}/window_stats",
                                             f"{out}/_checkpoints/window_stats", available_now=available_now)}


PRESENCE = T.StructType([
    T.StructField("zone_id", T.IntegerType()), T.StructField("mac", T.StringType()), T.StructField("entered_at", T.TimestampType()),
    T.StructField("last_seen_at", T.TimestampType()), T.StructField("n_windows", T.LongType()), T.StructField("as_of", T.TimestampType()),
])


def presence_query(stats: DataFrame, out: str, gap_s: int = GAP_S, available_now: bool = True) -> dict[str, StreamingQuery]:
    """Closed window statistics -> the list of devices present, after every batch.

    The windows of a batch come after all that were closed before. So a batch's own
    sessions are found as in a batch job, and a device's first one goes on with the
    session that the list before holds, if the silence between is short.
    The list is the only state, and devices leave it ``gap_s`` after their last
    passing window: it grows with the devices present, not with time.
    """
    present = Snapshots(f"{out}/present")
    key = ["zone_id", "mac"]

    def update(batch: DataFrame, batch_id: int) -> None:
        before = present.newest(batch.sparkSession, PRESENCE, batch_id)
        session = F.struct("entered_at", "last_seen_at", "n_windows")
        new = sessionize(presence_filter(batch), gap_s=gap_s).groupBy(*key).agg(
            F.min(session).alias("first"), F.max(session).alias("last"), F.count(F.lit(1)).alias("sessions"))
        both = new.join(before.select(*key, session.alias("old")), key, "full")
        goes_on = (F.col("sessions") == 1) & (seconds_between(F.col("old.last_seen_at"), F.col("first.entered_at")) < gap_s)
        now = F.when(F.col("last").isNull(), F.col("old")).when(goes_on, F.struct(
            F.col("old.entered_at").alias("entered_at"), F.col("last.last_seen_at").alias("last_seen_at"),
            (F.col("old.n_windows") + F.col("last.n_windows")).alias("n_windows"))).otherwise(F.col("last"))
        sessions = both.select(*key, now.alias("s")).select(*key, "s.*").persist()
        as_of = sessions.agg(F.max("last_seen_at")).first()[0]
        listed = sessions.withColumn("as_of", F.lit(as_of).cast("timestamp"))
        present.write(listed.where(seconds_between(F.col("last_seen_at"), F.col("as_of")) < gap_s), batch_id)
        sessions.unpersist()

    writer = stats.writeStream.option("checkpointLocation", f"{out}/_checkpoints/presence")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return {"presence": writer.foreachBatch(update).start()}


def live_presence(spark: SparkSession, out: str, as_of: Column | None = None, gap_s: int = GAP_S) -> DataFrame:
    """Devices present at ``as_of``: those whose last passing window ended less
    than ``gap_s`` seconds before. By default, that is the last time that any device
    was found present, so the list is empty only if none ever was."""
    listed = Snapshots(f"{out}/present").newest(spark, PRESENCE)
    if as_of is not None:
        listed = listed.withColumn("as_of", as_of)
    age = seconds_between(F.col("last_seen_at"), F.col("as_of"))
    return listed.where((age >= 0) & (age < gap_s)).select(
        "as_of", "zone_id", "mac", "entered_at",
        F.when(F.col("n_windows") >= 2, F.col("last_seen_at")).alias("exited_at"),
        "n_windows", (F.lit(gap_s) - age).cast("bigint").alias("seconds_left"),
    )


SPANS = T.StructType([
    T.StructField("zone_id", T.IntegerType()), T.StructField("mac", T.StringType()), T.StructField("since", T.LongType()), T.StructField("until", T.LongType()),
])
CROWDED = T.StructType([
    T.StructField("zone_id", T.IntegerType()), T.StructField("started_at", T.TimestampType()), T.StructField("ended_at", T.TimestampType()),
    T.StructField("peak", T.LongType()), T.StructField("devices", T.LongType()),
])


def crowding_query(lines: DataFrame, out: str, capacity: int, available_now: bool = True) -> dict[str, StreamingQuery]:
    """Parsed lines -> crowded periods: in ``raised`` as soon as a zone is crowded, in
    ``ended`` once it no longer is, each once.

    Windows close in order, so all before the last closed one is settled. The state is the presence of devices
    that are there still, or were during a period that goes on. Each batch writes
    to a folder of its own, and starts from the state before it when it runs again.
    """
    state = Snapshots(f"{out}/devices")

    def save(rows: DataFrame, name: str, batch_id: int) -> None:
        if not rows.isEmpty():
            rows.write.mode("overwrite").parquet(f"{out}/{name}/batch={batch_id}")

    def update(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        first, last = batch.agg(F.min("window_end"), F.max(F.unix_micros("window_end"))).first()
        if last is not None:
            before = state.newest(batch.sparkSession, SPANS, batch_id)
            spans = joined_spans(before.unionByName(presence_spans(presence_filter(batch)))).persist()
            periods = crowded_periods(spans, capacity).persist()
            ended = F.unix_micros("ended_at") <= last
            save(periods.where(F.col("started_at") >= F.lit(first)), "raised", batch_id)
            save(periods.where(ended), "ended", batch_id)
            going_on = periods.where(~ended).select("zone_id", F.unix_micros("started_at").alias("_start"))
            kept = spans.join(going_on, "zone_id", "left").where(F.col("until") > F.coalesce("_start", F.lit(last)))
            state.write(kept.select(*SPANS.fieldNames()), batch_id)
            periods.unpersist()
            spans.unpersist()
        batch.unpersist()

    windows = stream_window_stats(lines.select("zone_id", "mac", "rssi", "received_at"), "received_at")
    writer = windows.writeStream.outputMode("append").option("checkpointLocation", f"{out}/_checkpoints/crowding")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return {"crowding": writer.foreachBatch(update).start()}


def ended_crowds(spark: SparkSession, out: str, capacity: int, until: Column) -> DataFrame:
    """Crowded periods that ended by ``until``, also those whose end no later
    window has confirmed yet."""
    open_ones = crowded_periods(Snapshots(f"{out}/devices").newest(spark, SPANS), capacity)
    ended = _stored_batches(spark, f"{out}/ended", CROWDED)
    return ended.unionByName(open_ones).where(F.col("ended_at") <= until)


def _stored_batches(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(path)
    return spark.read.schema(schema).parquet(folder).select(*schema.fieldNames())


def visits_from_captures_query(captures: DataFrame, out: str, available_now: bool = True) -> dict[str, StreamingQuery]:
    """Raw captures -> visits: the sensors' decoding (stateless) feeding the
    same window and session steps as typed sightings, by capture time. Captures
    that are no sightings go along without a sender, to tell the time."""
    return visits_from_sightings_query(timed_sightings(captures), out, available_now)


def read_window_stats_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream the closed window-statistics table with its declared schema."""
    return _follow(spark, path, WINDOW_STATS)
