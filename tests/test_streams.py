"""Streaming jobs: runs on one checkpoint, late rows, and equality with batch.
Sightings here are made up for the tests."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from dwellkit.operators.lines import parse_lines
from dwellkit.plans import streams
from dwellkit.sources.sinks import read_visit_store
from dwellkit.sources.tables import SENSOR_LINES, SIGHTINGS, read_stream
from dwellkit.streaming import jobs
from tests.test_golden import dev, fixture_sightings, ts


def _metrics(spark, path):
    return json.loads(spark.read.text(path).first().value)


def test_three_runs_with_late_rows_and_heartbeat(spark):
    out = tempfile.mkdtemp(prefix="stream-test-")
    source = os.path.join(out, "source")
    rows = fixture_sightings(spark)
    cut = F.lit(ts("2024-01-01 10:00:30"))
    heartbeat_t = ts("2024-01-02 01:00:00")
    late_t = ts("2024-01-01 10:00:10")
    late = [(1, dev("03"), -60, late_t + dt.timedelta(seconds=i), heartbeat_t) for i in range(3)]
    arrivals = [
        rows.where(F.col("ts") < cut),
        rows.where(F.col("ts") >= cut),
        spark.createDataFrame([(1, dev("ff"), -128, heartbeat_t, heartbeat_t)] + late, SIGHTINGS),
    ]
    counts = []
    for i, part in enumerate(arrivals):
        part.write.mode("append").parquet(source)
        queries = jobs.visits_from_sightings_query(read_stream(spark, source, SIGHTINGS), out)
        jobs.run_to_end(*queries.values())
        jobs.save_metrics(spark, f"{out}/_metrics/run={i}", queries)
        counts.append(read_visit_store(spark, f"{out}/visit_store").count())
    assert counts == [0, 5, 6]
    # The three late readings share one window; Spark counts dropped rows
    # after map-side partial aggregation, so they show as one.
    assert _metrics(spark, f"{out}/_metrics/run=2")["visits"]["rows_dropped_by_watermark"] >= 1
    assert _metrics(spark, f"{out}/_metrics/run=1")["visits"]["rows_dropped_by_watermark"] == 0
    stored = {(r.zone_id, r.mac[-2:]) for r in read_visit_store(spark, f"{out}/visit_store").collect()}
    assert (1, "03") not in stored and (2, "06") in stored


def test_lines_stream_restart_equals_one_run(spark, small_dir):
    lines = spark.read.schema(SENSOR_LINES).parquet(f"{small_dir}/sensor_lines.parquet")
    mid = lines.select(F.percentile_approx(F.unix_micros("received_at"), 0.5)).first()[0]
    parts = [lines.where(F.unix_micros("received_at") < mid), lines.where(F.unix_micros("received_at") >= mid)]
    results = []
    for split in (False, True):
        out = tempfile.mkdtemp(prefix="restart-test-")
        source = os.path.join(out, "source")
        for part in (parts if split else [lines]):
            part.write.mode("append").parquet(source)
            jobs.run_to_end(*jobs.visits_from_lines_query(read_stream(spark, source, SENSOR_LINES), out).values())
        stored = read_visit_store(spark, f"{out}/visit_store")
        results.append(sorted(tuple(r) for r in stored.collect()))
        assert stored.count() == stored.select("visit_id").distinct().count()
    assert results[0] == results[1] and len(results[0]) > 0


def test_window_stats_stream_equals_batch(spark, medium_dir):
    from dwellkit.operators.signal import signal_stats

    stream = streams.window_stats_stream(spark, medium_dir)
    lines = spark.read.parquet(f"{medium_dir}/sensor_lines.parquet")
    accepted = parse_lines(lines).where("accepted").select("zone_id", "mac", "rssi", F.col("received_at").alias("ts"))
    last = lines.agg(F.max("received_at")).first()[0]
    batch = signal_stats(accepted)
    got = {tuple(r) for r in stream.collect()}
    closed = F.col("window_end") <= F.lit(last) - F.expr("INTERVAL 20 SECONDS")
    assert {tuple(r) for r in batch.where(closed).collect()} <= got <= {tuple(r) for r in batch.collect()}


def test_presence_filter_stays_above_watermark(spark):
    from dwellkit.sources.tables import WINDOW_STATS

    folder = tempfile.mkdtemp(prefix="stats-")
    t = ts("2024-01-01 10:00:00")
    spark.createDataFrame([(1, dev("01"), t, t + dt.timedelta(seconds=10), -60.0, 3)], WINDOW_STATS).write.mode(
        "append").parquet(folder + "/in")
    stats = jobs.read_window_stats_stream(spark, folder + "/in")
    timed = stats.withColumn("_seen", F.timestamp_micros(F.unix_micros("window_end") - 1)).withWatermark(
        "_seen", "10 seconds"
    )
    query = (jobs.stream_visits_from_windows(timed).writeStream.format("noop")
             .option("checkpointLocation", folder + "/ck").trigger(availableNow=True).start())
    query.awaitTermination()
    plan = query._jsq.explainInternal(False)
    lines = plan.splitlines()
    filter_at = next(i for i, line in enumerate(lines) if "Filter" in line and "avg_rssi" in line)
    watermark_at = next(i for i, line in enumerate(lines) if "EventTimeWatermark" in line)
    assert filter_at < watermark_at


def test_message_stream_equals_batch(spark, medium_dir):
    from dwellkit.plans.messages import visit_message_ingest

    got = sorted(tuple(r) for r in streams.visit_message_stream(spark, medium_dir).collect())
    want = sorted(tuple(r) for r in visit_message_ingest(spark, medium_dir).collect())
    assert got == want


def test_zone_counts_stream(spark, medium_dir):
    got = {tuple(r) for r in streams.zone_counts_stream(spark, medium_dir).select(
        "zone_id", "day", "visits", F.round("total_dwell_s", 6)).collect()}
    v = spark.read.parquet(f"{medium_dir}/visits.parquet").where("zone_id IS NOT NULL AND entered_at IS NOT NULL")
    want = {tuple(r) for r in v.groupBy("zone_id", F.to_date("entered_at")).agg(
        F.count(F.lit(1)), F.round(F.coalesce(F.sum("dwell_s"), F.lit(0.0)), 6)).collect()}
    assert got == want


def test_late_visits_are_counted_apart_and_storage_stays(spark):
    """Made up: after noon, a visit from 10:30 is late although its day is open."""
    from dwellkit.sources.tables import VISITS

    out = tempfile.mkdtemp(prefix="counts-test-")
    at = lambda hour, minute=0: dt.datetime(2026, 5, 10, hour, minute)
    batches = [[(1, 1, "a", at(12), None, 5.0)], [(2, 1, "a", at(10, 30), None, 7.0), (3, 1, "b", at(11), None, None)],
               [(4, 2, "b", at(14), None, 1.0)], [(5, 2, "b", at(12, 59), None, 1.0), (6, None, "b", at(20), None, 1.0)]]
    for rows in batches:
        spark.createDataFrame(rows, VISITS).coalesce(1).write.mode("append").parquet(f"{out}/in")
        jobs.run_to_end(*jobs.zone_counts_query(read_stream(spark, f"{out}/in", VISITS), out).values())
    day = at(0).date()
    assert sorted(map(tuple, jobs.latest_counts(spark, out).collect())) == [(1, day, 2, 5.0), (2, day, 1, 1.0)]
    assert jobs.late_visits(spark, out) == 2
    more = spark.createDataFrame([(i, 3, "c", at(15), None, 1.0) for i in range(6)], VISITS)
    more.repartition(6).write.mode("append").parquet(f"{out}/in")
    before = len(os.listdir(f"{out}/counts"))
    jobs.run_to_end(*jobs.zone_counts_query(read_stream(spark, f"{out}/in", VISITS, max_files_per_trigger=1), out).values())
    assert len(os.listdir(f"{out}/counts")) <= before + 2
    assert jobs.latest_counts(spark, out).where("zone_id = 3").first().visits == 6


def test_live_list_is_filled(spark, medium_dir):
    rows = streams.live_presence_stream(spark, medium_dir).collect()
    assert rows and all(0 < r.seconds_left <= 60 for r in rows) and max(r.seconds_left for r in rows) == 60


def test_text_feed_to_visits(spark):
    from dwellkit.sources.tables import read_text_feed

    # Made-up feed files: one device heard in zone 3 for two minutes, plus a
    # malformed line; each file's modification time is its arrival time.
    folder = tempfile.mkdtemp(prefix="feed-")
    os.makedirs(f"{folder}/in")
    start = 1_778_400_000
    for i in range(13):
        path = f"{folder}/in/part-{i:03d}.txt"
        with open(path, "w") as fh:
            fh.write("\n".join([f"3 {dev('0f')} -55"] * 3 + ["3  broken -1"]) + "\n")
        os.utime(path, (start + 10 * i, start + 10 * i))
    late = f"{folder}/in/part-999.txt"
    with open(late, "w") as fh:
        fh.write(f"4 {dev('0e')} -90\n")
    os.utime(late, (start + 600, start + 600))
    batch = read_text_feed(spark, f"{folder}/in", stream=False)
    assert batch.count() == 53
    queries = jobs.visits_from_lines_query(read_text_feed(spark, f"{folder}/in"), f"{folder}/out")
    jobs.run_to_end(*queries.values())
    stored = read_visit_store(spark, f"{folder}/out/visit_store").collect()
    assert [(v.zone_id, v.mac, v.dwell_s) for v in stored] == [(3, dev("0f"), 120.0)]
    assert spark.read.parquet(f"{folder}/out/rejected_lines").count() == 13


def test_stopped_job_goes_on_in_its_folder_and_feeds_reports(spark, small_dir, tmp_path):
    """The feed arrives in two halves, with a run of the job after each; the
    population report reads the visits that the job stored."""
    from dwellkit.plans import reports

    lines = spark.read.schema(SENSOR_LINES).parquet(f"{small_dir}/sensor_lines.parquet")
    mid = lines.select(F.percentile_approx(F.unix_micros("received_at"), 0.5)).first()[0]
    early = F.unix_micros("received_at") < mid
    tables, folder = str(tmp_path / "tables"), str(tmp_path / "job")
    spark.read.parquet(f"{small_dir}/zones.parquet").write.parquet(f"{tables}/zones.parquet")
    for part in (lines.where(early), lines.where(~early)):
        part.write.mode("append").parquet(f"{tables}/sensor_lines.parquet")
        stored = streams.visits_stream(spark, tables, folder=folder)
    want = sorted(tuple(r) for r in streams.visits_stream(spark, small_dir).collect())
    assert sorted(tuple(r) for r in stored.collect()) == want and want

    span = {"start": "2000-01-01 00:00:00", "end": "2100-01-01 00:00:00"}
    report = reports.visit_count_by_zone(spark, tables, **span, store=f"{folder}/visit_store")
    known = stored.join(spark.read.parquet(f"{tables}/zones.parquet"), "zone_id")
    assert {tuple(r) for r in report.collect()} == {
        (r[1], r[2]) for r in known.groupBy("zone_id", "zone_name").count().collect()}


def test_backfill_and_messages_share_a_store(spark, small_dir, tmp_path):
    from dwellkit.plans import messages, sightings

    store = str(tmp_path / "store")
    ids = set()
    for _ in range(2):  # the second time adds nothing
        for job in (sightings.visits_backfill, messages.visit_message_ingest):
            ids |= {r.visit_id for r in job(spark, small_dir, store=store).select("visit_id").collect()}
        stored = [r.visit_id for r in read_visit_store(spark, store).select("visit_id").collect()]
        assert len(stored) == len(ids) and set(stored) == ids
