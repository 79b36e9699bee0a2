"""Physical-plan checks: the core jobs stay on the JVM, dimension joins are
broadcast, and range and zone filters reach the Parquet scan."""

from dwellkit.plans import reports, sightings, visits


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_jobs_have_no_python(spark, medium_dir):
    for job in (sightings.signal_stats, sightings.sessionize, sightings.compute_visits,
                sightings.open_sessions, sightings.presence_threshold_sweep, visits.zone_occupancy_15min,
                visits.peak_occupancy_by_zone_day, reports.report_request_answers):
        text = plan(job(spark, medium_dir))
        assert "EvalPython" not in text and "PythonUDF" not in text, job.__name__


def test_zone_join_is_broadcast(spark, medium_dir):
    assert "BroadcastHashJoin" in plan(reports.visits_with_zone(spark, medium_dir))


def test_filters_are_pushed(spark, medium_dir):
    text = plan(reports.visits_within(spark, medium_dir))
    assert "PushedFilters: [IsNotNull(entered_at), IsNotNull(exited_at), GreaterThanOrEqual(entered_at" in text
    assert "EqualTo(zone_id,3)" in plan(reports.visits_in_zone(spark, medium_dir))


def test_scan_reads_only_needed_columns(spark, medium_dir):
    text = plan(sightings.rssi_histogram_by_zone(spark, medium_dir))
    assert "ReadSchema: struct<zone_id:int,rssi:int>" in text


def test_single_pass_plans(spark, medium_dir):
    for job in (sightings.sessionize, sightings.compute_visits, sightings.open_sessions,
                visits.peak_occupancy_by_zone_day):
        text = plan(job(spark, medium_dir))
        assert text.count("Scan parquet") == 1, job.__name__
        assert "Join" not in text, job.__name__
    text = plan(visits.constraint_violations(spark, medium_dir))
    assert "Join" not in text and text.count("Scan parquet") == 6


def test_sessions_shuffle_three_times(spark, medium_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(sightings.compute_visits(spark, medium_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert text.count("Exchange hashpartitioning") == 3
