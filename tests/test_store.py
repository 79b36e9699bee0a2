"""The visit store: replaced in one step, corrected, and read by reports."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dwellkit.operators.corrections import corrected
from dwellkit.operators.spill import spill_sources
from dwellkit.plans import reports, store, visits
from dwellkit.plans.sightings import compute_visits
from dwellkit.sources.sinks import append_new_visits, current_store, read_visit_store, replace_visits
from dwellkit.sources.tables import DERIVED_VISITS

T0 = dt.datetime(2026, 5, 10, 23, 58)


def _at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def _visit(name, zone=1, start=0, stay=60):
    return (name, zone, "a", _at(start), _at(start + stay), float(stay))


def _rows(df):
    return Counter(map(tuple, df.collect()))


def test_replacing_is_one_step_and_happens_once(spark, tmp_path):
    folder = f"{tmp_path}/store"
    first, second = ([_visit("x"), _visit("y", 2)], [_visit("x"), _visit("z", 3, 90), _visit("z", 3, 90)])
    append_new_visits(spark, spark.createDataFrame(first, DERIVED_VISITS), folder)
    new = spark.createDataFrame(second, DERIVED_VISITS)
    assert not replace_visits(spark, spark.createDataFrame(first[::-1], DERIVED_VISITS), folder)
    assert replace_visits(spark, new, folder) and _rows(read_visit_store(spark, folder)) == Counter(second)
    assert not replace_visits(spark, new, folder)
    # A version whose write never ended is not read.
    new.limit(0).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{folder}/_versions/v000002")
    assert current_store(spark, folder).endswith("v000001")
    append_new_visits(spark, spark.createDataFrame([_visit("x"), _visit("w", 4)], DERIVED_VISITS), folder)
    assert _rows(read_visit_store(spark, folder)) == Counter(second + [_visit("w", 4)])
    assert replace_visits(spark, new, folder) and current_store(spark, folder).endswith("v000003")


def test_merged_store_is_what_reports_read(spark, small_dir, tmp_path):
    folder = f"{tmp_path}/store"
    merged = store.visit_store_merge(spark, small_dir, folder)
    assert _rows(read_visit_store(spark, folder)) == _rows(merged.drop("copies"))
    version = current_store(spark, folder)
    store.visit_store_merge(spark, small_dir, folder)
    assert current_store(spark, folder) == version
    everything = ("1970-01-01 00:00:00", "2100-01-01 00:00:00")
    counted = reports.visit_count_by_zone(spark, small_dir, *everything, store=folder).agg(F.sum("visit_count")).first()[0]
    assert counted == merged.count()


def test_deduplicated_visits_replace_the_store(spark, small_dir, tmp_path):
    folder = f"{tmp_path}/store"
    append_new_visits(spark, spark.createDataFrame([_visit("old")], DERIVED_VISITS), folder)
    deduped = visits.dedupe_stored_visits(spark, small_dir, folder)
    rows = deduped.withColumn("visit_id", F.col("visit_id").cast("string")).drop("copies")
    assert _rows(read_visit_store(spark, folder)) == _rows(rows)
    counted = reports.avg_dwell_by_zone(spark, small_dir, store=folder)
    assert counted.count() > 0


def test_corrections_make_the_live_store_true(spark, small_dir, tmp_path):
    folder = f"{tmp_path}/store"
    found = store.late_visit_corrections(spark, small_dir, folder)
    assert {r.change for r in found.collect()} >= {"add", "update"}
    assert _rows(read_visit_store(spark, folder)) == _rows(compute_visits(spark, small_dir))
    version = current_store(spark, folder)
    store.late_visit_corrections(spark, small_dir, folder)
    assert current_store(spark, folder) == version


@pytest.mark.parametrize("share,spill", [(29, None), (30, 2)])
def test_spill_shares_half_of_the_time(spark, share, spill):
    schema = "zone_id int, mac string, entered_at timestamp, exited_at timestamp, mean_rssi double"
    rows = [(1, "a", _at(0), _at(60), -70.0), (2, "a", _at(60 - share), _at(600), -60.0), (3, "a", _at(60 - share), _at(600), -60.0),
            (4, "a", _at(0), _at(60), -70.0), (5, "b", _at(0), _at(60), -50.0)]
    found = {r.zone_id: r.spill_from for r in spill_sources(spark.createDataFrame(rows, schema)).collect()}
    assert found == {1: spill, 2: None, 3: None, 4: spill, 5: None}
