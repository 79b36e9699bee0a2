"""Nothing stalls, stops early or slips through: watermarks, chains, progress,
JSON bodies and single files. All rows here are made up for the tests."""

import datetime as dt
import tempfile
from types import SimpleNamespace

import pytest

from dwellkit.operators.components import connected_components
from dwellkit.operators.linking import chain_heads
from dwellkit.operators.messages import parse_messages
from dwellkit.operators.requests import parse_requests
from dwellkit.sources.sinks import read_visit_store
from dwellkit.sources.tables import SCHEMAS, SENSOR_LINES, SIGHTINGS, read_stream
from dwellkit.streaming import jobs

T0 = dt.datetime(2026, 5, 10, 10)
MAC = "a2:00:00:00:00:01"


def _frame(subtype):
    head = bytes([0xC4]) + bytes(11) + bytes([subtype << 4, 0]) + bytes(8)  # -60 dBm, management frame
    return bytearray(head + bytes.fromhex(MAC.replace(":", "")) + bytes(100))


def _visit(make):
    """Three readings in each of three windows: one visit."""
    return [make(T0 + dt.timedelta(seconds=10 * w + i)) for w in range(3) for i in range(3)]


@pytest.mark.parametrize("kind", ["lines", "sightings", "captures"])
def test_unusable_rows_close_visits(spark, kind):
    later = T0 + dt.timedelta(minutes=15)
    rows, last, schema, query = {
        "lines": (_visit(lambda t: (t, f"1 {MAC} -60")), (later, "junk"), SENSOR_LINES, jobs.visits_from_lines_query),
        "sightings": (_visit(lambda t: (1, MAC, -60, t, t)), (None, MAC, -60, later, later), SIGHTINGS, jobs.visits_from_sightings_query),
        "captures": (_visit(lambda t: (1, t, _frame(4))), (1, later, _frame(8)), SCHEMAS["captures"], jobs.visits_from_captures_query),
    }[kind]
    out = tempfile.mkdtemp(prefix="watermark-test-")
    for part in (rows, [last]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{out}/source")
        jobs.run_to_end(*query(read_stream(spark, f"{out}/source", schema), out).values())
    assert [(r.zone_id, r.mac, r.dwell_s) for r in read_visit_store(spark, f"{out}/visit_store").collect()] == [(1, MAC, 20.0)]


def test_single_file_streams_by_uri(spark):
    out = tempfile.mkdtemp(prefix="uri-test-")
    spark.createDataFrame([(T0, "1 a -60")], SENSOR_LINES).coalesce(1).write.parquet(f"{out}/t")
    file = spark.read.parquet(f"{out}/t").inputFiles()[0]
    assert file.startswith("file:/")
    q = read_stream(spark, file, SENSOR_LINES).writeStream.format("parquet").option("path", f"{out}/o").option(
        "checkpointLocation", f"{out}/c").trigger(availableNow=True).start()
    jobs.run_to_end(q)
    assert spark.read.parquet(f"{out}/o").count() == 1


def test_progress_counts_batches_that_spark_forgets(spark):
    query = SimpleNamespace(runId="made-up", recentProgress=[])
    for i in range(250):
        report = {"batchId": i, "timestamp": str(i), "numInputRows": 2, "stateOperators": [{"numRowsDroppedByWatermark": 1}]}
        query.recentProgress = [*query.recentProgress, report][-100:]
        if i % 60 == 0:
            jobs._note_progress(query)
    found = jobs.save_metrics(spark, tempfile.mkdtemp(prefix="metrics-") + "/m", {"q": query})
    assert found == {"q": {"batches": 250, "input_rows": 500, "rows_dropped_by_watermark": 250}}


def test_long_chains_are_one_group(spark):
    n = 131
    edges = [(f"m{i:03}", f"m{i + 1:03}") for i in range(n - 1)] + [("x", "y"), ("y", "x")]
    rows = connected_components(spark.createDataFrame(edges, "a string, b string")).collect()
    assert {(r.node, r.component) for r in rows} == {(f"m{i:03}", "m000") for i in range(n)} | {("x", "x"), ("y", "x")}
    assert len(rows) == n + 2
    heads = chain_heads(spark.createDataFrame(edges[: n - 1], "prev_mac string, next_mac string"))
    assert {r["head"] for r in heads.collect()} == {"m000"}


GOOD = ('{"idRecinto":3,"mac":"a","momentoChegada":"2026-05-10 10:00:00","momentoSaida":"2026-05-10 10:01:00",'
        '"tempoPermanencia":60}')


@pytest.mark.parametrize("rest,valid", [("", True), (" \n", True), (" xyz", False), (GOOD, False), ("}", False), ("]", False),
                                        ("] xyz", False), (", {}", False), (', "w": 1', False), ("} xyz", False)])
def test_text_after_a_json_object(spark, rest, valid):
    message = parse_messages(spark.createDataFrame([(GOOD + rest,)], "body string")).first()
    assert (message["reason"] is None) is valid
    request = spark.createDataFrame([(1, "/recinto/mediapermanencia", '{"recinto":3}' + rest, T0)], SCHEMAS["report_requests"])
    assert parse_requests(request).first()["status"] == ("ok" if valid else "bad_request")


@pytest.mark.parametrize("zone", ["99999999999", '"99999999999"', "9" * 25, f'"{"9" * 25}"'])
def test_huge_zones_are_unknown_not_bad(spark, zone):
    request = spark.createDataFrame([(1, "/recinto/mediapermanencia", f'{{"recinto":{zone}}}', T0)], SCHEMAS["report_requests"])
    assert parse_requests(request).first()["status"] == "ok"
