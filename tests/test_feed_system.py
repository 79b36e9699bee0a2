"""Feed lines to reports as one job: against batch, and across a crash."""

import datetime as dt
import json
import tempfile
from collections import Counter

import pytest
from dwellkit.operators.lines import parse_lines
from dwellkit.plans import streams
from dwellkit.sources.sinks import read_visit_store
from dwellkit.sources.tables import SENSOR_LINES, ZONES
from dwellkit.streaming import jobs

ALL = {"start": "1970-01-01 00:00:00", "end": "2100-01-01 00:00:00"}


def _rows(df):
    return Counter(map(tuple, df.collect()))


def test_a_crash_neither_loses_nor_repeats_visits(spark, monkeypatch):
    """Made-up devices that each make one visit. The job dies right after its first
    visits are stored, before the batch counts as done, and then goes on with more input."""
    out = tempfile.mkdtemp(prefix="crash-test-")
    t0 = dt.datetime(2026, 5, 10, 10)

    def deliver(first, n):
        rows = [(t0 + dt.timedelta(seconds=200 * d + 10 * w + i), f"1 d{d} -60") for d in range(first, first + n) for w in range(3) for i in range(3)]
        spark.createDataFrame(rows + [(rows[-1][0], "junk")], SENSOR_LINES).coalesce(1).write.mode("append").parquet(f"{out}/tables/sensor_lines.parquet")

    spark.createDataFrame([(1, "lions", None)], ZONES).write.parquet(f"{out}/tables/zones.parquet")
    deliver(0, 5)
    store_visits = jobs.append_new_visits

    def dies(session, visits, store):
        store_visits(session, visits, store)
        if visits.count():
            raise RuntimeError("made up: power cut")

    monkeypatch.setattr(jobs, "append_new_visits", dies)
    with pytest.raises(Exception, match="power cut"):
        streams.feed_to_reports_stream(spark, f"{out}/tables", folder=f"{out}/job", **ALL)
    monkeypatch.setattr(jobs, "append_new_visits", store_visits)
    deliver(5, 5)
    found = streams.feed_to_reports_stream(spark, f"{out}/tables", folder=f"{out}/job", **ALL)
    stored = Counter(r.mac for r in read_visit_store(spark, f"{out}/job/visit_store").collect())
    # The last visit is open until later lines come.
    assert stored == Counter(f"d{d}" for d in range(9))
    assert _rows(found) == Counter([("population", "lions", 9), ("dwell", "lions", 20)])
    saved = [json.loads(r.value) for r in spark.read.text(f"{out}/job/_metrics").select("value").collect()]
    assert any("visits" in m for m in saved)
