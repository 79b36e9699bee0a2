"""Crowding alerts from the feed. All lines here are made up for the tests."""

import datetime as dt
import random

import pytest

from dwellkit.plans.streams import crowding_alerts_stream
from dwellkit.sources.tables import SENSOR_LINES

T0 = dt.datetime(2026, 5, 10, 10)
CAPACITY = 3


def _feed(rng, minutes):
    """Ten-second windows in which devices pass, as (zone, device, window), and their lines."""
    windows = {(rng.randint(1, 2), f"a2:00:00:00:00:{rng.randint(0, 7):02x}", rng.randint(0, minutes * 6 - 1)) for _ in range(minutes * 5)}
    lines = [(T0 + dt.timedelta(seconds=10 * w + i), f"{zone} {mac} -60") for zone, mac, w in windows for i in range(3)]
    return windows, sorted([*lines, *((t, "junk") for t, _ in lines[::50])])


def _expected(windows, last):
    """Crowded periods, from who is present in each ten seconds."""
    out = {}
    for zone in (1, 2):
        present = [{m for z, m, w in windows if z == zone and w + 1 <= t < w + 7} for t in range(max(w for _, _, w in windows) + 9)]
        start = None
        for t, devices in enumerate(present):
            if len(devices) >= CAPACITY and start is None:
                start = t
            if len(devices) < CAPACITY and start is not None:
                during = present[start:t]
                ended = T0 + dt.timedelta(seconds=10 * t)
                if ended <= last - dt.timedelta(seconds=90):
                    out[zone, T0 + dt.timedelta(seconds=10 * start)] = ended, max(map(len, during)), len(set().union(*during))
                start = None
    return out


def _found(rows):
    found = {(r.zone_id, r.started_at): (r.ended_at, r.peak, r.devices) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("parts", [1, 3])
def test_alerts_match_presence(spark, tmp_path, parts):
    """In one run, and in several that go on in the same folder."""
    windows, lines = _feed(random.Random(8), 40)
    lines.append((T0 + dt.timedelta(hours=3), "junk"))  # only time passes
    size = -(-len(lines) // parts)
    for at in range(0, len(lines), size):
        spark.createDataFrame(lines[at : at + size], SENSOR_LINES).coalesce(1).write.mode("append").parquet(f"{tmp_path}/sensor_lines.parquet")
        rows = crowding_alerts_stream(spark, str(tmp_path), folder=f"{tmp_path}/job", capacity=CAPACITY).collect()
    expected = _expected(windows, lines[-1][0])
    assert len(expected) > 5 and _found(rows) == expected
    raised = spark.read.parquet(f"{tmp_path}/job/raised").collect()
    assert sorted((r.zone_id, r.started_at) for r in raised) == sorted(expected)


def test_no_alerts(spark, tmp_path):
    spark.createDataFrame([(T0, "1 a2:00:00:00:00:01 -60"), (None, None)], SENSOR_LINES).write.parquet(f"{tmp_path}/sensor_lines.parquet")
    assert crowding_alerts_stream(spark, str(tmp_path)).count() == 0
