"""Forecasts, kinds of days and the erasure of devices. All visits, addresses and
requests here are made up for the tests."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from dwellkit.operators.erasure import names_device, read_addresses
from dwellkit.operators.segments import day_profiles, segment_days
from dwellkit.plans import store, visits
from dwellkit.sources.sinks import append_new_visits, read_visit_store
from dwellkit.sources.tables import DERIVED_VISITS, SCHEMAS, VISITS

T0 = dt.datetime(2026, 5, 4)
PHONE, OTHER = "a2:00:00:00:00:01", "a2:00:00:00:00:02"


def _visits(spark, rows):
    """Visits of (zone, device, entry, exit)."""
    return spark.createDataFrame([(i, *r, None) for i, r in enumerate(rows)], VISITS)


def _forecast_dir(spark, tmp_path, rows, zones=(1, 2, 3)):
    _visits(spark, rows).write.parquet(f"{tmp_path}/visits.parquet")
    spark.createDataFrame([(z, f"zone {z}", None) for z in zones], SCHEMAS["zones"]).write.parquet(f"{tmp_path}/zones.parquet")
    return str(tmp_path)


def _entries(rng, weeks, rate):
    """Entries by chance, ``rate(zone, hour of the week)`` an hour."""
    out = []
    for h in range(weeks * 168):
        for zone in (1, 2):
            for _ in range(sum(rng.random() < rate(zone, h % 168) / 50 for _ in range(50))):
                t = T0 + dt.timedelta(hours=h, seconds=rng.randint(0, 3599))
                out.append((zone, PHONE, t, t))
    return out


@pytest.mark.parametrize("rate", [
    lambda zone, h: zone * (2 if 9 <= h % 24 < 17 else 0),  # zones share a rhythm
    lambda zone, h: 12 if (h % 24 < 12) == (zone == 1) else 0,  # one zone in the morning, one at night
])
def test_forecast_beats_the_plain_average(spark, tmp_path, rate):
    rows = _entries(random.Random(3), 5, rate)
    folder = _forecast_dir(spark, tmp_path, [*rows, (None, PHONE, T0, T0), (1, PHONE, None, T0)])
    start = T0 + dt.timedelta(weeks=4)
    found = visits.visit_forecast(spark, folder, str(start), out=f"{tmp_path}/out").collect()
    came = Counter((z, t.replace(minute=0, second=0)) for z, _, t, _ in rows)
    assert len({(r.zone_id, r.hour) for r in found}) == len(found) == 3 * 168
    assert all(r.visits == came[r.zone_id, r.hour] for r in found)
    plain = {(z, h): sum(came[z, h - dt.timedelta(weeks=w)] for w in (1, 2, 3)) / 3 for z, h in ((r.zone_id, r.hour) for r in found)}
    error = sum((r.forecast - r.visits) ** 2 for r in found)
    plain_error = sum((plain[r.zone_id, r.hour] - r.visits) ** 2 for r in found)
    assert error < plain_error
    kept = spark.read.parquet(f"{tmp_path}/out/error").first()
    assert (kept.error, kept.plain_error) == pytest.approx((error, plain_error))


def test_forecast_ignores_what_comes_later(spark, tmp_path):
    rows = _entries(random.Random(4), 3, lambda zone, h: 3)
    start = T0 + dt.timedelta(weeks=2)
    found = [
        {(r.zone_id, r.hour): r.forecast for r in visits.visit_forecast(spark, _forecast_dir(spark, tmp_path / name, some), str(start)).collect()}
        for name, some in {"all": rows, "before": [r for r in rows if r[2] < start]}.items()]
    assert found[0] == pytest.approx(found[1])


def test_forecast_without_recent_visits(spark, tmp_path):
    rows = _entries(random.Random(5), 2, lambda zone, h: 3)
    later = visits.visit_forecast(spark, _forecast_dir(spark, tmp_path / "late", rows), "2027-01-04 00:00:00").collect()
    assert {r.visits for r in later} == {0} and sum(r.forecast for r in later) == pytest.approx(len(rows) / 2, rel=0.01)
    none = visits.visit_forecast(spark, _forecast_dir(spark, tmp_path / "none", []), str(T0)).collect()
    assert len(none) == 3 * 168 and {(r.forecast, r.visits) for r in none} == {(0.0, 0)}


def _day(mac, day, **seconds):
    t = T0 + dt.timedelta(days=day)
    return [(int(z[1:]), mac, t, t + dt.timedelta(seconds=s)) for z, s in seconds.items()]


def test_segments_find_kinds_of_days(spark):
    rng = random.Random(6)
    rows = []
    for i in range(120):  # three kinds: mostly one zone each
        kind = i % 3
        rows += _day(f"m{i}", i % 5, **{f"z{z}": 900 + rng.randint(0, 90) if z == kind else rng.randint(1, 60) for z in range(3)})
    rows += [(None, "m0", T0, T0 + dt.timedelta(1)), (1, None, T0, T0 + dt.timedelta(1)), (1, "x", T0, T0), (1, "y", T0, None)]
    found = segment_days(day_profiles(_visits(spark, rows)), 3).collect()
    kinds = defaultdict(set)
    for r in found:
        kinds[r.segment].add(int(r.mac[1:]) % 3)
        assert sum(r.profile) == pytest.approx(1)
    assert len(found) == 120 and sorted(kinds) == [1, 2, 3] and all(len(k) == 1 for k in kinds.values())


@pytest.mark.parametrize("distinct", [0, 2, 4, 5, 6])
def test_no_segment_is_empty(spark, distinct):
    """Few distinct profiles, one of them very common."""
    rows = [r for i in range(distinct) for n in range(40 if i == 0 else 1) for r in _day(f"m{i}-{n}", 0, z1=100, z2=1 + 50 * i)]
    found = segment_days(day_profiles(_visits(spark, rows)), 4).collect()
    assert len(found) == (distinct + 39 if distinct else 0)
    assert len({r.segment for r in found}) == min(distinct, 4)


def test_addresses_are_read_or_refused():
    assert read_addresses(f" {PHONE.upper()}, {PHONE},*:*:*:*:*:05 ") == ["*:*:*:*:*:05", PHONE]
    for wrong in ("a2:00:00:00:00", "a2-00-00-00-00-01", f"{PHONE}:07", ".*"):
        with pytest.raises(ValueError):
            read_addresses([wrong])


def test_devices_are_found_in_any_text(spark):
    rows = [(None, False), ("", False), (OTHER, False), (PHONE.upper(), True), (f"9 {PHONE} junk", True), (f'{{"mac":"{PHONE}"}}', True),
            (f"11:22:{PHONE}:33", True), (PHONE[:-1], False), ("b2:00:00:00:00:05", True)]
    docs = spark.createDataFrame(rows, "`a text` string, expected boolean")
    found = docs.select("expected", names_device(docs, read_addresses([PHONE, "*:*:*:*:*:05"])).alias("found")).collect()
    assert all(r.found == r.expected for r in found)
    assert docs.where(names_device(docs, [])).count() == 0


def _device_tables(spark, folder):
    def frame(mac, length=128):
        return bytearray((bytes(22) + bytes.fromhex(mac.replace(":", "")) + bytes(100))[:length])

    rows = {
        "sightings": [(1, PHONE, -60, T0, T0)] * 2 + [(1, OTHER, -60, T0, T0)] * 2,
        "sensor_lines": [(T0, f"1 {PHONE.upper()}"), (T0, f"1 {OTHER} -60"), (None, None)],
        "captures": [(1, T0, frame(PHONE)), (1, T0, frame(PHONE, 27)), (1, T0, frame(OTHER)), (1, T0, None)],
        "visits": [(1, 1, OTHER, T0, T0, 0.0)],
        "visit_messages": [(T0, f'{{"mac": "{PHONE}"'), (T0, "{}")],
        "probe_traces": [(1, T0, OTHER, 1, [1], f"phone {PHONE}"), (1, T0, OTHER, 1, None, None)],
    }
    for name, some in rows.items():
        spark.createDataFrame(some, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")


def test_devices_are_erased_everywhere(spark, tmp_path):
    _device_tables(spark, tmp_path / "in")
    kept = f"{tmp_path}/store"
    append_new_visits(spark, spark.createDataFrame([(m, 1, m, T0, T0, 0.0) for m in (PHONE, OTHER)], DERIVED_VISITS), kept)

    def erase(source, out, addresses):
        found = store.device_erasure(spark, f"{tmp_path}/{source}", addresses, store=kept, out=f"{tmp_path}/{out}")
        return {r.table_name: (r.rows_before, r.rows_erased) for r in found.collect()}

    assert erase("in", "one", [PHONE]) == {
        "sightings": (4, 2), "sensor_lines": (3, 1), "captures": (4, 1), "visits": (1, 0), "visit_messages": (2, 1), "probe_traces": (2, 1)}
    assert [r.mac for r in read_visit_store(spark, kept).collect()] == [OTHER]
    assert {erased for _, erased in erase("one", "again", PHONE.upper()).values()} == {0}
    erase("one", "two", [OTHER])
    erase("in", "both", f"{OTHER},{PHONE},{OTHER}")
    for name in store.DEVICE_TABLES:
        one, both = (spark.read.parquet(f"{tmp_path}/{out}/{name}.parquet") for out in ("two", "both"))
        assert one.exceptAll(both).count() == both.exceptAll(one).count() == 0
