"""Phones behind addresses, their ways through the zones, and pseudonyms. All
addresses, traces and secrets here are made up for the tests."""

import datetime as dt
import hmac
import random

import pytest
from pyspark.sql import functions as F

from dwellkit.operators.paths import zone_paths
from dwellkit.operators.rotation import link_accuracy, phones, phones_by_zone
from dwellkit.plans import captures, visits
from dwellkit.sources.tables import PROBE_TRACES, VISITS, read_table

T0 = dt.datetime(2026, 5, 10, 10)


def _greedy(rows):
    """Phones by the plain rule: all pairs in order, each address linked once."""
    frames = {}
    for _, ts, mac, seq, elements, _ in rows:
        if None not in (mac, seq, elements):
            frames.setdefault(mac, []).append((ts, seq, elements))
    ends = {m: (min(f), max(f)) for m, f in frames.items()}
    pairs = []
    for a, (_, last) in ends.items():
        for b, (first, _) in ends.items():
            wait, step = (first[0] - last[0]).total_seconds(), (first[1] - last[1]) % 4096
            if a != b and 0 < wait <= 120 and first[2] == last[2] and 1 <= step <= 64:
                pairs.append((step, wait, a, b))
    after, before = {}, {}
    for _, _, a, b in sorted(pairs):
        if a not in after and b not in before:
            after[a], before[b] = b, a
    out = set()
    for mac in ends:
        chain = [mac]
        while chain[-1] in before:
            chain.append(before[chain[-1]])
        out.add((mac, chain[-1], before.get(mac), len(chain)))
    return out


def test_phones_match_the_plain_rule(spark):
    rng = random.Random(5)
    rows = []
    for i in range(150):  # dense enough for many pairs that compete
        start, seq = T0 + dt.timedelta(seconds=rng.randint(0, 900)), rng.choice([rng.randint(0, 300), rng.randint(4000, 4095)])
        for k in range(rng.randint(1, 4)):
            rows.append((1, start + dt.timedelta(seconds=20 * k), f"m{i:03}", (seq + 5 * k) % 4096, rng.choice([[1, 2], [1, 3]]) if i % 9 == 0 else [1, 2], ""))
    rows += [(1, T0, None, 1, [1], ""), (1, T0, "x", None, [1], ""), (1, T0, "y", 1, None, ""), *rows[:40]]
    found = phones(spark.createDataFrame(rows, PROBE_TRACES).repartition(5))
    expected = _greedy(rows)
    assert {tuple(r) for r in found.collect()} == expected and max(r[3] for r in expected) > 3
    assert phones(spark.createDataFrame([], PROBE_TRACES)).count() == 0


def test_share_of_right_links_on_known_phones(spark):
    """Made-up phones that change their address every five minutes for two hours."""
    rng = random.Random(6)
    rows, truth = [], []
    for phone in range(60):
        t, seq, before = T0 + dt.timedelta(seconds=rng.randint(0, 300)), rng.randint(0, 4095), None
        elements = rng.choice([[0, 1, 50], [0, 1, 45, 127], [0, 1, 3]])
        for change in range(24):
            mac = f"p{phone:02}-{change:02}"
            truth += [(mac, before)] if before else []
            for _ in range(10):
                rows.append((phone % 4, t, mac, seq, elements, ""))
                t, seq = t + dt.timedelta(seconds=rng.randint(10, 50)), (seq + rng.randint(1, 8)) % 4096
            before = mac
    traces = spark.createDataFrame(rows, PROBE_TRACES)
    found = phones(traces)
    share = link_accuracy(found, spark.createDataFrame(truth, "mac string, previous_mac string")).first()
    assert share.right > 0.95 and share.missed < 0.05
    days = phones_by_zone(traces, found).collect()
    assert sum(r.addresses for r in days) == 60 * 24 and sum(r.phones for r in days) < 100


def test_phones_of_the_stored_traces(spark, small_dir):
    rows = [tuple(r) for r in read_table(spark, small_dir, "probe_traces").collect()]
    assert {tuple(r) for r in captures.rotating_address_phones(spark, small_dir).collect()} == _greedy(rows)


def test_paths_cross_hours_but_not_days(spark):
    day = dt.datetime(2026, 5, 10)
    stays = [(1, 600), (1, 660), (2, 661), (2, 800), (1, 801), (3, 802), (3, 1439), (4, 1441)]
    rows = [(i, z, "a", day + dt.timedelta(minutes=m), None, None) for i, (z, m) in enumerate(stays)]
    rows += [(50 + r[0], *r[1:]) for r in rows] + [(99, 9, None, day, None, None), (98, None, "a", day, None, None), (97, 9, "a", None, None, None)]
    found = {(r.day.day, tuple(r.path)): (r.devices, r.path_rank) for r in zone_paths(spark.createDataFrame(rows, VISITS)).collect()}
    assert found == {(10, p): (1, 1) for p in [(1, 2), (2, 1), (1, 3), (1, 2, 1), (2, 1, 3)]}


@pytest.mark.parametrize("secret", ["short", "long " * 40])
def test_pseudonyms(spark, small_dir, secret):
    export = visits.anonymous_visit_export(spark, small_dir, secret)
    assert export.columns == ["zone_id", "pseudonym", "entered_at", "exited_at"]
    stored = read_table(spark, small_dir, "visits").where(F.col("entered_at").isNotNull()).collect()
    expected = sorted(str((r.zone_id, r.mac and hmac.new(secret.encode(), f"{r.entered_at:%Y-%m-%d} {r.mac}".encode(), "sha256").hexdigest(),
                           r.entered_at, r.exited_at)) for r in stored)
    assert sorted(str(tuple(r)) for r in export.collect()) == expected


def test_a_forgotten_secret_gives_new_pseudonyms(spark, small_dir):
    once, twice = (visits.anonymous_visit_export(spark, small_dir).select("pseudonym").dropna() for _ in range(2))
    assert once.count() and once.intersect(twice).count() == 0
