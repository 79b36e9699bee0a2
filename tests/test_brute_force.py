"""Queries without a SQL statement, checked against plain-Python versions
computed from the same Parquet files, or against their error bounds."""

import json
import math
from collections import Counter
import re
import unicodedata

import pandas as pd
import pytest

from dwellkit.plans import captures, messages, reports, sightings, visits


def table(tables_dir, name):
    return pd.read_parquet(f"{tables_dir}/{name}.parquet")


# ---------------------------------------------------------------- requests

def _text_time(x):
    if isinstance(x, str) and (re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", x)
                               or re.fullmatch(r"\d{4}-\d{2}-\d{2}", x)):
        try:
            return pd.Timestamp(x, tz="UTC")
        except ValueError:
            return None
    return None


def _zone_arg(x):
    if isinstance(x, bool):
        return None
    if isinstance(x, int):
        return x
    if isinstance(x, str) and re.fullmatch(r"[0-9]+", x):
        return int(x)
    return None


def expected_answer(endpoint, body, vz):
    if endpoint not in ("/recintos", "/recinto/tempo", "/recintos/mediapermanencia", "/recinto/mediapermanencia"):
        return "not_found", None
    try:
        doc = json.loads(body) if body is not None else None
    except ValueError:
        doc = None
    if endpoint == "/recintos/mediapermanencia":
        g = vz.groupby(["zone_id", "zone_name"])["dwell_s"].mean().reset_index()
        pairs = {(r.zone_name, None if pd.isna(r.dwell_s) else r.dwell_s) for r in g.itertuples()}
        return "ok", [{"recinto": n, "permanencia": None if m is None else int(m)} for n, m in pairs]
    if not isinstance(doc, dict):
        return "bad_request", None
    if endpoint in ("/recintos", "/recinto/tempo"):
        s, e = _text_time(doc.get("inicio")), _text_time(doc.get("fim"))
        z = _zone_arg(doc.get("recinto")) if endpoint == "/recinto/tempo" else 0
        if s is None or e is None or z is None:
            return "bad_request", None
        m = vz[(vz.entered_at >= s) & (vz.exited_at <= e)]
        if endpoint == "/recintos":
            g = m.groupby(["zone_id", "zone_name"]).size().reset_index(name="n")
            return "ok", [{"recinto": n, "populacao": int(c)} for n, c in {(r.zone_name, r.n) for r in g.itertuples()}]
        m = m[m.zone_id == z]
        return "ok", [{"intervalo": m.zone_name.max() if len(m) else None, "quantidade": len(m) if len(m) else None}]
    z = _zone_arg(doc.get("recinto"))
    if z is None:
        return "bad_request", None
    m = vz[vz.zone_id == z]
    mean = m.dwell_s.mean() if len(m) else None
    return "ok", [{"recinto": m.zone_name.max() if len(m) else None,
                   "permanencia": None if mean is None or pd.isna(mean) else int(mean)}]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_request_answers(spark, scale):
    from tests.conftest import data_root

    d = f"{data_root()}/{scale}"
    got = reports.report_request_answers(spark, d).toPandas().set_index("request_id")
    req, vis, zones = table(d, "report_requests"), table(d, "visits"), table(d, "zones")
    vz = vis.merge(zones, on="zone_id")

    def key(obj):
        return json.dumps(obj, sort_keys=True)

    assert len(got) == len(req)
    for r in req.itertuples():
        status, rows = expected_answer(r.endpoint, r.body, vz)
        assert got.loc[r.request_id, "status"] == status, r
        response = got.loc[r.request_id, "response"]
        if rows is None:
            assert response is None or pd.isna(response)
        else:
            assert sorted(map(key, json.loads(response)["dados"])) == sorted(map(key, rows)), r


# ------------------------------------------------------------- companions

def test_companion_groups(spark, medium_dir):
    v = table(medium_dir, "visits").dropna(subset=["zone_id", "mac", "entered_at", "exited_at"])
    zones_of = {}
    for _, grp in v.groupby("zone_id"):
        rows = grp.sort_values("entered_at").to_dict("records")
        for i, a in enumerate(rows):
            for b in rows[i + 1:]:
                if (b["entered_at"] - a["entered_at"]).total_seconds() > 30:
                    break
                if a["mac"] != b["mac"] and abs((a["exited_at"] - b["exited_at"]).total_seconds()) <= 30:
                    pair = tuple(sorted((a["mac"], b["mac"])))
                    zones_of.setdefault(pair, set()).add(a["zone_id"])
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for (a, b), zs in zones_of.items():
        if len(zs) >= 3:
            parent[find(a)] = find(b)
    groups = {}
    for m in list(parent):
        groups.setdefault(find(m), []).append(m)
    want = {m: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for m in g}
    got = {r.mac: (r.group_id, r.group_size) for r in visits.companion_groups(spark, medium_dir).collect()}
    assert got == want


# ------------------------------------------------------------- zone names

def test_ambiguous_zone_names(spark, medium_dir):
    zones = table(medium_dir, "zones")
    zones["k"] = zones.zone_name.map(lambda s: unicodedata.normalize("NFC", s).strip().casefold())
    groups = zones.groupby("k").zone_id.agg(["min", "count"])
    want = {(int(groups.loc[r.k, "min"]), r.zone_id, r.zone_name) for r in zones.itertuples()
            if groups.loc[r.k, "count"] >= 2}
    got = {tuple(r) for r in visits.ambiguous_zone_names(spark, medium_dir).collect()}
    assert got == want and len(want) >= 4


# ------------------------------------------------------------ frame text

def _ssid(frame):
    if frame is None or len(frame) < 38 or (frame[12] & 0xFC) != 0x40:
        return None
    n = min(frame[37], 86)
    raw = frame[38:38 + n]
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        text = None
    return ":".join(f"{b:02x}" for b in frame[22:28]), frame[37], text


def test_probe_ssids(spark, medium_dir):
    cap = table(medium_dir, "captures")
    want = Counter((r.zone_id, *x) for r in cap.itertuples() if (x := _ssid(r.frame)) is not None)
    got = Counter((r.zone_id, r.mac, r.ssid_length, r.ssid) for r in captures.probe_ssids(spark, medium_dir).collect())
    assert got == want
    assert any(k[3] is None for k in want) and any(k[3] == "" for k in want)


def test_ssid_popularity(spark, medium_dir):
    cap = table(medium_dir, "captures")
    rows = {(r.zone_id, x[2], x[0]) for r in cap.itertuples() if (x := _ssid(r.frame)) is not None and x[2]}
    counts = pd.DataFrame(list(rows), columns=["zone_id", "ssid", "mac"]).groupby(["zone_id", "ssid"]).size()
    want = set()
    for zone, grp in counts.reset_index(name="n").groupby("zone_id"):
        ranked = sorted(grp.itertuples(), key=lambda r: (-r.n, r.ssid.encode("utf-8")))[:5]
        want |= {(zone, i + 1, r.ssid, r.n) for i, r in enumerate(ranked)}
    got = {tuple(r) for r in captures.ssid_popularity(spark, medium_dir).collect()}
    assert got == want


def test_visits_to_json(spark, medium_dir):
    v = table(medium_dir, "visits").set_index("visit_id")
    got = messages.visits_to_json(spark, medium_dir).toPandas()
    assert len(got) == len(v)
    for r in got.itertuples():
        doc = json.loads(r.message)
        src = v.loc[r.visit_id]
        assert set(doc) == {"idRecinto", "mac", "momentoChegada", "momentoSaida", "tempoPermanencia"}
        assert doc["idRecinto"] == (None if pd.isna(src.zone_id) else int(src.zone_id))
        assert doc["mac"] == (None if src.mac is None else src.mac)
        exp_in = None if pd.isna(src.entered_at) else src.entered_at.strftime("%Y-%m-%d %H:%M:%S")
        assert doc["momentoChegada"] == exp_in
        assert (doc["tempoPermanencia"] is None) == pd.isna(src.dwell_s)


# --------------------------------------------------------- approximations

def test_approx_daily_unique_devices(spark, medium_dir):
    s = table(medium_dir, "sightings").dropna(subset=["zone_id", "mac", "ts"])
    s["day"] = s.ts.dt.tz_convert("UTC").dt.date
    exact = s.groupby(["zone_id", "day"]).mac.nunique()
    got = sightings.approx_daily_unique_devices(spark, medium_dir).toPandas()
    assert len(got) == len(exact)
    for r in got.itertuples():
        true = exact.loc[(r.zone_id, r.day)]
        assert abs(r.device_estimate - true) <= 0.05 * true


def test_approx_top_devices(spark, medium_dir):
    s = table(medium_dir, "sightings").dropna(subset=["mac"])
    counts = s.mac.value_counts()
    n = len(s)
    c20 = counts.iloc[19]
    got = sightings.approx_top_devices(spark, medium_dir).toPandas()
    assert len(got) <= 20
    for r in got.itertuples():
        assert abs(r.sightings_estimate - counts[r.mac]) <= 0.001 * n
        assert counts[r.mac] >= c20 - 0.002 * n
    for mac, c in counts.items():
        if c > c20 + 0.002 * n:
            assert mac in set(got.mac)


def test_dwell_quantiles(spark, medium_dir):
    v = table(medium_dir, "visits").dropna(subset=["zone_id", "entered_at", "exited_at"])
    v = v[v.exited_at >= v.entered_at]
    v["d"] = (v.exited_at - v.entered_at).dt.total_seconds()
    got = visits.dwell_quantiles_by_zone(spark, medium_dir).toPandas().set_index("zone_id")
    for zone, grp in v.groupby("zone_id"):
        values = sorted(grp.d)
        n = len(values)
        assert got.loc[zone, "visits"] == n
        for q, col in ((0.5, "p50_s"), (0.9, "p90_s"), (0.99, "p99_s")):
            target = math.ceil(q * n)
            x = got.loc[zone, col]
            ranks = [i + 1 for i, y in enumerate(values) if y == x]
            assert ranks, (zone, col)
            assert min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1e-9, (zone, col)


def test_request_answers_with_reversed_visits(spark):
    import datetime as dt

    from dwellkit.operators.requests import answer_requests
    from dwellkit.sources.tables import REPORT_REQUESTS, VISITS, ZONES

    # Made-up visits: normal ones, one whose exit precedes its entry (by two
    # days), one open and one in an unknown zone.
    def t(text):
        return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)

    visits = [
        (1, 1, "m1", t("2026-05-10 10:00:00"), t("2026-05-10 11:00:00"), 3600.0),
        (2, 1, "m2", t("2026-05-12 10:00:00"), t("2026-05-10 09:00:00"), -90.0),
        (3, 2, "m3", t("2026-05-10 23:59:50"), t("2026-05-11 00:00:10"), -86380.0),
        (4, 2, "m4", t("2026-05-10 12:00:00"), None, None),
        (5, 9, "m5", t("2026-05-10 12:00:00"), t("2026-05-10 12:10:00"), 600.0),
    ]
    zones = [(1, "Aviary", None), (2, "Pond", None)]
    requests = [
        (1, "/recintos", '{"inicio": "2026-05-10 00:00:00", "fim": "2026-05-11 00:00:00"}'),
        (2, "/recintos", '{"inicio": "2026-05-11 00:00:00", "fim": "2026-05-10 10:00:00"}'),
        (3, "/recintos", '{"inicio": "2026-05-09", "fim": "2026-05-10 12:00:00"}'),
        (4, "/recinto/tempo", '{"inicio": "2026-05-09", "fim": "2026-05-13", "recinto": "1"}'),
        (5, "/recinto/tempo", '{"inicio": "2026-05-09", "fim": "2026-05-13", "recinto": 7}'),
        (6, "/recinto/mediapermanencia", '{"recinto": 2}'),
        (7, "/recinto/mediapermanencia", '{"recinto": 2.5}'),
        (8, "/recintos/mediapermanencia", ""),
        (9, "/recintos/", "{}"),
        (10, "/recintos", '{"inicio": "2026-05-09T00:00:00", "fim": "2026-05-13"}'),
        (11, "/recinto/tempo", '{"inicio": "2026-05-09", "fim": "2026-05-13"'),
    ]
    now = t("2026-06-01 00:00:00")
    got = answer_requests(
        spark.createDataFrame([(i, e, b, now) for i, e, b in requests], REPORT_REQUESTS),
        spark.createDataFrame(visits, VISITS), spark.createDataFrame(zones, ZONES),
    ).toPandas().set_index("request_id")
    vz = pd.DataFrame(visits, columns=["visit_id", "zone_id", "mac", "entered_at", "exited_at", "dwell_s"]).merge(
        pd.DataFrame(zones, columns=["zone_id", "zone_name", "animal_id"]), on="zone_id")
    vz["entered_at"] = pd.to_datetime(vz.entered_at, utc=True)
    vz["exited_at"] = pd.to_datetime(vz.exited_at, utc=True)

    def key(obj):
        return json.dumps(obj, sort_keys=True)

    for request_id, endpoint, body in requests:
        status, rows = expected_answer(endpoint, body, vz)
        assert got.loc[request_id, "status"] == status, request_id
        if rows is not None:
            doc = json.loads(got.loc[request_id, "response"])["dados"]
            assert sorted(map(key, doc)) == sorted(map(key, rows)), request_id
    assert json.loads(got.loc[2, "response"]) == {"dados": [{"recinto": "Aviary", "populacao": 1}]}
    assert json.loads(got.loc[3, "response"]) == {"dados": [{"recinto": "Aviary", "populacao": 2}]}


def test_range_counts_match_all_pairs(spark):
    """Made-up visits and ranges: reversed, empty, touching and centuries long."""
    import datetime as dt
    import random

    from dwellkit.operators.requests import range_counts

    rng = random.Random(11)
    t0 = dt.datetime(2026, 5, 10, 23, tzinfo=dt.timezone.utc)
    at = lambda spread: t0 + dt.timedelta(minutes=rng.randint(0, spread))
    visits = []
    for _ in range(400):
        enter = at(180)
        visits.append((rng.randint(1, 3), enter, enter + dt.timedelta(minutes=rng.choice([0, 1, 5, 30, 90, 3000, -1, -40, -2000]))))
    visits += [(1, None, t0), (2, t0, None), (None, t0, t0), (3, t0, t0.replace(year=2226))]
    ranges = [(i, rng.choice([None, 1, 2, 3, 9]), at(200), at(200)) for i in range(150)]
    ranges += [(900, None, t0.replace(year=1926), t0.replace(year=2126)), (901, None, t0.replace(year=2126), t0.replace(year=1926))]
    expected = {}
    for i, zone, start, end in ranges:
        for z, enter, leave in visits:
            if None not in (z, enter, leave) and zone in (None, z) and enter >= start and leave <= end:
                expected[i, z] = expected.get((i, z), 0) + 1
    got = range_counts(
        spark.createDataFrame(ranges, "request_id bigint, zone bigint, start timestamp, end timestamp"),
        spark.createDataFrame(visits, "zone_id int, entered_at timestamp, exited_at timestamp"))
    assert {(r.request_id, r.zone_id): r.visit_count for r in got.collect()} == expected
