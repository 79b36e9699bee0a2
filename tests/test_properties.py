"""Properties of sessionization, checked against a plain-Python version on
random window sets (made up for the tests)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

EPOCH = dt.datetime(2024, 1, 1)
EPOCH_UTC = EPOCH.replace(tzinfo=dt.timezone.utc)


def expected_sessions(times, gap):
    out = []
    for key, ts in times.items():
        ts = sorted(set(ts))
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if t - prev >= gap:
                out.append((key, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        out.append((key, start, prev, n))
    return sorted(out)


keys = st.sampled_from(["a", "b", "c"])
slots = st.integers(min_value=0, max_value=8640 * 3)
window_sets = st.lists(st.tuples(keys, slots), min_size=1, max_size=120)


# Random visits and arrivals on a coarse grid, so equal times, touching
# intervals and midnight crossings are common (made up for the tests).
visit_rows = st.lists(
    st.tuples(st.integers(1, 3), st.integers(0, 2 * 86400 // 600), st.integers(0, 30)), min_size=1, max_size=60)


def _plain_peaks(rows):
    by_zone_day = {}
    for zone, start, length in rows:
        enter, leave = start * 600, (start + length) * 600
        for day in range(enter // 86400, leave // 86400 + 1):
            lo, hi = max(enter, day * 86400), min(leave, day * 86400 + 86399)
            by_zone_day.setdefault((zone, day), []).append((lo, hi))
    out = {}
    for key, spans in by_zone_day.items():
        instants = sorted({lo for lo, _ in spans})
        best = max(sum(1 for lo, hi in spans if lo <= t <= hi) for t in instants)
        first = min(t for t in instants if sum(1 for lo, hi in spans if lo <= t <= hi) == best)
        out[key] = (best, first)
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=visit_rows)
def test_peak_occupancy_matches_plain_python(spark, rows):
    from dwellkit.operators.occupancy import peak_occupancy

    df = spark.createDataFrame(
        [(i, z, "m", EPOCH_UTC + dt.timedelta(seconds=s * 600), EPOCH_UTC + dt.timedelta(seconds=(s + n) * 600), 0.0)
         for i, (z, s, n) in enumerate(rows)],
        "visit_id long, zone_id int, mac string, entered_at timestamp, exited_at timestamp, dwell_s double",
    )
    got = {(r.zone_id, (r.day - EPOCH.date()).days): (r.peak, int((r.peak_at - EPOCH).total_seconds()))
           for r in peak_occupancy(df).collect()}
    assert got == _plain_peaks(rows)


arrivals = st.lists(st.tuples(st.integers(1, 2), st.integers(0, 3 * 3600 // 20)), min_size=2, max_size=80)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=arrivals)
def test_silence_gaps_match_plain_python(spark, rows):
    from dwellkit.operators.footfall import silence_gaps

    df = spark.createDataFrame(
        [(z, "m", -60, None, EPOCH_UTC + dt.timedelta(seconds=s * 20)) for z, s in rows],
        "zone_id int, mac string, rssi int, ts timestamp, received_at timestamp",
    )
    want = set()
    for zone in {z for z, _ in rows}:
        times = sorted(s * 20 for z, s in rows if z == zone)
        want |= {(zone, a, b) for a, b in zip(times, times[1:]) if b - a > 300}
    got = {(r.zone_id, int((r.gap_start - EPOCH).total_seconds()), int((r.gap_end - EPOCH).total_seconds()))
           for r in silence_gaps(df, 300).collect()}
    assert got == want


# Made-up feed lines built from digits, signs, letters and ASCII white space.
line_text = st.text(alphabet=st.sampled_from(list("0123456789-+:.ab AZ\t\r\x0b\x0c")), max_size=24)


def _plain_parse(line):
    tokens = line.split(" ")
    if len(tokens) < 3:
        return None
    zone, mac, rssi = tokens[0], tokens[1], tokens[2].rstrip(" \t\n\r\x0b\x0c")
    if not zone or not all("0" <= c <= "9" for c in zone) or int(zone) > 2**31 - 1:
        return None
    if not mac:
        return None
    digits = rssi[1:] if rssi[:1] in ("+", "-") else rssi
    if not digits or not all("0" <= c <= "9" for c in digits) or not -2**31 <= int(rssi) <= 2**31 - 1:
        return None
    return int(zone), mac, int(rssi)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(st.one_of(line_text, st.builds(lambda z, m, r, tail: f"{z} {m} {r}{tail}",
                                                     st.integers(0, 3_000_000_000), st.sampled_from(["ab:cd", "x", ""]),
                                                     st.integers(-3_000_000_000, 3_000_000_000), line_text)),
                      min_size=1, max_size=40))
def test_parse_lines_matches_plain_python(spark, lines):
    from dwellkit.operators.lines import parse_lines

    df = spark.createDataFrame([(EPOCH_UTC, line) for line in lines], "received_at timestamp, line string")
    got = {r.line: ((r.zone_id, r.mac, r.rssi) if r.accepted else None) for r in parse_lines(df).collect()}
    assert got == {line: _plain_parse(line) for line in lines}


# Made-up visit messages: mostly valid fields, some perturbed.
def _field(valid, odd):
    return st.one_of(st.sampled_from(valid), st.sampled_from(valid), st.sampled_from(odd))


message_docs = st.fixed_dictionaries({}, optional={
    "idRecinto": _field([3, 17, "4"], [3.0, "x", None, True, " 3", "3\n", 2**31, "-3"]),
    "mac": _field(["02:00:00:00:00:01"], ["", None, 5, "ab\n"]),
    "momentoChegada": _field(["2026-05-04 10:00:00"], ["2026-05-04T10:00:00", "2026-02-30 10:00:00", None, 7,
                                                       "2026-05-04 10:00:00\n"]),
    "momentoSaida": _field(["2026-05-04 10:05:00"], ["04/05/2026 10:05", None]),
    "tempoPermanencia": _field([300.0, 300, -86100.0], ["300", None, True]),
})


def _plain_message(body):
    import json
    import re

    try:
        doc = json.loads(body)
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    zone = doc.get("idRecinto")
    if isinstance(zone, bool) or not (isinstance(zone, int) or (isinstance(zone, str) and re.fullmatch("[0-9]+", zone))):
        return None
    zone = int(zone)
    if not -2**31 <= zone < 2**31:
        return None
    mac = doc.get("mac")
    times = []
    for key in ("momentoChegada", "momentoSaida"):
        text = doc.get(key)
        if not isinstance(text, str) or not re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
            return None
        try:
            times.append(dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S"))
        except ValueError:
            return None
    dwell = doc.get("tempoPermanencia")
    if not isinstance(mac, str) or not mac or isinstance(dwell, bool) or not isinstance(dwell, (int, float)):
        return None
    return zone, mac, times[0], times[1], float(dwell)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(docs=st.lists(message_docs, min_size=1, max_size=40))
def test_message_validation_matches_plain_python(spark, docs):
    import json

    from dwellkit.operators.messages import messages_to_visits

    bodies = list({json.dumps(d) for d in docs})
    df = spark.createDataFrame([(None, b) for b in bodies], "received_at timestamp, body string")
    got = {r.body: ((r.zone_id, r.mac, r.entered_at, r.exited_at, r.dwell_s) if r.valid else None)
           for r in messages_to_visits(df).collect()}
    assert got == {b: _plain_message(b) for b in bodies}


# Made-up visits of a few devices, on a 15-minute grid so intervals touch
# at hour-bucket boundaries.
overlap_rows = st.lists(st.tuples(st.integers(1, 4), st.sampled_from(["a", "b", "c"]), st.integers(0, 40),
                                  st.integers(0, 12)), min_size=2, max_size=30)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=overlap_rows)
def test_overlap_pairs_match_all_pairs(spark, rows):
    from dwellkit.operators.occupancy import overlap_pairs

    spans = [(z, m, s * 900, (s + n) * 900) for z, m, s, n in rows]
    want = {}
    for i, (za, ma, sa, ea) in enumerate(spans):
        for zb, mb, sb, eb in spans[i + 1:]:
            if ma == mb and za != zb and max(sa, sb) <= min(ea, eb):
                key = (min(za, zb), max(za, zb))
                pairs, macs, secs = want.get(key, (0, set(), 0.0))
                want[key] = (pairs + 1, macs | {ma}, secs + min(ea, eb) - max(sa, sb))
    df = spark.createDataFrame(
        [(i, z, m, EPOCH_UTC + dt.timedelta(seconds=s), EPOCH_UTC + dt.timedelta(seconds=e), 0.0)
         for i, (z, m, s, e) in enumerate(spans)],
        "visit_id long, zone_id int, mac string, entered_at timestamp, exited_at timestamp, dwell_s double",
    )
    got = {(r.zone_a, r.zone_b): (r.pairs, r.devices, r.overlap_s) for r in overlap_pairs(df).collect()}
    assert got == {k: (p, len(m), s) for k, (p, m, s) in want.items()}
