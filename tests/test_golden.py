"""Hand-worked cases: small inputs built here, with the expected results
worked out by hand. All device addresses and rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dwellkit.operators import frames, lines, messages, quality
from dwellkit.sources.tables import CAPTURES, SENSOR_LINES, SIGHTINGS, VISITS, ZONES, ANIMALS

UTC = dt.timezone.utc


def ts(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def dev(n):
    return f"02:00:00:00:00:{n}"


# ---------------------------------------------------------------- frames

def _frame(b0, fc, ssid_len, ssid_bytes, sender="0200000000a1"):
    raw = bytearray(128)
    raw[0] = b0
    raw[12], raw[13] = fc
    raw[22:28] = bytes.fromhex(sender)
    raw[37] = ssid_len
    raw[38:38 + len(ssid_bytes)] = ssid_bytes
    return bytes(raw)


@pytest.fixture(scope="module")
def capture_rows(spark):
    t = ts("2024-01-01 10:00:00")
    rows = [
        (1, t, _frame(0xC4, (0x40, 0x00), 3, b"zoo")),
        (1, t, _frame(0xC4, (0x80, 0x00), 0, b"")),          # beacon
        (1, t, _frame(0xC4, (0x48, 0x00), 0, b"")),          # type 2, subtype 4
        (1, t, _frame(0x80, (0x41, 0x03), 200, b"x" * 86)),  # version 1, DS bits, cut SSID
        (1, t, _frame(0xFF, (0x40, 0x00), 1, b"\xff")),       # invalid UTF-8
        (1, t, None),                                        # odd: NULL frame
        (1, t, bytes([0xC4] * 10)),                           # odd: truncated
    ]
    return spark.createDataFrame(rows, CAPTURES)


def test_decode_frames(capture_rows):
    got = {(r.rssi, r.version, r.frame_type, r.frame_subtype, r.to_ds, r.from_ds, r.frame_len)
           for r in frames.decode_frames(capture_rows).collect()}
    assert (-60, 0, 0, 4, 0, 0, 128) in got
    assert (-60, 0, 0, 8, 0, 0, 128) in got
    assert (-60, 0, 2, 4, 0, 0, 128) in got
    assert (-128, 1, 0, 4, 1, 1, 128) in got
    assert (None, None, None, None, None, None, None) in got
    assert (-60, None, None, None, None, None, 10) in got


def test_probe_requests_and_sightings(capture_rows):
    kept = frames.extract_sightings(capture_rows).collect()
    assert sorted(r.rssi for r in kept) == [-128, -60, -1]
    assert {r.mac for r in kept} == {"02:00:00:00:00:a1"}
    assert frames.probe_requests(capture_rows).count() == 3


def test_probe_ssids(capture_rows):
    got = sorted((r.mac, r.ssid_length, r.ssid)
                 for r in frames.probe_ssids(capture_rows).collect())
    ssids = {(r[1], r[2]) for r in got}
    assert (3, "zoo") in ssids
    assert (200, "x" * 86) in ssids
    assert (1, None) in ssids


def test_capture_lines_parse_back(spark, capture_rows):
    out = frames.capture_lines(capture_rows)
    parsed = lines.parse_lines(out.select(F.col("ts").alias("received_at"), "line"))
    assert parsed.where(~F.col("accepted")).count() == 0
    assert sorted(r.line for r in out.collect()) == sorted(
        ["1 02:00:00:00:00:a1 -60", "1 02:00:00:00:00:a1 -128", "1 02:00:00:00:00:a1 -1"]
    )


# ----------------------------------------------------------------- lines

def test_parse_lines(spark):
    t = ts("2024-01-01 10:00:00")
    cases = {
        f"2 {dev('01')} -60": (2, dev("01"), -60),
        f"2 {dev('01')} -60 extra": (2, dev("01"), -60),
        f"02 {dev('01')} -60": (2, dev("01"), -60),
        f"2 {dev('01')} -60\r": (2, dev("01"), -60),
        f"2 {dev('01')}": None,
        f"2  {dev('01')} -60": None,
        f"2 {dev('01')} -60.5": None,
        f"x {dev('01')} -60": None,
        f" 2 {dev('01')} -60": None,
        "": None,
        f"99999999999 {dev('01')} -60": None,
        f"2\r {dev('01')} -60": None,
        f"2 {dev('01')} -60\n": (2, dev("01"), -60),
    }
    df = spark.createDataFrame([(t, line) for line in cases], SENSOR_LINES)
    got = {r.line: (r.zone_id, r.mac, r.rssi) if r.accepted else None for r in lines.parse_lines(df).collect()}
    assert got == cases


def test_to_lines_round_trip(spark):
    t = ts("2024-01-01 10:00:00")
    rows = [(2, dev("01"), -60, t, t), (40, "AB:CD", 5, None, t), (None, dev("02"), -1, t, t), (3, dev("03"), None, t, t)]
    out = lines.to_lines(spark.createDataFrame(rows, SIGHTINGS))
    assert sorted(r.line for r in out.collect()) == sorted([f"2 {dev('01')} -60", "40 AB:CD 5"])
    back = lines.parse_lines(out.select(F.col("ts").alias("received_at"), "line"))
    assert {(r.zone_id, r.mac, r.rssi) for r in back.collect()} == {(2, dev("01"), -60), (40, "AB:CD", 5)}


# ------------------------------------------------------ sightings -> visits

WINDOWS = """1,01,2024-01-01 10:00:00,-60 -62 -64
1,01,2024-01-01 10:00:10,-70 -70 -70
1,01,2024-01-01 10:01:00,-80 -80 -80
1,02,2024-01-01 10:00:00,-60 -60 -60
1,02,2024-01-01 10:00:10,-60 -60 -60
1,02,2024-01-01 10:01:10,-60 -60 -60
1,02,2024-01-01 10:01:30,-60 -60 -60
1,03,2024-01-01 10:00:00,-60 -60 -60
2,04,2024-01-01 10:00:00,-80 -80 -81
2,04,2024-01-01 10:00:10,-60 -60 -60
2,05,2024-01-01 10:00:00,-50
2,05,2024-01-01 10:00:30,-50 -52
2,01,2024-01-01 10:00:00,-75 -75 -75
2,01,2024-01-01 10:00:20,-75 -75 -75
2,06,2024-01-01 23:59:40,-60 -60 -60
2,06,2024-01-02 00:00:00,-60 -60 -60
9,07,2024-01-01 10:00:00,-60 -60 -60
9,07,2024-01-01 10:00:10,-60 -60 -60"""


def fixture_sightings(spark, extra=()):
    rows = []
    for line in WINDOWS.splitlines():
        zone, d, start, readings = line.split(",")
        t0 = ts(start)
        for i, r in enumerate(readings.split()):
            rows.append((int(zone), dev(d), int(r), t0 + dt.timedelta(seconds=i), t0 + dt.timedelta(seconds=i)))
    rows.extend(extra)
    return spark.createDataFrame(rows, SIGHTINGS)


def _visit_set(df):
    return {(r.zone_id, r.mac[-2:], r.entered_at.strftime("%H:%M:%S"), r.exited_at.strftime("%H:%M:%S"), r.dwell_s)
            for r in df.collect()}


EXPECTED_VISITS = {
    (1, "01", "10:00:10", "10:01:10", 60.0),
    (1, "02", "10:00:10", "10:00:20", 10.0),
    (1, "02", "10:01:20", "10:01:40", 20.0),
    (2, "01", "10:00:10", "10:00:30", 20.0),
    (2, "06", "23:59:50", "00:00:10", 20.0),
    (9, "07", "10:00:10", "10:00:20", 10.0),
}


# ---------------------------------------------------------------- reports

ZONE_ROWS = [(1, "Aviary", 1), (2, "Primates", 2), (3, "Pond", None), (4, "Pond", None), (5, "Reptiles", None)]
VISIT_ROWS = """v01,1,01,10:00:00,10:01:00,60
v02,1,01,10:30:00,10:30:15,15
v03,1,02,09:59:50,10:00:20,30
v04,2,03,10:59:35,11:00:00,25
v05,2,04,10:59:50,11:00:10,20
v06,2,05,10:10:00,,
v07,3,06,10:05:00,10:05:10,10
v08,3,07,10:06:00,10:06:11,11
v09,4,08,10:05:00,10:05:10,10
v10,4,09,10:06:00,10:06:10,10
v11,,0a,10:20:00,10:20:30,30"""


def report_tables(spark, extra_visits=(), extra_zones=()):
    day = "2024-01-01 "
    rows = []
    for line in VISIT_ROWS.splitlines():
        vid, zone, d, t_in, t_out, dwell = line.split(",")
        rows.append((int(vid[1:]), int(zone) if zone else None, dev(d), ts(day + t_in),
                     ts(day + t_out) if t_out else None, float(dwell) if dwell else None))
    rows.extend(extra_visits)
    visits = spark.createDataFrame(rows, VISITS)
    zones = spark.createDataFrame(ZONE_ROWS + list(extra_zones), ZONES)
    animals = spark.createDataFrame([(1, "Falcon"), (2, "Capuchin")], ANIMALS)
    return visits, zones, animals


RANGE = ("2024-01-01 10:00:00", "2024-01-01 11:00:00")


def test_quality_finds_planted_violations(spark):
    t = ts("2024-01-01 10:00:00")
    extra_visits = [(1, 1, dev("0b"), t, t, 0.0), (12, 1, None, t, t, 0.0), (13, 1, "m" * 46, t, t, 0.0),
                    (14, 9, dev("0c"), t, t, 0.0)]
    extra_zones = [(6, "n" * 121, None), (7, "Lake", 9)]
    visits, zones, animals = report_tables(spark, extra_visits, extra_zones)
    got = sorted(tuple(r) for r in quality.constraint_violations(visits, zones, animals).collect())
    assert got == sorted([("visits", "key_repeated", "visit_id", 1), ("visits", "key_repeated", "visit_id", 1),
                          ("visits", "not_null", "mac", 12), ("visits", "too_long", "mac", 13),
                          ("zones", "too_long", "zone_name", 6)])
    orphans = sorted(tuple(r) for r in quality.orphan_rows(visits, zones, animals).collect())
    assert orphans == [("visits", 14, "zone_id", 9), ("zones", 7, "animal_id", 9)]


def test_clean_tables_have_no_violations(spark):
    visits, zones, animals = report_tables(spark)
    assert quality.constraint_violations(visits, zones, animals).count() == 0
    assert quality.orphan_rows(visits, zones, animals).count() == 0


# ------------------------------------------------------------------- JSON

def test_message_round_trip(spark):
    visits, _, _ = report_tables(spark)
    out = messages.visits_to_messages(visits.where(F.col("exited_at").isNotNull() & F.col("zone_id").isNotNull()))
    back = messages.messages_to_visits(out.select(F.lit(None).cast("timestamp").alias("received_at"),
                                                  F.col("message").alias("body")))
    assert back.where(~F.col("valid")).count() == 0
    want = {(r.zone_id, r.mac, r.entered_at, r.exited_at, r.dwell_s)
            for r in visits.where(F.col("exited_at").isNotNull() & F.col("zone_id").isNotNull()).collect()}
    assert {(r.zone_id, r.mac, r.entered_at, r.exited_at, r.dwell_s) for r in back.collect()} == want


def test_message_validation(spark):
    t = ts("2024-01-01 10:00:00")
    ok = ('{"idRecinto":1,"mac":"02:00:00:00:00:01","momentoChegada":"2024-01-01 10:00:10",'
          '"momentoSaida":"2024-01-01 10:01:10","tempoPermanencia":60.0}')
    bodies = {
        ok: True,
        "  " + ok + "  ": True,
        ok.replace('"idRecinto":1', '"idRecinto":"1"'): True,
        ok.replace("60.0}", "60}"): True,
        ok.replace('"mac":"02:00:00:00:00:01",', ""): False,
        ok.replace('"02:00:00:00:00:01"', "null"): False,
        ok.replace("2024-01-01 10:00:10", "2024-01-01T10:00:10"): False,
        ok.replace("2024-01-01 10:00:10", "01/01/2024 10:00"): False,
        ok[:40]: False,
        ok.replace('"idRecinto":1', '"idRecinto":"x1"'): False,
        ok.replace('"idRecinto":1', '"idRecinto":"1\\n"'): False,
        ok.replace("2024-01-01 10:00:10", "2024-01-01 10:00:10\\n"): False,
    }
    df = spark.createDataFrame([(t, b) for b in bodies], "received_at timestamp, body string")
    got = {r.body: r.valid for r in messages.messages_to_visits(df).collect()}
    assert got == bodies


# ---------------------------------------------------------- address linking

def test_address_linking(spark):
    from dwellkit.operators.linking import link_addresses

    # Made-up phones: P rotates 06:..:a1 -> a2 -> a3 in zone 1, Q rotates
    # 0a:..:b1 -> b2 in zone 2; c1 appears in zone 1 right after a1 but much
    # weaker; 00:.. is a fixed (universal) address and is never linked.
    start = ts("2024-01-01 10:00:00")
    plan = [("06:00:00:00:00:a1", 1, 0, -60), ("06:00:00:00:00:a2", 1, 320, -62),
            ("06:00:00:00:00:a3", 1, 640, -61), ("0a:00:00:00:00:b1", 2, 0, -70),
            ("0a:00:00:00:00:b2", 2, 330, -71), ("0e:00:00:00:00:c1", 1, 330, -95),
            ("00:00:00:00:00:d1", 1, 330, -60)]
    rows = []
    for mac, zone, offset, rssi in plan:
        for i in range(0, 300, 15):
            t = start + dt.timedelta(seconds=offset + i)
            rows.append((zone, mac, rssi, t, t))
    sightings = spark.createDataFrame(rows, SIGHTINGS)
    ssids = spark.createDataFrame([("06:00:00:00:00:a1", "home"), ("06:00:00:00:00:a3", "home"),
                                   ("0a:00:00:00:00:b1", "cafe"), ("0a:00:00:00:00:b2", "work")],
                                  "mac string, ssid string")
    got = {r.mac: (r.phone_id, r.n_addresses) for r in link_addresses(sightings, ssids).collect()}
    assert got["06:00:00:00:00:a2"] == ("06:00:00:00:00:a1", 3)
    assert got["06:00:00:00:00:a3"] == ("06:00:00:00:00:a1", 3)
    assert got["0e:00:00:00:00:c1"] == ("0e:00:00:00:00:c1", 1)
    assert got["0a:00:00:00:00:b2"] == ("0a:00:00:00:00:b2", 1)
    assert "00:00:00:00:00:d1" not in got


# ------------------------------------------------------------ legacy store

def test_legacy_tables_map_onto_reports(spark, tmp_path):
    from dwellkit.plans.reports import visit_count_by_zone
    from dwellkit.sources.legacy import export_tables, from_legacy

    # Made-up rows in the legacy store's table layout.
    recinto = spark.createDataFrame([(1, "Aviary", 1), (2, "Pond", None)], "Id int, Nome string, AnimalId int")
    animal = spark.createDataFrame([(1, "Falcon")], "Id int, Raca string")
    dados = spark.createDataFrame(
        [(1, dev("01"), ts("2026-05-10 10:00:00"), ts("2026-05-10 10:05:00"), 300.0, 1),
         (2, dev("02"), ts("2026-05-10 11:00:00"), ts("2026-05-10 11:01:00"), 60.0, 2),
         (3, dev("03"), ts("2026-05-20 11:00:00"), ts("2026-05-20 11:01:00"), 60.0, 2)],
        "Id int, Mac string, MomentoEntrada timestamp, MomentoSaida timestamp, Permanencia double, RecintoId int",
    )
    tables = {"zones": from_legacy("zones", recinto), "animals": from_legacy("animals", animal),
              "visits": from_legacy("visits", dados)}
    assert tables["visits"].schema == VISITS
    export_tables(tables, str(tmp_path))
    got = sorted(tuple(r) for r in visit_count_by_zone(spark, str(tmp_path)).collect())
    assert got == [("Aviary", 1), ("Pond", 1)]


def test_silent_sensor_is_an_outage(spark):
    """Zone 2 sends on the first and third day only, zone 3 never."""
    from dwellkit.operators.footfall import sensor_health

    sent = [(1, f"2026-05-0{d} {h:02}:{m:02}:00") for d in (1, 2, 3) for h in range(24) for m in range(0, 60, 5)]
    sent += [(2, "2026-05-01 06:00:00"), (2, "2026-05-03 23:55:00")]
    rows = spark.createDataFrame([(z, "aa:aa:aa:aa:aa:aa", -50, t) for z, t in sent], "zone_id int, mac string, rssi int, t string")
    rows = rows.selectExpr("zone_id", "mac", "rssi", "timestamp(t) as ts", "timestamp(t) as received_at")
    zones = spark.createDataFrame([(1,), (3,), (None,)], "zone_id int")
    found = {(r.zone_id, r.day.day): (r.sightings, r.longest_silence_s) for r in sensor_health(rows, zones).collect()}
    day = 86400.0
    assert found == {
        (1, 1): (288, None), (1, 2): (288, None), (1, 3): (288, None),
        (2, 1): (1, day * 3 / 4), (2, 2): (0, day), (2, 3): (1, day - 300),
        (3, 1): (0, day), (3, 2): (0, day), (3, 3): (0, day - 300),
    }
    assert sensor_health(rows.limit(0), zones).count() == 0


def test_a_key_repeated_often_gives_a_row_for_each(spark):
    from dwellkit.operators.quality import table_violations

    rows = spark.range(25_003).selectExpr("if(id < 25001, 7, id) as k", "'x' as name")
    found = table_violations(rows, "t", "k", (("name", 5),)).groupBy("rule", "key_value").count().collect()
    assert [tuple(r) for r in found] == [("key_repeated", 7, 25_001)]
