import argparse

import pytest

from dwellkit.__main__ import argument, resolve
from dwellkit.plans import reports, sightings, streams


def test_resolve_jobs():
    assert resolve("sightings.visits_backfill") is sightings.visits_backfill
    assert resolve("streams.visits_stream") is streams.visits_stream


@pytest.mark.parametrize("name", ["nope.visits", "sightings", "sightings._window_rows", "sightings.SIGNAL_STATS_SQL",
                                  "sightings.missing", "sightings.read_table"])
def test_resolve_rejects(name):
    with pytest.raises(SystemExit):
        resolve(name)


def test_readme_examples_resolve():
    import pathlib
    import re

    readme = (pathlib.Path(__file__).resolve().parents[1] / "README.md").read_text()
    names = re.findall(r"(?:python -m dwellkit|dwellkit/__main__\.py) ([a-z_]+\.[a-z_0-9]+)", readme)
    assert names
    for name in names:
        resolve(name)


def test_job_arguments():
    assert argument("zone=5") == ("zone", 5)
    assert argument("start=2026-05-01 00:00:00") == ("start", "2026-05-01 00:00:00")
    for text in ("zone", "=5", "a b=1"):
        with pytest.raises(argparse.ArgumentTypeError):
            argument(text)


def test_reports_take_range_and_zone(spark, medium_dir):
    start, end = "2026-05-04 00:00:00", "2026-05-06 00:00:00"
    visits = spark.read.parquet(f"{medium_dir}/visits.parquet").where(f"entered_at >= '{start}' and exited_at <= '{end}'")
    assert reports.visits_within(spark, medium_dir, start=start, end=end).count() == visits.count() > 0
    counted = reports.visit_count_for_zone(spark, medium_dir, zone=5, start=start, end=end).first()
    assert counted.visit_count == visits.where("zone_id = 5").count() > 0
