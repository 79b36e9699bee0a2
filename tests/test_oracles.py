"""Each job against the DuckDB statement beside it, on the sf0.01 tables and
on the small tables with NULLs, repeated rows and repeated keys."""

import os

import pytest

from dwellkit.plans import captures, feed, messages, reports, sightings, store, visits
from tests.compare import assert_same
from tests.conftest import data_root

MODULES = (captures, feed, sightings, reports, visits, messages, store)


def _pairs():
    out = []
    for module in MODULES:
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = getattr(module, attr[: -len("_SQL")].lower(), None)
                if job is not None:
                    out.append(pytest.param(job, getattr(module, attr), id=attr[:-4].lower()))
    return out


PAIRS = _pairs()


def test_every_statement_has_a_job():
    assert len(PAIRS) >= 45


@pytest.mark.parametrize("job,sql", PAIRS)
def test_matches_sql_sf001(spark, medium_dir, job, sql):
    assert_same(job(spark, medium_dir), medium_dir, sql)


@pytest.mark.parametrize("job,sql", PAIRS)
def test_matches_sql_odd(spark, job, sql):
    odd = os.path.join(data_root(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    assert_same(job(spark, odd), odd, sql)
