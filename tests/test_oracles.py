"""Each exactly-defined job equals its DuckDB statement on the sample tables."""

import os

import pytest

from shelfcast.catalog import JOBS
from shelfcast.plans import sql as job_sql
from tests.compare import assert_same

NAMES = [n for n in job_sql.names() if n in JOBS]
# Odd inputs: a small copy of the tables with extra NULLs, repeats and repeated keys.
ODD_DIR = os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_sf001(spark, sf001, name):
    assert_same(JOBS[name](spark, sf001), sf001, job_sql.statement(name))


ODD_NAMES = NAMES


@pytest.mark.skipif(not os.path.isdir(ODD_DIR), reason="odd tables not present")
@pytest.mark.parametrize("name", ODD_NAMES)
def test_matches_sql_odd(spark, name):
    d = os.path.abspath(ODD_DIR)
    assert_same(JOBS[name](spark, d), d, job_sql.statement(name))


def test_every_sql_has_a_job():
    assert set(job_sql.names()) <= set(JOBS)
