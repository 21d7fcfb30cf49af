"""Every batch job that has a SQL statement returns the same rows as DuckDB."""

import pytest

from postlens.plans import sql
from postlens.plans.catalog import JOBS

from .compare import assert_same_rows
from .conftest import data_dir

NAMES = [n for n in sql.names() if n in JOBS]


@pytest.mark.parametrize("sf", ["sf0.01"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, name, sf):
    d = data_dir(sf)
    n = assert_same_rows(JOBS[name](spark, d), sql.load(name), d)
    assert n > 0


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql_on_odd_rows(spark, name):
    d = data_dir("odd")
    assert_same_rows(JOBS[name](spark, d), sql.load(name), d)
