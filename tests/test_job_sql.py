"""Every job whose result SQL can state is compared with that SQL run in DuckDB,
on the sf0.01 tables and on the odd tables (nulls, repeats, dirty values)."""

from __future__ import annotations

import pytest

from shoplens.jobs import JOBS as ALL_JOBS
from shoplens.plans import categories
from shoplens.plans.sql import available, job_sql
from tests.conftest import data_dir
from tests.helpers import bag, duck

JOBS = dict(ALL_JOBS)
JOBS["top_categories"] = lambda s, r: categories.top_categories(s, r, preview_rows=0)


def test_every_job_sql_names_a_job():
    assert set(available()) <= set(JOBS)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(available()))
def test_job_matches_job_sql(spark, name, tables):
    root = data_dir(tables)
    got = bag(JOBS[name](spark, root).collect())
    expected = bag(duck(root).execute(job_sql(name)).fetchall())
    assert got == expected
