"""Each job with a reference SQL statement returns exactly that statement's rows (DuckDB)."""

import os

import pytest

from support import assert_same
from zaiko.plans import catalog, sql


@pytest.mark.parametrize("name", sql.available())
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, folder):
    tables_dir = os.path.join(data_root, folder)
    assert_same(catalog.job(name)(spark, tables_dir), sql.load(name), tables_dir)
