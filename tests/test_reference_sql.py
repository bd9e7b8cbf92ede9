"""Every query with reference SQL returns the same rows as that SQL.

Run on the smallest scale and on the deliberately dirty copy of the tables
(NULLs, repeated rows, repeated keys).
"""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same_rows, duckdb_over
from tripstar import jobs
from tripstar.plans.sql import reference_sql

SQL = reference_sql()
DATASETS = ("sf0.001", "odd")


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, data_root, dataset, name):
    source = os.path.join(data_root, dataset)
    result = getattr(jobs, name)(spark, source).toPandas()
    expected = duckdb_over(source).execute(SQL[name]).to_arrow_table().to_pandas()
    assert_same_rows(result, expected)
