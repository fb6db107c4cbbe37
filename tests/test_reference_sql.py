"""Every job that has reference SQL returns the same rows as that SQL run in DuckDB."""

import os

import pytest

from compare import diff_rows, duckdb_rows
from parkwatch import jobs
from parkwatch.operators import reference_sql, reference_sql_names

DATASETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, tables_root, dataset, name):
    tables = os.path.join(tables_root, dataset)
    df = getattr(jobs, name)(spark, tables)
    cols, expected = duckdb_rows(tables, reference_sql(name))
    assert df.columns == cols
    assert diff_rows([tuple(r) for r in df.collect()], expected) == ""


def test_busiest_car_parks_is_ordered(spark, tables_root):
    rows = jobs.busiest_car_parks(spark, os.path.join(tables_root, "sf0.01")).collect()
    means = [r.avg_occupied for r in rows if r.avg_occupied is not None]
    assert means == sorted(means, reverse=True)
    nulls = [i for i, r in enumerate(rows) if r.avg_occupied is None]
    assert all(i >= len(means) for i in nulls)
