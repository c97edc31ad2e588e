"""Every job with reference SQL returns the same rows as DuckDB, on sf0.01 and on the odd tables."""

import os

import pytest

from tests.compare import diff, duck, rows_of_duck, rows_of_spark, same
from wardline import jobs
from wardline.jobs_sql import ORACLE_SQL

DATASETS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def cons(data_root):
    return {d: duck(os.path.join(data_root, d)) for d in DATASETS}


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, data_root, cons, dataset, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, dataset))
    got = rows_of_spark(df)
    want = rows_of_duck(cons[dataset], ORACLE_SQL[name], df.columns)
    assert same(got, want), diff(got, want)
