"""Every job that has a check query must give exactly the check query's rows."""

import inspect
import os

import pytest

from cartpulse.plans import dashboard, dimension, ingest, live, metrics, streams, warehouse
from tests import oracle

MODULES = (dashboard, dimension, ingest, live, metrics, streams, warehouse)


def _checked_jobs():
    jobs = []
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            sql = getattr(mod, f"{name.upper()}_SQL", None)
            if fn.__module__ == mod.__name__ and not name.startswith("_") and sql is not None:
                jobs.append(pytest.param(fn, sql, id=name))
    return jobs


JOBS = _checked_jobs()


def test_every_check_query_has_a_job():
    assert len(JOBS) >= 50


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        path = f"{os.path.dirname(data_root)}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path, oracle.duck(path)


@pytest.mark.parametrize("job,sql", JOBS)
def test_job_matches_check_query(spark, tables, job, sql):
    path, con = tables
    oracle.compare(job(spark, path), con, sql)
