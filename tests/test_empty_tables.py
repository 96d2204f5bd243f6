"""Every job gives an empty result with its usual columns when the tables hold no rows."""

import inspect
import os

import pytest

from hourlake import jobs
from hourlake.sources.tables import EVENTS, JOB_LOG, STAGED

#: What is declared in the code, not read from a table.
DECLARED = {"check_extract"}
JOBS = sorted(
    name for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if job.__module__ == jobs.__name__ and list(inspect.signature(job).parameters) == ["spark", "folder"] and name[0] != "_"
)


@pytest.fixture(scope="module")
def empty(spark, odd, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in (EVENTS, STAGED, JOB_LOG):
        spark.read.parquet(os.path.join(odd, f"{name}.parquet")).limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", JOBS)
def test_no_rows_give_no_rows(spark, empty, name):
    found = getattr(jobs, name)(spark, empty)
    assert found.columns and (name in DECLARED or found.collect() == [])
