"""Each query that has plain SQL returns the same rows as DuckDB."""

import os

import pytest

from chargegrid import jobs
from chargegrid.oracles import plain_sql
from tests.compare import diff, duck

NAMES = sorted(plain_sql())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_plain_sql(spark, data_root, name, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} folder")
    got = getattr(jobs, name)(spark, data_dir).collect()
    want = duck(plain_sql()[name], data_dir)
    assert len(got) == len(want), f"{name}: {len(got)} rows vs {len(want)}"
    d = diff(got, want)
    assert not d, d
