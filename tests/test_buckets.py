"""Merges into bucketed tables."""

import pytest
from pyspark.sql import functions as F

from chargegrid.operators import partitions
from chargegrid.operators.latest import latest_per_key
from chargegrid.operators.one_text import joined, parted
from chargegrid.sources.buckets import merge_buckets, read_buckets

SCHEMA = "id long, a string, n int, b string"


def test_texts_come_back_as_they_were(spark):
    """Made-up texts with the signs that stand between and in place of others."""
    odd = [None, "", "a", " ", "\x1e", "\x1f", "\x1e1", "\x1e2", "\x1e0\x1f", "\x1f\x1f", "é東", "\x00"]
    rows = [(k * len(odd) + j, a, 1, b) for k, a in enumerate(odd) for j, b in enumerate(odd)]
    df = spark.createDataFrame(rows, SCHEMA)
    sent = joined(df)
    assert sent.columns == ["id", "n", "texts"]
    assert sorted(tuple(r) for r in parted(sent, df.schema).select(*df.columns).collect()) == rows


@pytest.mark.parametrize("most", [1 << 20, 10])
def test_large_buckets_are_merged_in_parts(spark, tmp_path, monkeypatch, most):
    monkeypatch.setattr(partitions, "ROWS", most)
    seen = []

    def latest(rows):
        seen.append(rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0])
        return latest_per_key(rows, "id", ["n", "a", "b"], [], within=["bucket", "part"]).drop("part")

    old = spark.createDataFrame([(k, "x", 1, None) for k in range(200)], SCHEMA)
    new = spark.createDataFrame([(k, None, k % 3, "y") for k in range(100, 300)], SCHEMA)
    first = merge_buckets(old, "id", latest, str(tmp_path), {}, 2)
    both = merge_buckets(new, "id", latest, str(tmp_path), first.folders, 2)
    found = {r.id: (r.a, r.n, r.b) for r in read_buckets(spark, both.folders, old.schema).collect()}
    kept = {k: ("x", 1, None) for k in range(200)}
    assert found == kept | {k: (None, k % 3, "y") for k in range(100, 300) if k >= 200 or k % 3 == 2}
    if most == 10:
        assert max(seen) < 40  # of 400 rows in two buckets
