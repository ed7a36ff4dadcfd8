"""Keyed tables of which a merge rewrites only the buckets that it touches.

Rows lie in a fixed number of buckets by a hash of their key, each bucket in its
own folder.  A merge writes new folders for the buckets that its rows fall into
and leaves all others as they are.  Which folders make up the table is listed
outside, by whoever commits the merge: a merge that stops half-way leaves
folders that no list names, and the table as it was.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargegrid.operators.one_text import joined, parted
from chargegrid.operators.partitions import partition_count


class Merge(NamedTuple):
    """Rows of the touched buckets before and after, and the new list."""

    before: DataFrame
    after: DataFrame
    folders: dict[int, str]


def bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def read_buckets(spark: SparkSession, folders: dict[int, str], schema) -> DataFrame:
    """Rows of the listed bucket folders."""
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[folders[k] for k in sorted(folders)])


def merge_buckets(
    rows: DataFrame, key: str, merge: Callable[[DataFrame], DataFrame], root: str, folders: dict[int, str], buckets: int
) -> Merge:
    """Merge ``rows`` into a table: ``merge`` reduces old and new rows of the
    touched buckets together.  It gets them with their ``bucket`` and the ``part``
    of it, those of one part in one partition, and keeps ``bucket``, so rows are
    shuffled once.  Large buckets have several parts.  ``folders`` maps bucket
    numbers to folders."""
    spark, bucket = rows.sparkSession, bucket_of(key, buckets)
    # At most one row for each bucket reaches the driver.
    touched = {r[0]: r[1] for r in rows.groupBy(bucket).count().collect()}
    before = read_buckets(spark, {k: f for k, f in folders.items() if k in touched}, rows.schema)
    if not touched:
        return Merge(before, before, folders)
    target = f"{root}/{uuid.uuid4().hex}"
    needed = partition_count(before.count() + sum(touched.values()))
    parts = max(1, needed // buckets)
    part = F.col("bucket") * parts + F.pmod(F.xxhash64(F.lit(parts), key), F.lit(parts)).cast("int")
    placed = joined(before.unionByName(rows)).withColumn("bucket", bucket).withColumn("part", part)
    # Partitions of a small table may be joined.
    dealt = placed.repartition("part") if needed == 1 else placed.repartitionById(buckets * parts, F.col("part"))
    merge(parted(dealt, rows.schema)).write.partitionBy("bucket").parquet(target)
    new = {k: f"{target}/bucket={k}" for k in touched}
    return Merge(before, read_buckets(spark, new, rows.schema), folders | new)
