"""Publish results as versioned tables and as views.

Every run writes a table into a new version folder
``<root>/<name>/v<time>-<id>`` and never touches earlier versions, so a run
that stops half-way leaves the previous version readable, and a rerun on
the same inputs publishes an identical version.  Readers take the newest
version whose write committed (it carries Spark's ``_SUCCESS`` marker).
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargegrid.operators.materialize import materialize
from chargegrid.operators.partitions import partitions_for


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def remove_made(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the caller has made itself in this run."""
    fs, path, _ = _fs(spark, folder)
    fs.delete(path, True)


def publish_table(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` as a new committed version of table ``name``; returns
    the version path."""
    version = f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    path = f"{root.rstrip('/')}/{name}/{version}"
    df.write.mode("errorifexists").parquet(path)
    return path


def published(df: DataFrame, root: str, name: str) -> DataFrame:
    """Publish ``df`` and read back the version just written, whatever other
    runs publish meanwhile."""
    return df.sparkSession.read.parquet(publish_table(df, root, name))


def publish_sorted(df: DataFrame, root: str, name: str, order: list[str], rows_per_file: int, at_most: int = 0) -> DataFrame:
    """Publish ``df`` sorted by ``order`` (NULLs first) in files of
    ``rows_per_file`` rows, the last one with the rest, so that a filtered read
    opens few of them.  Returns one row for each file: ``file_number``,
    ``row_count`` and its ``first`` and ``last`` values of ``order``.

    Rows are numbered from the row counts of the sorted ranges, so no task sees
    more than a range or a file.  ``at_most`` is a number of rows that ``df`` does
    not exceed, if known: large tables then get more ranges, not larger ones.
    """
    parts = partitions_for(df.sparkSession, at_most)
    ranges = materialize(df.repartitionByRange(*parts, *order).sortWithinPartitions(*order).withColumns(
        {"range": F.spark_partition_id(), "place": F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))}
    ))
    counts = ranges.groupBy("range").count()
    before = F.sum("count").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    starts = F.broadcast(counts.select("range", F.coalesce(before, F.lit(0)).alias("before")))  # one row for each range
    file = F.floor((F.col("before") + F.col("place")) / rows_per_file).cast("int")
    filed = ranges.join(starts, "range").withColumn("file", file).drop("range", "place", "before")
    files = -(-ranges.count() // rows_per_file)
    ordered = filed.repartitionById(max(1, files), F.col("file")).sortWithinPartitions(*order)
    publish_table(ordered.drop("file"), root, name)
    ends = F.struct(*order)
    return filed.groupBy((F.col("file") + 1).alias("file_number")).agg(
        F.count(F.lit(1)).alias("row_count"), F.min(ends).alias("first"), F.max(ends).alias("last")
    )


def latest_version(spark: SparkSession, root: str, name: str) -> str | None:
    """Path of the newest committed version of ``name``, or None."""
    fs, base, jvm = _fs(spark, f"{root.rstrip('/')}/{name}")
    if not fs.exists(base):
        return None
    versions = sorted(
        (s.getPath().getName() for s in fs.listStatus(base) if s.isDirectory()), reverse=True
    )
    for v in versions:
        done = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}/{v}/_SUCCESS")
        if fs.exists(done):
            return f"{root.rstrip('/')}/{name}/{v}"
    return None


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current (newest committed) version of table ``name``."""
    path = latest_version(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"no committed version of {name} under {root}")
    return spark.read.parquet(path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a session view called ``name``."""
    df.createOrReplaceTempView(name)
    return df
