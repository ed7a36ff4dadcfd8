"""Deal rows out in partitions that stay small however large their table is.

Their number has a limit too.  Up to ``DIRECT`` partitions, a task writes each row
straight to the partition's file; beyond, it first sorts all the rows that it has
read, in memory, and a small compressed file can hold very many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Rows of one partition, on average, at most ...
ROWS = 1 << 20
#: ... or so many where there would be more than DIRECT partitions otherwise.
MOST_ROWS = 1 << 22
#: Spark's default of ``spark.shuffle.sort.bypassMergeThreshold``.
DIRECT = 200


def partition_count(rows: int) -> int:
    """The number of partitions for a table of ``rows`` rows."""
    return max(1, min(-(-rows // ROWS), DIRECT), -(-rows // MOST_ROWS))


def partitions_for(spark: SparkSession, rows: int) -> list[int]:
    """The leading argument of ``repartition`` for a table of ``rows`` rows:
    their number of partitions, or none where Spark's own number does, which
    lets it join small ones."""
    needed, own = partition_count(rows), int(spark.conf.get("spark.sql.shuffle.partitions"))
    if needed == 1 or needed <= own <= DIRECT:
        return []
    return [needed if own <= DIRECT else max(needed, DIRECT)]


def dealt_by(df: DataFrame, key: str, rows: int) -> DataFrame:
    """``df``, which has ``rows`` rows at most, dealt out by ``key``."""
    return df.repartition(*partitions_for(df.sparkSession, rows), key)
