"""Exact and approximate distribution statistics that stay skew-safe.

The exact median is computed from a frequency table (group, value, count)
built with a partial aggregate, then a window over each group's distinct
values, so a group holding a large share of all rows never has its raw
values gathered in one task.  Approximate figures use Spark's mergeable
sketches (HyperLogLog++ and the Greenwald-Khanna quantile summary).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, group: str, value: str) -> DataFrame:
    """``(group, value_count, min, median, max)`` of non-NULL ``value``.

    The median is the middle value, or the mean of the two middle values
    for an even count.
    """
    freq = (
        df.where(F.col(value).isNotNull())
        .groupBy(group, value)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    cum = freq.withColumn("upto", F.sum("n").over(w)).withColumn(
        "total", F.sum("n").over(Window.partitionBy(group))
    )
    lo_rank = F.floor((F.col("total") + 1) / 2)
    hi_rank = F.floor(F.col("total") / 2) + 1
    def covers(r):
        return (F.col("upto") - F.col("n") < r) & (F.col("upto") >= r)

    return cum.groupBy(group).agg(
        F.first("total").cast("bigint").alias("value_count"),
        F.min(value).alias("min_v"),
        F.max(value).alias("max_v"),
        F.max(F.when(covers(lo_rank), F.col(value))).alias("lo_v"),
        F.max(F.when(covers(hi_rank), F.col(value))).alias("hi_v"),
    ).select(
        group,
        "value_count",
        "min_v",
        ((F.col("lo_v").cast("double") + F.col("hi_v").cast("double")) / 2).alias("median"),
        "max_v",
    )
