"""Month calendars, period bounds and running totals.

Dense (key x month) grids are generated per key row with
``explode(sequence(start, end))`` where the bounds are scalar subqueries, so
no cross join is planned, and running totals are window sums over the small
per-key series.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F



def months_between_inclusive(start: dt.date, end: dt.date) -> int:
    return (end.year - start.year) * 12 + (end.month - start.month) + 1


def calendar_attributes(month: Column) -> list[Column]:
    """The seven calendar columns of a first-of-month date column."""
    last = F.last_day(month)
    return [
        month.alias("month_date"),
        last.alias("month_end_date"),
        (F.year(month) * 100 + F.month(month)).alias("month_key"),
        F.year(month).alias("year_number"),
        F.month(month).alias("month_number"),
        F.date_format(month, "MMM").alias("month_name_short"),
        F.dayofmonth(last).alias("day_in_month"),
    ]


def month_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per month from ``start`` to ``end`` inclusive, with calendar
    attributes (``day_in_month`` is the number of days in the month)."""
    n = max(months_between_inclusive(start, end), 0)
    months = spark.range(n).select(
        F.add_months(F.lit(start), F.col("id").cast("int")).alias("m")
    )
    return months.select(*calendar_attributes(F.col("m")))


def month_sequence(start: Column, end: Column) -> Column:
    """Months from ``start`` to ``end`` inclusive; empty when either is NULL
    or ``start`` is after ``end``."""
    return F.when(
        start.isNotNull() & end.isNotNull() & (start <= end),
        F.sequence(start, end, F.expr("INTERVAL 1 MONTH")),
    ).otherwise(F.array().cast("array<date>"))


def overlap_bounds(
    a_min: Column, a_max: Column, b_min: Column, b_max: Column
) -> tuple[Column, Column]:
    """Overlap of two ranges; both ends NULL when either range is empty."""
    ok = a_min.isNotNull() & b_min.isNotNull()
    return (
        F.when(ok, F.greatest(a_min, b_min)),
        F.when(ok, F.least(a_max, b_max)),
    )


def running_sum(col: str, key: str, order: str) -> Column:
    """Cumulative sum of ``col`` per ``key`` in ``order``."""
    w = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return F.sum(col).over(w)
