"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from chargegrid.functions.text import _col


def utc_date(ts, spark: SparkSession) -> Column:
    """Calendar date (UTC) of a timestamp column."""
    tz = spark.conf.get("spark.sql.session.timeZone")
    return F.to_date(F.to_utc_timestamp(_col(ts), tz))


def utc_month(ts, spark: SparkSession) -> Column:
    """First day of the UTC month of a timestamp column."""
    return F.trunc(utc_date(ts, spark), "month")
