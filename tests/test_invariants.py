"""Invariants of the series and properties of the physical plans."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from chargegrid import jobs
from chargegrid.plans import regions


@pytest.fixture(scope="module")
def build(spark, data_root):
    return jobs.Build(spark, os.path.join(data_root, "sf0.01"))


def test_cumulative_counts_never_fall_and_rise_by_new(build):
    d = build.demand()
    w = Window.partitionBy("tla_name").orderBy("month_date")
    prev = d.select(
        "*",
        F.lag("cumulative_bev_count").over(w).alias("pb"),
        F.lag("cumulative_phev_count").over(w).alias("pp"),
    ).where(F.col("pb").isNotNull())
    bad = prev.where(
        (F.col("cumulative_bev_count") - F.col("pb") != F.col("new_bev_count"))
        | (F.col("cumulative_phev_count") - F.col("pp") != F.col("new_phev_count"))
    )
    assert bad.count() == 0


def test_rate_is_regions_times_months(build):
    r = build.rate()
    n_regions = r.select("tla_name").distinct().count()
    n_months = r.select("month_date").distinct().count()
    assert r.count() == n_regions * n_months


def test_assignment_does_not_depend_on_band_height(build):
    st, b = build.stations(), build.boundaries()
    cols = ["station_id", "point_lon", "point_lat", "tla_code", "boundary_year"]
    a = regions.assign_station_regions(st, b, band_deg=0.1).select(*cols)
    c = regions.assign_station_regions(st, b, band_deg=0.37).select(*cols)
    assert a.exceptAll(c).count() == 0 and c.exceptAll(a).count() == 0


def test_supply_does_not_depend_on_shuffle_partitions(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = jobs.monthly_supply(spark, d).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = jobs.monthly_supply(spark, d).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


PLAN_QUERIES = [
    "monthly_supply",
    "monthly_demand",
    "supply_demand_rate",
    "fct_mismatch",
    "assign_station_regions",
    "scenario_supply_demand_rate",
    "upsert_vehicle_register",
    "dim_connector",
]


@pytest.mark.parametrize("name", PLAN_QUERIES)
def test_plan_has_no_python_or_nested_loop(spark, data_root, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert node not in plan, (name, node)
