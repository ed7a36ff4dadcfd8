"""The whole build publishes versioned tables that reruns reproduce and
that a stopped run leaves readable."""

import os

from chargegrid import jobs
from chargegrid.plans.build import build_charging_mart
from chargegrid.sources.feeds import read_feeds
from chargegrid.sources.publish import latest_version, read_table
from tests.compare import multiset


def test_build_is_idempotent_and_survives_a_stopped_run(spark, data_root, tmp_path):
    d = os.path.join(data_root, "sf0.001")
    root = str(tmp_path / "mart")
    first = build_charging_mart(spark, read_feeds(spark, d), root)
    fact1 = first.fact.collect()
    tables1 = {n: multiset(read_table(spark, root, n).collect()) for n in ("supply_demand_rate", "dim_connector", "dim_ev")}

    # A run that stopped while writing leaves a version folder without a commit marker.
    stopped = os.path.join(root, "supply_demand_rate", "v999999999999999-stopped")
    os.makedirs(stopped)
    open(os.path.join(stopped, "part-00000.parquet"), "w").close()
    assert latest_version(spark, root, "supply_demand_rate") != stopped

    second = build_charging_mart(spark, read_feeds(spark, d), root)
    assert multiset(second.fact.collect()) == multiset(fact1)
    for n, rows in tables1.items():
        assert multiset(read_table(spark, root, n).collect()) == rows

    assert multiset(read_table(spark, root, "supply_demand_rate").collect()) == multiset(
        jobs.supply_demand_rate(spark, d).collect()
    )
    assert multiset(read_table(spark, root, "dim_ev").collect()) == multiset(jobs.dim_ev(spark, d).collect())
    assert multiset(spark.table("dim_month").collect()) == multiset(jobs.dim_month(spark, d).collect())
    report = second.report.collect()
    assert len(report) == 95
