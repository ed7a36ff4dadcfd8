"""Reports against direct computations in Python."""

import os
import statistics

from chargegrid import jobs
from chargegrid.plans import analytics, connectors


def _values(spark, data_dir):
    b = jobs.Build(spark, data_dir)
    groups = connectors.explode_connector_groups(b.current_stations())
    vals = analytics.operative_power_by_region(groups, b.current_assignments()).collect()
    by = {}
    for r in vals:
        by.setdefault(r.region, []).append(r.power_kw)
    return b, groups, by


def test_exact_median_and_approx_percentiles(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    b, groups, by = _values(spark, data_dir)
    med = {r.region: r for r in jobs.median_operative_power_by_region(spark, data_dir).collect()}
    assert set(med) == set(by)
    for region, vs in by.items():
        assert med[region].value_count == len(vs)
        assert med[region].median_kw == float(statistics.median(vs))
        assert (med[region].min_kw, med[region].max_kw) == (min(vs), max(vs))
    pct = {r.region: r for r in jobs.approx_power_percentiles_by_region(spark, data_dir).collect()}
    for region, vs in by.items():
        s = sorted(vs)
        n = len(s)
        row = pct[region]
        assert row.value_count == n
        assert row.p10_kw <= row.p50_kw <= row.p90_kw
        for q, v in ((0.1, row.p10_kw), (0.5, row.p50_kw), (0.9, row.p90_kw)):
            ranks = [i + 1 for i, x in enumerate(s) if x == v]
            assert ranks, (region, q, v)
            assert min(abs(r - q * n) for r in range(ranks[0], ranks[-1] + 1)) <= 0.01 * n + 1


def test_approx_distinct_models_exact_when_small(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    cur = jobs.upsert_vehicle_register(spark, data_dir).where("district_name is not null").collect()
    exact = {}
    for r in cur:
        exact.setdefault(r.district_name, set()).add((r.vehicle_make, r.vehicle_model))
    got = {r.district_name: r.approx_models for r in jobs.approx_distinct_models_by_region(spark, data_dir).collect()}
    for d, s in exact.items():
        if len(s) < 100:
            assert got[d] == len(s)
        else:
            assert abs(got[d] - len(s)) <= 0.05 * len(s)


def test_nearest_and_hubs_small(spark):
    from decimal import Decimal

    from chargegrid.operators import proximity

    pts = spark.createDataFrame(
        [(1, Decimal("0.000000"), Decimal("0.000000")), (2, Decimal("0.010000"), Decimal("0.010000")),
         (3, Decimal("0.020000"), Decimal("0.025000")), (4, Decimal("1.000000"), Decimal("1.000000")),
         (5, Decimal("1.000000"), Decimal("1.000000"))],
        "station_id bigint, point_lon decimal(10,6), point_lat decimal(10,6)",
    )
    hubs = {r.station_id: (r.component_id, r.component_size)
            for r in proximity.close_components(pts, "station_id", "point_lon", "point_lat").collect()}
    assert hubs == {1: (1, 2), 2: (1, 2), 3: (3, 1), 4: (4, 2), 5: (4, 2)}
    nn = {r.station_id: (r.nearest_id, r.distance_km)
          for r in proximity.nearest_neighbour(pts, "station_id", "point_lat", "point_lon").collect()}
    assert nn[4] == (5, 0.0) and nn[5] == (4, 0.0)
    assert nn[1][0] == 2 and nn[3][0] == 2
    assert abs(nn[1][1] - 1.5725) < 0.001
