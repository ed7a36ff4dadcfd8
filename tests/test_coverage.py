"""Map points, nearest chargers and planned sites against brute force."""

import math
import os
from decimal import Decimal
from fractions import Fraction

import pytest

from chargegrid import jobs
from chargegrid.operators.spatial import grid_points
from chargegrid.plans import coverage


def km(a, b):
    (y1, x1), (y2, x2) = [(math.radians(float(p[1])), math.radians(float(p[0]))) for p in (a, b)]
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1.0, math.sqrt(h)))


def covers(polygon, x, y):
    inside = False
    for ring in polygon:
        for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
            cross = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
            if not cross and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
                return True
            if (y1 > y) != (y2 > y) and Fraction(x - x1) * abs(Fraction(y2 - y1)) < Fraction(x2 - x1) * Fraction(y - y1) * (1 if y2 > y1 else -1):
                inside = not inside
    return inside


SHAPES = {
    "diamond": [[[(0, 1), (1, 0), (0, -1), (-1, 0), (0, 1)]]],
    "hole": [[[(-2, -2), (2, -2), (2, 2), (-2, 2), (-2, -2)], [(-1, -1), (1, -1), (1, 1), (-1, 1), (-1, -1)]]],
    "thin": [[["0.05 0.01", "0.16 0.01", "0.16 0.33", "0.05 0.01"]], [["0.3 0.3", "0.3 0.7", "0.31 0.5", "0.3 0.3"]]],
    "far": [[["-180 -90", "-179.65 -89.73", "-179.912345678 -89.5", "-180 -90"]]],
    "none": [[["0.51 0.51", "0.59 0.52", "0.55 0.58", "0.51 0.51"]]],
}


def test_grid_points_match_ray_casting(spark):
    def point(p):
        return tuple(map(Decimal, p.split() if isinstance(p, str) else map(str, p)))

    shapes = {k: [[[point(p) for p in ring] for ring in poly] for poly in polys] for k, polys in SHAPES.items()}
    df = spark.createDataFrame(list(shapes.items()), "name string, polygons array<array<array<array<decimal(12,9)>>>>")
    expected = set()
    for name, polys in shapes.items():
        xs, ys = zip(*[p for poly in polys for ring in poly for p in ring])
        for gx in range(math.floor(min(xs) * 10), math.ceil(max(xs) * 10) + 1):
            for gy in range(math.floor(min(ys) * 10), math.ceil(max(ys) * 10) + 1):
                if any(covers(poly, Decimal(gx) / 10, Decimal(gy) / 10) for poly in polys):
                    expected.add((name, gx, gy))
    found = [tuple(r) for r in grid_points(df, "name", "polygons").select("name", "gx", "gy").collect()]
    assert len(found) == len(expected) and set(found) == expected


@pytest.fixture(scope="module")
def desert(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    b = jobs.Build(spark, folder)
    chargers = [(r.lon, r.lat, r.station_id) for r in b.chargers().collect()]
    return coverage.charging_desert_map(b.boundaries(), b.chargers()).cache(), chargers


def test_distances_match_all_pairs(desert):
    found, chargers = desert
    rows = found.collect()
    assert len(rows) > 5000 and len({tuple(r)[:3] for r in rows}) == len(rows)
    for r in rows[::23]:
        best = min((km((r.lon, r.lat), c), c[2]) for c in chargers)
        assert r.distance_km == pytest.approx(best[0], abs=1e-6)
        assert km((r.lon, r.lat), next(c for c in chargers if c[2] == r.nearest_station_id)) == pytest.approx(best[0], abs=1e-6)


def test_sites_match_plain_selection(spark, desert):
    found, _ = desert
    points = {(r.lon, r.lat): r.distance_km for r in found.collect()}
    sites = coverage.plan_new_stations(spark, found).orderBy("site_number").collect()
    for k, site in enumerate(sites):
        far, _, _, place = max((round(d, 3), -p[1], -p[0], p) for p, d in points.items())
        assert (site.site_number, site.lon, site.lat) == (k + 1, *place)
        assert site.distance_km == pytest.approx(far)
        points = {p: min(d, km(p, place)) for p, d in points.items()}
    assert len(sites) == 25


def test_sites_without_any_charger(spark):
    rows = [("A", Decimal("1.0"), Decimal("2.0")), ("B", Decimal("1.0"), Decimal("2.0")), ("B", Decimal("0.0"), Decimal("3.0"))]
    df = spark.createDataFrame([(*r, None, None) for r in rows], "tla_name_key string, lon decimal(5,1), lat decimal(5,1), nearest_station_id long, distance_km double")
    first, second = coverage.plan_new_stations(spark, df).orderBy("site_number").collect()
    assert (first.lat, first.region_keys, first.distance_km) == (2, ["A", "B"], None)
    assert second.distance_km == pytest.approx(km((0, 3), (1, 2)), abs=1e-3)
    assert coverage.plan_new_stations(spark, df.limit(0)).count() == 0


def test_load_adds_up_to_demand(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    found = jobs.station_load_estimate(spark, folder).collect()
    demand = jobs.monthly_demand(spark, folder).collect()
    last = max(r.month_date for r in demand)
    keys = {r.tla_name_key for r in jobs.charging_desert_map(spark, folder).select("tla_name_key").distinct().collect()}
    total = sum(float(r.estimated_ev_demand_kwh) for r in demand if r.month_date == last and r.tla_name in keys)
    assert sum(r.demand_kwh for r in found) == pytest.approx(total)
    assert {r.station_id for r in found} == {r.station_id for r in jobs.Build(spark, folder).chargers().collect()}
