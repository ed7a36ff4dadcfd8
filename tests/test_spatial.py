"""The point-in-polygon join against a plain Python test of every pair."""

import os
from decimal import Decimal

import pytest

from chargegrid import jobs
from chargegrid.plans import regions, staging


def covers(polys, x, y):
    """Border-inclusive even-odd test per polygon, in exact decimals."""
    for poly in polys:
        inside, border = False, False
        for ring in poly:
            for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
                c = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
                if c == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
                    border = True
                if (y1 > y) != (y2 > y) and c != 0 and (c > 0) == (y2 > y1):
                    inside = not inside
        if inside or border:
            return True
    return False


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_assignment_matches_pairwise_test(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    b = jobs.Build(spark, data_dir)
    bounds = b.boundaries().where("is_valid_tla_geography").collect()
    stations = b.stations().select("station_id", "point_lon", "point_lat").collect()
    want = {}
    for s in stations:
        codes = []
        if s.point_lon is not None:
            x, y = Decimal(s.point_lon), Decimal(s.point_lat)
            for r in bounds:
                polys = [[[(Decimal(v[0]), Decimal(v[1])) for v in ring] for ring in poly] for poly in r.polygons]
                if covers(polys, x, y):
                    codes.append((r.tla_code, r.tla_name, r.boundary_year))
        want.setdefault((s.station_id, s.point_lon, s.point_lat), []).append(sorted(codes, key=str) or [(None, None, None)])
    got = {}
    for r in b.assignments().collect():
        got.setdefault((r.station_id, r.point_lon, r.point_lat), []).append((r.tla_code, r.tla_name, r.boundary_year))
    for key, lists in want.items():
        expected = sorted([c for codes in lists for c in codes], key=str)
        assert sorted(got[key], key=str) == expected, key


def test_wkt_validity_rules(spark):
    rows = [
        ("POLYGON((0 0,1 0,1 1,0 0))", True),
        ("polygon ( ( 0 0 , 1 0 , 1 1 , 0 0 ) )", True),
        ("MULTIPOLYGON(((0 0,1 0,1 1,0 0)),((2 2,3 2,3 3,2 2)))", True),
        ("POLYGON((0 0,1 0,1 1,0 1))", False),  # ring not closed
        ("POLYGON((0 0,1 0,0 0))", False),  # fewer than four vertices
        ("POLYGON((0 0,200 0,1 1,0 0))", False),  # longitude out of range
        ("POLYGON((0 0,1 0,1 1", False),  # cut off
        ("POINT(1 2)", False),
        (None, False),
    ]
    df = spark.createDataFrame(
        [("001", "A", "A", "2023", w) for w, _ in rows],
        "tla_code string, tla_name string, tla_name_ascii string, boundary_year string, boundary_wkt string",
    )
    got = [r.is_valid_tla_geography for r in staging.stage_region_boundaries(df).collect()]
    assert got == [v for _, v in rows]


def test_points_on_shared_vertex_match_both_regions(spark):
    b = spark.createDataFrame(
        [
            ("001", "West", "West", "2023", "POLYGON((0 0,1 0,1 1,0 1,0 0))"),
            ("002", "East", "East", "2023", "POLYGON((1 0,2 0,2 1,1 1,1 0))"),
        ],
        "tla_code string, tla_name string, tla_name_ascii string, boundary_year string, boundary_wkt string",
    )
    st = spark.createDataFrame(
        [(1, "g1", Decimal("1.000000"), Decimal("1.000000")), (2, "g2", Decimal("0.5"), Decimal("0.5")),
         (3, "g3", None, None), (4, "g4", Decimal("5"), Decimal("5"))],
        "station_id bigint, station_global_id string, point_lon decimal(10,6), point_lat decimal(10,6)",
    )
    out = regions.assign_station_regions(st, staging.parse_region_boundaries(b))
    got = sorted((r.station_id, r.tla_code, r.mapping_status) for r in out.collect())
    assert got == [(1, "001", "MATCHED"), (1, "002", "MATCHED"), (2, "001", "MATCHED"),
                   (3, None, "UNMATCHED"), (4, None, "UNMATCHED")]
