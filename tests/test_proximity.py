"""Charging hubs against a union-find over every pair of current stations."""

import os
from decimal import Decimal

from chargegrid import jobs


def test_hubs_match_pairwise_union_find(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    st = jobs.upsert_station_feed(spark, d).where("point_lat is not null").collect()
    pts = [(r.station_id, Decimal(r.point_lon), Decimal(r.point_lat)) for r in st]
    parent = {p[0]: p[0] for p in pts}

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    limit = Decimal("0.01")
    for i, a in enumerate(pts):
        for b in pts[i + 1:]:
            if abs(a[1] - b[1]) <= limit and abs(a[2] - b[2]) <= limit:
                ra, rb = find(a[0]), find(b[0])
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for p in pts:
        groups.setdefault(find(p[0]), []).append(p[0])
    want = {i: (min(g), len(g)) for g in groups.values() for i in g}
    got = {r.station_id: (r.hub_id, r.hub_size) for r in jobs.charging_hub_components(spark, d).collect()}
    assert got == want


def test_hubs_chain_across_cells(spark):
    # A chain of points 0.009 apart crossing several cells is one hub.
    rows = [(i + 1, Decimal("170.000000") + Decimal("0.009") * i, Decimal("-40.000000") + Decimal("0.004") * i)
            for i in range(12)]
    rows.append((100, Decimal("171.000000"), Decimal("-40.000000")))
    df = spark.createDataFrame(rows, "station_id bigint, point_lon decimal(10,6), point_lat decimal(10,6)")
    from chargegrid.operators.proximity import close_components

    got = {r.station_id: (r.component_id, r.component_size)
           for r in close_components(df, "station_id", "point_lon", "point_lat").collect()}
    assert all(got[i] == (1, 12) for i in range(1, 13))
    assert got[100] == (100, 1)


def test_connected_components_on_a_long_path_and_a_ring(spark):
    from chargegrid.operators.proximity import connected_components

    # A 300-node path whose node keys run in a scrambled order, a 50-node
    # ring and an isolated node.
    path = [(i * 7919) % 1000 for i in range(300)]
    ring = list(range(2000, 2050))
    pairs = list(zip(path, path[1:])) + list(zip(ring, ring[1:] + ring[:1]))
    nodes = spark.createDataFrame([(u,) for u in set(path) | set(ring) | {5000}], "u int")
    edges = spark.createDataFrame(pairs + [(v, u) for u, v in pairs], "u int, v int")
    got = {r.u: r.root for r in connected_components(nodes, edges).collect()}
    assert all(got[u] == min(path) for u in path)
    assert all(got[u] == 2000 for u in ring)
    assert got[5000] == 5000
