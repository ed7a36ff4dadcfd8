"""Proximity between points: exact nearest neighbour and close-point
components, both built on grid cells so no task pairs every point with
every other.

Nearest neighbour: points sharing a location are answered by an aggregate
(their nearest is the lowest other id there, at distance 0).  Distinct
locations then search the 3 x 3 block of grid cells around them, starting
with small cells and doubling the cell size only for the locations not yet
resolved; a candidate is final once it is closer than the nearest edge of
the searched block, so the answer is exact.

Components: with cells as wide as the link distance, all points of one cell
are linked to each other, so the link graph reduces to a graph of cells.
Two cells side by side are linked when their facing extremes are within
the distance; diagonal neighbours are compared through their facing
skylines only.  Connected cells are labelled on the small cell graph by rounds
of hooking to the least neighbouring root and pointer jumping.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargegrid.operators.materialize import materialize

EARTH_RADIUS_KM = 6371.0088


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance (km) on a sphere of radius ``EARTH_RADIUS_KM``."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def nearest_neighbour(
    points: DataFrame, id_col: str, lat: str, lon: str, start_cell_deg: float | None = None
) -> DataFrame:
    """``(id, nearest_id, distance_km)`` for every point with another point;
    ties are broken by the lowest id.

    The first cell size defaults to half the mean spacing of the distinct
    locations (from one aggregate of their extent and count).
    """
    pts = points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(lat).cast("double").alias("lat"), F.col(lon).cast("double").alias("lon")
    )
    per_loc = pts.groupBy("lat", "lon").agg(F.min("id").alias("m1"), F.count(F.lit(1)).alias("n"))
    with_loc = pts.join(per_loc, ["lat", "lon"])
    second = with_loc.where(F.col("id") != F.col("m1")).groupBy("lat", "lon").agg(F.min("id").alias("m2"))
    shared = (
        with_loc.where(F.col("n") >= 2)
        .join(second, ["lat", "lon"])
        .select(
            "id",
            F.when(F.col("id") == F.col("m1"), F.col("m2")).otherwise(F.col("m1")).alias("nearest_id"),
            F.lit(0.0).alias("distance_km"),
        )
    )
    locs = materialize(per_loc.select(F.col("m1").alias("id"), "lat", "lon"))
    size, n_locs = _start_cell(locs)
    found = _search(locs if n_locs > 1 else locs.limit(0), locs, start_cell_deg or size, F.col("cid") != F.col("id"))
    singles = pts.join(per_loc.where(F.col("n") == 1).select("lat", "lon"), ["lat", "lon"]).select("id")
    out = shared
    if found:
        resolved = found[0]
        for f in found[1:]:
            resolved = resolved.unionByName(f)
        out = out.unionByName(singles.join(resolved, "id"))
    return out.select(F.col("id").alias(id_col), "nearest_id", "distance_km")


def nearest_of(points: DataFrame, targets: DataFrame, id_col: str, lat: str, lon: str) -> DataFrame:
    """``points`` with ``nearest_id`` and ``distance_km``: the nearest of
    ``targets`` (``id_col``; both tables have ``lat`` and ``lon``), ties by the
    lowest id.  Both are NULL without a target or a location."""
    places = targets.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
    locs = materialize(
        places.groupBy(F.col(lat).cast("double").alias("lat"), F.col(lon).cast("double").alias("lon")).agg(F.min(id_col).alias("id"))
    )
    size, n_locs = _start_cell(locs)
    asked = points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull()).select(lat, lon).distinct()
    asked = asked.select(F.struct(lat, lon).alias("id"), F.col(lat).cast("double").alias("lat"), F.col(lon).cast("double").alias("lon"))
    found = _search(materialize(asked if n_locs else asked.limit(0)), locs, size, F.lit(True))
    none = asked.limit(0).select("id", F.lit(None).cast(targets.schema[id_col].dataType).alias("nearest_id"), F.lit(None).cast("double").alias("distance_km"))
    all_found = reduce(DataFrame.unionByName, found, none).select(F.col(f"id.{lat}").alias(lat), F.col(f"id.{lon}").alias(lon), "nearest_id", "distance_km")
    return points.join(all_found, [lat, lon], "left")


def _search(unresolved: DataFrame, locs: DataFrame, size: float, other: Column) -> list[DataFrame]:
    """Nearest of ``locs`` for each point of ``unresolved`` (both ``id``,
    ``lat``, ``lon``), among those for which ``other`` holds: the point is
    ``id``, the candidate ``cid``.  Starts with cells of ``size`` degrees."""
    found: list[DataFrame] = []
    while not unresolved.isEmpty():
        # Whole columns of cells go round the globe, so the last one is next
        # to the first.
        around = max(1, int(360 / size))
        width = 360 / around
        columns = sorted({dx % around for dx in (-1, 0, 1)})
        offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx in columns for dy in (-1, 0, 1)])

        def column(c, width=width):
            return F.floor((F.col(c) + 180) / F.lit(width)).cast("bigint")

        def cell(c, size=size):
            return F.floor(F.col(c) / F.lit(size)).cast("bigint")

        q = unresolved.select(
            "id", "lat", "lon", column("lon").alias("cx"), cell("lat").alias("cy"),
            F.explode(offsets).alias("o"),
        ).select(
            "id", "lat", "lon", "cx", "cy",
            F.pmod(F.col("cx") + F.col("o.dx"), F.lit(around)).alias("ncx"), (F.col("cy") + F.col("o.dy")).alias("ncy"),
        )
        cand = locs.select(
            F.col("id").alias("cid"), F.col("lat").alias("clat"), F.col("lon").alias("clon"),
            F.pmod(column("lon"), F.lit(around)).alias("ncx"), cell("lat").alias("ncy"),
        )
        pairs = q.join(cand, ["ncx", "ncy"]).where(other)
        best = pairs.groupBy("id", "lat", "lon", "cx", "cy").agg(
            F.min(F.struct(haversine_km("lat", "lon", "clat", "clon").alias("d"), F.col("cid").alias("cid"))).alias("b")
        )
        km_per_deg = EARTH_RADIUS_KM * math.pi / 180
        lat_gap = F.least(F.col("lat") - (F.col("cy") - 1) * size, (F.col("cy") + 2) * size - F.col("lat"))
        east = F.col("lon") + 180
        lon_gap = F.least(east - (F.col("cx") - 1) * width, (F.col("cx") + 2) * width - east)
        lon_km = EARTH_RADIUS_KM * F.asin(
            F.cos(F.radians("lat")) * F.sin(F.radians(F.least(lon_gap, F.lit(90.0))))
        )
        safe = F.least(lat_gap * km_per_deg, lon_km)
        assessed = materialize(best.withColumn("ok", F.col("b.d") < safe).select("id", "b", "ok"))
        found.append(
            assessed.where("ok").select("id", F.col("b.cid").alias("nearest_id"), F.col("b.d").alias("distance_km"))
        )
        unresolved = materialize(unresolved.join(assessed.where("ok").select("id"), "id", "left_anti"))
        if size >= 360:
            # The block covers the whole globe: what is found is final.
            found.append(
                assessed.where(~F.col("ok")).select(
                    "id", F.col("b.cid").alias("nearest_id"), F.col("b.d").alias("distance_km")
                )
            )
            break
        size *= 2
    return found


def _start_cell(locs: DataFrame) -> tuple[float, int]:
    """Half the mean spacing of the locations, and their number."""
    ext = locs.agg(
        (F.max("lat") - F.min("lat")).alias("h"),
        (F.max("lon") - F.min("lon")).alias("w"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    if not ext or not ext["n"]:
        return 1.0, 0
    area = max(ext["h"] or 0.0, 1e-3) * max(ext["w"] or 0.0, 1e-3)
    return max(math.sqrt(area / ext["n"]) / 2, 1e-5), ext["n"]


def _skyline(df: DataFrame, x_desc: bool, y_desc: bool) -> DataFrame:
    """Points of each cell not dominated when maximising (``*_desc``) or
    minimising x and y."""
    ox = F.desc("x") if x_desc else F.asc("x")
    oy = F.desc("y") if y_desc else F.asc("y")
    w = Window.partitionBy("cx", "cy").orderBy(ox, oy).rowsBetween(Window.unboundedPreceding, -1)
    best = F.max("y").over(w) if y_desc else F.min("y").over(w)
    keep = best.isNull() | ((F.col("y") > best) if y_desc else (F.col("y") < best))
    return df.withColumn("keep", keep).where("keep").drop("keep")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(u, root)``: every node with the least node of its component.

    Each round hooks every node to the least root among its neighbours'
    roots and then jumps pointers (root of root), so long chains shrink by
    halves instead of one step per round.  Nodes and edges are DataFrames of
    comparable node keys (``u``; ``u``, ``v`` with both directions listed).
    """
    parent = materialize(nodes.select("u", F.col("u").alias("root")))
    while True:
        nbr = (
            edges.join(parent.withColumnRenamed("u", "v").withColumnRenamed("root", "vr"), "v")
            .join(parent.withColumnRenamed("root", "ur"), "u")
        )
        # Hook: a node and its current root both take the least root seen
        # across any edge of the node.
        offers = nbr.groupBy("u").agg(F.min("vr").alias("o")).unionByName(
            nbr.groupBy(F.col("ur").alias("u")).agg(F.min("vr").alias("o"))
        )
        hooked = (
            parent.join(offers.groupBy("u").agg(F.min("o").alias("o")), "u", "left")
            .select("u", F.least("root", F.coalesce("o", "root")).alias("root"))
        )
        # Jump: take the root of the root.
        jumped = hooked.join(
            hooked.select(F.col("u").alias("root"), F.col("root").alias("rr")), "root", "left"
        ).select("u", F.least("root", F.coalesce("rr", "root")).alias("root"))
        jumped = materialize(jumped)
        changed = jumped.join(parent.withColumnRenamed("root", "old"), "u").where(
            F.col("root") != F.col("old")
        )
        parent = jumped
        if changed.isEmpty():
            break
    return parent


def close_components(
    points: DataFrame, id_col: str, x: str, y: str, distance: str = "0.01", scale: int = 2
) -> DataFrame:
    """``(id, component_id, component_size)``: connected components of the
    graph linking points whose |dx| and |dy| are both at most ``distance``
    (a decimal string with ``scale`` places; cells are that wide).  The
    component id is its least point id."""
    d = F.lit(distance).cast(f"decimal(10,{scale + 6})")
    unit = 10**scale
    pts = points.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(x).alias("x"), F.col(y).alias("y")
    )
    if float(distance) * unit != 1:
        raise ValueError("distance must be one unit of the given scale")
    pts = pts.withColumns(
        {"cx": F.floor(F.col("x") * unit).cast("bigint"), "cy": F.floor(F.col("y") * unit).cast("bigint")}
    )
    pts = materialize(pts)
    cells = pts.groupBy("cx", "cy").agg(
        F.min("x").alias("minx"), F.max("x").alias("maxx"), F.min("y").alias("miny"), F.max("y").alias("maxy"),
        F.min("id").alias("label"),
    )
    a = cells.select(*[F.col(c).alias(f"a_{c}") for c in cells.columns])
    b = cells.select(*[F.col(c).alias(f"b_{c}") for c in cells.columns])
    east = a.join(b, (F.col("b_cx") == F.col("a_cx") + 1) & (F.col("b_cy") == F.col("a_cy"))).where(
        F.col("b_minx") - F.col("a_maxx") <= d
    )
    north = a.join(b, (F.col("b_cx") == F.col("a_cx")) & (F.col("b_cy") == F.col("a_cy") + 1)).where(
        F.col("b_miny") - F.col("a_maxy") <= d
    )
    side = east.unionByName(north).select(
        F.struct(F.col("a_cx").alias("cx"), F.col("a_cy").alias("cy")).alias("u"),
        F.struct(F.col("b_cx").alias("cx"), F.col("b_cy").alias("cy")).alias("v"),
    )

    def diag(dx: int, a_sky, b_sky, test) -> DataFrame:
        sa = a_sky.select(F.col("cx").alias("acx"), F.col("cy").alias("acy"), F.col("x").alias("ax"), F.col("y").alias("ay"))
        sb = b_sky.select(F.col("cx").alias("bcx"), F.col("cy").alias("bcy"), F.col("x").alias("bx"), F.col("y").alias("by"))
        j = sa.join(sb, (F.col("bcx") == F.col("acx") + dx) & (F.col("bcy") == F.col("acy") + 1)).where(test)
        return j.select(
            F.struct(F.col("acx").alias("cx"), F.col("acy").alias("cy")).alias("u"),
            F.struct(F.col("bcx").alias("cx"), F.col("bcy").alias("cy")).alias("v"),
        ).distinct()

    ne = diag(
        1,
        _skyline(pts, True, True),
        _skyline(pts, False, False),
        (F.col("bx") - F.col("ax") <= d) & (F.col("by") - F.col("ay") <= d),
    )
    nw = diag(
        -1,
        _skyline(pts, False, True),
        _skyline(pts, True, False),
        (F.col("ax") - F.col("bx") <= d) & (F.col("by") - F.col("ay") <= d),
    )
    edges = side.unionByName(ne).unionByName(nw)
    edges = materialize(edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))))
    parents = connected_components(
        cells.select(F.struct("cx", "cy").alias("u")), edges
    )
    labels = parents.join(
        cells.select(F.struct("cx", "cy").alias("u"), "label"), "u"
    ).groupBy("root").agg(F.min("label").alias("label"))
    labels = parents.join(labels, "root").select("u", "label")
    comp = pts.join(labels.select(F.col("u.cx").alias("cx"), F.col("u.cy").alias("cy"), "label"), ["cx", "cy"])
    sizes = comp.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "label").select(
        F.col("id").alias(id_col), F.col("label").alias("component_id"), "component_size"
    )
