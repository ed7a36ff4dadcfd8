"""Distributed point-in-polygon join.

Shapes are exploded into an edge table (one row per ring segment) and every
edge is listed once per latitude band it spans.  Points join the edges of
their own band with an equi-join on the band number, so a large polygon is
never copied onto point rows and no pair of (point, shape) is formed unless
an edge of the shape crosses the point's band.  Coverage is decided exactly
with decimal arithmetic:

* ray casting towards +x counts the edges that straddle the point's latitude
  and lie to its right; an odd count per polygon means inside (holes flip
  the parity, so they need no special case);
* a point on any edge or vertex is covered (border-inclusive test).

Coordinates are planar (longitude as x, latitude as y).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shape_edges(shapes: DataFrame, shape_id: str, polygons: str) -> DataFrame:
    """Edge table ``(shape_id, poly, x1, y1, x2, y2)`` of nested polygon arrays."""
    polys = shapes.select(
        F.col(shape_id).alias("shape_id"), F.posexplode(polygons).alias("poly", "rings")
    )
    rings = polys.select("shape_id", "poly", F.explode("rings").alias("ring"))
    pairs = rings.select(
        "shape_id",
        "poly",
        F.explode(
            F.arrays_zip(
                F.slice("ring", 1, F.size("ring") - 1).alias("a"),
                F.slice("ring", 2, F.size("ring") - 1).alias("b"),
            )
        ).alias("e"),
    )
    return pairs.select(
        "shape_id",
        "poly",
        F.col("e.a")[0].alias("x1"),
        F.col("e.a")[1].alias("y1"),
        F.col("e.b")[0].alias("x2"),
        F.col("e.b")[1].alias("y2"),
    )


def _band(y, band_deg: float):
    return F.floor(y / F.lit(band_deg)).cast("bigint")


def band_height(edges: DataFrame) -> float:
    """A latitude band height suited to the shapes: four times the mean
    latitude span of an edge, within [0.0001, 1] degree.  Detailed shapes get
    thin bands, so a point meets few edges; coarse shapes get thick bands, so
    long edges are not listed in many bands."""
    mean = edges.agg(F.avg(F.abs(F.col("y2") - F.col("y1")).cast("double"))).first()[0]
    if mean is None:
        return 0.1
    return min(1.0, max(1e-4, 4 * mean))


def covering_pairs(
    points: DataFrame,
    x: str,
    y: str,
    shapes: DataFrame,
    shape_id: str,
    polygons: str,
    band_deg: float | None = None,
) -> DataFrame:
    """Distinct ``(x, y, shape_id)`` for every shape that covers a point.

    ``points`` may repeat coordinates; they are reduced to distinct points
    first, so a hot location costs one test.  Rows with a NULL coordinate
    never match.  ``band_deg`` defaults to ``band_height`` of the edges.
    """
    edges = shape_edges(shapes, shape_id, polygons)
    if band_deg is None:
        band_deg = band_height(edges)
    banded = edges.withColumn(
        "band",
        F.explode(
            F.sequence(
                _band(F.least("y1", "y2"), band_deg), _band(F.greatest("y1", "y2"), band_deg)
            )
        ),
    )
    pts = (
        points.select(F.col(x).alias("px"), F.col(y).alias("py"))
        .where(F.col("px").isNotNull() & F.col("py").isNotNull())
        .distinct()
        .withColumn("band", _band(F.col("py"), band_deg))
    )
    cand = pts.join(banded, "band")
    px, py = F.col("px"), F.col("py")
    cross = (F.col("x2") - F.col("x1")) * (py - F.col("y1")) - (F.col("y2") - F.col("y1")) * (
        px - F.col("x1")
    )
    straddles = (F.col("y1") > py) != (F.col("y2") > py)
    crossing = straddles & ((cross > 0) == (F.col("y2") > F.col("y1"))) & (cross != 0)
    on_edge = (
        (cross == 0)
        & px.between(F.least("x1", "x2"), F.greatest("x1", "x2"))
        & py.between(F.least("y1", "y2"), F.greatest("y1", "y2"))
    )
    per_poly = cand.groupBy("px", "py", "shape_id", "poly").agg(
        F.count_if(crossing).alias("crossings"), F.bool_or(on_edge).alias("on_border")
    )
    covered = per_poly.where((F.col("crossings") % 2 == 1) | F.col("on_border"))
    return covered.select(
        F.col("px").alias(x), F.col("py").alias(y), F.col("shape_id").alias(shape_id)
    ).distinct()


def _grid(value, per_degree: int, up: bool):
    """Grid number of a coordinate, rounded up or down."""
    scaled = value * F.lit(per_degree)
    return (F.ceil(scaled) if up else F.floor(scaled)).cast("bigint")


def grid_points(shapes: DataFrame, shape_id: str, polygons: str, per_degree: int = 10) -> DataFrame:
    """Distinct ``(shape_id, gx, gy)`` of all grid points that a shape covers,
    borders included; a point lies at ``gx / per_degree``, ``gy / per_degree``.

    Shapes are filled line by line: each edge gives the places where it crosses
    the grid's latitudes, and between every other pair of crossings lie the
    points inside.  No point outside a shape is ever formed.  A crossing is a
    fraction of whole numbers, so rounding it to the grid is exact.
    """
    unit = 10**9  # coordinates have nine decimal places
    edges = shape_edges(shapes, shape_id, polygons)
    lines = edges.withColumn(
        "gy", F.explode(_upto(_grid(F.least("y1", "y2"), per_degree, True), _grid(F.greatest("y1", "y2"), per_degree, False)))
    )

    def whole(c):
        return (c * F.lit(unit)).cast("decimal(15,0)")

    # From the lower to the upper end; east of -180 degrees all numbers are positive.
    down = F.col("y1") > F.col("y2")
    ends = {
        "xa": whole(F.when(down, F.col("x2")).otherwise(F.col("x1")) + 180), "xb": whole(F.when(down, F.col("x1")).otherwise(F.col("x2")) + 180),
        "ya": whole(F.least("y1", "y2")), "yb": whole(F.greatest("y1", "y2")),
        "y": (F.col("gy") * F.lit(unit // per_degree)).cast("decimal(15,0)"),
    }
    lines = lines.withColumns(ends)
    sloped = lines.where("ya < yb").withColumns({
        "over": ((F.col("xa") * (F.col("yb") - F.col("ya")) + (F.col("y") - F.col("ya")) * (F.col("xb") - F.col("xa"))) * F.lit(per_degree)).cast("decimal(38,0)"),
        "under": ((F.col("yb") - F.col("ya")) * F.lit(unit)).cast("decimal(38,0)"),
    })
    shift = 180 * per_degree
    number = F.call_function("div", F.col("over"), F.col("under"))
    exact = F.col("over") % F.col("under") == 0
    crossings = sloped.select("shape_id", "poly", "gy", (number - shift).alias("gx"), exact.alias("exact"), (F.col("y") < F.col("yb")).alias("counts"))
    # The first grid point that is not left of the crossing.
    first = F.col("gx") + F.when(F.col("exact"), 0).otherwise(1)
    rows = crossings.where("counts").groupBy("shape_id", "poly", "gy").agg(F.sort_array(F.collect_list(first)).alias("c"))
    pairs = F.transform(F.sequence(F.lit(0), F.shiftright(F.size("c"), 1) - 1), lambda k: _upto(F.get("c", 2 * k), F.get("c", 2 * k + 1) - 1))
    inside = rows.where(F.size("c") >= 2).select("shape_id", F.explode(F.flatten(pairs)).alias("gx"), "gy")
    level = lines.where("ya = yb").select(
        "shape_id", F.explode(_upto(_grid(F.least("x1", "x2"), per_degree, True), _grid(F.greatest("x1", "x2"), per_degree, False))).alias("gx"), "gy"
    )
    border = crossings.where("exact").select("shape_id", "gx", "gy").union(level)
    return inside.union(border).distinct().withColumnRenamed("shape_id", shape_id)


def _upto(first, last):
    """Whole numbers from ``first`` to ``last``; none if they are reversed."""
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))
