"""How shapes lie to each other: which overlap, which only share a border, and
whose rings cross themselves.

Edges are dealt out by latitude band, and only the parts of two polygons that
lie in the same band and column of the map meet.  Each such pair is settled by
a sweep over its edges in whole numbers and fractions, so no rounding can turn
a shared border into an overlap.  A task holds the edges of two polygons in one
band, never a whole shape.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargegrid.operators.materialize import materialize
from chargegrid.operators.spatial import band_height

UNIT = 10**9  # coordinates have nine decimal places
BORDER, OVERLAP = 1, 2


def _ring_edges(shapes: DataFrame, key: str, polygons: str) -> DataFrame:
    """One row per edge, numbered along its ring of ``edge_count`` edges;
    vertices repeated in succession count once."""
    polys = shapes.select(F.col(key).alias("key"), F.explode(polygons).alias("rings")).distinct()
    rings = polys.select("key", F.xxhash64("rings").alias("poly"), F.posexplode("rings").alias("ring", "all"))
    steps = F.filter("all", lambda p, i: (i == 0) | (p != F.get("all", i - 1)))
    rings = rings.select("key", "poly", "ring", steps.alias("p"))
    # A ring that is a single point keeps one edge without length.
    rings = rings.withColumn("p", F.when(F.size("p") == 1, F.concat("p", "p")).otherwise(F.col("p")))
    ends = F.transform(F.slice("p", 2, F.size("p") - 1), lambda b, i: F.struct(F.get("p", i).alias("a"), b.alias("b")))
    edges = rings.select("key", "poly", "ring", (F.size("p") - 1).alias("edge_count"), F.posexplode(ends).alias("number", "e"))
    return edges.select(
        "key", "poly", "ring", "edge_count", "number",
        *[F.col(f"e.{end}")[k].alias(axis + n) for end, n in (("a", "1"), ("b", "2")) for k, axis in enumerate("xy")],
    )


def _near(edges: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of edges whose boxes touch, by a sweep from west to east."""
    x, y = np.sort(edges[:, [1, 3]]), np.sort(edges[:, [2, 4]])
    order = np.argsort(x[:, 0], kind="stable")
    stops = np.searchsorted(x[order, 0], x[order, 1], "right")
    for k, i in enumerate(order):
        later = order[k + 1 : stops[k]]
        for j in later[(y[later, 0] <= y[i, 1]) & (y[i, 0] <= y[later, 1])]:
            yield int(i), int(j)


def _turn(a, x: int, y: int) -> int:
    """Positive if the point lies left of edge ``a``, zero if on its line."""
    return (a[3] - a[1]) * (y - a[2]) - (a[4] - a[2]) * (x - a[1])


def _meet(a, b) -> bool:
    """Whether two edges whose boxes touch have a common point."""
    sides = _turn(a, b[1], b[2]), _turn(a, b[3], b[4]), _turn(b, a[1], a[2]), _turn(b, a[3], a[4])
    return sides[0] * sides[1] <= 0 and sides[2] * sides[3] <= 0


def _inside(edges: list, x: int, y: int) -> bool:
    """Whether a point on no ring lies in the polygon: in its first ring, the
    outer one, and in no hole."""
    odd: set[int] = set()
    for e in edges:
        if (e[2] > y) != (e[4] > y) and (_turn(e, x, y) > 0) == (e[4] > e[2]):
            odd ^= {e[0]}
    return odd == {0}


def _share_area(a: list, b: list, levels: list) -> bool:
    """Whether both polygons cover some area between the given latitudes.

    No edges cross between two successive levels, so one line half-way shows
    everything that lies between them.
    """
    for low, high in zip(levels, levels[1:]):
        here = [[e for e in edges if min(e[2], e[4]) <= low < max(e[2], e[4])] for edges in (a, b)]
        if not all(here):
            continue
        west, east = [[pick(x for e in edges for x in (e[1], e[3])) for edges in here] for pick in (min, max)]
        if max(west) > min(east):
            continue
        y = Fraction(low + high) / 2
        crossings = [
            (x1 + (y - y1) * (x2 - x1) / (y2 - y1), side, ring) for side, edges in enumerate(here) for ring, x1, y1, x2, y2 in edges
        ]
        crossings.sort()
        odd: tuple[set, set] = (set(), set())
        for (x, side, ring), (following, *_) in zip(crossings, crossings[1:]):
            odd[side].symmetric_difference_update({ring})
            if x < following and odd[0] == odd[1] == {0}:
                return True
    return False


def _relation(one: np.ndarray, other: np.ndarray, low: int, high: int) -> int:
    """What two polygons have in common from latitude ``low`` to below ``high``:
    OVERLAP, BORDER or 0.  Edges are rows of ring, x1, y1, x2, y2."""
    both = np.concatenate([one, other]).reshape(-1, 5)
    edges, first = both.tolist(), len(one) // 5
    levels = {low, high} | {y for e in edges for y in (e[2], e[4])}
    touching = False
    for i, j in _near(both):
        a, b = edges[i], edges[j]
        if _meet(a, b):
            touching |= (i < first) != (j < first)
            slant = (a[3] - a[1]) * (b[4] - b[2]) - (a[4] - a[2]) * (b[3] - b[1])
            if slant:
                levels.add(a[2] + Fraction(_turn(b, a[1], a[2]) * (a[4] - a[2]), slant))
    a, b = edges[:first], edges[first:]
    if _share_area(a, b, sorted(y for y in levels if low <= y <= high)):
        return OVERLAP
    if touching:
        return BORDER
    for own, edges_of_other in ((a, b), (b, a)):
        ends = {p for e in own for p in ((e[1], e[2]), (e[3], e[4])) if low <= p[1] < high}
        if any(_inside(edges_of_other, *p) for p in ends):
            return BORDER
    return 0


def _crosses_itself(ring: np.ndarray, count: int) -> bool:
    """Whether edges of a ring of ``count`` edges share more than the common end
    of successive ones.  Edges are rows of number, x1, y1, x2, y2."""
    table = ring.reshape(-1, 5)
    edges = table.tolist()
    for i, j in _near(table):
        a, b = sorted((edges[i], edges[j]))
        if a[0] == 0 and b[0] == count - 1 and count > 2:
            a, b = b, a
        if (b[0] - a[0]) % count != 1:
            if _meet(a, b):
                return True
        # Successive edges share more than their end if the second turns back on the first.
        elif _turn(a, b[3], b[4]) == 0 and (a[3] - a[1]) * (b[3] - b[1]) + (a[4] - a[2]) * (b[4] - b[2]) < 0:
            return True
    return False


def shape_relations(shapes: DataFrame, key: str, polygons: str) -> DataFrame:
    """``(key_a, key_b, relation)`` of all keys whose shapes have a common point.

    ``relation`` is OVERLAP where two keys share some area and BORDER where they
    share only points of their rings; a key whose ring crosses or touches itself
    gives a row with itself, SELF_CROSSING.  All shapes of a key count as one.
    Rows without a key or a shape are left out.
    """
    edges = materialize(_ring_edges(shapes.where(F.col(key).isNotNull()), key, polygons))
    height = round(band_height(edges) * UNIT)
    whole = [(F.col(c) * UNIT).cast("bigint").alias(c) for c in ("x1", "y1", "x2", "y2")]
    edges = edges.select("key", "poly", *[F.col(c).cast("bigint").alias(c) for c in ("ring", "edge_count", "number")], *whole)

    def band(y):
        return F.call_function("div", y - F.pmod(y, F.lit(height)), F.lit(height))

    banded = edges.withColumn("band", F.explode(F.sequence(band(F.least("y1", "y2")), band(F.greatest("y1", "y2")))))

    def packed(label):
        return F.flatten(F.collect_list(F.array(label, "x1", "y1", "x2", "y2"))).alias("edges")

    @F.pandas_udf("int")
    def relation(a: pd.Series, b: pd.Series, band: pd.Series) -> pd.Series:
        return pd.Series([_relation(p, q, k * height, (k + 1) * height) for p, q, k in zip(a, b, band.tolist())], dtype="int32")

    @F.pandas_udf("boolean")
    def crosses_itself(ring: pd.Series, count: pd.Series) -> pd.Series:
        return pd.Series([_crosses_itself(r, n) for r, n in zip(ring, count.tolist())], dtype="bool")

    parts = banded.groupBy("key", "poly", "band").agg(
        packed("ring"), F.min(F.least("x1", "x2")).alias("west"), F.max(F.greatest("x1", "x2")).alias("east")
    )
    # Columns of one degree; two parts meet in the first column that both reach.
    first, last = [F.floor(F.col(c) / UNIT).cast("bigint") for c in ("west", "east")]
    parts = parts.withColumn("first", first).withColumn("column", F.explode(F.sequence(first, last)))
    a, b = parts.alias("a"), parts.alias("b")
    pairs = a.join(
        b,
        F.expr(
            "a.band = b.band and a.column = b.column and a.column = greatest(a.first, b.first)"
            " and a.key < b.key and a.west <= b.east and b.west <= a.east"
        ),
    ).select(F.col("a.key").alias("key_a"), F.col("b.key").alias("key_b"), "a.band", F.col("a.edges").alias("one"), F.col("b.edges").alias("other"))
    # The sweeps cost far more than moving their rows, so they are dealt out evenly.
    spread = pairs.repartition(int(shapes.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    pairs = spread.withColumn("common", relation("one", "other", "band"))
    related = pairs.groupBy("key_a", "key_b").agg(F.max("common").alias("common")).where("common > 0")
    rings = banded.groupBy("key", "poly", "ring", "edge_count", "band").agg(packed("number"))
    crossing = rings.where(crosses_itself("edges", "edge_count")).select("key").distinct()
    return related.select("key_a", "key_b", F.when(F.col("common") == OVERLAP, "OVERLAP").otherwise("BORDER").alias("relation")).union(
        crossing.select("key", "key", F.lit("SELF_CROSSING"))
    )
