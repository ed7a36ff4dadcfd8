"""Relations of shapes against a brute force over all their lines."""

import random
from decimal import Decimal
from fractions import Fraction
from itertools import combinations

import pytest

from chargegrid.operators.topology import shape_relations

SCHEMA = "name string, polygons array<array<array<array<decimal(12,9)>>>>"


def relations(spark, shapes):
    rows = [(k, [[[tuple(Decimal(str(v)) for v in p) for p in ring] for ring in poly] for poly in polys]) for k, polys in shapes]
    found = [tuple(r) for r in shape_relations(spark.createDataFrame(rows, SCHEMA), "name", "polygons").collect()]
    assert len(found) == len(set(found))
    return set(found)


def box(x, y, w, h):
    return [(x, y), (x + w, y), (x + w, y + h), (x, y + h), (x, y)]


def turn(a, b, p):
    return (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])


def place(ring, p):
    """1 inside, 0 on the ring, -1 outside."""
    inside = False
    for a, b in zip(ring, ring[1:]):
        t = turn(a, b, p)
        if t == 0 and min(a[0], b[0]) <= p[0] <= max(a[0], b[0]) and min(a[1], b[1]) <= p[1] <= max(a[1], b[1]):
            return 0
        if (a[1] > p[1]) != (b[1] > p[1]) and (t > 0) == (b[1] > a[1]):
            inside = not inside
    return 1 if inside else -1


def crossing(a, b, c, d):
    slant = (b[0] - a[0]) * (d[1] - c[1]) - (b[1] - a[1]) * (d[0] - c[0])
    if slant == 0:
        return None
    t = Fraction(turn(c, d, a), slant)
    return a[0] + t * (b[0] - a[0]), a[1] + t * (b[1] - a[1])


def expected_relation(one, other):
    """The lines through all edges cut the plane into convex cells; the middle of
    three corners of a cell lies inside it, so all cells are tried."""
    lines = list(zip(one, one[1:])) + list(zip(other, other[1:]))
    corners = {p for l, m in combinations(lines, 2) if (p := crossing(*l, *m))} | {(Fraction(x), Fraction(y)) for x, y in one + other}
    for three in combinations(corners, 3):
        middle = sum(p[0] for p in three) / 3, sum(p[1] for p in three) / 3
        if place(one, middle) == place(other, middle) == 1:
            return "OVERLAP"
    return "BORDER" if any(place(one, p) >= 0 and place(other, p) >= 0 for p in corners) else None


def test_random_triangles_match_brute_force(spark):
    rng = random.Random(5)
    rings = {}
    while len(rings) < 22:
        a, b, c = [(rng.randint(-3, 4), rng.randint(-3, 4)) for _ in range(3)]
        if turn(a, b, c):
            rings[f"t{len(rings):02d}"] = [a, b, c, a]
    expected = {(k, m, r) for k, m in combinations(sorted(rings), 2) if (r := expected_relation(rings[k], rings[m]))}
    assert {r for *_, r in expected} == {"OVERLAP", "BORDER"}
    assert relations(spark, [(k, [[ring]]) for k, ring in rings.items()]) == expected


CASES = {
    "shared side": (box(0, 0, 1, 1), box(1, 0, 1, 1), "BORDER"),
    "single corner": (box(0, 0, 1, 1), box(1, 1, 1, 1), "BORDER"),
    "part of a side": (box(0, 0, 1, 3), box(1, 1, 1, 1), "BORDER"),
    "a billionth apart": (box(0, 0, 1, 1), [("1.000000001", 0), (2, 0), (2, 1), ("1.000000001", 0)], None),
    "a billionth over": (box(0, 0, 1, 1), [("0.999999999", 0), (2, 0), (2, 1), ("0.999999999", 0)], "OVERLAP"),
    "far inside": (box(-50, -50, 100, 100), box(1, 1, 1, 1), "OVERLAP"),
    "equal": (box(0, 0, 1, 1), box(0, 0, 1, 1), "OVERLAP"),
}


@pytest.mark.parametrize("case", CASES)
def test_pairs(spark, case):
    a, b, relation = CASES[case]
    assert relations(spark, [("a", [[a]]), ("b", [[b]])]) == ({("a", "b", relation)} if relation else set())


def test_holes_and_several_shapes_of_a_key(spark):
    ring = [box(0, 0, 9, 9), box(3, 3, 3, 3)]
    shapes = [
        ("ring", [ring]),
        ("ring", [ring]),  # a repeated row
        ("fills the hole", [[box(3, 3, 3, 3)]]),
        ("in the hole", [[box(4, 4, 1, 1)]]),
        ("two islands", [[box(20, 0, 1, 1)], [box(9, 9, 1, 1)]]),
        ("two islands", [[box(-1, -1, 2, 2)]]),
        (None, [[box(0, 0, 1, 1)]]),
    ]
    assert relations(spark, shapes) == {
        ("fills the hole", "ring", "BORDER"),
        ("fills the hole", "in the hole", "OVERLAP"),
        ("ring", "two islands", "OVERLAP"),
    }


def test_rings_that_cross_themselves(spark):
    rings = {
        "bow": [(0, 0), (2, 2), (2, 0), (0, 2), (0, 0)],
        "touches at a corner": [(10, 0), (12, 0), (11, 1), (12, 2), (10, 2), (11, 1), (10, 0)],
        "turns back": [(20, 0), (22, 0), (21, 0), (21, 1), (20, 0)],
        "flat": [(30, 0), (31, 0), (32, 0), (30, 0)],
        "straight on at the start": [(41, 0), (42, 0), (42, 1), (40, 0), (41, 0)],
        "repeated corner": [(50, 0), (50, 0), (51, 0), (51, 0), (51, 1), (50, 0), (50, 0)],
        "straight on": [(60, 0), (61, 0), (62, 0), (61, 1), (60, 0)],
        "one point": [(70, 0)] * 4,
    }
    crossing_keys = ["bow", "touches at a corner", "turns back", "flat"]
    assert relations(spark, [(k, [[r]]) for k, r in rings.items()]) == {(k, k, "SELF_CROSSING") for k in crossing_keys}


def test_no_shapes(spark):
    assert relations(spark, []) == set()
