"""Read POLYGON / MULTIPOLYGON well-known text into nested coordinate arrays.

The text is checked against the WKT grammar with one regular expression,
rewritten into JSON with regular-expression replacements and parsed with
``from_json``; no Python runs per row.  The result is
``array<array<array<array<decimal(12,9)>>>>``: polygons, rings, vertices,
(longitude, latitude).  Anything that is not well-formed 2-D polygon text
gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargegrid.functions.text import _col

COORD_TYPE = "decimal(12,9)"

_NUM = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"
_PT = rf"{_NUM}\s+{_NUM}"
_RING = rf"\(\s*{_PT}(?:\s*,\s*{_PT})*+\s*\)"
_POLY = rf"\(\s*{_RING}(?:\s*,\s*{_RING})*+\s*\)"
_MULTI = rf"\(\s*{_POLY}(?:\s*,\s*{_POLY})*+\s*\)"
POLYGON_RE = rf"(?i)^\s*POLYGON\s*{_POLY}\s*$"
MULTIPOLYGON_RE = rf"(?i)^\s*MULTIPOLYGON\s*{_MULTI}\s*$"

_JSON_SCHEMA = T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.StringType()))))


def _to_json_body(body: Column) -> Column:
    pts = F.regexp_replace(body, rf"({_NUM})\s+({_NUM})", '["$1","$2"]')
    pts = F.regexp_replace(pts, r"\s+", "")
    return F.translate(pts, "()", "[]")


def parse_polygons(wkt) -> Column:
    """Polygons of a WKT text as nested decimal arrays, or NULL if malformed."""
    w = _col(wkt)
    is_poly = w.rlike(POLYGON_RE)
    is_multi = w.rlike(MULTIPOLYGON_RE)
    body = F.regexp_replace(w, r"(?i)^\s*(MULTI)?POLYGON\s*", "")
    json = F.when(is_poly, F.concat(F.lit("["), _to_json_body(body), F.lit("]"))).when(
        is_multi, _to_json_body(body)
    )
    parsed = F.from_json(json, _JSON_SCHEMA)
    return F.transform(
        parsed,
        lambda poly: F.transform(
            poly,
            lambda ring: F.transform(
                ring, lambda pt: F.transform(pt, lambda v: v.try_cast(COORD_TYPE))
            ),
        ),
    )


def polygons_valid(polys) -> Column:
    """True when every ring is closed, has four or more vertices, and every
    vertex is a (longitude, latitude) pair within [-180,180] x [-90,90]."""
    p = _col(polys)

    def vertex_ok(v):
        return (
            (F.size(v) == 2)
            & v[0].isNotNull()
            & v[1].isNotNull()
            & v[0].between(-180, 180)
            & v[1].between(-90, 90)
        )

    def ring_ok(r):
        return (
            (F.size(r) >= 4)
            & F.forall(r, vertex_ok)
            & (F.element_at(r, 1) == F.element_at(r, -1))
        )

    return F.coalesce(
        p.isNotNull() & (F.size(p) > 0) & F.forall(p, lambda poly: (F.size(poly) > 0) & F.forall(poly, ring_ok)),
        F.lit(False),
    )
