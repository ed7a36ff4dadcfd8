"""Exact decimal arithmetic.

Spark rounds the quotient of two decimals to the scale of the result type and
a later ``round`` would then round a second time, which can move a value that
sits just below a half-way point.  ``div_round_half_up`` divides integers and
rounds exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def div_round_half_up(num: Column, den: Column, scale: int, out_type: str) -> Column:
    """``num / den`` rounded half up (away from zero) to ``scale`` places.

    ``num`` and ``den`` must be integral (any numeric type holding whole
    numbers); the quotient is formed as ``q + (2r >= den)`` from the exact
    integral remainder ``r``.  NULL when ``den`` is NULL or 0.
    """
    n = num.cast("decimal(38,0)") * F.lit(10**scale).cast("decimal(38,0)")
    n = n.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    an = F.abs(n)
    ad = F.abs(d)
    r = (an % ad).cast("decimal(38,0)")
    q = ((an - r) / ad).cast("decimal(38,0)")
    q = q + F.when(r * F.lit(2) >= ad, F.lit(1)).otherwise(F.lit(0))
    scaled = (q * sign).cast("decimal(38,0)")
    return F.when(d != 0, (scaled / F.lit(10**scale)).cast(out_type))
