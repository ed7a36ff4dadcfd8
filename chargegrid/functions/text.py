"""Text cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c) -> Column:
    """Trim surrounding spaces; an empty result becomes NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def upper_clean(c) -> Column:
    """``clean`` followed by upper-casing."""
    return F.upper(clean(c))
