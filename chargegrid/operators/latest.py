"""Keep the latest record per key (the merge step of an upsert).

``latest_per_key`` is a grouped ``max`` over a struct whose leading fields
are the ordering columns, so no window numbers the rows of one key.  Struct
comparison puts NULL below any value, field by field, which gives the tie-break
rules for free.

Such a ``max`` sorts its rows.  They are dealt out by key before it, so that a
task sorts one shuffle partition and not all that it reads of a compressed file.
The number of partitions follows from the number of rows, which is counted first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargegrid.operators.partitions import dealt_by


def latest_per_key(
    df: DataFrame, key: str, order: list[str], payload: list[str] | None = None, within: list[str] | None = None
) -> DataFrame:
    """One row per non-NULL ``key``: the row greatest by ``order`` (compared
    left to right, NULL lowest).  Returns ``key``, the ``order`` columns and
    the ``payload`` columns (default: all other columns).

    Rows that are already dealt out by some columns are reduced where they are if
    ``within`` names them; they are then returned too."""
    if payload is None:
        payload = [c for c in df.columns if c != key]
    extra = [c for c in payload if c not in order]
    fields = [F.col(c).alias(c) for c in order] + [F.col(c).alias(c) for c in extra]
    rows, keys = df.where(F.col(key).isNotNull()), [key]
    if within is None:
        rows = dealt_by(rows.select(key, *[c for c in [*order, *extra] if c != key]), key, df.count())
    else:
        keys = [*within, key]
    best = rows.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("b"))
    return best.select(*keys, *[F.col(f"b.{c}").alias(c) for c in [*order, *extra]])
