"""Plain SQL restatements of the queries that SQL can state, for DuckDB.

Each ``.sql`` file lies beside the model it checks and is named after the
query it computes; the tables are views named after the raw feeds.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def plain_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL over the raw feed views."""
    from chargegrid.plans.plain_sql import PLAIN_SQL

    out = {p.stem: p.read_text() for p in sorted(_HERE.glob("plans/sql/*.sql"))}
    out.update(PLAIN_SQL)
    return out
