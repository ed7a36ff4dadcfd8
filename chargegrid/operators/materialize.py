"""Cut lineage at a stage boundary.

A result used by several later steps (for example by a scalar subquery and
by the main plan) is written once into the shared folder named by
``spark.checkpoint.dir``; later steps read the written rows instead of
recomputing the whole upstream plan, and a lost executor does not force a
recomputation either.  Spark removes the files once nothing refers to them
(``spark.cleaner.referenceTracking.cleanCheckpoints``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from chargegrid.session import shared_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once into the shared folder and return a reader of it."""
    shared_dir(df.sparkSession)
    return df.checkpoint()
