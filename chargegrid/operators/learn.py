"""Small learning helpers on Spark MLlib.

Text columns are hashed into one sparse vector, so no list of their values is
gathered anywhere and unseen values need no bucket of their own.  Training
and scoring run as distributed MLlib stages.
"""

from __future__ import annotations

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hashed_features(df: DataFrame, cols: list[str], size: int = 1 << 14, out: str = "features") -> DataFrame:
    """``df`` with the sparse vector ``out`` of ``size`` places that stands for
    the values of ``cols``; NULL and blank count as values of their own."""

    def text(c):
        v = F.col(c).cast("string")
        return F.when(v.isNull(), F.lit("<null>")).when(F.trim(v) == "", F.lit("<blank>")).otherwise(v)

    return FeatureHasher(inputCols=cols, outputCol=out, numFeatures=size).transform(df.withColumns({c: text(c) for c in cols}))


def probabilities(scored: DataFrame) -> DataFrame:
    return scored.withColumn("p", vector_to_array("probability"))
