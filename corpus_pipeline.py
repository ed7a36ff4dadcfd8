"""Prepare the documents of a data folder for language-model training.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, data_dir)``
and returns the documents that it keeps, with the columns of ``documents``;
the last one adds the shard.  ``run`` writes every stage as Parquet and reads
it again for the next one, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargegrid.llm import decontamination, mixing, sharding, simhash, toxicity
from chargegrid.session import shared_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that score as toxic."""
    model = toxicity.learn_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.where(toxicity.toxicity(F.col("text"), model) < 0.3)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one_of_each(docs, shingle=3, distance=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and drop documents until each source has its share of words."""
    return mixing.mix(docs)


def cut_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deal the documents to 16 shards of nearly equal size."""
    return sharding.assign_shards(docs, shards=16)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared corpus, read from the last stage's table.  Tables of
    earlier stages are removed as soon as the next one is written."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    docs, last = spark.read.parquet(f"{data_dir}/documents.parquet"), None
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{k}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if last:
            made = hadoop.Path(last)
            made.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(made, True)
        last = path
    return docs
