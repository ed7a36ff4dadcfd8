"""The corpus pipeline on a small data folder."""

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = corpus_pipeline.run(spark, folder)
    assert found.columns == [*docs.columns, "shard"]
    assert found.select(*docs.columns).exceptAll(docs.crossJoin(spark.range(2)).drop("id")).isEmpty()
    assert found.agg(F.count_distinct("text")).first()[0] < docs.count()
    assert found.agg(F.max("shard")).first()[0] == 15


def test_empty_corpus(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
    assert docs.count() == 0
