"""The corpus operators applied to the tables of a data folder.

Each function takes ``(spark, data_dir)``, reads whole tables
(``<data_dir>/<table>.parquet``) and returns a DataFrame with one row per
document unless it says otherwise.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargegrid.llm import (
    collocations, decontamination, first_fit, language, mixing, packing, passages, quality, sharding, simhash, toxicity,
    vector_codes, winnowing,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _held_out(folds: int, fold: int) -> Column:
    """True for the documents that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents dealt to 16 shards of nearly equal bytes; equal texts share
    a shard."""
    found = sharding.shard_manifest(_table(spark, data_dir, "documents"), shards=16)
    return found.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", "text")
    taken = mixing.with_copies(docs, mixing.mixing_rates(docs))
    size = mixing.word_count(F.col("text"))
    return taken.select("doc_id", size.alias("size"), "source_size", "target", (size * F.col("copies")).alias("taken"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learnt from three quarters of the labels."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    known = ~_held_out(4, 2)
    model = toxicity.learn_toxicity(docs.where(known), _table(spark, data_dir, "labels").where(known))
    scored = docs.select("doc_id", _held_out(4, 2).alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document, learnt from three quarters of the labels."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    known = ~_held_out(4, 2)
    model = quality.learn_quality(docs.where(known), _table(spark, data_dir, "labels").where(known))
    scored = docs.select("doc_id", _held_out(4, 2).alias("held_out"), quality.quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learnt from four fifths of those that name one."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language.learn_languages(docs.where(~_held_out(5, 0)))
    found = docs.select("doc_id", _held_out(5, 0).alias("held_out"), language.language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of each document, and the least document id that
    it reaches over fingerprints at most two bits apart."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle=3, distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document and benchmark item found in it, with the
    alignment score and the byte at which the passage ends."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.leaked_items(docs, _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "leak.item_id", "leak.score", "leak.end")


def text_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winnowed fingerprints of each text and of an edited copy, and how much
    they have in common with each other and with the next document's."""
    found = winnowing.edited_fingerprints(_table(spark, data_dir, "documents"))
    names = ("fingerprint", "edited_fingerprint")
    return found.withColumns({c: F.lower(F.lpad(F.hex(c), 16, "0")) for c in names})


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as packed rows of 2,048 token ids.  The vocabulary is
    read from the folder named by the environment variable TOKENIZER_DIR."""
    ranks = (Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.tiktoken").read_bytes()
    return packing.pack(_table(spark, data_dir, "documents"), ranks, length=2048)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages of 100 bytes and
    more that repeat earlier text."""
    found = passages.without_repeats(_table(spark, data_dir, "documents"))
    removed = F.coalesce(F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["stop"] - r["start"]), F.lit(0))
    return found.select(
        "doc_id",
        (F.octet_length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 best collocations of each language, with their counts."""
    return collocations.collocations(_table(spark, data_dir, "documents"), least=100, most=2000)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each part of each document lies in sequences of at most 2,048
    tokens.  The vocabulary is read from the folder named by the environment
    variable TOKENIZER_DIR."""
    ranks = (Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.tiktoken").read_bytes()
    found = first_fit.pack_first_fit(_table(spark, data_dir, "documents"), ranks, length=2048)
    ids = F.expr("substring(token_ids, cast(4 * piece.offset + 1 as int), cast(4 * piece.length as int))")
    return found.select("sequence_id", "token_ids", F.explode("pieces").alias("piece")).select(
        "piece.doc_id", "piece.start", "piece.length", F.crc32(ids).alias("ids_crc32"), "piece.doc_tokens", "sequence_id", "piece.offset"
    )


def vector_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code of each vector, one byte for each of 16 parts, and its error."""
    found = vector_codes.compress(_table(spark, data_dir, "embeddings"))
    if found is None:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    return vector_codes.label_errors(found.rows).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(vector_codes.codebooks_sha256(found.codebooks)).alias("codebooks_sha256"),
    )
