"""Mix the sources of a corpus to target weights.

Each source gets a target number of words.  Its documents are repeated at
the rate ``target / size``: every document comes ``floor(rate)`` times, and
once more with a probability equal to the fraction that is left.

The extra copies are Bernoulli draws seeded by a hash of the document, so a
rerun takes the same ones.  Long texts make such draws uneven in a small
source; therefore each source tries a fixed number of seeds in one pass and
keeps the one whose words come nearest to its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargegrid.operators.materialize import materialize

SEEDS = 64
#: Most bytes of source names and rates that are sent to every executor.
SENT_BYTES = 8 << 20


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Target of each source from its ``size`` (one row per source).

    The sources in order of their name (null last) take the ``weights`` in
    turn.  Together they get ``share`` times all words.  A target stops at
    ``most`` times its source's size, and the excess goes to the others by
    weight: with sources sorted by the level at which they stop, the common
    level is found from running sums.  The windows see one row per source.
    """
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    weighed = sizes.select(
        "source", "size", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double").alias("weight")
    ).withColumn("stop", F.lit(most) * F.col("size") / F.col("weight"))
    order = Window.orderBy("stop", F.asc_nulls_last("source"))
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("size").over(Window.partitionBy())
    level = (F.lit(share) * total - F.lit(most) * F.coalesce(F.sum("size").over(before), F.lit(0))) / F.sum("weight").over(after)
    levels = weighed.withColumn("level", level)
    common = F.min(F.when(F.col("level") <= F.col("stop") * (1 + 1e-12), F.struct("stop", "level"))).over(Window.partitionBy())
    return levels.select(
        "source",
        F.col("size").alias("source_size"),
        F.least(F.lit(most) * F.col("size"), common["level"] * F.col("weight")).alias("target"),
    )


def _extra(key: Column, seed: Column, fraction: Column) -> Column:
    draw = F.shiftrightunsigned(F.xxhash64(key, seed), 11) / F.lit(float(1 << 53))
    return draw < fraction


def _key(docs: DataFrame) -> Column:
    return F.xxhash64(docs["doc_id"], docs["text"])


def _beside(sources: DataFrame) -> DataFrame:
    """A written table of sources for a join with documents.  If it is small,
    every executor gets a copy and no text is shuffled; otherwise Spark joins by
    shuffle and splits hot sources."""
    size = sources.agg(F.sum(F.coalesce(F.octet_length("source"), F.lit(0)) + 64)).first()[0] or 0
    return F.broadcast(sources) if size <= SENT_BYTES else sources


def mixing_rates(docs: DataFrame, **targets) -> DataFrame:
    """One row per source: ``source_size``, ``target``, the repetition
    ``rate`` and the ``seed`` of its draws.  Sums per source are formed
    before the shuffle, so one source may hold most rows."""
    sized = materialize(docs.select("source", _key(docs).alias("key"), word_count(docs["text"]).alias("size")))
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("size")), **targets)
    sources = materialize(sources.withColumn("rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))))
    part = F.col("rate") - F.floor("rate")
    drawn = sized.join(_beside(sources).withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
    sums = [F.sum(F.when(_extra(F.col("key"), F.lit(k), part), F.col("size")).otherwise(0)).alias(f"s{k}") for k in range(SEEDS)]
    drawn = drawn.groupBy("name").agg(F.first(part * F.col("source_size")).alias("wanted"), *sums)
    best = F.array_min(F.array(*[F.struct(F.abs(F.col(f"s{k}") - F.col("wanted")).alias("off"), F.lit(k).alias("seed")) for k in range(SEEDS)]))
    seeds = drawn.select("name", best["seed"].alias("seed"))
    return materialize(
        sources.join(seeds, F.col("source").eqNullSafe(F.col("name")), "left").select(*sources.columns, F.coalesce("seed", F.lit(0)).alias("seed"))
    )


def with_copies(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """``docs`` with ``copies`` (how often the mix takes the row) and the
    columns ``source_size`` and ``target``; existing columns of these names
    are replaced."""
    names = ("source_size", "target", "copies")
    docs = docs.drop(*names)
    r = _beside(rates).select(*[F.col(c).alias(f"mix {c}") for c in rates.columns])
    rate = F.col("mix rate")
    copies = F.floor(rate) + _extra(_key(docs), F.col("mix seed"), rate - F.floor(rate)).cast("int")
    return docs.join(r, docs["source"].eqNullSafe(F.col("mix source"))).select(
        *[docs[c] for c in docs.columns],
        F.col("mix source_size").alias("source_size"),
        F.col("mix target").alias("target"),
        copies.cast("int").alias("copies"),
    )


def mix(docs: DataFrame, **targets) -> DataFrame:
    """The mixed corpus: each document as often as its source's rate asks.

    A null source is a source of its own.  Repeated rows are drawn alike.
    Texts without words add nothing to a source and are taken at its rate; a
    source without any words is left out, and an empty table stays empty.
    """
    taken = with_copies(docs, mixing_rates(docs, **targets))
    taken = taken.where("copies > 0").withColumn("mix copy", F.explode(F.expr("sequence(1, copies)")))
    return taken.select(*[c for c in docs.columns])
