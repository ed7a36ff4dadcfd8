"""Near-duplicate texts by SimHash.

A text's fingerprint has 64 bits; each is the majority of that bit over the
XXH64 hashes of all its word shingles.  Two texts are linked when their
fingerprints differ in at most ``distance`` bits, and linked texts form
components.

Links are found on distinct fingerprints only, so exact copies cost nothing.
Two fingerprints within the distance agree on at least one of
``distance + 1`` slices of the bits, and each slice value is a group that one
task searches.  A group above ``GROUP`` members is split by slices of its
remaining bits, again without losing a link, until all groups are small.

Inside a group, the search runs on a hierarchical index: fingerprints in Gray
order lie next to others that share their leading bits, and each shared bit
pattern is one upper node.  Pairs of nodes are compared from the top down,
adding up differing bits; a pair beyond the distance is dropped with all
fingerprints below it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargegrid.llm.texts import utf8
from chargegrid.operators.materialize import materialize
from chargegrid.operators.proximity import connected_components

GROUP = 1024
_ALL = (1 << 64) - 1
_LEVELS = (16, 32, 48, 64)


def _majority(text: bytes, shingle: int, seed: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    stop = np.cumsum([len(w) + 1 for w in words]) - 1
    start = np.append(0, stop[:-1] + 1)
    k = min(shingle, len(words))
    start, stop = start[: len(words) - k + 1].tolist(), stop[k - 1 :].tolist()
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for i in range(0, len(start), 1 << 15):
        h = [digest(joined[a:b], seed) for a, b in zip(start[i : i + (1 << 15)], stop[i : i + (1 << 15)])]
        bits = np.unpackbits(np.array(h, ">u8").view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(0, dtype=np.uint16)
    return int(np.packbits(2 * ones > len(start)).view(">u8")[0])


def fingerprint(text: Column, shingle: int = 3, seed: int = 42) -> Column:
    """64-bit SimHash of a text column.  Words are runs of characters other
    than ASCII blanks, with A-Z in lower case; a text of fewer words than a
    shingle is one shingle, and one without words (or null) has fingerprint 0."""

    @F.arrow_udf("bigint")
    def simhash(column: pa.Array) -> pa.Array:
        data, bounds = utf8(column)
        found = [_majority(data[a:b].tobytes(), shingle, seed) for a, b in zip(bounds[:-1], bounds[1:])]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return simhash(text)


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _slices(free: int, n: int) -> list[int]:
    """The set bits of ``free`` dealt to ``n`` masks of nearly equal width."""
    bits = [b for b in range(63, -1, -1) if free >> b & 1]
    return [m for m in (sum(1 << b for b in part) for part in np.array_split(np.array(bits, object), n)) if m]


def _gray_rank(x: np.ndarray) -> np.ndarray:
    """Place of each bit pattern in the Gray sequence."""
    for step in (1, 2, 4, 8, 16, 32):
        x = x ^ (x >> np.uint64(step))
    return x


def close_pairs(group: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of distinct fingerprints of one group that differ in at
    most ``distance`` bits.  Both arrays are sorted by group, then Gray rank."""
    # Level by level: where each node starts, and the node above it.
    tops, starts = [], [np.flatnonzero(np.append(True, group[1:] != group[:-1]))]
    for upto in _LEVELS:
        top = prints >> np.uint64(64 - upto)
        new = np.append(True, (top[1:] != top[:-1]) | (group[1:] != group[:-1]))
        starts.append(np.flatnonzero(new))
        tops.append(top[starts[-1]])
    a = b = np.arange(len(starts[0]))
    apart = np.zeros(len(a), np.int64)
    for level, top in enumerate(tops):
        child = np.append(np.searchsorted(starts[level + 1], starts[level]), len(starts[level + 1]))
        na, nb = child[a + 1] - child[a], child[b + 1] - child[b]
        pair = np.repeat(np.arange(len(a)), na * nb)
        nth = np.arange(len(pair)) - np.repeat(np.cumsum(na * nb) - na * nb, na * nb)
        x, y = child[a[pair]] + nth // nb[pair], child[b[pair]] + nth % nb[pair]
        some = x <= y
        x, y, pair = x[some], y[some], pair[some]
        apart = apart[pair] + np.bitwise_count((top[x] ^ top[y]) & np.uint64(0xFFFF))
        near = apart <= distance
        a, b, apart = x[near], y[near], apart[near]
    some = a < b
    return starts[-1][a[some]], starts[-1][b[some]]


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Least index that each of ``n`` nodes reaches over the links."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for x in (a, b, root[a], root[b]):
            np.minimum.at(new, x, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _search(distance: int):
    """Links within groups; each batch of whole groups gives at most one link
    per fingerprint, to the least member of its component there."""

    def links(group: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        order = np.lexsort((_gray_rank(prints), group))
        group, prints = group[order], prints[order]
        a, b = close_pairs(group, prints, distance)
        root = _roots(len(prints), a, b)
        some = np.flatnonzero(root != np.arange(len(root)))
        return pa.RecordBatch.from_arrays(
            [pa.array(prints[x].view(np.int64)) for x in (some, root[some])], ["u", "v"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = np.stack([c.to_numpy() for c in batch.columns])
            rows = rows if rest is None else np.concatenate([rest, rows], 1)
            first = np.flatnonzero(np.append(True, (rows[:2, 1:] != rows[:2, :-1]).any(0)))
            # The last group may go on in the next batch.
            rest = rows[:, first[-1] :]
            yield from blocks(rows[:, : first[-1]], first)
        if rest is not None:
            yield from blocks(rest, np.array([0, rest.shape[1]]))

    def blocks(rows: np.ndarray, first: np.ndarray) -> Iterator[pa.RecordBatch]:
        size = np.diff(np.append(first[first < rows.shape[1]], rows.shape[1]))
        group = np.repeat(np.arange(len(size)), size)
        some = size[group] > 1
        group, prints, size = group[some], rows[2][some].view(np.uint64), size[size > 1]
        # Blocks of groups with a bounded number of pairs to look at.
        block = np.repeat(np.cumsum(size.astype(np.int64) ** 2) // (4 * GROUP * GROUP), size)
        for some in np.split(np.arange(len(prints)), np.flatnonzero(np.diff(block)) + 1):
            if len(some):
                yield links(group[some], prints[some])

    return run


def links(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links (``u``, ``v``) that connect all distinct ``fingerprint`` values
    within ``distance`` bits of each other, directly or by way of others."""
    left = prints.select("fingerprint").distinct()
    masks, found = {0: _slices(_ALL, distance + 1)}, None
    rows = left.withColumn("fixed", F.lit(0).cast("long"))
    while True:
        finer = F.lit(None).cast("array<bigint>")
        for fixed, parts in masks.items():
            finer = F.when(F.col("fixed") == _signed(fixed), F.array(*[F.lit(_signed(fixed | m)).cast("long") for m in parts])).otherwise(finer)
        rows = rows.select("fingerprint", F.explode(finer).alias("fixed"))
        if found is not None:  # the same bits may be fixed in another order
            rows = rows.distinct()
        rows = rows.withColumn("value", F.col("fixed").bitwiseAND(F.col("fingerprint")))
        large = materialize(rows.groupBy("fixed", "value").count().where(F.col("count") > GROUP).select("fixed", "value"))
        done = large.isEmpty()
        small = rows if done else rows.join(large, ["fixed", "value"], "left_anti")
        dealt = small.select("fixed", "value", "fingerprint").repartition("fixed", "value").sortWithinPartitions("fixed", "value")
        here = materialize(dealt.mapInArrow(_search(distance), "u long, v long").distinct())
        found = here if found is None else found.unionByName(here)
        if done:
            return found
        rows = materialize(rows.join(large, ["fixed", "value"], "left_semi").select("fingerprint", "fixed"))
        masks = {f | m: _slices(_ALL & ~(f | m), distance + 1) for f, parts in masks.items() for m in parts}


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """One row per document: ``doc_id``, ``key`` (a hash of id and text),
    ``fingerprint``, ``component`` (one value per component) and
    ``component_id``, the least ``doc_id`` in it.  Null ids take part; a
    component of null ids only has a null ``component_id``."""
    rows = materialize(
        docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), fingerprint(F.col("text"), shingle).alias("fingerprint"))
    )
    linked = links(rows, distance)
    least = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    if linked.isEmpty():
        classes = least.select("fingerprint", F.col("fingerprint").alias("component"), F.col("least").alias("component_id"))
    else:
        edges = materialize(linked.unionByName(linked.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct())
        roots = connected_components(edges.select("u").distinct(), edges)
        member = least.join(roots, F.col("fingerprint") == F.col("u"), "left").select(
            "fingerprint", "least", F.coalesce("root", "fingerprint").alias("component")
        )
        member = materialize(member)
        classes = member.join(member.groupBy("component").agg(F.min("least").alias("component_id")), "component")
    return rows.join(classes.select("fingerprint", "component", "component_id"), "fingerprint").select(
        "doc_id", "key", "fingerprint", "component", "component_id"
    )


def keep_one_of_each(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with one document of each component: that of the least
    ``doc_id`` (null last).  Of repeated rows, one stays."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "key"))
    kept = near_duplicates(docs, shingle, distance).groupBy("component").agg(first.alias("first"))
    kept = kept.select(F.col("first.key").alias("kept key"))
    keyed = docs.withColumn("row key", F.xxhash64("doc_id", "text"))
    found = keyed.join(kept, F.col("row key") == F.col("kept key"), "left_semi")
    return found.dropDuplicates(["row key"]).select(*docs.columns)
