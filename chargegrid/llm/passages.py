"""Remove passages that repeat earlier text, byte for byte.

A byte goes if a string of 100 bytes that covers it also starts earlier: in a
document with a smaller id, or further up in the same one.  The search is
exact and covers repeats within and across documents.

1. Anchors.  Of the 16-byte runs in each 100-byte string, the one with the
   least hash is its anchor.  Equal strings have equal anchors, so only
   strings that share an anchor are compared.  An anchor stands for the
   neighbouring strings that chose it: about one row per 43 bytes.
2. Neighbourhoods that are equal as a whole are settled by their hash: all but
   the earliest repeat it.  Each task settles its own copies first, so a
   passage in a third of all documents leaves few rows to shuffle.
3. Different neighbourhoods of one anchor are compared through a suffix
   array, sorted by bucket-pointer refinement: strings start in buckets of
   equal first eight bytes; a bucket is refined by sorting its members on the
   buckets of the bytes behind, which doubles the depth, and refined buckets
   serve the next round.  Buckets of one member are left alone.

An anchor with very many different neighbourhoods does not go to one task:
its strings are compared one by one, dealt out by a hash of all their bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargegrid.llm.texts import Hasher, mixed, parts, utf8
from chargegrid.operators.materialize import materialize

LENGTH = 100
_ANCHOR = 16
#: Neighbourhoods of one anchor that one task compares at most.
GROUP = 8192
#: Bytes of neighbourhoods sorted together.
BATCH = 1 << 20

# A place packs, from the high bits: 24 of a text hash (rows with the same id
# are told apart by it), 32 of the first string's start, 7 of the number of
# strings.  So places order by position within a document.
_START, _TEXT = 7, 39
_ROWS = "gram long, context long, doc long, place long"


def _document(text: Column) -> list[Column]:
    """Order of the documents, and the text's part of their places.  Null ids
    share the last 2**40 keys, by the part of the hash that is not in the places."""
    low = F.xxhash64(text).bitwiseAND(F.lit((1 << 40) - 1))
    key = F.coalesce(F.col("doc_id"), F.lit((1 << 63) - 1) - low)
    return [key.alias("doc"), F.shiftrightunsigned(F.xxhash64(text), 40).alias("version")]


def _once(docs: DataFrame) -> DataFrame:
    """Each row of (doc, version, text) once, so that none counts as its own
    earlier copy.  Only the texts of repeated rows are shuffled."""
    key = ["doc", "version"]
    repeated = materialize(docs.groupBy(key).count().where("count > 1").select(key))
    if repeated.isEmpty():
        return docs
    return docs.join(repeated, key, "left_anti").unionByName(docs.join(repeated, key, "left_semi").distinct())


def _anchors(data: np.ndarray, bounds: np.ndarray, hasher: Hasher) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and number of the strings that share an anchor, and the anchor."""
    n = len(data) - _ANCHOR + 1
    at = np.arange(n)
    low = hasher.of(at, at + _ANCHOR) >> np.uint64(22) << np.uint64(22) | at.astype(np.uint64)
    width = 1
    reach = LENGTH - _ANCHOR + 1
    while width < reach:
        step = min(width, reach - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    anchor = (low & np.uint64((1 << 22) - 1)).astype(np.int64)
    left = np.repeat(bounds[1:], np.diff(bounds))[: len(anchor)] - at[: len(anchor)]
    anchor[left < LENGTH] = -1
    first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    size = np.diff(np.append(first, len(anchor)))
    some = anchor[first] >= 0
    # Two rows may follow each other without a gap only if one is short, so a
    # run never spans rows.
    return first[some], size[some], anchor[first[some]]


def _settle(gram, context, doc, place) -> tuple[np.ndarray, np.ndarray]:
    """Sort order of the rows, and which of them repeat an earlier one."""
    order = np.lexsort((place, doc, context, gram))
    g, c = gram[order], context[order]
    again = np.zeros(len(order), bool)
    again[1:] = (g[1:] == g[:-1]) & (c[1:] == c[:-1])
    return order, again


def _batch(columns: list[np.ndarray], names: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64, copy=False)) for c in columns], names.split())


def _presettled(found: list[np.ndarray]) -> pa.RecordBatch:
    """Rows of a task, with its own repeats marked by context 0 and spread
    over all partitions."""
    order, again = _settle(*found)
    gram, context, doc, place = (x[order] for x in found)
    gram[again] = mixed((place[again] ^ doc[again]).view(np.uint64)).view(np.int64)
    context[again] = 0
    return _batch([gram, context, doc, place], "gram context doc place")


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (doc, version, text): a row for each anchor's neighbourhood."""
    hasher = Hasher()
    for batch in batches:
        doc, version = (batch.column(k).to_numpy() for k in (0, 1))
        found = []
        for part in parts(batch.column(2), overlap=LENGTH - 1):
            if len(part.data) < LENGTH:
                continue
            hasher.read(part.data)
            start, size, anchor = _anchors(part.data, part.bounds, hasher)
            row = np.searchsorted(part.bounds, start, "right") - 1
            gram = hasher.of(anchor, anchor + _ANCHOR).view(np.int64)
            context = (hasher.of(start, start + size + LENGTH - 1) | np.uint64(1)).view(np.int64)
            of = row + part.first
            place = version[of] << _TEXT | (start - part.bounds[row] + part.begin) << _START | size
            found.append((gram, context, doc[of], place))
        if found:
            yield _presettled([np.concatenate(x) for x in zip(*found)])


def _whole_groups(work: Callable) -> Callable:
    """Run ``work`` on tables that hold whole groups of equal first column,
    from batches sorted by it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest, size = [], 0
        for batch in batches:
            rest.append(batch)
            size += batch.nbytes
            if size < BATCH:
                continue
            table = pa.Table.from_batches(rest)
            key = table.column(0).to_numpy()
            cut = int(np.searchsorted(key, key[-1]))
            if cut:
                yield from work(table.slice(0, cut))
            rest = table.slice(cut).combine_chunks().to_batches()
            size = table.slice(cut).nbytes if cut else size
        if rest:
            yield from work(pa.Table.from_batches(rest))

    return run


def _compare_whole(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """Repeats among the neighbourhoods of each anchor (gram 0), and those
    that must be compared in part (with their gram)."""
    gram, context, doc, place = (c.to_numpy() for c in table.columns)
    done = context == 0
    yield _batch([np.zeros(done.sum()), doc[done], place[done]], "gram doc place")
    gram, context, doc, place = (x[~done] for x in (gram, context, doc, place))
    order, again = _settle(gram, context, doc, place)
    gram, doc, place = gram[order], doc[order], place[order]
    yield _batch([np.zeros(again.sum()), doc[again], place[again]], "gram doc place")
    gram, doc, place = gram[~again], doc[~again], place[~again]
    several = np.zeros(len(gram), bool)
    same = gram[1:] == gram[:-1]
    several[1:] |= same
    several[:-1] |= same
    several &= gram != 0
    yield _batch([gram[several], doc[several], place[several]], "gram doc place")


def sort_strings(data: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Bucket pointer of the string of ``length`` bytes at each place of
    ``data``: equal numbers mean equal strings, and numbers order them.
    Behind the end come zeros."""
    n = len(data)
    padded = np.zeros(n + 8, np.uint8)
    padded[:n] = data
    first = np.lib.stride_tricks.sliding_window_view(padded, 8)[:n]
    key = np.ascontiguousarray(first).view(">u8")[:, 0].astype(np.uint64)
    order = np.argsort(key, kind="stable")
    new = np.append(True, key[order][1:] != key[order][:-1])
    pointer = np.zeros(n + length, np.int64)
    start = np.flatnonzero(new)
    pointer[order] = start[np.cumsum(new) - 1] + 1
    # Members of buckets that still hold several, in the order of the buckets.
    size = np.diff(np.append(start, n))
    active = order[np.repeat(size > 1, size)]
    depth = 8
    while depth < length and len(active):
        step = min(depth, length - depth)
        own, behind = pointer[active], pointer[active + step]
        by = np.lexsort((behind, own))
        active, own, behind = active[by], own[by], behind[by]
        bucket = np.append(True, own[1:] != own[:-1])
        new = bucket | np.append(True, behind[1:] != behind[:-1])
        # A refined bucket points to its place within the old one.
        at = np.arange(len(active))
        base = at[bucket][np.cumsum(bucket) - 1]
        start = np.flatnonzero(new)
        pointer[active] = own + (start[np.cumsum(new) - 1] - base)
        size = np.diff(np.append(start, len(active)))
        active = active[np.repeat(size > 1, size)]
        depth += step
    return pointer[:n]


def _compare_parts(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """Strings that repeat an earlier one, from (gram, doc, place, bytes)."""
    doc, place = (table.column(k).to_numpy() for k in (1, 2))
    data, bounds = utf8_binary(table.column(3))
    size = place & ((1 << _START) - 1)
    row = np.repeat(np.arange(len(size)), size)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
    string = sort_strings(data)[bounds[row] + nth]
    where = (place[row] >> _START) + nth  # text hash and start
    order = np.lexsort((where, doc[row], string))
    again = np.zeros(len(row), bool)
    again[order[1:]] = string[order[1:]] == string[order[:-1]]
    # Neighbouring strings of a row become one run.
    first = np.flatnonzero(again & np.append(True, ~again[:-1] | (row[1:] != row[:-1])))
    last = np.flatnonzero(again & np.append(~again[1:] | (row[1:] != row[:-1]), True))
    run = (where[first] << _START) | (last - first + 1)
    yield _batch([np.zeros(len(first)), doc[row[first]], run], "gram doc place")


def utf8_binary(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and bounds of a binary column."""
    column = column.cast(pa.large_binary()).combine_chunks()
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data else np.zeros(0, np.uint8), bounds - bounds[0]


def _neighbourhoods(single: bool) -> Callable:
    """From (doc, text, grams, places): the bytes of each neighbourhood, or,
    with ``single``, hashes of each of its strings."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            doc = batch.column(0).to_numpy()
            data, bounds = utf8(batch.column(1))
            grams, places = batch.column(2), batch.column(3)
            row = np.repeat(np.arange(len(doc)), np.diff(places.offsets.to_numpy()))
            gram, place = (x.flatten().to_numpy() for x in (grams, places))
            start = bounds[row] + (place >> _START & 0xFFFFFFFF)
            size = place & ((1 << _START) - 1)
            if not single:
                held = [data[a:b].tobytes() for a, b in zip(start, start + size + LENGTH - 1)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(gram), pa.array(doc[row]), pa.array(place), pa.array(held, pa.binary())], ["gram", "doc", "place", "bytes"]
                )
                continue
            for i in np.unique(row):
                text = data[bounds[i] : bounds[i + 1]]
                hasher.read(text)
                some = row == i
                n = size[some]
                nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                at = np.repeat(start[some] - bounds[i], n) + nth
                h = hasher.of(at, at + LENGTH)
                where = (np.repeat(place[some] >> _START, n) + nth) << _START | 1
                second = mixed(hasher.of(at, at + LENGTH // 2) ^ (h << np.uint64(1))) | np.uint64(1)
                yield _presettled([h.view(np.int64), second.view(np.int64), np.full(len(at), doc[i]), where])

    return run


def _by_gram(rows: DataFrame) -> DataFrame:
    return rows.repartition("gram").sortWithinPartitions("gram")


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Runs of repeated strings (``doc``, ``place``) of a table with the
    columns ``doc``, ``version`` and ``text``."""
    docs = _once(docs)
    rows = docs.where(F.octet_length("text") >= LENGTH).mapInArrow(_find_anchors, _ROWS)
    kinds = "gram long, doc long, place long"
    found = materialize(_by_gram(rows).mapInArrow(_whole_groups(_compare_whole), kinds))
    settled, open_ = found.where("gram = 0"), found.where("gram <> 0")
    many = materialize(open_.groupBy("gram").count().where(F.col("count") > GROUP).select("gram"))

    def held(part: DataFrame, single: bool, schema: str) -> DataFrame:
        places = part.groupBy("doc", F.shiftright("place", _TEXT).alias("version")).agg(
            F.collect_list(F.struct("gram", "place")).alias("all")
        )
        joined = docs.join(places, ["doc", "version"]).select("doc", "text", F.col("all.gram").alias("grams"), F.col("all.place").alias("places"))
        return _by_gram(joined.mapInArrow(_neighbourhoods(single), schema))

    few, runs = open_, settled.select("doc", "place")
    if not many.isEmpty():
        few = open_.join(many, "gram", "left_anti")
        strings = held(open_.join(many, "gram", "left_semi"), True, _ROWS).mapInArrow(_whole_groups(_compare_whole), kinds)
        runs = runs.unionByName(strings.where("gram = 0").select("doc", "place"))
    compared = held(few, False, kinds + ", bytes binary").mapInArrow(_whole_groups(_compare_parts), kinds)
    return runs.unionByName(compared.select("doc", "place"))


def _removed(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs of bytes that the repeated strings cover."""
    start = np.sort(places >> _START & 0xFFFFFFFF)
    by = np.argsort(places >> _START & 0xFFFFFFFF, kind="stable")
    end = np.maximum.accumulate(start + (places[by] & ((1 << _START) - 1)) + LENGTH - 1)
    new = np.append(True, start[1:] > end[:-1])
    return start[new], end[np.append(new[1:], True)]


def without_repeats(docs: DataFrame) -> DataFrame:
    """Each row's ``doc_id``, the ``removed`` spans (``start``, ``stop`` in
    bytes) and the bytes ``kept`` (binary: a cut may split a character).

    Null texts are empty.  Of rows with equal ids and different texts, one
    counts as earlier; rows that are equal altogether share one result.  A
    null id counts as the last.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", *_document(text), text.alias("text"))
    places = repeated_runs(keyed.select("doc", "version", "text")).groupBy("doc", F.shiftright("place", _TEXT).alias("version")).agg(
        F.collect_list("place").alias("places")
    )

    @F.arrow_udf("kept binary, removed array<struct<start: bigint, stop: bigint>>")
    def cut(texts: pa.Array, places: pa.Array) -> pa.Array:
        kept, removed = [], []
        data, bounds = utf8(texts)
        for k, found in enumerate(places):
            own = data[bounds[k] : bounds[k + 1]]
            spans = list(zip(*(x.tolist() for x in _removed(found.values.to_numpy())))) if found.is_valid and len(found.values) else []
            edges = [0, *(e for s in spans for e in s), len(own)]
            kept.append(b"".join(own[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])))
            removed.append([{"start": a, "stop": b} for a, b in spans])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, kind)], ["kept", "removed"])

    joined = keyed.join(places, ["doc", "version"], "left")
    return joined.select("doc_id", cut("text", "places").alias("cut")).select("doc_id", "cut.kept", "cut.removed")
