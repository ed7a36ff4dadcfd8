"""Pack tokenised documents into sequences by first-fit decreasing.

Documents are dealt to groups at random, and each group is packed on its own:
the longest pieces first, each into the first sequence with room for it.  A
tournament tree over the sequences' room finds that one in logarithmic time:
every node knows the most room below it.

A document longer than a sequence is cut into full ones and a rest.  The few
sequences that stay rather empty are joined and cut again into full ones; the
last of them gives sequences whose lengths are powers of two, which need no
padding.  So nearly every place holds a token, and few documents are cut that
would have fitted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargegrid.llm.packing import encoder

#: Tokens of one group that are packed together.
GROUP_TOKENS = 1 << 22
#: Share of a sequence that may stay empty before it is cut anew.
SPARE = 1 / 32
SCHEMA = (
    "sequence_id long, length int, token_ids binary, "
    "pieces array<struct<doc_id: bigint, start: bigint, length: bigint, offset: bigint, doc_tokens: bigint>>"
)


class Tournament:
    """Room of numbered bins, all ``capacity`` at first."""

    def __init__(self, bins: int, capacity: int) -> None:
        self._leaf = 1 << max(0, bins - 1).bit_length()
        self._most = [capacity] * (2 * self._leaf)

    def take(self, size: int) -> int:
        """Put ``size`` into the first bin with room for it; returns the bin."""
        most, node = self._most, 1
        while node < self._leaf:
            node *= 2
            if most[node] < size:
                node += 1
        found = node - self._leaf
        most[node] -= size
        while node > 1:
            node >>= 1
            most[node] = max(most[2 * node], most[2 * node + 1])
        return found


def first_fit(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of item numbers, none holding more than ``capacity``."""
    # Two neighbouring bins hold more than one capacity together.
    tree = Tournament(2 * (int(sizes.sum()) // capacity) + 2, capacity)
    bins: list[list[int]] = []
    for item in np.argsort(-sizes, kind="stable").tolist():
        found = tree.take(int(sizes[item]))
        if found == len(bins):
            bins.append([])
        bins[found].append(item)
    return bins


def _cut(pieces: list[tuple], length: int) -> Iterator[list[tuple]]:
    """Sequences from a run of (document, start, size) pieces: full ones, then
    one for each power of two in what is left."""
    left, at, begin = sum(p[2] for p in pieces), 0, 0
    while left:
        room = length if left >= length else 1 << left.bit_length() - 1
        left -= room
        row = []
        while room:
            doc, start, size = pieces[at]
            some = min(size - begin, room)
            row.append((doc, start + begin, some))
            room, begin = room - some, begin + some
            if begin == size:
                at, begin = at + 1, 0
        yield row


def sequences(sizes: list[int], length: int) -> Iterator[list[tuple]]:
    """Sequences of (document, start, size) pieces that hold each token of
    documents of the given sizes once."""
    pieces = [(doc, at, min(length, n - at)) for doc, n in enumerate(sizes) for at in range(0, n, length)]
    loose = []
    for found in first_fit(np.array([p[2] for p in pieces]), length):
        row = [pieces[i] for i in found]
        empty = length - sum(p[2] for p in row)
        if empty > SPARE * length:
            loose += row
        else:
            yield row
    yield from _cut(loose, length)


def _pack(pool: list[tuple], length: int, first_id: int) -> pa.RecordBatch:
    rows = []
    for k, row in enumerate(sequences([len(ids) for _, ids in pool], length)):
        ids = np.concatenate([pool[doc][1][at : at + n] for doc, at, n in row])
        offset = np.cumsum([0, *(n for _, _, n in row)]).tolist()
        rows.append({
            "sequence_id": first_id + k, "length": len(ids), "token_ids": ids.astype("<u4").tobytes(),
            "pieces": [
                {"doc_id": pool[doc][0], "start": at, "length": n, "offset": o, "doc_tokens": len(pool[doc][1])}
                for (doc, at, n), o in zip(row, offset)
            ],
        })
    piece = pa.struct([(c, pa.int64()) for c in ("doc_id", "start", "length", "offset", "doc_tokens")])
    kinds = [("sequence_id", pa.int64()), ("length", pa.int32()), ("token_ids", pa.binary()), ("pieces", pa.list_(piece))]
    return pa.RecordBatch.from_pylist(rows, pa.schema(kinds))


def pack_first_fit(docs: DataFrame, ranks: bytes, length: int = 2048, end: int = 1) -> DataFrame:
    """Sequences of at most ``length`` token ids.

    ``ranks`` is the content of a vocabulary's rank file; every document ends
    with the id ``end``.  ``token_ids`` are little-endian 32-bit numbers
    without padding: a reader pads them to ``length`` unless their number is a
    power of two.  ``pieces`` tells which document each part comes from, its
    ``start`` there, its ``offset`` in the sequence and the document's tokens.

    Null and empty texts are a lone end mark.  Repeated rows are packed as often
    as they come.  An empty table gives no sequences.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoder(ranks)
        next_id, pool, size = TaskContext.get().partitionId() << 40, [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array([*encoding.encode_ordinary(text.as_py() or ""), end], np.uint32)
                pool.append((doc, ids))
                size += len(ids)
                if size >= GROUP_TOKENS:
                    found = _pack(pool, length, next_id)
                    next_id, pool, size = next_id + found.num_rows, [], 0
                    yield found
        if pool:
            yield _pack(pool, length, next_id)

    # Seeded by the row's place, so that a rerun deals the same groups.
    dealt = docs.select("doc_id", "text", F.rand(11).alias("group")).repartition("group").select("doc_id", "text")
    return dealt.mapInArrow(run, SCHEMA)
