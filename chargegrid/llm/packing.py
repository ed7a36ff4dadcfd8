"""Tokenise a corpus and pack it into rows of fixed length.

Documents are packed by best-fit decreasing: the longest first, each into the
row with the least room that still holds it.  A segment tree over the possible
amounts of room finds that row in logarithmic time.  A document longer than a
row is split: full rows first, and its rest is packed like a short document.
Nothing is dropped, so the documents can be read back (:func:`unpack`).

Each task packs the documents that it reads, in pools of about four million
tokens.  That bounds its memory and leaves well under one percent of padding.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

POOL = 1 << 22
#: How the vocabularies in rank files split a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = (
    "doc_ids array<bigint>, first_tokens array<bigint>, cumulative_lengths array<int>, "
    "token_ids binary, positions binary"
)


@lru_cache(maxsize=2)
def encoder(ranks: bytes) -> tiktoken.Encoding:
    """Encoder from the content of a rank file."""
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


class Room:
    """Open rows by their room; finds the tightest that fits."""

    def __init__(self, capacity: int) -> None:
        self._leaf = 1 << capacity.bit_length()
        self._any = [0] * (2 * self._leaf)  # open rows below each node
        self._rows: dict[int, list[int]] = defaultdict(list)

    def _count(self, room: int, by: int) -> None:
        node = self._leaf + room
        while node:
            self._any[node] += by
            node >>= 1

    def put(self, row: int, room: int) -> None:
        if room:
            self._rows[room].append(row)
            self._count(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the row with the least room of at least ``size``."""
        node = self._leaf + size
        if not self._any[node]:
            while node > 1 and (node & 1 or not self._any[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._leaf:
                node = 2 * node + (not self._any[2 * node])
        room = node - self._leaf
        self._count(room, -1)
        return self._rows[room].pop(), room


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Rows of item numbers; no row's sizes add up to more than ``capacity``."""
    rows, room = [], Room(capacity)
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        found = room.take(sizes[item])
        row, free = found or (len(rows), capacity)
        if not found:
            rows.append([])
        rows[row].append(item)
        room.put(row, free - sizes[item])
    return rows


def _rows(pool: list[tuple], length: int, end: int) -> pa.RecordBatch:
    """Packed rows of (doc_id, tokens) pairs."""
    parts = [(doc, at, tokens[at : at + length]) for doc, tokens in pool for at in range(0, len(tokens), length)]
    columns = [[] for _ in range(5)]
    for row in best_fit([len(p[2]) for p in parts], length):
        found = [parts[i] for i in row]
        size = np.array([len(p[2]) for p in found])
        bounds = np.append(0, np.cumsum(size))
        ids = np.full(length, end, np.uint32)
        ids[: bounds[-1]] = np.concatenate([p[2] for p in found])
        # Positions start at 0 in each segment; so does the padding's.
        starts = np.append(bounds[:-1], bounds[-1])
        position = np.arange(length) - np.repeat(starts, np.append(size, length - bounds[-1]))
        for column, value in zip(columns, ([p[0] for p in found], [p[1] for p in found], bounds.tolist(), ids.astype("<u4").tobytes(), position.astype("<u4").tobytes())):
            column.append(value)
    kinds = (pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.binary())
    names = ("doc_ids", "first_tokens", "cumulative_lengths", "token_ids", "positions")
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], list(names))


def pack(docs: DataFrame, ranks: bytes, length: int = 2048) -> DataFrame:
    """Packed rows of ``length`` token ids.

    ``token_ids`` and ``positions`` are little-endian 32-bit numbers.  Each
    document ends with the first id behind the vocabulary, which also pads.
    ``cumulative_lengths`` bounds the segments of a row; ``doc_ids`` and
    ``first_tokens`` tell which document each comes from, and from where in
    it.  Null and empty texts are a lone end mark; repeated rows are packed
    as often as they come; an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoder(ranks)
        end, pool, size = encoding.n_vocab, [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = np.array([*encoding.encode_ordinary(text.as_py() or ""), end], np.uint32)
                pool.append((doc, tokens))
                size += len(tokens)
                if size >= POOL:
                    yield _rows(pool, length, end)
                    pool, size = [], 0
        if pool:
            yield _rows(pool, length, end)

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)


def unpack(rows: list, ranks: bytes) -> list[tuple[int | None, str]]:
    """The documents in packed rows, for documents with distinct ids."""
    encoding, parts = encoder(ranks), defaultdict(list)
    for row in rows:
        ids = np.frombuffer(row["token_ids"], "<u4")
        bounds = row["cumulative_lengths"]
        for k, (doc, first) in enumerate(zip(row["doc_ids"], row["first_tokens"])):
            parts[doc].append((first, ids[bounds[k] : bounds[k + 1]]))
    found = []
    for doc, segments in parts.items():
        tokens = np.concatenate([s for _, s in sorted(segments, key=lambda s: s[0])])
        found.append((doc, encoding.decode(tokens[tokens < encoding.n_vocab].tolist())))
    return found
