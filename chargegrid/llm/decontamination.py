"""Find benchmark items that leaked into training text, edited or not.

Every rare run of three words of a benchmark item is a seed.  A run that many
items share, such as "which of the following", is made longer until few share it,
so common phrases do not lead to every item that has them.  Wherever a document
contains a seed, the text around it is aligned with the item: Smith-Waterman on
words scores copies with replaced, added or missing words.  A score of 1 is a
whole item (or a whole piece of a long one) word for word; unrelated text stays
far below one half.  Places are left out only if a bound on their score shows that
they cannot reach the least one.  A copy in which no seed survives is not found;
such copies score little above one half, except of very short items.

In scripts that are written without blanks between words, such as Chinese,
Japanese and Thai, each character counts as a word.

The benchmark is a query set against all documents.  It is read in blocks of
bounded size, and each pass over the documents takes one block along, so
neither table is joined with itself or sent to one place as a whole.  Items longer than
64 words are aligned in pieces, and their best piece counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargegrid.llm.texts import LOWER, Hasher, mixed, parts, words
from chargegrid.operators.materialize import materialize

PIECE = 64
#: Words of a seed: the least number with which RARE pieces share it at most.
LEVELS, RARE = (3, 4, 6, 10), 8
#: Bytes of benchmark text in one block.
BLOCK_BYTES = 16 << 20
_MATCH, _OTHER, _GAP = 2, -1, -1
_SIEVE = 22
#: Pairs of a seed's place and a piece that are looked at together.
_PAIRS = 1 << 18

#: By code point: 1 for characters of scripts without blanks, 2 for their punctuation.
_ALONE = np.zeros(0x110000, np.uint8)
for _first, _last in (
    (0x0E00, 0x109F), (0x1780, 0x17FF), (0x1950, 0x1AAF), (0x1B00, 0x1B7F), (0x2E80, 0x312F), (0x3190, 0xA4CF),
    (0xA980, 0xA9FF), (0xAA60, 0xAADF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x1AFF0, 0x1B16F), (0x20000, 0x3FFFF),
):
    _ALONE[_first : _last + 1] = 1
for _first, _last in ((0x3000, 0x3004), (0x3008, 0x3020), (0x3030, 0x3030), (0xFF01, 0xFF0F), (0xFF1A, 0xFF20), (0xFF3B, 0xFF40), (0xFF5B, 0xFF65)):
    _ALONE[_first : _last + 1] = 2


class Benchmark(NamedTuple):
    """A block of items, as hashed words, and the seeds that lead to them."""

    items: list  # id of each piece's item
    tokens: np.ndarray  # piece x PIECE hashes, 0 behind the last word
    length: np.ndarray
    held: np.ndarray  # piece x 8: a set of 512 bits with one for each word
    seeds: np.ndarray  # sorted hashes; repeated for several pieces
    piece: np.ndarray  # of each seed
    offset: np.ndarray  # of each seed in its piece
    sieve: np.ndarray  # seed hashes by their first bits


def _characters(data: np.ndarray, start: np.ndarray, stop: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words with the characters of scripts without blanks cut out of them."""
    at = np.flatnonzero(data >= 0xE0)
    size = 3 + (data[at] >= 0xF0)
    whole = at + size <= len(data)
    at, size = at[whole], size[whole]
    code = data[at].astype(np.int64) & 15
    for k in (1, 2):
        code = code << 6 | data[at + k] & 63
    long = size == 4
    code[long] = code[long] << 6 | data[at[long] + 3] & 63
    kind = _ALONE[np.minimum(code, len(_ALONE) - 1)]
    at, size, kind = at[kind > 0], size[kind > 0], kind[kind > 0]
    if not len(at):
        return start, stop, row
    edge = np.unique(np.concatenate([start, stop, at, at + size]))
    begin, end = edge[:-1], edge[1:]
    of = np.searchsorted(start, begin, "right") - 1
    inside = (of >= 0) & (begin < stop[of]) & ~np.isin(begin, at[kind == 2])
    return begin[inside], end[inside], row[of[inside]]


def _tokens(data: np.ndarray, bounds: np.ndarray, hasher: Hasher):
    data = LOWER[data]
    start, stop, row = _characters(data, *words(data, bounds))
    hasher.read(data)
    return hasher.of(start, stop) | np.uint64(1), row, start, stop


def _grams(token: np.ndarray) -> dict[int, np.ndarray]:
    """For each level, the hash of so many words from each place on."""
    found, h = {}, np.zeros(len(token), np.uint64)
    for k in range(LEVELS[-1]):
        n = max(0, len(token) - k)
        h = mixed(h[:n] * np.uint64(0x9E3779B97F4A7C15) + token[k:])
        if k + 1 in LEVELS:
            found[k + 1] = h
    return found


def _seeds(tokens: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, piece and offset of all seeds."""
    grams = _grams(np.pad(tokens, ((0, 0), (0, LEVELS[-1]))).ravel())
    found, width = [], PIECE + LEVELS[-1]
    size = np.maximum(length - LEVELS[0] + 1, 0)
    piece = np.repeat(np.arange(len(length)), size)
    offset = np.arange(len(piece)) - np.repeat(np.cumsum(size) - size, size)
    for level, longer in zip(LEVELS, (*LEVELS[1:], None)):
        gram = grams[level][piece * width + offset]
        order = np.lexsort((piece, gram))
        g, p = gram[order], piece[order]
        new = np.append(True, g[1:] != g[:-1])[: len(g)]
        other = new | np.append(True, p[1:] != p[:-1])[: len(g)]
        shared = np.empty(len(g), np.int64)
        shared[order] = np.add.reduceat(other.astype(np.int64), np.flatnonzero(new))[np.cumsum(new) - 1] if len(g) else 0
        common = (shared > RARE) & (length[piece] >= (longer or PIECE + 1))
        found.append((gram[~common], piece[~common], offset[~common]))
        if longer:  # at the end of a piece, a run grows to the left
            piece, offset = piece[common], offset[common]
            offset = np.minimum(offset, length[piece] - longer)
            piece, offset = np.unique(np.stack([piece, offset]), axis=1)
    return tuple(np.concatenate(x) for x in zip(*found))


def _sieve(seeds: np.ndarray) -> np.ndarray:
    sieve = np.zeros(1 << _SIEVE, bool)
    sieve[seeds >> np.uint64(64 - _SIEVE)] = True
    return sieve


def _bit(token: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of 8 longs, and which bit of it, stands for a word."""
    return (token >> np.uint64(7) & np.uint64(7)).astype(np.int64), token >> np.uint64(1) & np.uint64(63)


def _held(tokens: np.ndarray) -> np.ndarray:
    held = np.zeros((len(tokens), 8), np.uint64)
    piece, at = np.nonzero(tokens)
    of, bit = _bit(tokens[piece, at])
    np.bitwise_or.at(held, (piece, of), np.uint64(1) << bit)
    return held


def read_benchmark(ids: list, texts: pa.Array) -> Benchmark:
    """All seeds of a block of items.  Items of fewer than three words have
    none and are never found."""
    hasher, items, rows = Hasher(), [], []
    for part in parts(texts, at_space=True):
        token, row, _, _ = _tokens(part.data, part.bounds, hasher)
        for i, t in enumerate(np.split(token, np.searchsorted(row, np.arange(1, len(part.bounds) - 1)))):
            n = max(1, -(-len(t) // PIECE))
            for piece in np.array_split(t, n):
                if len(piece) >= LEVELS[0]:
                    items.append(ids[part.first + i])
                    rows.append(np.pad(piece, (0, PIECE - len(piece))))
    if not items:
        none = np.zeros(0, np.int64)
        return Benchmark([], np.zeros((0, PIECE), np.uint64), none, np.zeros((0, 8), np.uint64), none.astype(np.uint64), none, none, np.zeros(1 << _SIEVE, bool))
    tokens = np.stack(rows)
    length = (tokens > 0).sum(1)
    seed, piece, offset = _seeds(tokens, length)
    order = np.argsort(seed, kind="stable")
    return Benchmark(items, tokens, length, _held(tokens), seed[order], piece[order], offset[order], _sieve(seed))


def _hits(column: pa.Array, bench: Benchmark) -> Iterator[tuple]:
    """Per part of the documents: its words, and where seeds occur in them."""
    hasher = Hasher()
    for part in parts(column, overlap=4096, at_space=True):
        token, row, start, stop = _tokens(part.data, part.bounds, hasher)
        places, grams = [], []
        for level, gram in _grams(token).items():
            at = np.flatnonzero(bench.sieve[gram >> np.uint64(64 - _SIEVE)])
            at = at[row[at] == row[at + level - 1]]
            places.append(at)
            grams.append(gram[at])
        at, gram = np.concatenate(places), np.concatenate(grams)
        first = np.searchsorted(bench.seeds, gram)
        known = (first < len(bench.seeds)) & (bench.seeds[np.minimum(first, len(bench.seeds) - 1)] == gram) if len(bench.seeds) else np.zeros(len(at), bool)
        yield part, token, row, start, stop, at[known], gram[known], first[known]


def most_score(held: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """A bound on the score that :func:`align` finds for each row pair, from
    the words they share in any order."""
    of, bit = _bit(windows)
    shared = (np.take_along_axis(held, of, 1) >> bit & np.uint64(1)).astype(bool) & (windows > 0)
    total = np.zeros((len(windows), windows.shape[1] + 1), np.int16)
    np.cumsum(np.where(shared, _MATCH, _OTHER), axis=1, out=total[:, 1:])
    return (total - np.minimum.accumulate(total, axis=1)).max(1)


def align(items: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best Smith-Waterman score of each row pair, and where it ends in the
    window.  Zeros fill up short rows and match nothing."""
    n, width = windows.shape
    slope = np.arange(width, dtype=np.int16) * -_GAP
    row = np.zeros((n, width + 1), np.int16)
    best, end = np.zeros(n, np.int16), np.zeros(n, np.int64)
    for k in range(items.shape[1]):
        item = items[:, k : k + 1]
        if not item.any():
            break
        step = np.where((windows == item) & (item > 0), _MATCH, _OTHER).astype(np.int16)
        new = np.maximum(np.maximum(row[:, :-1] + step, row[:, 1:] + _GAP), 0)
        # Gaps in the item: the best start to the left, less its distance.
        row[:, 1:] = np.maximum.accumulate(new + slope, axis=1) - slope
        top = row[:, 1:].argmax(1)
        value = np.take_along_axis(row[:, 1:], top[:, None], 1)[:, 0]
        better = value > best
        best[better], end[better] = value[better], top[better]
    return best, end


def _windows(token: np.ndarray, row: np.ndarray, at: np.ndarray, first: np.ndarray, n: np.ndarray, bench: Benchmark) -> Iterator[tuple]:
    """Pieces, and the windows of words around the places ``at`` of their
    seeds ``first .. first + n - 1``: piece, first word, row and words."""
    seed = np.repeat(first, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    place, piece = np.repeat(at, n), bench.piece[seed]
    # One window for the seeds of a piece that start it at about one place.
    begin = (place - bench.offset[seed]) // (PIECE // 2) * (PIECE // 2) - PIECE // 4
    task = np.unique(np.stack([piece, begin, row[place]]), axis=1)
    for k in range(0, task.shape[1], 2048):
        piece, begin, of = task[:, k : k + 2048]
        index = begin[:, None] + np.arange(2 * PIECE)
        inside = (index >= 0) & (index < len(token))
        index = np.where(inside, index, 0)
        yield piece, begin, of, np.where(inside & (row[index] == of[:, None]), token[index], np.uint64(0))


def find_leaks(column: pa.Array, bench: Benchmark, least: float) -> list[dict]:
    """Best alignment of each (row, item) with a score of at least ``least``."""
    best: dict = {}
    for part, token, row, start, stop, at, gram, first in _hits(column, bench):
        n = np.searchsorted(bench.seeds, gram, "right") - first
        for some in np.split(np.arange(len(at)), np.flatnonzero(np.diff(np.cumsum(n) // _PAIRS)) + 1):
            for piece, begin, of, window in _windows(token, row, at[some], first[some], n[some], bench):
                able = most_score(bench.held[piece], window) >= least * _MATCH * bench.length[piece]
                piece, begin, of = piece[able], begin[able], of[able]
                score, end = align(bench.tokens[piece], window[able])
                score = score / (_MATCH * bench.length[piece])
                for k in np.flatnonzero(score >= least):
                    key = (part.first + int(of[k]), piece[k] if bench.items[piece[k]] is None else bench.items[piece[k]])
                    if score[k] > best.get(key, (0,))[0]:
                        best[key] = (float(score[k]), bench.items[piece[k]], int(part.begin + stop[begin[k] + end[k]] - part.bounds[of[k]]))
    return [{"row": r, "item_id": i, "score": s, "end": e} for (r, _), (s, i, e) in sorted(best.items(), key=lambda x: (x[0][0], -x[1][0], str(x[0][1])))]


def leaks(text: Column, bench: Benchmark, least: float = 0.5) -> Column:
    """Leaked items of a text: an array of ``item_id``, ``score`` and the
    byte at which the passage ends, best first; empty if there are none."""

    @F.arrow_udf("array<struct<item_id: bigint, score: double, end: bigint>>")
    def search(column: pa.Array) -> pa.Array:
        found = find_leaks(column, bench, least)
        bounds = np.searchsorted([f["row"] for f in found], np.arange(len(column) + 1))
        kinds = (("item_id", pa.int64()), ("score", pa.float64()), ("end", pa.int64()))
        values = pa.StructArray.from_arrays([pa.array([f[k] for f in found], t) for k, t in kinds], [k for k, _ in kinds])
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)

    return search(text)


def benchmark_blocks(benchmark: DataFrame) -> Iterator[Benchmark]:
    """The benchmark in blocks of bounded size."""
    benchmark = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    for k in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).orderBy("item_id", "text").toArrow()
        yield read_benchmark(rows["item_id"].to_pylist(), rows["text"].combine_chunks())


def leaked_items(docs: DataFrame, benchmark: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs`` with a ``leak`` (see :func:`leaks`): one row for each document
    and item found in it.  Each block of the benchmark is a pass of its own.

    Null texts and texts of fewer than three words have no leaks; repeated
    rows have the same ones.  Copies of an item are found under each id.
    """
    found = [docs.withColumn("leak", F.explode(leaks(docs["text"], block, least))) for block in benchmark_blocks(benchmark)]
    none = docs.limit(0).withColumn("leak", F.lit(None).cast("struct<item_id: bigint, score: double, end: bigint>"))
    return reduce(DataFrame.unionByName, found) if found else none


def without_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.5) -> DataFrame:
    """Documents that contain no benchmark item.  Between two blocks of the
    benchmark, the documents left are written, so that no task holds several."""
    for k, block in enumerate(benchmark_blocks(benchmark)):
        docs = materialize(docs) if k else docs
        docs = docs.where(F.size(leaks(docs["text"], block, least)) == 0)
    return docs
