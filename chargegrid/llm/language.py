"""Language identification by prediction by partial matching.

For each language, a tree of byte contexts holds how often each byte
followed each context of up to three bytes.  A byte that is new in the
longest context costs an escape and is looked up in the next shorter one
(escape method C, without exclusions), down to a flat distribution.  The
statistics are frozen after training, so a text's code length in bits is an
exact sum over its bytes.  The language with the shortest code wins.

The trees of all languages share their nodes.  A node stores the final cost
of its last byte in every language, escapes included; most bytes therefore
take one look-up per level, for a whole batch of texts at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargegrid.llm.texts import parts

#: Documents per language that the trees are built from at most, on average,
#: and bytes of each.
SAMPLE, SAMPLE_BYTES = 900, 1 << 15
ORDER = 3

#: Letters in lower case; all else counts as a blank.
_FOLD = np.full(256, 32, np.uint8)
_FOLD[128:] = np.arange(128, 256)
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)


class LanguageModel(NamedTuple):
    languages: tuple[str, ...]
    symbol: np.ndarray  # byte to symbol, 0: never seen
    child: list[np.ndarray]  # per level: node and next symbol to node, 0: none
    cost: list[np.ndarray]  # per level: bits of the node's last byte, by language
    escape: list[np.ndarray]  # per level: bits to leave the node's context


def _folded(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letters and single blanks only, with the rows' new bounds."""
    data = _FOLD[data]
    keep = np.ones(len(data), bool)
    keep[1:] = (data[1:] != 32) | (data[:-1] != 32)
    before = np.zeros(len(data) + 1, np.int64)
    np.cumsum(keep, out=before[1:])
    return data[keep], before[bounds]


def _descend(nodes: np.ndarray, symbols: np.ndarray, child: np.ndarray, width: int, bounds: np.ndarray, level: int) -> np.ndarray:
    """Nodes one level deeper: the context that ended one byte before, then
    this byte.  Contexts do not reach over the start of a row."""
    out = np.zeros_like(nodes)
    out[1:] = child[nodes[:-1] * width + symbols[1:]]
    for k in range(level):
        first = bounds[:-1] + k
        out[first[first < np.minimum(bounds[1:], len(out))]] = 0
    return out


def fit_languages(texts: pa.Array, names: Sequence[str]) -> LanguageModel:
    """Trees from a text column and the language of each text."""
    languages = tuple(sorted(set(names)))
    if not languages:
        return LanguageModel((), np.zeros(256, np.int32), [], [], [])
    index = {x: i for i, x in enumerate(languages)}
    rows = [_folded(np.frombuffer((t or "").encode(), np.uint8), np.array([0]))[0] for t in texts.to_pylist()]
    bounds = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int64)
    data = np.concatenate([np.zeros(0, np.uint8), *rows])
    lang = np.repeat([index[x] for x in names], np.diff(bounds)).astype(np.int64)
    k = len(languages)
    seen = np.unique(data)
    symbol = np.zeros(256, np.int32)
    symbol[seen] = np.arange(1, len(seen) + 1)
    width = len(seen) + 1
    symbols = symbol[data]

    def bits(count: np.ndarray, total: np.ndarray) -> np.ndarray:
        return -np.log2(np.maximum(count, 1e-300) / np.maximum(total, 1e-300))

    nodes, parent = symbols, np.zeros(len(data), np.int32)
    child, cost, escape = [], [], []
    contexts, shorter = 1, None
    for level in range(ORDER + 1):
        if level:
            key = nodes[:-1].astype(np.int64) * width + symbols[1:]
            ok = np.ones(len(data), bool)
            for j in range(level):
                first = bounds[:-1] + j
                ok[first[first < np.minimum(bounds[1:], len(data))]] = False
            made = np.unique(key[ok[1:] & (nodes[:-1] > 0)])
            table = np.zeros(contexts * width, np.int32)
            table[made] = np.arange(1, len(made) + 1)
            deeper = _descend(nodes, symbols, table, width, bounds, level)
            parent, shorter, nodes = np.append(0, nodes[:-1]), nodes, deeper
            child.append(table)
        size = int(nodes.max(initial=0)) + 1
        count = np.bincount(nodes * k + lang, minlength=size * k).reshape(size, k).astype(float)
        count[0] = 0
        above = np.zeros(size, np.int64)
        above[nodes] = parent
        above[0] = 0
        total, kinds = np.zeros((contexts, k)), np.zeros((contexts, k))
        np.add.at(total, above[1:], count[1:])
        np.add.at(kinds, above[1:], (count[1:] > 0).astype(float))
        leave = np.where(total > 0, bits(kinds, total + kinds), 0.0)
        if level:
            suffix = np.zeros(size, np.int64)
            suffix[nodes] = shorter
            rest = cost[-1][suffix]
        else:
            rest = np.full((size, k), 8.0)
        value = np.where(count > 0, bits(count, (total + kinds)[above]), leave[above] + rest)
        cost.append(value.astype(np.float32))
        escape.append(leave.astype(np.float32))
        contexts = size
    cost[0][0] = escape[0][0] + 8
    return LanguageModel(languages, symbol, child, cost, escape)


def code_lengths(column: pa.Array, model: LanguageModel) -> np.ndarray:
    """Bits that each text takes in each language."""
    out = np.zeros((len(column), len(model.languages)))
    width = int(model.symbol.max()) + 1
    for part in parts(column, 1 << 19):
        data, bounds = _folded(part.data, part.bounds)
        if not len(data):
            continue
        symbols = model.symbol[data]
        levels = [symbols]
        for level, child in enumerate(model.child, 1):
            levels.append(_descend(levels[-1], symbols, child, width, bounds, level))
        bits = model.cost[-1][levels[-1]]
        # Bytes that are new in a context: escape, then try a shorter one.
        some = np.flatnonzero(levels[-1] == 0)
        starts = np.zeros(len(data) + 1, bool)
        starts[bounds] = True
        bits[some] = 0
        for level in range(len(levels) - 1, 0, -1):
            context = np.where(starts[some], 0, levels[level - 1][some - 1])
            bits[some] += model.escape[level][context] * (context > 0)[:, None]
            known = levels[level - 1][some] > 0 if level > 1 else np.ones(len(some), bool)
            bits[some[known]] += model.cost[level - 1][levels[level - 1][some[known]]]
            some = some[~known]
        size = np.diff(bounds)
        full = np.flatnonzero(size)
        out[part.first + full] += np.add.reduceat(bits, bounds[:-1][full], axis=0, dtype=np.float64)
    return out


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Trees from documents that have a ``lang``; each language gives about
    ``SAMPLE`` documents, chosen by a hash of ``doc_id``."""
    rows = docs.select("doc_id", "text", "lang").where(F.col("lang").isNotNull() & (F.octet_length("text").between(1, SAMPLE_BYTES)))
    share = F.lit(0.0)
    for r in rows.groupBy("lang").count().collect():
        share = F.when(F.col("lang") == r["lang"], min(1.0, SAMPLE / r["count"])).otherwise(share)
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) / F.lit(float(1 << 53))
    found = rows.where(draw < share).select("text", "lang").toArrow()
    return fit_languages(found["text"], found["lang"].to_pylist())


def language(text: Column, model: LanguageModel) -> Column:
    """``lang`` and ``score`` of a text column.  The score is the posterior
    probability of the language if all are equally likely.  Texts that are
    null or have no letter are ``und`` with score 0."""

    @F.arrow_udf("lang string, score double")
    def identify(column: pa.Array) -> pa.Array:
        bits = code_lengths(column, model)
        if not len(model.languages):
            return pa.StructArray.from_arrays([pa.array(["und"] * len(column), pa.string()), pa.array(np.zeros(len(column)))], ["lang", "score"])
        best = bits.argmin(1)
        score = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
        return pa.StructArray.from_arrays(
            [pa.array(model.languages, pa.string()).take(pa.array(best)), pa.array(score)], ["lang", "score"]
        )

    unknown = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
    return F.when(text.rlike(r"\p{L}"), identify(text)).otherwise(unknown)
