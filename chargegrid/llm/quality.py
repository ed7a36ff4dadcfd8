"""Text quality from a small convolutional network on bytes.

The network slides learnt filters over every byte of a text.  Overlapping
chunks of 256 bytes, one every 128, keep the strongest response of each
filter; the mean over all chunks gives one probability.  So a long document
counts as a whole, whatever its length.

Besides the byte values, filters see whether the bytes just before repeat
at a short distance, as in a word written many times.  Training and scoring
use numpy; filters four bytes wide are applied as two look-ups of byte pairs.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargegrid.llm.texts import parts

#: Labelled rows that the network is fitted on at most, and bytes of each.
SAMPLE, SAMPLE_BYTES = 2400, 1 << 15
WIDTH, FILTERS, BLOCK = 4, 8, 128
_LAGS, _RUN = range(3, 25), 8
#: Bytes handled at once.
PART = 1 << 19


class QualityModel(NamedTuple):
    filters: np.ndarray  # WIDTH x 256 x FILTERS
    repeat: np.ndarray  # response of each filter to repetition
    bias: np.ndarray
    out: np.ndarray  # weight of each filter's mean, then the bias


def repeats(data: np.ndarray, place: np.ndarray | None = None) -> np.ndarray:
    """True where the last eight bytes equal those at a distance of 3 to 24.
    With several texts in ``data``, ``place`` is each byte's place in its own,
    and none is compared with the text before."""
    found = np.zeros(len(data), bool)
    for lag in _LAGS:
        if len(data) <= lag + _RUN:
            break
        same = data[lag:] == data[:-lag]
        if place is not None:
            same &= place[lag:] >= lag
        for step in (1, 2, 4):
            same = same[step:] & same[:-step]
        found[lag + _RUN - 1 :] |= same
    return found


def _blocks(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of BLOCK bytes plus the next WIDTH - 1, and their repeat flags."""
    n = max(1, -(-len(data) // BLOCK))
    padded = np.zeros(n * BLOCK + WIDTH - 1, np.uint8)
    padded[: len(data)] = data
    flags = np.zeros(n * BLOCK, bool)
    flags[: len(data)] = repeats(data)
    rows = np.lib.stride_tricks.sliding_window_view(padded, BLOCK + WIDTH - 1)[::BLOCK]
    return rows, flags.reshape(n, BLOCK)


def _fit(texts: list[np.ndarray], labels: np.ndarray, epochs: int = 8, rate: float = 0.015, seed: int = 7) -> QualityModel:
    """Adam on the log loss; gradients flow only through each chunk's maxima."""
    rng = np.random.default_rng(seed)
    blocks = [_blocks(t) for t in texts]
    share = float(np.clip(labels.mean(), 0.01, 0.99))
    theta = [
        rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32),
        rng.normal(0, 0.1, FILTERS).astype(np.float32),
        np.zeros(FILTERS, np.float32),
        np.append(rng.normal(0, 0.5, FILTERS), np.log(share / (1 - share))).astype(np.float32),
    ]
    m, v, t = [np.zeros_like(x) for x in theta], [np.zeros_like(x) for x in theta], 0
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // 12)):
            filters, repeat, bias, out = theta
            rows = np.concatenate([blocks[i][0] for i in batch])
            flags = np.concatenate([blocks[i][1] for i in batch])
            size = np.array([len(blocks[i][0]) for i in batch])
            first = np.cumsum(size) - size
            z = sum(filters[j][rows[:, j : j + BLOCK]] for j in range(WIDTH)) + flags[..., None] * repeat
            at = z.argmax(1)
            top = np.take_along_axis(z, at[:, None], 1)[:, 0] + bias
            # A chunk is a block and the next one of the same text.
            nxt = np.minimum(np.arange(len(rows)) + 1, np.repeat(first + size - 1, size))
            later = top[nxt] > top
            winner = np.where(later, nxt[:, None], np.arange(len(rows))[:, None])
            chunk = np.maximum(np.where(later, top[nxt], top), 0)
            pooled = np.add.reduceat(chunk, first) / size[:, None]
            p = 1 / (1 + np.exp(-(pooled @ out[:-1] + out[-1])))
            err = ((p - labels[batch]) / len(batch)).astype(np.float32)
            back = np.repeat(err / size, size)[:, None] * out[:-1] * (chunk > 0)
            f = np.broadcast_to(np.arange(FILTERS), winner.shape)
            pos = at[winner, f]
            g = [np.zeros_like(x) for x in theta]
            for j in range(WIDTH):
                np.add.at(g[0][j], (rows[winner, pos + j], f), back)
            g[1], g[2] = (back * flags[winner, pos]).sum(0), back.sum(0)
            g[3] = np.append(err @ pooled, err.sum())
            t += 1
            for k, x in enumerate(theta):
                m[k], v[k] = 0.9 * m[k] + 0.1 * g[k], 0.999 * v[k] + 0.001 * g[k] ** 2
                theta[k] = x - rate * (m[k] / (1 - 0.9**t)) / (np.sqrt(v[k] / (1 - 0.999**t)) + 1e-8)
    return QualityModel(*[x.astype(np.float32) for x in theta])


def fit_quality(texts: pa.Array, labels: np.ndarray) -> QualityModel:
    """Fit on a text column and its labels (1: good).  Without labels every
    text scores one half; with one kind only, close to it."""
    rows = [np.frombuffer((t or "").encode(), np.uint8) for t in texts.to_pylist()]
    if not rows:
        none = np.zeros(FILTERS, np.float32)
        return QualityModel(np.zeros((WIDTH, 256, FILTERS), np.float32), none, none, np.zeros(FILTERS + 1, np.float32))
    return _fit(rows, np.asarray(labels, np.float32))


def score_texts(column: pa.Array, model: QualityModel) -> np.ndarray:
    """Probability that each text is good."""
    pair = [(model.filters[j][:, None] + model.filters[j + 1][None]).reshape(-1, FILTERS) for j in (0, 2)]
    total, chunks = np.zeros((len(column), FILTERS)), np.zeros(len(column))
    for part in parts(column, PART, overlap=2 * BLOCK):
        # Each text fills whole blocks, with zeros behind it as in training.
        size = np.diff(part.bounds)
        n = np.maximum(1, -(-size // BLOCK))
        if not part.last:
            n[:] = PART // BLOCK + 1
            size = np.minimum(size, n * BLOCK + WIDTH - 1)
        stride = n * BLOCK + WIDTH - 1
        begin = np.cumsum(stride) - stride
        place = np.arange(stride.sum()) - np.repeat(begin, stride)
        data = np.zeros(len(place) + WIDTH, np.uint16)
        own = np.flatnonzero(place < np.repeat(size, stride))
        data[own] = part.data[: len(own)]
        two = data[:-1] << np.uint16(8) | data[1:]
        z = pair[0][two[: len(place)]]
        z += pair[1][two[2 : 2 + len(place)]]
        z[own[repeats(data[: len(place)], place)[own]]] += model.repeat
        first = np.cumsum(n) - n
        start = np.repeat(begin - first * BLOCK, n) + np.arange(n.sum()) * BLOCK
        top = np.maximum.reduceat(z, np.stack([start, start + BLOCK], 1).ravel(), axis=0)[::2]
        top += model.bias
        nxt = np.minimum(np.arange(len(start)) + 1, np.repeat(first + n - 1, n))
        chunk = np.maximum(np.maximum(top, top[nxt]), 0)
        if not part.last:
            chunk, n = chunk[:-1], n - 1
        total[part.first : part.first + len(n)] += np.add.reduceat(chunk, first, axis=0)
        chunks[part.first : part.first + len(n)] += n
    z = (total / np.maximum(chunks, 1)[:, None] * model.out[:-1]).sum(1) + model.out[-1]
    return 1 / (1 + np.exp(-z))


def learn_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on a bounded sample of labelled documents: the first in the order
    of a hash of ``doc_id``."""
    chosen = (
        labels.where("quality is not null and doc_id is not null")
        .groupBy("doc_id").agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    )
    text = docs.select("doc_id", "text").where(F.octet_length("text") <= SAMPLE_BYTES)
    rows = text.join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").limit(2 * SAMPLE).toArrow()
    return fit_quality(rows["text"], rows["quality"].to_numpy())


def quality(text: Column, model: QualityModel) -> Column:
    """Score (0 to 1) of a text column; a null text scores as an empty one."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(score_texts(column, model))

    return score(text)
