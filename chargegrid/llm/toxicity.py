"""Toxicity scores learnt from confirmed toxic texts and unlabelled text.

Reviewers confirm toxic texts; nearly all other text is unlabelled and some
of it is toxic too.  The classifier therefore minimises the non-negative
positive-unlabelled risk (Kiryo et al., 2017): with the class prior ``p``,

    p * loss(positives as 1)
    + max(0, loss(unlabelled as 0) - p * loss(positives as 0))

where the second line estimates the loss on clean text.  When it falls below
zero the model has begun to memorise, and its gradient is reversed.

Inputs are the words of a text and the beginnings of its words, as hashes.
Those far more frequent in confirmed toxic texts than elsewhere are kept;
the model is a logistic regression on their presence, fitted with numpy.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargegrid.llm.texts import LOWER, Hasher, parts, words

#: Texts that the classifier is fitted on at most (unlabelled ones: on
#: average), and bytes of each.
POSITIVES, UNLABELLED, SAMPLE_BYTES = 2500, 5000, 1 << 16
_BITS = 20
#: How far below zero the estimated loss on clean text may fall, in units of
#: the prior; the weight penalty; the least share of a word's unlabelled uses
#: that toxic texts must explain.
SLACK, RIDGE, LEAST = 1.0, 1.5e-4, 0.75
_PREFIXES = (4, 5, 6)


class ToxicityModel(NamedTuple):
    """``slot`` maps a hashed feature to its weight; slot 0 weighs nothing."""

    slot: np.ndarray
    weights: np.ndarray
    bias: float


def text_features(column: pa.Array, slot: np.ndarray | None = None):
    """Distinct (row, feature) pairs of a text column, as numbers
    ``row << 20 | feature``; with ``slot``, only features that have one."""
    hasher, found = Hasher(), [np.zeros(0, np.int64)]
    for part in parts(column, at_space=True):
        data = LOWER[part.data]
        start, stop, row = words(data, part.bounds)
        hasher.read(data)
        for k in (0, *_PREFIXES):
            some = slice(None) if not k else np.flatnonzero(stop - start > k)
            a = start[some]
            h = hasher.of(a, a + k if k else stop)
            feature = ((h + np.uint64(k)) >> np.uint64(64 - _BITS)).astype(np.int64)
            of = row[some] + part.first
            if slot is not None:
                known = np.flatnonzero(slot[feature])
                feature, of = feature[known], of[known]
            found.append(np.unique(of << _BITS | feature))
    return np.unique(np.concatenate(found))


def _fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600, rate: float = 0.05):
    """Weights and bias that minimise the non-negative risk (Adam)."""
    def slope(x: np.ndarray, theta: np.ndarray, y: float) -> tuple[float, np.ndarray]:
        z = x @ theta
        loss = np.logaddexp(0, -z if y else z).mean()
        return loss, x.T @ (1 / (1 + np.exp(-z)) - y) / max(1, len(x))

    theta = np.zeros(positive.shape[1], np.float32)
    theta[-1] = np.log(prior / (1 - prior))
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    for t in range(1, steps + 1):
        _, g_pos = slope(positive, theta, 1)
        as_clean, g_clean = slope(positive, theta, 0)
        unl, g_unl = slope(unlabelled, theta, 0)
        clean = g_unl - prior * g_clean
        g = prior * g_pos + clean if unl - prior * as_clean >= -SLACK * prior else -clean
        g[:-1] += RIDGE * theta[:-1]
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        theta -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return theta[:-1], float(theta[-1])


def fit_toxicity(positive_texts: pa.Array, unlabelled_texts: pa.Array, prior: float, most: int = 512) -> ToxicityModel:
    """Fit on two text columns.  Without positives every text scores the prior."""
    slot = np.zeros(1 << _BITS, np.int16)
    prior = min(max(prior, 1e-4), 0.5)
    n, m = len(positive_texts), len(unlabelled_texts)
    if not n or not m:
        return ToxicityModel(slot, np.zeros(1), float(np.log(prior / (1 - prior))))
    seen = [np.zeros(1 << _BITS, np.int64) for _ in range(2)]
    for count, texts in zip(seen, (positive_texts, unlabelled_texts)):
        for at in range(0, len(texts), 256):
            count += np.bincount(text_features(texts.slice(at, 256)) & ((1 << _BITS) - 1), minlength=1 << _BITS)
    p, u = seen[0] / n, (seen[1] + 0.5) / (m + 1)
    apart = (p - u) / np.sqrt(u / n)
    # A word found in toxic texts only is 1 / prior times as frequent there.
    best = np.flatnonzero((seen[0] >= min(3, n)) & (p * prior > LEAST * u) & (apart > 5))
    best = best[np.argsort(-apart[best], kind="stable")][:most]
    slot[best] = np.arange(1, len(best) + 1)

    def table(texts: pa.Array) -> np.ndarray:
        pair = text_features(texts, slot)
        x = np.zeros((len(texts), len(best) + 2), np.float32)
        x[pair >> _BITS, slot[pair & ((1 << _BITS) - 1)]] = 1
        x[:, 0], x[:, -1] = 0, 1
        return x

    positive, unlabelled = table(positive_texts), table(unlabelled_texts)
    # Reviewers see more toxic texts than there are: the unlabelled texts
    # with a telling word bound the prior from above.
    told = [(x[:, 1:-1].any(1)).mean() for x in (positive, unlabelled)]
    if told[0] > 0:
        prior = min(prior, max(told[1] / told[0], 1e-4))
    weights, bias = _fit(positive, unlabelled, prior)
    return ToxicityModel(slot, weights, bias)


def score_texts(column: pa.Array, model: ToxicityModel) -> np.ndarray:
    """Probability that each text is toxic."""
    pairs = text_features(column, model.slot)
    weight = model.weights[model.slot[pairs & ((1 << _BITS) - 1)]]
    z = np.bincount(pairs >> _BITS, weight, minlength=len(column)) + model.bias
    return 1 / (1 + np.exp(-z))


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on documents whose label ``toxic`` is 1 and on a sample of all
    documents given.  Both are chosen by a hash of ``doc_id``, so that they
    are bounded and a rerun finds the same."""
    labels = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    prior = labels.agg(F.avg((F.col("toxic") == 1).cast("int"))).first()[0] or 0.0
    chosen = labels.where("toxic = 1").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(POSITIVES)
    text = docs.select("doc_id", "text").where(F.octet_length("text") <= SAMPLE_BYTES)
    positive = text.join(F.broadcast(chosen), "doc_id").select("text").limit(2 * POSITIVES)
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) / F.lit(float(1 << 53))
    unlabelled = text.where(draw < UNLABELLED / max(1, docs.count())).select("text")
    return fit_toxicity(positive.toArrow()["text"], unlabelled.toArrow()["text"], prior)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score (0 to 1) of a text column.  A null or empty text scores as one
    without any telling word."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(score_texts(column, model))

    return score(text)
