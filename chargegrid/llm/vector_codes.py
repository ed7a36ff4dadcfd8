"""Compress vectors to one byte for each part, by codebooks learnt from them.

A vector is cut into equal parts; each part position has a codebook of 64
entries, found by Lloyd's rounds on whole numbers.  A part is given its nearest
entry again after every round, but few parts need to be compared with all
entries: two bounds on their distances mostly show that nothing has changed.

* ``near``: distance to the own entry when it was last measured.
* ``far``: distance to the second nearest entry at the last full comparison.

Each bound carries a stamp, the round in which it was measured, and all earlier
codebooks are kept.  So a bound is widened by how far an entry has moved since
then on balance (the norm of the sum of its steps), which is less than the steps
added up.  If the widened bounds overlap, the own distance is measured again,
and only then all entries are.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargegrid.operators.materialize import materialize
from chargegrid.session import shared_dir
from chargegrid.sources.publish import remove_made

PARTS, ENTRIES, SCALE = 16, 64, 256
#: Whole numbers beyond this are set to it, so that no distance overflows.
MOST = (1 << 26) - 1
#: Vectors worked on at once.
ROWS = 4096
#: Labels that are sent to every executor at most.
SENT_LABELS = 100_000
_STATE = "vec_id long, label {label}, vector binary, code binary, near binary, far binary, near_round binary, far_round binary"


class Codes(NamedTuple):
    """Coded vectors (``vec_id``, ``label``, ``code``, ``error``) and the
    codebooks, part x entry x component."""

    rows: DataFrame
    codebooks: np.ndarray


def codebooks_sha256(codebooks: np.ndarray) -> str:
    """Digest of all entries' numbers in order, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distance of each part to each entry."""
    total = np.zeros((len(parts), len(entries)), np.int64)
    for k in range(parts.shape[1]):
        total += (parts[:, k, None] - entries[None, :, k]) ** 2
    return total


class Bounds(NamedTuple):
    """For each vector and part: the entry, and both bounds with their rounds."""

    code: np.ndarray
    near: np.ndarray
    far: np.ndarray
    near_round: np.ndarray
    far_round: np.ndarray


def _moved(history: list[np.ndarray]) -> np.ndarray:
    """round x part x entry: how far entries lie from where they were then."""
    now = history[-1].astype(np.float64)
    return np.stack([np.sqrt(((now - then) ** 2).sum(-1)) for then in history]) * (1 + 1e-9)


def _others(moved: np.ndarray) -> np.ndarray:
    """round x part x entry: the longest way of any other entry."""
    if moved.shape[-1] == 1:
        return np.zeros_like(moved)
    top = np.sort(moved, -1)[..., -2:]
    return np.where(moved == top[..., 1:], top[..., :1], top[..., 1:])


def assign(vectors: np.ndarray, history: list[np.ndarray], old: Bounds | None) -> Bounds:
    """Nearest entry of each part (ties: the lower one) in the last codebooks
    of ``history``; ``vectors`` is vector x part x component."""
    n, parts, _ = vectors.shape
    now = len(history) - 1
    new = old or Bounds(*[np.zeros((n, parts), t) for t in (np.uint8, np.float64, np.float64, np.uint8, np.uint8)])
    moved = _moved(history)
    others = _others(moved)
    for p in range(parts):
        code, near, far, near_round, far_round = (x[:, p] for x in new)
        rest = np.arange(n)
        if old:
            least = far - others[far_round, p, code]
            rest = np.flatnonzero(near + moved[near_round, p, code] >= least * (1 - 1e-9) - 1e-6)
            own = ((vectors[rest, p] - history[-1][p][code[rest]]) ** 2).sum(-1)
            near[rest], near_round[rest] = np.sqrt(own), now
            rest = rest[near[rest] >= least[rest] * (1 - 1e-9) - 1e-6]
        found = distances(vectors[rest, p], history[-1][p])
        at = np.arange(len(rest))
        code[rest] = best = found.argmin(1)
        near[rest], near_round[rest], far_round[rest] = np.sqrt(found[at, best]), now, now
        found[at, best] = np.iinfo(np.int64).max
        far[rest] = np.sqrt(found.min(1)) if found.shape[1] > 1 else np.inf
    return new


def whole_numbers(column: pa.Array) -> np.ndarray:
    """``floor(SCALE * x)`` of a column of vectors of one length."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return np.clip(np.floor(SCALE * values), -MOST, MOST).astype(np.int64)


def _write_state(raw: bool, history: list[np.ndarray]):
    """Code all vectors anew, from (vec_id, label, embedding) or from the state
    of the round before."""
    parts = history[0].shape[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                batch = whole.slice(at, ROWS)
                n = batch.num_rows
                if raw:
                    vectors, old = whole_numbers(batch.column(2)), None
                else:
                    held = [np.frombuffer(b"".join(batch.column(k).to_pylist()), t).reshape(n, -1) for k, t in zip(range(2, 8), ("<i4", "u1", "<f8", "<f8", "u1", "u1"))]
                    vectors, old = held[0].astype(np.int64), Bounds(*[x.copy() for x in held[1:]])
                new = assign(vectors.reshape(n, parts, -1), history, old)
                columns = [pa.array([r.tobytes() for r in x], pa.binary()) for x in (vectors.astype("<i4"), *new)]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], ["vec_id", "label", "vector", *Bounds._fields])

    return run


def _sums(parts: int, entries: int):
    """Sums and counts of the parts of each entry, one row per task and entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = None, np.zeros(parts * entries, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = np.frombuffer(b"".join(batch.column(0).to_pylist()), "<i4").reshape(batch.num_rows * parts, -1).astype(np.int64)
            code = np.frombuffer(b"".join(batch.column(1).to_pylist()), "u1").reshape(-1, parts)
            slot = (code + np.arange(parts) * entries).ravel()
            if total is None:
                total = np.zeros((parts * entries, vectors.shape[1]), np.int64)
            np.add.at(total, slot, vectors)
            count += np.bincount(slot, minlength=parts * entries)
        used = np.flatnonzero(count)
        if len(used):
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(count[used]), pa.array(total[used].tolist(), pa.list_(pa.int64()))], ["slot", "n", "total"])

    return run


def _refined(state: DataFrame, last: np.ndarray) -> np.ndarray:
    """Codebooks of the next round: the mean of each entry's parts, rounded
    down.  The driver gets one row for each entry."""
    parts, entries, width = last.shape
    sums = state.select("vector", "code").mapInArrow(_sums(parts, entries), "slot long, n long, total array<long>")
    by_entry = sums.groupBy("slot").agg(F.sum("n").alias("n"), *[F.sum(F.col("total")[k]).alias(f"t{k}") for k in range(width)])
    new = last.reshape(-1, width).copy()
    for row in by_entry.collect():
        new[row["slot"]] = [row[f"t{k}"] // row["n"] for k in range(width)]
    return new.reshape(last.shape)


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector is there and has only finite components."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & ~bad)


def compress(vectors: DataFrame, rounds: int = 2, parts: int = PARTS, entries: int = ENTRIES) -> Codes | None:
    """Code the vectors of a table with ``vec_id``, ``embedding``, ``label``.

    Components become ``floor(256 x)``.  Codebooks start as the parts of the
    vectors with the smallest ids, and each round moves every entry to the mean
    of its parts, rounded down.  ``code`` has one byte for each part, ``error``
    is the sum of the squared distances.

    Vectors that are null or hold null or non-finite components are left out,
    and so are those of another length than the one with the smallest id.
    Repeated rows count as often as they come.  Without a usable vector the
    result is None.  A length that is no multiple of ``parts`` is an error.
    """
    spark = vectors.sparkSession
    kept = usable(vectors.select("vec_id", "label", "embedding"))
    first = kept.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).toArrow()
    if not first.num_rows:
        return None
    width = len(first["embedding"][0])
    if not width or width % parts:
        raise ValueError(f"vectors of {width} components cannot be cut into {parts} equal parts")
    same = pa.array([len(v) == width for v in first["embedding"]])
    start = whole_numbers(first["embedding"].filter(same).combine_chunks())
    history = [np.ascontiguousarray(start.reshape(len(start), parts, -1).transpose(1, 0, 2))]
    state, raw, folder = kept.where(F.size("embedding") == width), True, f"{shared_dir(spark)}/codes-{uuid.uuid4().hex}"
    schema = _STATE.format(label=vectors.schema["label"].dataType.simpleString())
    for k in range(rounds + 1):
        state.mapInArrow(_write_state(raw, history), schema).write.parquet(f"{folder}/{k}")
        state, raw = spark.read.schema(schema).parquet(f"{folder}/{k}"), False
        if k:
            remove_made(spark, f"{folder}/{k - 1}")
        if k < rounds:
            history.append(_refined(state, history[-1]))
    return Codes(_with_error(state, history[-1]), history[-1])


def _with_error(state: DataFrame, codebooks: np.ndarray) -> DataFrame:
    parts = codebooks.shape[0]

    @F.arrow_udf("long")
    def error(vector: pa.Array, code: pa.Array) -> pa.Array:
        x = np.frombuffer(b"".join(vector.to_pylist()), "<i4").reshape(len(vector), parts, -1).astype(np.int64)
        entry = np.frombuffer(b"".join(code.to_pylist()), "u1").reshape(-1, parts)
        return pa.array(((x - codebooks[np.arange(parts), entry]) ** 2).sum((1, 2)))

    return state.select("vec_id", "label", "code", error("vector", "code").alias("error"))


def label_errors(rows: DataFrame) -> DataFrame:
    """``rows`` with ``label_error``, the error summed over equal labels (nulls
    together).  A small table of labels is sent to every executor; beyond that
    the join shuffles, and Spark splits a hot label."""
    sums = materialize(rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    if sums.count() <= SENT_LABELS:
        sums = F.broadcast(sums)
    return rows.join(sums, F.col("label").eqNullSafe(F.col("of"))).drop("of")
