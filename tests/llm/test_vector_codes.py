"""Vector codes against plain Lloyd's rounds that compare all entries."""

import numpy as np
import pytest

from chargegrid.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error int"


def plain_codes(numbers: np.ndarray, rounds: int, parts: int, entries: int):
    x = numbers.reshape(len(numbers), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    for k in range(rounds + 1):
        far = ((x[:, :, None] - books[None]) ** 2).sum(-1)
        code, error = far.argmin(2), far.min(2).sum(1)
        for p in range(parts if k < rounds else 0):
            for j in range(books.shape[1]):
                own = code[:, p] == j
                if own.any():
                    books[p, j] = x[own, p].sum(0) // own.sum()
    return code, error, books


@pytest.mark.parametrize("rounds", [0, 2, 5])
def test_codes_match_plain_rounds(spark, rounds):
    rng = np.random.default_rng(rounds)
    # Few distinct values give many ties.
    x = np.where(rng.random((900, 8)) < 0.5, rng.integers(-3, 3, (900, 8)) / 256, rng.normal(0, 0.4, (900, 8))).astype(np.float32)
    x[5], x[7] = x[4], 40_000
    rows = [(i, v.tolist(), [None, 1, 1, 2][i % 4], "x", 0) for i, v in enumerate(x)]
    odd = [(2000, None, 1, "", 0), (2001, [float("nan")] + [0.0] * 7, 1, "", 0), (2002, [float("inf")] + [0.0] * 7, 1, "", 0), (2003, [None] + [0.0] * 7, None, "", 0), (2004, [1.0], 1, "", 0)]
    df = spark.createDataFrame(rows + odd, SCHEMA).repartition(4)
    found = vector_codes.compress(df, rounds, parts=4, entries=16)
    code, error, books = plain_codes(np.floor(256 * x.astype(np.float64)).astype(np.int64), rounds, 4, 16)
    assert (found.codebooks == books).all()
    got = {r.vec_id: r for r in vector_codes.label_errors(found.rows).collect()}
    assert [list(got[i].code) for i in range(900)] == code.tolist() and len(got) == 900
    assert [got[i].error for i in range(900)] == error.tolist()
    for label in (None, 1, 2):
        own = [r for r in got.values() if r.label == label]
        assert {r.label_error for r in own} == {sum(r.error for r in own)}


def test_bounds_spare_most_comparisons(monkeypatch):
    """Entries that hardly move lead to no full comparison."""
    rng = np.random.default_rng(1)
    books = rng.integers(-5000, 5000, (2, 8, 4))
    x = books[:, rng.integers(0, 8, 500)].transpose(1, 0, 2) + rng.integers(-9, 9, (500, 2, 4))
    first = vector_codes.assign(x, [books], None)
    compared = []
    plain = vector_codes.distances
    monkeypatch.setattr(vector_codes, "distances", lambda p, e: compared.append(len(p)) or plain(p, e))
    again = vector_codes.assign(x, [books, books + 3], first)
    assert sum(compared) == 0 and (again.code == plain(x[:, 0], books[0] + 3).argmin(1)[:, None]).any()


def test_odd_tables(spark):
    df = spark.createDataFrame([(1, [0.5, 1.0], None, "", 0)], SCHEMA)
    found = vector_codes.compress(df, parts=2)
    assert [tuple(r) for r in found.rows.collect()] == [(1, None, bytearray(2), 0)]
    assert vector_codes.compress(df.limit(0)) is None
    with pytest.raises(ValueError):
        vector_codes.compress(df, parts=3)
