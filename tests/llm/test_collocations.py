"""Collocations against a brute-force count of all phrases."""

import os
import random
import re
from collections import Counter

from chargegrid.llm import collocations


def brute_force(docs, least, most):
    count, total = Counter(), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for i in range(len(words)):
                for j in range(i + 1, min(i + 5, len(words)) + 1):
                    count[lang, tuple(words[i:j])] += 1
    found = {k: a for k, a in count.items() if len(k[1]) > 1 and a >= least}
    inside = {
        (lang, words[i:j])
        for (lang, words), a in found.items()
        for i in range(len(words)) for j in range(i + 2, len(words) + 1)
        if j - i < len(words) and a >= count[lang, words[i:j]]
    }
    rows = []
    for (lang, words), a in found.items():
        if (lang, words) not in inside:
            parts = [(count[lang, words[:k]], count[lang, words[k:]]) for k in range(1, len(words))]
            score, k = min((1000 * a * total[lang] // (left * right), k) for k, (left, right) in enumerate(parts))
            rows.append((lang, -score, -a, " ".join(words).encode(), *parts[k], total[lang]))
    rank, out = Counter(), []
    for lang, score, a, phrase, left, right, n in sorted(rows):
        rank[lang] += 1
        if rank[lang] <= most:
            out.append((lang, rank[lang], phrase.decode(), -a, left, right, n, -score))
    return sorted(out)


def found_in(df, least, most):
    return sorted(tuple(r) for r in collocations.collocations(df, least, most).collect())


def test_odd_texts_match_brute_force(spark, monkeypatch):
    """Control characters in words, blanks and signs in language names, nulls,
    repeated rows and texts far longer than a chunk."""
    monkeypatch.setattr(collocations, "CHUNK", 400)
    rng = random.Random(1)
    words, gaps = ["a", "B", "ab", "a\x01", "a\x01b", "É", "東京"], [" ", "  ", "\t", ". ", "\n", " ", " "]
    docs = [
        (rng.choice(["e n", "en", None, "und", "%"]), "".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randrange(60))))
        for _ in range(200)
    ]
    docs += [("en", None), ("en", ""), ("en", " . "), (None, "x" * 900), ("en", "a b " * 500), docs[0], docs[0]]
    df = spark.createDataFrame(docs, "lang string, text string").repartition(5)
    expected = brute_force(docs, 5, 40)
    assert len(expected) > 100
    assert found_in(df, 5, 40) == expected
    assert found_in(df.limit(0), 5, 40) == []


def test_documents_match_brute_force(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    expected = brute_force([(r.lang, r.text) for r in docs.collect()], 10, 100)
    assert expected and found_in(docs, 10, 100) == expected
