"""First-fit packing: the tree against a plain search, and a round trip."""

import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from chargegrid.llm import first_fit


def test_tree_finds_the_first_bin_with_room():
    sizes = [random.Random(3).randint(1, 100) for _ in range(700)]
    room, expected = [], []
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        at = next((k for k, r in enumerate(room) if r >= sizes[item]), len(room))
        if at == len(room):
            room.append(100)
            expected.append([])
        room[at] -= sizes[item]
        expected[at].append(item)
    assert first_fit.first_fit(np.array(sizes), 100) == expected


def test_each_token_lies_in_one_piece(spark, monkeypatch):
    monkeypatch.setattr(first_fit, "GROUP_TOKENS", 3000)
    folder = Path(os.environ["TOKENIZER_DIR"])
    ranks = (folder / "byte_bpe_50k.tiktoken").read_bytes()
    rng = random.Random(5)
    texts = [" ".join(rng.choices(["tea", "Élan", "42", "don't", "東京", "\n\n", "<|endoftext|>"], k=rng.randrange(90))) for _ in range(120)]
    texts += [None, "", "z" * 9000, "long " * 5000, texts[3]]
    # Columns with names that the operator uses itself.
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, group int, pieces string")
    found = first_fit.pack_first_fit(docs, ranks, length=256).collect()
    assert len({r.sequence_id for r in found}) == len(found)
    parts, padding, total = defaultdict(list), 0, 0
    for row in found:
        ids, at = np.frombuffer(row.token_ids, "<u4"), 0
        assert len(ids) == row.length <= 256
        for p in row.pieces:
            assert p.offset == at
            parts[p.doc_id].append((p.start, p.doc_tokens, ids[at : at + p.length]))
            at += p.length
        assert at == len(ids)
        total, padding = total + at, padding + (0 if at & (at - 1) == 0 else 256 - at)
    assert padding < 0.02 * total
    tokenizer = Tokenizer.from_file(str(folder / "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    for doc, text in enumerate(texts):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        held = sorted(parts[doc], key=lambda p: p[0])
        assert np.concatenate([p[2] for p in held]).tolist() == expected
        assert {p[1] for p in held} == {len(expected)}
    assert first_fit.pack_first_fit(docs.limit(0), ranks).count() == 0
