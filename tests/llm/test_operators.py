"""Corpus operators against brute force, exact round trips and held-out
accuracy, on small made-up texts with odd rows among them."""

import hashlib
import os
import random
import re
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from chargegrid.llm import (
    decontamination, language, mixing, packing, passages, quality, sharding, simhash, toxicity, winnowing,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, shard string, hash string"
WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu", "ra", "so", "ti") for b in ("dan", "fel", "gor", "hin", "jus", "pem")]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def table(spark, texts, sources=("a",)):
    """Documents with further columns whose names operators use themselves."""
    rows = [(i, t, "en", sources[i % len(sources)], 0, 1, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Null and empty texts, a long one, copies, a repeated row, null ids."""
    long = prose(1, 40_000)
    texts = [prose(k, 60) for k in range(30)] + [None, "", " \n", "x", long, prose(3, 60), prose(3, 60) + " end", "Zürich ß 東京 " * 30]
    docs = table(spark, texts, ("a", "b", None))
    return docs.union(docs.where("doc_id = 3")).union(docs.where("doc_id in (5, 30)").withColumn("doc_id", F.lit(None).cast("long"))).cache()


def rows(df):
    return sorted(df.collect(), key=str)


def test_shards_are_minimal_and_keep_copies_together(spark, odd):
    found = sharding.shard_manifest(odd, 4).collect()
    assert len(found) == odd.count()
    slots, shards = defaultdict(list), defaultdict(set)
    for r in found:
        slots[r.shard].append(r.slot)
        shards[r.text_crc32].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards.values())
    assert sharding.assign_shards(odd, 4).count() == odd.count()
    assert sharding.shard_manifest(odd.limit(0), 4).count() == 0


def test_shard_capacity_is_the_least(spark):
    sizes = [random.Random(5).randint(1, 500) for _ in range(4000)]
    rng = random.Random(6)
    hashes = sorted({rng.getrandbits(64) - (1 << 63) for _ in sizes})
    starts = sharding.shard_starts(spark.createDataFrame(list(zip(hashes, sizes)), "hash long, size long"), 7)
    shard = np.searchsorted(starts, hashes, "right")
    largest = max(np.bincount(shard, sizes))

    def needs(capacity):
        n, room = 1, capacity
        for s in sizes:
            n, room = (n, room - s) if s <= room else (n + 1, capacity - s)
        return n

    assert needs(largest) <= 7 < needs(largest - 1)


def test_mixing_meets_targets(spark, odd):
    docs = table(spark, [prose(k, 20 + k % 50) for k in range(900)], ("a", "b", "c", None))
    taken = mixing.with_copies(docs, mixing.mixing_rates(docs)).withColumn("words", mixing.word_count(F.col("text")))
    sums = taken.groupBy("source").agg(F.sum(F.col("words") * F.col("copies")).alias("n"), F.first("target").alias("t"), F.first("source_size").alias("s")).collect()
    assert sum(r.t for r in sums) == pytest.approx(1.5 * sum(r.s for r in sums))
    assert all(abs(r.n - r.t) < 0.01 * r.t and r.t <= 2 * r.s + 1e-6 for r in sums)
    assert rows(mixing.mix(docs)) == rows(mixing.mix(docs))
    assert mixing.mix(odd).columns == odd.columns and mixing.mix(odd.limit(0)).count() == 0


def test_excess_is_shared_by_weight(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 0)], "source string, size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert found["a"] == 20 and found[None] == 0
    assert found["b"] + found["c"] == pytest.approx(1.5 * 2010 - 20) and found["c"] == pytest.approx(2 * found["b"])


def test_near_duplicates_match_all_pairs(spark, odd):
    def print_of(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        h = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    docs = [(r.doc_id, print_of(r.text)) for r in odd.collect()]
    component = list(range(len(docs)))
    for _ in docs:
        for i, (_, a) in enumerate(docs):
            component[i] = min(component[j] for j, (_, b) in enumerate(docs) if (a ^ b).bit_count() <= 2)
    least = {c: min((d for (d, _), k in zip(docs, component) if k == c and d is not None), default=None) for c in component}
    expected = sorted(((d, f, least[c]) for (d, f), c in zip(docs, component)), key=str)
    found = simhash.near_duplicates(odd).select("doc_id", "fingerprint", "component_id").collect()
    assert sorted(((r[0], r[1] % (1 << 64), r[2]) for r in found), key=str) == expected
    kept = simhash.keep_one_of_each(odd)
    assert kept.columns == odd.columns and kept.count() == len(set(component))
    assert simhash.near_duplicates(odd.limit(0)).count() == 0


def test_links_survive_the_split_of_large_groups(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP", 8)
    rng = random.Random(4)
    prints = {rng.getrandbits(20) for _ in range(200)}
    prints |= {p ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for p in list(prints)[:60]}
    found = simhash.links(spark.createDataFrame([(simhash._signed(p),) for p in prints], "fingerprint long"), 2).collect()
    order = sorted(prints)
    index = {simhash._signed(p): i for i, p in enumerate(order)}
    pairs = [(i, j) for i, a in enumerate(order) for j, b in enumerate(order[:i]) if (a ^ b).bit_count() <= 2]
    roots = [simhash._roots(len(order), *np.array(x).T) for x in (pairs, [(index[r.u], index[r.v]) for r in found])]
    assert (roots[0] == roots[1]).all()


def test_leaks_are_found_when_edited(spark, odd):
    item = prose(100, 40)
    words = item.split()
    edited = words[:8] + ["other"] + words[9:20] + words[22:30] + ["more", "words"] + words[30:]
    texts = [prose(1, 80) + " " + item.upper() + ". " + prose(2, 80), prose(3, 50) + " " + " ".join(edited), prose(4, 3000), None, "", "one two", prose(5, 90_000) + " " + item]
    docs = table(spark, texts)
    benchmark = spark.createDataFrame([(7, item), (8, prose(101, 30)), (9, None), (10, ""), (11, "two words")], "item_id long, text string")
    found = decontamination.leaked_items(docs, benchmark).select("doc_id", F.col("leak").alias("l")).select("doc_id", "l.*").collect()
    scores = {(r.doc_id, r.item_id): r.score for r in found}
    assert set(scores) == {(0, 7), (1, 7), (6, 7)} and scores[0, 7] == scores[6, 7] == 1 and 0.6 < scores[1, 7] < 1
    kept = decontamination.without_leaks(docs, benchmark)
    assert {r.doc_id for r in kept.collect()} == {2, 3, 4, 5} and kept.columns == docs.columns
    assert decontamination.without_leaks(odd, benchmark.limit(0)).count() == odd.count()


def test_single_copies_with_many_replaced_words_are_found(spark):
    rng, items, texts = random.Random(9), [], []
    for k in range(90):
        words = prose(200 + k, 20 + k % 41).split()
        items.append((k, " ".join(words)))
        for i in rng.sample(range(len(words)), int(len(words) * (0.2, 0.25, 0.3)[k % 3])):
            words[i] = f"other{i}"
        texts.append(prose(400 + k, 50) + " " + " ".join(words) + " " + prose(600 + k, 50))
    docs, benchmark = table(spark, texts), spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.leaked_items(docs, benchmark).select("doc_id", F.col("leak").alias("l"))
    assert {(r.doc_id, r.l.item_id) for r in found.collect()} == {(k, k) for k in range(90)}


def test_leaks_are_found_in_scripts_without_blanks(spark):
    # Random characters, made up for the test: Chinese, Japanese, Thai and rare ideographs.
    rng = random.Random(12)
    scripts = [range(0x4E00, 0x5600), range(0x3041, 0x3097), range(0x0E01, 0x0E2F), range(0x20000, 0x20400)]
    items, texts = [], []
    for k, letters in enumerate(scripts):
        item = rng.choices(letters, k=40)
        around = ["".join(map(chr, rng.choices(letters, k=300))) for _ in range(2)]
        edited = [rng.choice(letters) if i % 6 == 5 else c for i, c in enumerate(item)]
        items.append((k, "".join(map(chr, item[:20])) + "，" + "".join(map(chr, item[20:])) + "。"))
        texts += [around[0] + items[-1][1] + around[1], around[1] + "".join(map(chr, edited)) + around[0], "".join(around)]
    docs, benchmark = table(spark, texts), spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.leaked_items(docs, benchmark).select("doc_id", F.col("leak").alias("l")).collect()
    scores = {(r.doc_id, r.l.item_id): r.l.score for r in found}
    assert set(scores) == {(3 * k + i, k) for k in range(4) for i in (0, 1)} and all(scores[3 * k, k] == 1 for k in range(4))


def test_alignment_equals_the_full_recurrence():
    rng = np.random.default_rng(3)
    items, windows = rng.integers(1, 5, (20, 9)).astype(np.uint64), rng.integers(0, 5, (20, 15)).astype(np.uint64)
    for a, b, score in zip(items, windows, decontamination.align(items, windows)[0]):
        h = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                h[i + 1, j + 1] = max(0, h[i, j] + (2 if x == y else -1), h[i, j + 1] - 1, h[i + 1, j] - 1)
        assert score == h.max()
    assert (decontamination.most_score(decontamination._held(items), windows) >= decontamination.align(items, windows)[0]).all()


@pytest.mark.parametrize("group", [1, 8192])
def test_repeated_passages_match_all_strings(spark, odd, monkeypatch, group):
    monkeypatch.setattr(passages, "GROUP", group)
    part = prose(50, 40)
    more = table(spark, [prose(60 + k, 15) + part[k:] + prose(70 + k, 15) for k in range(6)] + ["ab" * 300, "é" * 200])
    docs = odd.where("doc_id is not null and doc_id <> 34").distinct().union(more.withColumn("doc_id", F.col("doc_id") + 1000))
    seen, expected = set(), {}
    for r in docs.orderBy("doc_id").collect():
        data = (r.text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(data[i : i + 100])
        expected[r.doc_id] = bytes(c for c, g in zip(data, gone) if not g)
    assert {r.doc_id: bytes(r.kept) for r in passages.without_repeats(docs).collect()} == expected
    assert passages.without_repeats(docs.limit(0)).count() == 0


def test_repeated_rows_are_not_their_own_earlier_copies(spark):
    texts = [prose(80, 60), prose(81, 60), prose(82, 60)]
    docs = table(spark, texts)
    nameless = docs.where("doc_id > 0").withColumn("doc_id", F.lit(None).cast("long"))
    alone = passages.without_repeats(docs.where("doc_id = 0").union(nameless).union(docs.where("doc_id = 0")).union(nameless)).collect()
    assert sorted(bytes(r.kept).decode() for r in alone) == sorted(texts * 2)
    # A null id counts as the last: its text repeats that of document 1.
    both = passages.without_repeats(docs.where("doc_id = 1").union(nameless).union(nameless)).collect()
    assert sorted((r.doc_id or 0, bytes(r.kept).decode()) for r in both) == [(0, ""), (0, ""), (0, texts[2]), (0, texts[2]), (1, texts[1])]


def test_string_order_by_refinement():
    data = np.frombuffer(("abcab" * 30 + "x" + "abcab" * 30).encode(), np.uint8)
    text = data.tobytes() + b"\0" * 100
    pointer = passages.sort_strings(data)
    for i in range(0, len(data), 7):
        for j in range(len(data)):
            a, b = text[i : i + 100], text[j : j + 100]
            assert (pointer[i] < pointer[j], pointer[i] == pointer[j]) == (a < b, a == b)


def test_winnowing_selects_rightmost_minima_and_edits_keep_most(spark, odd):
    marked = winnowing.with_fingerprint(odd.select("doc_id", "text"), "text", "own")
    one = marked.where("doc_id = 0").select("text", F.transform("own", winnowing.hash_of), F.transform("own", winnowing.position)).first()
    units = re.findall(r"\S{1,6}", one[0])
    runs = [spark.range(1).select(F.shiftright(F.xxhash64(*map(F.lit, units[i : i + 3])), 28)).first()[0] for i in range(12)]
    expected = [min(range(i, i + 4), key=lambda k: (runs[k], -k)) for i in range(9)]
    assert one[2][: len(set(expected))] == list(dict.fromkeys(expected))
    found = winnowing.edited_fingerprints(odd).collect()
    docs = sorted(((r.doc_id, r.text or "") for r in odd.where("doc_id is not null and doc_id > 5").collect()))
    edited = {d: t[: len(t) - len(t) // 4] + n[: len(t) // 4] for (d, t), (_, n) in zip(docs, docs[1:])}
    got = {r.doc_id: r for r in found}
    assert len(found) == odd.count()
    assert all(got[d].edited_sha256 == hashlib.sha256(t.encode()).hexdigest() for d, t in edited.items())
    assert all(got[d].near_edited > 0.4 > got[d].near_next for d in range(6, 29))
    assert winnowing.edited_fingerprints(odd.limit(0)).count() == 0


def test_equal_texts_that_repeat_themselves_are_alike(spark):
    texts = ["\n".join([prose(90, 12), prose(91, 9)] * 20), "again " * 400]
    for text in texts:
        found = winnowing.edited_fingerprints(table(spark, [text] * 3)).collect()
        assert [r.near_next for r in found] == [1, 1, 1]


def test_packed_rows_read_back(spark, odd):
    ranks = (Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.tiktoken").read_bytes()
    docs = odd.where("doc_id is not null").dropDuplicates(["doc_id"])
    packed = packing.pack(docs.coalesce(1), ranks, 256).collect()
    assert dict(packing.unpack(packed, ranks)) == {r.doc_id: r.text or "" for r in docs.collect()}
    for r in packed:
        position, bounds = np.frombuffer(r.positions, "<u4"), r.cumulative_lengths
        assert len(position) == 256 and all((position[a:b] == np.arange(b - a)).all() for a, b in zip(bounds, bounds[1:]))
    sizes = [random.Random(1).randint(1, 100) for _ in range(500)]
    bins = packing.best_fit(sizes, 100)
    assert sorted(i for b in bins for i in b) == list(range(500)) and max(sum(sizes[i] for i in b) for b in bins) <= 100
    rest = []
    for s in sorted(sizes, reverse=True):
        fit = min((r for r in rest if r >= s), default=None)
        rest.append((100 if fit is None else rest.pop(rest.index(fit))) - s)
    assert len(bins) == len(rest)


ODD_TEXTS = pa.array([None, "", " ", "x", "!" * 5000, "word " * 150_000])


def test_toxicity_on_held_out_texts():
    # "vile..." words are made up for the test.
    bad = [prose(k, 60) + f" vile{WORDS[k % 20]} " + prose(k + 1, 30) + f" vile{WORDS[k % 7]}" for k in range(300)]
    clean = [prose(5000 + k, 90) for k in range(1000)]
    model = toxicity.fit_toxicity(pa.array(bad[:200]), pa.array(clean[:700] + bad[200:250]), 0.07)
    assert (toxicity.score_texts(pa.array(bad[250:]), model) >= 0.3).mean() > 0.9
    assert (toxicity.score_texts(pa.array(clean[700:]), model) < 0.3).mean() > 0.97
    assert ((s := toxicity.score_texts(ODD_TEXTS, model)) >= 0).all() and (s < 0.3).all()
    none = toxicity.fit_toxicity(pa.array([], pa.string()), pa.array(clean), 0.1)
    assert toxicity.score_texts(ODD_TEXTS, none) == pytest.approx(0.1)


def test_quality_on_held_out_texts():
    good = [prose(k, 50 + k % 200) for k in range(300)]
    poor = [" | ".join(t.split()) if k % 2 else " ".join(w for w in t.split()[:12] for _ in range(12)) for k, t in enumerate(good)]
    model = quality.fit_quality(pa.array(good[:200] + poor[:200]), np.repeat([1, 0], 200))
    assert (quality.score_texts(pa.array(good[200:]), model) >= 0.7).mean() > 0.95
    assert (quality.score_texts(pa.array(poor[200:]), model) < 0.7).mean() > 0.95
    assert np.isfinite(quality.score_texts(ODD_TEXTS, model)).all()
    # A long text scores alike however it is cut into parts.
    text, part = pa.array([prose(1, 150_000)]), quality.PART
    whole = quality.score_texts(text, model)
    quality.PART = 1 << 14
    assert quality.score_texts(text, model) == pytest.approx(whole, abs=1e-3)
    quality.PART = part


def test_language_code_lengths(spark, odd):
    texts = {"x": ["abcabcabd"], "y": ["abdabd cab", "ünü"]}
    model = language.fit_languages(pa.array(sum(texts.values(), [])), ["x", "y", "y"])

    def bits(text, name):
        """The same code length, by counting."""
        total, data = 0.0, text.encode()
        for i in range(len(data)):
            for k in range(min(3, i), -1, -1):
                after = [t.encode()[j + k] for t in texts[name] for j in range(len(t.encode()) - k) if t.encode()[j : j + k] == data[i - k : i]]
                n, kinds = len(after), len(set(after))
                if data[i] in after:
                    total -= np.log2(after.count(data[i]) / (n + kinds))
                    break
                total -= np.log2(kinds / (n + kinds)) if n else 0
            else:
                total += 8
        return total

    checks = ["abcabd", "abdz", "ü cab", "q"]
    found = language.code_lengths(pa.array(checks), model)
    assert found == pytest.approx(np.array([[bits(t, n) for n in "xy"] for t in checks]), rel=1e-5)
    named = odd.select("text", language.language(F.col("text"), model).alias("l")).collect()
    assert all((r.l.lang == "und") == (not re.search(r"[^\W\d_]", r.text or "")) for r in named)
    assert odd.limit(0).select(language.language(F.col("text"), model)).count() == 0


def plain_quality(text: bytes, model) -> float:
    """The network byte by byte, for one text."""
    n = max(1, -(-len(text) // quality.BLOCK))
    padded = text + bytes(n * quality.BLOCK + quality.WIDTH - len(text))
    respond = np.zeros((n * quality.BLOCK, quality.FILTERS))
    for i in range(len(respond)):
        respond[i] = sum(model.filters[j][padded[i + j]] for j in range(quality.WIDTH))
        if i < len(text) and any(i >= lag + 7 and text[i - 7 : i + 1] == text[i - lag - 7 : i - lag + 1] for lag in range(3, 25)):
            respond[i] += model.repeat
    top = respond.reshape(n, quality.BLOCK, -1).max(1) + model.bias
    chunks = [np.maximum(np.maximum(top[k], top[min(k + 1, n - 1)]), 0) for k in range(n)]
    return float(1 / (1 + np.exp(-(np.mean(chunks, 0) @ model.out[:-1] + model.out[-1]))))


def test_quality_depends_on_the_text_alone():
    rng = np.random.default_rng(2)
    model = quality.QualityModel(*[rng.normal(0, 0.5, s).astype(np.float32) for s in ((4, 256, 8), 8, 8, 9)])
    # Made-up texts: repeats at both ends, lengths around whole blocks.
    texts = ["abcabcabcabcabc", "abcabcabcabcabc", None, "", "x", prose(4, 90), "y" * 128, "z" * 127, prose(5, 21)[:126], "ab ab ab ab ab ab", "é" * 64]
    together = quality.score_texts(pa.array(texts), model)
    alone = [quality.score_texts(pa.array([t], pa.string()), model)[0] for t in texts]
    plain = [plain_quality((t or "").encode(), model) for t in texts]
    assert together.tolist() == alone
    assert np.allclose(together, plain, atol=1e-5)
    long = prose(6, 90_000)
    assert len(long) > quality.PART
    assert quality.score_texts(pa.array([texts[5], long, "x"]), model)[1] == quality.score_texts(pa.array([long]), model)[0]


def test_settled_rows_alone_are_compared():
    """A task may get nothing but rows that the first pass has settled."""
    settled = pa.table({"gram": [5, 9], "context": [0, 0], "doc": [1, 2], "place": [129, 129]})
    found = pa.Table.from_batches(passages._compare_whole(settled))
    assert found.to_pydict() == {"gram": [0, 0], "doc": [1, 2], "place": [129, 129]}


def test_many_equal_texts_keep_the_first(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = passages.without_repeats(table(spark, [prose(9, 80)] * 40)).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert {r.doc_id: bytes(r.kept).decode() for r in found} == {i: "" if i else prose(9, 80) for i in range(40)}


def test_token_ids_of_unbroken_runs():
    """Runs of thousands of characters get the ids of the whole text."""
    folder = Path(os.environ["TOKENIZER_DIR"])
    ranks = (folder / "byte_bpe_50k.tiktoken").read_bytes()
    text = "lorem" * 1500 + " " * 3001 + "!" * 2500
    pool = [(1, np.array([*packing.encoder(ranks).encode_ordinary(text), packing.encoder(ranks).n_vocab], np.uint32))]
    assert packing.unpack(packing._rows(pool, 64, packing.encoder(ranks).n_vocab).to_pylist(), ranks) == [(1, text)]


def test_common_phrases_lead_to_few_alignments(monkeypatch):
    """A phrase that thousands of items share costs no more than one of a few,
    and an item that has nothing else is still found."""
    phrase, pairs = "which of the following", {}
    plain = decontamination.most_score
    text = pa.array([" ".join(f"{phrase} {prose(k, 4)}" for k in range(800)) + f" {phrase} best explains it"])
    for n in (500, 4000):
        rng = random.Random(n)
        items = [f"{phrase} {' '.join(f'w{rng.randrange(10**6)}' for _ in range(20))}" for _ in range(n)] + [f"{phrase} best explains it"]
        seen = []
        monkeypatch.setattr(decontamination, "most_score", lambda held, w: seen.append(len(w)) or plain(held, w))
        bench = decontamination.read_benchmark(list(range(n + 1)), pa.array(items))
        found = decontamination.find_leaks(text, bench, 0.5)
        pairs[n] = sum(seen)
        assert (0, n, 1.0) in {(f["row"], f["item_id"], f["score"]) for f in found}
    assert pairs[4000] <= 2 * pairs[500] + 100


def test_copies_of_an_item_are_found_under_each_id():
    item = prose(77, 30)
    bench = decontamination.read_benchmark(list(range(40)), pa.array([item] * 40))
    assert {f["item_id"] for f in decontamination.find_leaks(pa.array([prose(1, 50) + " " + item]), bench, 0.5)} == set(range(40))


def test_blocks_of_the_benchmark_add_up(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 600)
    items = [(k, prose(700 + k, 25)) for k in range(12)]
    docs = table(spark, [prose(k, 30) + " " + t for k, t in items] + [prose(99, 60)])
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert sorted((r.doc_id, r.leak.item_id) for r in decontamination.leaked_items(docs, benchmark).collect()) == [(k, k) for k in range(12)]
    assert [r.doc_id for r in decontamination.without_leaks(docs, benchmark).collect()] == [12]
