"""Find collocations: phrases whose words occur together far more often than
their parts would by chance.

The counts are kept as sorted streams, and every step reads two streams side
by side:

1. Each word position gives one window, the word and up to four after it in
   the same piece of text.  A window ends where one, two or three words in a
   row are too rare to be part of a frequent phrase.  Tasks count equal windows
   before writing them.
2. The windows are sorted, which is the prefix order of all phrases at once:
   windows that begin with a phrase stand together, and their counts add up
   to the phrase's.  One pass over the sorted stream counts phrases of every
   length.
3. Frequent phrases are cut in two at each place.  A merge join with the
   counts in prefix order gives the count of the first part, one in suffix
   order that of the rest.  The same rows hold the extension counts: a phrase
   is the first part or the rest of each phrase that is one word longer.

Rare words, pairs and triples are recognised by three sieves of fixed size, with a
bit for each of 2**27 hashes.  Phrases that share a bit may let a rare one pass,
which costs some space and changes no count.

A hot first word spreads over several ranges of the sorted stream; counts of
phrases that touch the edge of a range are added up afterwards.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargegrid.llm.texts import LOWER, Hasher, mixed, utf8
from chargegrid.operators.materialize import materialize
from chargegrid.session import shared_dir
from chargegrid.sources.publish import remove_made

LONGEST = 5
#: Bytes of text whose windows are counted together.
CHUNK = 1 << 20
#: Distinct windows that a task counts together.
MERGED = 1 << 19
#: Bits of a hash that choose a place in the sieves.
SIEVE = 27
#: Languages that are sent to every executor at most.
SENT_LANGS = 10_000
#: Ranks are found in this many parts of a language first.
PARTS = 256

_KIND = np.full(256, 1, np.uint8)  # 0: between pieces, 1: in a word, 2: blank
_KIND[np.frombuffer(b".,;:!?\n\v\f\r", np.uint8)] = 0
_KIND[np.frombuffer(b" \t", np.uint8)] = 2


def _chunks(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about CHUNK bytes that end between two pieces."""
    at, end = int(bounds[0]), int(bounds[-1])
    while at < end:
        stop = min(at + CHUNK, end)
        if stop < end:
            row = int(bounds[np.searchsorted(bounds, stop, "right") - 1])
            cut = np.flatnonzero(_KIND[data[max(at, stop - 65536) : stop]] == 0)
            if len(cut):
                stop = max(row, max(at, stop - 65536) + int(cut[-1]) + 1)
            elif row > at:
                stop = row
            else:  # one piece longer than a chunk stays whole
                after = int(bounds[np.searchsorted(bounds, stop, "left")])
                cut = np.flatnonzero(_KIND[data[stop:after]] == 0)
                stop = stop + int(cut[0]) + 1 if len(cut) else after
        yield at, stop
        at = stop


class Words(NamedTuple):
    """The words of whole pieces."""

    text: np.ndarray  # lower-cased bytes of all words
    size: np.ndarray
    row: np.ndarray
    follows: np.ndarray  # the next word stands in the same piece
    keys: list[np.ndarray]  # sieve bits of the one, two and three words from each on


def _words(data: np.ndarray, bounds: np.ndarray, langs: np.ndarray, hasher: Hasher) -> Words:
    """``langs`` has a hash of the language of each row."""
    kind = _KIND[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    word = kind == 1
    start = np.flatnonzero(word & (np.append(True, ~word[:-1]) | edge[:-1]))
    stop = np.flatnonzero(word & (np.append(~word[1:], True) | edge[1:])) + 1
    piece = np.searchsorted(np.flatnonzero((kind == 0) | edge[:-1]), start, "right")
    row = np.searchsorted(bounds, start, "right") - 1
    data = LOWER[data]
    hasher.read(data)
    one = mixed(hasher.of(start, stop) ^ langs[row])
    two = mixed(one * np.uint64(3) + np.roll(one, -1))
    three = mixed(two * np.uint64(5) + np.roll(one, -2))
    follows = np.append(piece[1:] == piece[:-1], False)[: len(start)]
    keys = [(h >> np.uint64(64 - SIEVE)).astype(np.int64) for h in (one, two, three)]
    return Words(data[word], stop - start, row, follows, keys)


def _ahead(flags: np.ndarray, k: int) -> np.ndarray:
    """The flag ``k`` places on; False behind the end."""
    return np.append(flags[k:], np.zeros(min(k, len(flags)), bool))


def _frequent(words: Words, sieves: list[np.ndarray]) -> list[np.ndarray]:
    """For one word, two and so on from each place: whether the sieves let them
    and all their parts pass.  One item more than there are sieves: the last
    knows only of its parts."""
    found = [np.ones(len(words.row), bool)]
    for k, sieve in enumerate(sieves):
        key = words.keys[k]
        passes = found[-1] & (sieve[key >> 3] >> (key & 7).astype(np.uint8) & 1).astype(bool)
        found[-1] = passes
        found.append(passes & _ahead(passes, 1) & words.follows)
    return found


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, Words]]:
    """From (lang, text): words of whole pieces, and the quoted language of
    each row that they come from."""
    hasher = Hasher()
    for batch in batches:
        lang = pc.fill_null(batch.column(0), "und").dictionary_encode()
        names = [quote(x, safe="") for x in lang.dictionary.to_pylist()]
        hashed = np.array([int.from_bytes(blake2b(x.encode(), digest_size=8).digest()) for x in names], np.uint64)
        names, code = pa.array(names, pa.string()).take(lang.indices), lang.indices.to_numpy()
        data, bounds = utf8(batch.column(1))
        for at, stop in _chunks(data, bounds):
            first = int(np.searchsorted(bounds, at, "right")) - 1
            last = int(np.searchsorted(bounds, stop, "left"))
            inner = np.clip(bounds[first : last + 1], at, stop) - at
            found = _words(data[at:stop], inner, hashed[code[first:last]], hasher)
            if len(found.row):
                yield names.slice(first, last - first), found


def sieve_keys(sieves: list[np.ndarray]):
    """Counted keys of all phrases one word longer than those of the last sieve,
    if their parts pass."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in _read(batches):
            key, n = np.unique(words.keys[len(sieves)][_frequent(words, sieves)[-1]], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(n)], ["key", "n"])

    return run


def next_sieve(docs: DataFrame, least: int, sieves: list[np.ndarray]) -> np.ndarray:
    """Sieve with a bit for each phrase that comes ``least`` times.  Its size is
    fixed: 2**27 bits, gathered as 4,096 rows at most."""
    keys = docs.mapInArrow(sieve_keys(sieves), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    place = F.col("key") + 1
    rows = keys.where(F.col("n") >= least).groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    sieve = np.zeros(1 << SIEVE - 3, np.uint8)
    for row in rows.collect():
        part = np.frombuffer(row["bits"], np.uint8)
        sieve[(row["part"] - 1) * len(part) :][: len(part)] = part
    return sieve


def _merged(tables: list[pa.Table]) -> pa.Table:
    found = pa.concat_tables(tables).group_by("window", use_threads=False).aggregate([("n", "sum")])
    return found.rename_columns(["window", "n"])


def count_windows(sieves: list[np.ndarray]):
    """Counted windows as text, behind the quoted language.  Rare words give a
    window without words, which counts for their language."""

    def windows(langs: pa.Array, found: Words) -> pa.Table:
        offsets = np.append(0, np.cumsum(found.size)).astype(np.int32)
        text = pa.StringArray.from_buffers(len(found.size), pa.py_buffer(offsets), pa.py_buffer(found.text)).dictionary_encode()
        code = text.indices.to_numpy()
        lang = langs.take(pa.array(found.row)).dictionary_encode()
        one, two, three, _ = _frequent(found, sieves)
        goes_on, columns = one, {"lang": lang.indices}
        for k in range(LONGEST):
            if k:
                goes_on = goes_on & _ahead(two, k - 1)
            if k > 1:
                goes_on = goes_on & _ahead(three, k - 2)
            columns[f"w{k}"] = pa.array(np.where(goes_on, np.roll(code, -k), -1).astype(np.int32))
        table = pa.table(columns).group_by(list(columns), use_threads=False).aggregate([([], "count_all")])
        parts = [lang.dictionary.take(table["lang"].combine_chunks())]
        for k in range(LONGEST):
            index = table[f"w{k}"].combine_chunks()
            parts.append(text.dictionary.take(pc.if_else(pc.less(index, 0), None, index)))
        # A blank behind the last word too: then no longer word comes in between.
        window = pc.binary_join_element_wise(*parts, "", " ", null_handling="skip")
        return pa.table({"window": window, "n": table["count_all"]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for langs, found in _read(batches):
            held.append(windows(langs, found))
            if sum(t.num_rows for t in held) >= MERGED:
                held = [_merged(held)]
                if held[0].num_rows >= MERGED // 2:
                    yield from held.pop().to_batches(MERGED // 8)
        if held:
            yield from _merged(held).to_batches(MERGED // 8)

    return run


def count_prefixes(least: int):
    """Counts of all phrases that begin a window, from sorted windows.

    A phrase whose windows all lie inside one batch is complete, and kept if
    it comes ``least`` times.  Those at the edges of a batch may go on in the
    next one: their counts are parts, kept whatever they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            window, count = batch.column(0), batch.column(1).to_numpy()
            words = pc.split_pattern(window, " ")
            begin = words.offsets.to_numpy()
            code = words.values.dictionary_encode().indices.to_numpy()
            size = np.diff(begin) - 1  # the last blank ends the window
            data, bounds = utf8(window)
            blanks = np.flatnonzero(data[bounds[0] : bounds[-1]] == 32) + bounds[0]
            first_blank = np.cumsum(size) - size
            new = np.zeros(len(size), bool)
            new[0] = True
            for k in range(LONGEST + 1):
                has = size > k
                own = np.where(has, code[np.minimum(begin[:-1] + k, len(code) - 1)], -1)
                new[1:] |= own[1:] != own[:-1]
                start = np.flatnonzero(new)
                total = np.add.reduceat(count, start)
                edge = np.zeros(len(start), bool)
                edge[[0, -1]] = True
                keep = has[start] & (edge | (total >= least))
                at = start[keep]
                stop = blanks[first_blank[at] + k]
                text = [data[a:b].tobytes().decode() for a, b in zip(bounds[at], stop)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(text, pa.string()), pa.array(np.full(len(at), k, np.int32)), pa.array(total[keep])], ["phrase", "words", "n"]
                )

    return run


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """``phrase`` (behind its quoted language), its number of ``words`` and
    its count ``n``, for phrases of up to five words that come ``least``
    times; a language without words is its number of word occurrences."""
    spark = docs.sparkSession
    folder = f"{shared_dir(spark)}/windows-{uuid.uuid4().hex}"
    docs = docs.select("lang", "text")
    sieves: list[np.ndarray] = []
    for _ in range(3):
        sieves.append(next_sieve(docs, least, sieves))
    docs.mapInArrow(count_windows(sieves), "window string, n long").write.option("compression", "zstd").parquet(folder)
    ordered = spark.read.schema("window string, n long").parquet(folder).repartitionByRange("window").sortWithinPartitions("window")
    found = ordered.mapInArrow(count_prefixes(least), "phrase string, words int, n long")
    counts = materialize(found.groupBy("phrase", "words").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("words") == 0)))
    remove_made(spark, folder)
    return counts


def _score(a: Column, n: Column, left: Column, right: Column) -> Column:
    """``floor(1000 * a * n / (left * right))`` in exact decimals."""
    wide = [c.cast("decimal(17,0)") for c in (a, n, left, right)]
    return F.call_function("div", F.lit(1000).cast("decimal(4,0)") * wide[0] * wide[1], wide[2] * wide[3])


def collocations(docs: DataFrame, least: int = 100, most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of each language.

    Letters A to Z are lower-cased.  Punctuation and line ends cut a text into
    pieces, blanks and tabs cut those into words.  A phrase has two to five
    words and comes at least ``least`` times (``a``), overlaps included.  Cut
    in two, its parts come ``l`` and ``r`` times; with ``n`` words in the
    language, ``score`` is 1000 a n / (l r), rounded down, at the cut where it
    is lowest.  Phrases that occur only inside one longer phrase are left out.

    Null texts are empty, a null language is ``und``.  Repeated rows count as
    often as they come.  Ties are ordered by ``a``, then by the phrase.  An
    empty table gives no rows.
    """
    counts = phrase_counts(docs, least)
    phrases = counts.where("words > 0").select("phrase", "n")
    langs = counts.where("words = 0").select(F.col("phrase").alias("code"), F.col("n").alias("total"))
    if langs.count() <= SENT_LANGS:
        langs = F.broadcast(langs)

    word = F.split("phrase", " ")
    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")
    cuts = counts.where("words > 1").select("phrase", "words", F.col("n").alias("a"), word.alias("word"), cut)
    head = F.slice("word", F.lit(1), F.col("k") + 1)
    rest = F.slice("word", F.col("k") + 2, F.col("words") - F.col("k"))
    cuts = cuts.select(
        "phrase", "words", "a", "k", F.col("word")[0].alias("code"),
        F.array_join(head, " ").alias("head"), F.array_join(F.concat(F.slice("word", 1, 1), rest), " ").alias("rest"),
    )
    in_prefix_order = phrases.select(F.col("phrase").alias("head"), F.col("n").alias("l")).hint("merge")
    in_suffix_order = phrases.select(F.col("phrase").alias("rest"), F.col("n").alias("r")).hint("merge")
    joined = materialize(cuts.join(in_prefix_order, "head").join(in_suffix_order, "rest"))

    inside = joined.where("k = words - 1 and l = a").select(F.col("head").alias("phrase")).union(
        joined.where("k = 1 and r = a").select(F.col("rest").alias("phrase"))
    )
    scored = joined.join(langs, "code").withColumn("score", _score(F.col("a"), F.col("total"), F.col("l"), F.col("r")))
    best = scored.groupBy("phrase").agg(
        F.min(F.struct("score", "k", "l", "r", "a", F.col("total").alias("n"), "code")).alias("b")
    ).join(inside.distinct(), "phrase", "left_anti")
    rows = best.select(
        F.url_decode("b.code").alias("lang"), F.expr("substring(phrase, length(b.code) + 2)").alias("phrase"),
        "b.a", "b.l", "b.r", "b.n", "b.score",
    )
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    first = Window.partitionBy("lang", "part").orderBy(*order)
    rows = rows.withColumn("part", part).withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= most)
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
