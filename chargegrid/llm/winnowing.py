"""Document fingerprints by winnowing, in DataFrame functions only.

A text is read as units: runs of up to six characters other than blanks, cut
anew at each word.  Every run of three units is hashed; of every four such
hashes in a row the least is selected, the rightmost one of equals.  Two
texts that share any six units in a row therefore share a selected hash.

A fingerprint is the array of selected hashes with their positions, each
packed into one long (see :func:`position`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAM, WINDOW = 3, 4
_PLACE_BITS = 28
_LAST = (1 << _PLACE_BITS) - 1


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """``df`` with the fingerprint of column ``text``.  Null, empty and blank
    texts have an empty one; a text of fewer than three units is one run."""
    units, hashes = f"{name} units", f"{name} hashes"
    size = F.size(units)

    def packed(i: Column) -> Column:
        # The high bits order by hash; the low ones fall with the position.
        run = F.xxhash64(*[F.get(F.col(units), i + k) for k in range(GRAM)])
        return F.shiftleft(F.shiftright(run, _PLACE_BITS), _PLACE_BITS).bitwiseOR(F.lit(_LAST) - i)

    def least(i: Column) -> Column:
        return F.least(*[F.get(F.col(hashes), i + k) for k in range(WINDOW)])

    def upto(n: Column) -> Column:
        return F.sequence(F.lit(0), F.greatest(n, F.lit(0)))

    df = df.withColumn(units, F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"\S{1,6}"), F.lit(0)))
    df = df.withColumn(hashes, F.when(size > 0, F.transform(upto(size - GRAM), packed)).otherwise(F.array().cast("array<bigint>")))
    chosen = F.array_distinct(F.transform(upto(F.size(hashes) - WINDOW), least))
    return df.withColumn(name, F.when(F.size(hashes) > 0, chosen).otherwise(F.col(hashes))).drop(units, hashes)


def hash_of(entry: Column) -> Column:
    """The hash in an entry of a fingerprint."""
    return F.shiftright(entry, _PLACE_BITS)


def position(entry: Column) -> Column:
    """The number of the unit at which the hashed run begins."""
    return F.lit(_LAST) - entry.bitwiseAND(F.lit(_LAST))


def likeness(a: str, b: str) -> Column:
    """Jaccard similarity of two columns of selected hashes, each hash once; 1 if
    both are empty."""
    both = F.size(F.array_intersect(a, b))
    return F.coalesce(F.try_divide(both, F.size(a) + F.size(b) - both), F.lit(1.0))


def beside_next(docs: DataFrame, id_col: str, buckets: int) -> tuple[DataFrame, Window]:
    """``docs`` dealt to ranges of ``id_col``, and the window in which
    ``lead`` finds the next document (after the last one: the first).

    The first document of each range is also put, as a guest, at the end of
    the range before.  So texts are shuffled once, each range to a task of its
    own, and no range depends on another.  The columns ``range`` and ``guest`` are added; drop guests at
    the end.  A null id comes first; equal ids are ordered by text.
    """
    key = F.coalesce(F.col(id_col), F.lit(-(1 << 63)))
    found = docs.agg(F.min(key).alias("first"), F.percentile_approx(key, [k / buckets for k in range(1, buckets)] or [0.5], 100 * buckets).alias("cuts")).first()
    first = found["first"] if found["first"] is not None else 0
    cuts = sorted({c for c in found["cuts"] or [] if c > first})
    # Cuts at or below the key, by binary search.
    at = F.lit(0)
    bounds = F.array(*[F.lit(c).cast("long") for c in cuts]) if cuts else F.array(F.lit((1 << 63) - 1))
    steps = F.array(*[F.lit(1 << k) for k in range(len(cuts).bit_length() - 1, -1, -1)])
    at = F.aggregate(
        steps, F.lit(0),
        lambda low, step: F.when((low + step <= len(cuts)) & (F.get(bounds, low + step - 1) <= key), low + step).otherwise(low),
    ) if cuts else F.lit(0)
    docs = docs.withColumn("range", at)
    opens = (key == first) | (F.get(bounds, F.col("range") - 1) == key)
    own, guest = F.struct(F.col("range"), F.lit(0).alias("guest")), F.struct(F.pmod(F.col("range") - 1, F.lit(len(cuts) + 1)).alias("range"), F.lit(1).alias("guest"))
    docs = docs.withColumn("place", F.explode(F.when(opens, F.array(own, guest)).otherwise(F.array(own))))
    docs = docs.withColumns({"range": F.col("place.range"), "guest": F.col("place.guest")}).drop("place")
    return docs.repartitionById(len(cuts) + 1, F.col("range")), Window.partitionBy("range").orderBy("guest", F.asc_nulls_first(id_col), "text hash")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edited copy of it, whose last
    quarter is replaced by the start of the next document, with the likeness
    to that copy and to the next document.  Shows how far a fingerprint holds
    under edits.  One row per document; repeated rows stay."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text hash"))
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows, order = beside_next(rows, "doc_id", buckets)
    rows = rows.withColumn("next", F.lead("text").over(order)).withColumn("n_chars", F.char_length("text").cast("long"))
    cut = F.floor(F.col("n_chars") / 4).cast("int")
    rows = rows.withColumn("edited", F.concat(F.left("text", F.col("n_chars").cast("int") - cut), F.left(F.coalesce("next", F.lit("")), cut)))
    rows = with_fingerprint(with_fingerprint(rows.drop("next"), "text", "own"), "edited", "other")
    rows = rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "range", "guest", "text hash",
        *[F.array_distinct(F.transform(c, hash_of)).alias(f"{c} set") for c in ("own", "other")],
        F.xxhash64("own").alias("fingerprint"), F.xxhash64("other").alias("edited_fingerprint"),
    )
    rows = rows.withColumn("next set", F.lead("own set").over(order)).where("guest = 0")
    return rows.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness("own set", "other set").alias("near_edited"), likeness("own set", "next set").alias("near_next"),
    )
