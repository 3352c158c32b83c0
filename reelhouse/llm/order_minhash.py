"""Fingerprints that reflect edit distance: order MinHash.

A text's k-mers are runs of three words. Repeated k-mers are numbered, so that
each occurrence counts. Every sketch ranks the occurrences by its own hash
function, picks the least and the greatest, and hashes the two with the order
in which they stand in the text. Two texts share a sketch when they share
k-mers in the same order, so moved passages lower the likeness, unlike with
plain MinHash.

Tables are fingerprinted with a row for each k-mer and plain aggregates;
text_fingerprint gives the same for a single text without Spark.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from reelhouse.session import read_input

SKETCHES = 64
#: Longer words are taken apart.
LONG_WORD = 32
#: What parts words: white space of ASCII.
SPACE = r"\s+"
#: K-mers are 64-bit numbers: a hash in the upper half, the place in the text in the lower one.
LOWER = (1 << 32) - 1
UPPER = ~LOWER
#: One hash gives the ranks of two sketches, one from each half. TURN makes a second set of as many seeds.
SEEDS = [xxhash.xxh64_intdigest(str(i)) - (1 << 63) for i in range(SKETCHES // 4)]
TURN = xxhash.xxh64_intdigest("turn") - (1 << 63)


def _hashed(x: np.ndarray, seed: np.ndarray | int = 42) -> np.ndarray:
    """Spark's xxhash64 of 64-bit numbers. The hash of several columns has each one's hash as seed of the next."""
    one, two, three, four, five = (np.uint64(p) for p in (
        0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))

    def turned(v: np.ndarray, bits: int) -> np.ndarray:
        return (v << np.uint64(bits)) | (v >> np.uint64(64 - bits))

    h = (np.asarray(seed).astype(np.uint64) + (five + np.uint64(8))) ^ (turned(x.astype(np.uint64) * two, 31) * one)
    h = turned(h, 27) * one + four
    h = (h ^ (h >> np.uint64(33))) * two
    h = (h ^ (h >> np.uint64(29))) * three
    return (h ^ (h >> np.uint64(32))).astype(np.int64)


def text_fingerprint(text: str) -> str:
    """SKETCHES numbers of eight hexadecimal digits in one string."""
    words = [w for w in re.split(SPACE, text, flags=re.ASCII) if w] or [""]
    if len(max(words, key=len)) > LONG_WORD:  # text without spaces: each character counts as a word
        words = [u for w in words for u in (w if len(w) > LONG_WORD else (w,))]
    n = len(words)
    hashes = np.fromiter((xxhash.xxh64_intdigest(w, seed=42) for w in words), np.uint64, n)
    # The last k-mers are shorter, so any text has at least one.
    kmers = _hashed(hashes)
    for ahead in (1, 2):
        kmers[:n - ahead] = _hashed(hashes[ahead:], kmers[:n - ahead])
    kmers = np.sort((kmers & UPPER) | np.arange(n))
    # Sorted by k-mer and place: an occurrence's number is its distance from the k-mer's first.
    kmer, place, at = kmers >> 32, kmers & LOWER, np.arange(n)
    number = at - np.maximum.accumulate(np.where(np.append(True, kmer[1:] != kmer[:-1]), at, 0))
    kmer = np.where(number > 0, _hashed(number, _hashed(kmer)) >> 32, kmer)
    sketches = []
    for seed in [*SEEDS, *(s ^ TURN for s in SEEDS)]:
        ranks = _hashed(kmer ^ seed)
        for rank in ((ranks & UPPER) | place, (ranks << 32) | place):
            least, greatest = rank.min(keepdims=True), rank.max(keepdims=True)
            in_order = (least & LOWER) < (greatest & LOWER)
            sketches.append(int(_hashed(greatest & UPPER, _hashed((least & UPPER) | in_order))[0]) & LOWER)
    return "".join(f"{s:08X}" for s in sketches)


@F.pandas_udf(StringType())
def _fingerprints(texts: pd.Series) -> pd.Series:
    return texts.map(text_fingerprint)


def fingerprint(text: Column) -> Column:
    """Each text's text_fingerprint, for use inside expressions. Null counts as empty; equal texts agree."""
    return _fingerprints(F.coalesce(text, F.lit("")))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _numbered_kmers(text: Column) -> Column:
    """An array with a 64-bit number for each occurrence of a k-mer: its hash and its place."""
    def words(found: Column) -> Column:
        apart = F.flatten(F.transform(found, lambda w: F.when(F.char_length(w) > LONG_WORD, F.split(w, "")).otherwise(F.array(w))))
        return (F.when(F.size(found) == 0, F.array(F.lit(""))).when(F.exists(found, lambda w: F.char_length(w) > LONG_WORD), apart)
                .otherwise(found))

    def kmers(hashes: Column) -> Column:
        return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)).bitwiseAND(F.lit(UPPER)))

    def placed(found: Column) -> Column:
        with_place = F.transform(found, lambda k, i: k.bitwiseOR(i))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), with_place).otherwise(_with(F.sort_array(with_place), numbered))

    def numbered(found: Column) -> Column:
        def run(start: Column, end: Column) -> Column:
            return F.transform(F.slice(found, start + 1, end - start), lambda k, number: F.when(number == 0, k).otherwise(
                F.xxhash64(F.shiftright(k, 32), number.cast("long")).bitwiseAND(F.lit(UPPER)).bitwiseOR(k.bitwiseAND(F.lit(LOWER)))))

        def by_runs(starts: Column) -> Column:
            return F.flatten(F.zip_with(starts, F.concat(F.slice(starts, F.lit(2), F.size(starts)), F.array(F.size(found))), run))

        return _with(F.filter(F.sequence(F.lit(0), F.size(found) - 1), lambda i: (i == 0) | (
            F.shiftright(F.get(found, i), 32) != F.shiftright(F.get(found, i - 1), 32))), by_runs)

    split = F.array_remove(F.split(text, SPACE), "")
    return _with(_with(F.transform(_with(split, words), lambda w: F.xxhash64(w)), kmers), placed)


def text_fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and fingerprint of ``texts``, which has a text column and one row per value of ``keys``.

    Each text lies in one task, so where ``texts`` is dealt by some of the keys, nothing is shuffled.
    """
    def in_pairs(found: Column) -> Column:
        """Two k-mers a row, which halves the updates of the aggregates; an odd one is paired with itself."""
        half = F.ceil(F.size(found) / 2).cast("int")
        return F.zip_with(F.slice(found, F.lit(1), half), F.slice(found, half + 1, half), lambda a, b: F.struct(a.alias("_a"), F.coalesce(b, a).alias("_b")))

    # Half of the sketches at a time: Spark compiles aggregates of up to 100 columns as a whole.
    kmers = texts.select(*keys, F.inline(_with(_numbered_kmers(F.col("text")), in_pairs))).select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("_half"))
    turn = F.when(F.col("_half") == 1, F.lit(TURN)).otherwise(F.lit(0).cast("long"))
    hashes = kmers.select(*keys, "_half", *[c for k in ("_a", "_b") for c in (
        F.col(k).bitwiseAND(F.lit(LOWER)).alias(f"{k}_at"), F.shiftright(k, 32).bitwiseXOR(turn).alias(k))]).select(
        *keys, "_half", "_a_at", "_b_at", *[F.xxhash64(F.col(k).bitwiseXOR(F.lit(seed))).alias(f"{k}{i}") for k in ("_a", "_b") for i, seed in enumerate(SEEDS)])
    ranks = [[rank(F.col(f"{k}{i}")).bitwiseOR(F.col(f"{k}_at")) for k in ("_a", "_b")] for i in range(len(SEEDS))
             for rank in (lambda h: h.bitwiseAND(F.lit(UPPER)), lambda h: F.shiftleft(h, 32))]
    picked = hashes.groupBy(*keys, "_half").agg(*[c for i, pair in enumerate(ranks) for c in (
        F.min(F.least(*pair)).alias(f"_least{i}"), F.max(F.greatest(*pair)).alias(f"_greatest{i}"))])

    def sketch(i: int) -> Column:
        least, greatest = F.col(f"_least{i}"), F.col(f"_greatest{i}")
        in_order = (least.bitwiseAND(F.lit(LOWER)) < greatest.bitwiseAND(F.lit(LOWER))).cast("long")
        pair = F.xxhash64(least.bitwiseAND(F.lit(UPPER)).bitwiseOR(in_order), greatest.bitwiseAND(F.lit(UPPER)))
        return F.lpad(F.hex(pair.bitwiseAND(F.lit(LOWER))), 8, "0")

    halves = picked.select(*keys, "_half", F.concat(*[sketch(i) for i in range(len(ranks))]).alias("_sketches"))
    second = F.lead("_sketches").over(Window.partitionBy(*keys).orderBy("_half"))
    return halves.select(*keys, "_half", F.concat("_sketches", second).alias("fingerprint")).where("_half = 0").drop("_half")


def likeness(one: Column, other: Column) -> Column:
    """Share of equal sketches of two fingerprints, 0 to 1."""
    same = F.filter(F.sequence(F.lit(0), F.lit(SKETCHES - 1)), lambda i: F.substr(one, i * 8 + 1, F.lit(8)) == F.substr(other, i * 8 + 1, F.lit(8)))
    return F.size(same) / F.lit(float(SKETCHES))


def with_next(rows: DataFrame) -> DataFrame:
    """``rows`` (doc_id, text) with the text of the row that follows by doc_id.

    Rows are dealt into ranges of doc_id and sorted within each; only the first
    row of each range is passed on to the range before, and the very first one
    follows the last. Nulls come first, and ties follow the text. Adds ``range``,
    ``place`` in the range, ``next`` and ``last``: whether the range ends here.
    """
    ranges = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = sorted(set(rows.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.1 / ranges)))
    above = F.size(F.filter(F.array(*[F.lit(int(b)) for b in bounds]), lambda b: b < F.col("doc_id"))) if bounds else F.lit(0)
    rows = rows.withColumn("range", F.when(F.col("doc_id").isNull(), 0).otherwise(above))
    # One row per range: its smallest id, then that row's text.
    least = rows.groupBy("range").agg(F.min(F.struct(F.col("doc_id").isNotNull(), "doc_id")).alias("least")).select(
        F.col("range").alias("_of"), F.col("least.doc_id").alias("_least"))
    # ``least`` has one row per range, so it goes to the texts and not they to it.
    heads = (rows.join(F.broadcast(least), (F.col("range") == F.col("_of")) & F.col("doc_id").eqNullSafe(F.col("_least")))
             .groupBy("range").agg(F.min("text").alias("text")))
    by_range = Window.orderBy("range")
    heads = heads.select("range", F.coalesce(F.lead("text").over(by_range), F.first("text").over(
        by_range.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("_head"))
    within = Window.partitionBy("range").orderBy(F.col("doc_id").asc_nulls_first(), "text")
    return (rows.withColumn("place", F.row_number().over(within)).withColumn("next", F.lead("text").over(within)).join(heads, "range")
            .withColumn("last", F.col("next").isNull()).withColumn("next", F.coalesce("next", "_head")).drop("_head"))


def edited_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprints of ``documents`` (doc_id, text), of an edited form of each, and their likeness.

    The edited text has its second half replaced by the start of the next
    document, as many characters as the half had, or all there are. Null texts
    count as empty.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    rows = with_next(rows).withColumn("edited", F.concat(F.substr("text", F.lit(1), n - half), F.substr("next", F.lit(1), half)))
    # A row's text, its edited form and, at the end of a range, the text that follows.
    texts = F.array("text", "edited", F.when(F.col("last"), F.col("next")))
    keys = ["range", "place", "form", "doc_id", "n_chars", "edited_sha256"]
    forms = rows.select("range", "place", "doc_id", n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                        F.posexplode(texts).alias("form", "text")).where("text is not null")
    in_turn = Window.partitionBy("range").orderBy("place", "form")
    found = text_fingerprints(forms, keys).select(
        "*", F.lead("fingerprint", 1).over(in_turn).alias("edited_fingerprint"), F.lead("fingerprint", 2).over(in_turn).alias("_next"))
    return found.where("form = 0").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("_next")).alias("near_next"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and a half-replaced form of it, with their likeness."""
    return edited_fingerprints(read_input(spark, folder, "documents"))
