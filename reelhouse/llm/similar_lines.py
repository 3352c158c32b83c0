"""De-duplication of lines by an exact set-similarity join.

A line is the set of its words. With the words of every line in one order,
rarest first, two lines with a Jaccard similarity of 0.8 share a word among
their first few, so only those are joined. Bounds on length, on the words left
behind a shared one and on the bits in which two checksums differ rule out
nearly all other pairs; lines that pass are compared word by word. A line
that is like an earlier one goes.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.session import IterationStore, read_input

SIMILARITY = 0.8
#: Words fall into classes by so many bits of their hash; classes are ranked by how often their words occur.
CLASS_BITS = 16
CLASSES = 1 << CLASS_BITS
#: Sets of up to so many words have a checksum of 64 bits, larger ones of 256.
SHORT = 80
#: The bitmap of ids has so many bits, as a power of two: 4 MB.
FILTER_BITS = 25
#: Lines are made distinct, and prefixes joined, in so many turns.
LINE_TURNS, PREFIX_TURNS = 2, 4
#: Room for a dictionary of about a million words in Parquet files, where a line's words then take 20 bits each.
WORD_DICTIONARY = {"parquet.dictionary.page.size": str(8 << 20)}


def word_hashes(line: Column) -> Column:
    """The line's distinct words, lower-cased, as 64-bit hashes."""
    spaced = reduce(lambda text, space: F.replace(text, F.lit(space), F.lit(" ")), "\t\r\f\v", F.lower(line))
    return F.array_remove(F.array_distinct(F.transform(F.split(spaced, " "), lambda w: F.xxhash64(w))), F.xxhash64(F.lit("")))


def _class(hashed: Column) -> Column:
    return F.shiftrightunsigned(hashed, 64 - CLASS_BITS).cast("int")


def rarity_ranks(lines: DataFrame) -> Column:
    """An array with the rank of each class of words, 0 for the rarest, counted over the ``hashes`` of all ``lines``."""
    seen = dict(lines.select(F.explode("hashes").alias("h")).groupBy(_class(F.col("h")).alias("c")).agg(F.count(F.lit(1))).collect())
    order = sorted(range(CLASSES), key=lambda c: (seen.get(c, 0), c))
    rank = [0] * CLASSES
    for r, c in enumerate(order):
        rank[c] = r
    return F.split(F.lit(",".join(map(str, rank))), ",").cast("array<bigint>")


def rarest_first(hashes: Column, ranks: Column) -> Column:
    """A line's words as 64-bit numbers, rarest first: a word's hash with its class replaced by the class's rank."""
    def number(h: Column) -> Column:
        rest = 64 - CLASS_BITS
        ranked = F.shiftleft(F.get(ranks, _class(h)) - CLASSES // 2, rest).bitwiseOR(h.bitwiseAND(F.lit((1 << rest) - 1)))
        return F.coalesce(ranked, F.lit(0).cast("bigint"))  # never null, which lets Spark sort plain numbers

    return F.sort_array(F.transform(hashes, number))


def _checksum(sets: DataFrame) -> DataFrame:
    """Add bits b0 to b3, of which each word flips one, so that checksums differ in no more bits than their sets differ in words."""
    flip = "shiftleft(1L, cast(w & 63L as int))"
    one = f"aggregate(words, 0L, (bits, w) -> bits ^ {flip})"
    parts = [f"aggregate(words, 0L, (bits, w) -> if((w & 192L) = {64 * i}L, bits ^ {flip}, bits))" for i in range(4)]
    return sets.select("*", *[F.expr(f"if(size(words) > {SHORT}, {part}, {'0L' if i else one})").alias(f"b{i}") for i, part in enumerate(parts)])


def _differing_bits(a: str, b: str) -> Column:
    """Bits in which two checksums differ; next to a short one, the four parts of a long one count as laid over each other."""
    parts = [F.col(f"{a}.b{i}").bitwiseXOR(F.col(f"{b}.b{i}")) for i in range(4)]
    both_long = (F.col(f"{a}.n") > SHORT) & (F.col(f"{b}.n") > SHORT)
    return F.when(both_long, sum(map(F.bit_count, parts[1:]), F.bit_count(parts[0]))).otherwise(F.bit_count(reduce(Column.bitwiseXOR, parts)))


def _prefixes(sets: DataFrame) -> DataFrame:
    """A row for each of the rarest words of a set, of which similar sets share at least one."""
    n = F.size("words")
    first = n - F.ceil(n * SIMILARITY).cast("int") + 1
    return sets.select("*", n.alias("n"), F.posexplode(F.slice("words", 1, first)).alias("at", "word"))


def _may_match(a: str, b: str) -> Column:
    """For rows of two sets that share a word: bounds on length, on the words behind the shared one and on the checksums."""
    na, nb, pa, pb = (F.col(f"{s}.{c}") for c in ("n", "at") for s in (a, b))
    return ((F.col(f"{a}.word") == F.col(f"{b}.word")) & (na >= nb * SIMILARITY) & (nb >= na * SIMILARITY)
            & (F.least(pa, pb) + F.least(na - pa, nb - pb) >= (na + nb) * (SIMILARITY / (1 + SIMILARITY)) - 1e-6)
            & (_differing_bits(a, b) <= (na + nb) * ((1 - SIMILARITY) / (1 + SIMILARITY)) + 1e-6))


def _first_shared(a: str, b: str) -> Column:
    """As ``_may_match``, but only for the first word that two similar sets share: those before it count for neither."""
    na, nb, pa, pb = (F.col(f"{s}.{c}") for c in ("n", "at") for s in (a, b))
    return (F.least(na - pa, nb - pb) >= (na + nb) * (SIMILARITY / (1 + SIMILARITY)) - 1e-6) & _may_match(a, b)


def _narrowed(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``rows`` whose ``id`` is among ``ids``, and few others.

    The ids' hashes set bits of a bitmap whose size is fixed, however many there
    are. So few of many wide rows reach the shuffle of a join with ``ids``.
    """
    hashed = F.shiftrightunsigned(F.xxhash64("id"), 64 - FILTER_BITS)
    bucket, place = F.bitmap_bucket_number(hashed), F.bitmap_bit_position(hashed)
    bitmap = ids.groupBy(bucket.alias("bucket")).agg(F.bitmap_construct_agg(place).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(place, 3).cast("int") + 1, 1)), 16, 10).cast("int")
    is_set = F.getbit(byte, place.bitwiseAND(F.lit(7)).cast("int")) == 1
    return rows.join(F.broadcast(bitmap), bucket == F.col("bucket")).where(is_set).select(rows.columns)


def _in_turns(rows: DataFrame, key: str, turns: int, work: Callable[[DataFrame, int], DataFrame]) -> DataFrame:
    """What ``work`` makes of the rows, given a part of the keys at a time: only one part's shuffle files take disk at once."""
    return reduce(DataFrame.unionByName, [work(rows.where(F.pmod(key, F.lit(turns)) == turn), turn) for turn in range(turns)])


def _similar(a: str, b: str) -> Column:
    """Whether two sets have a Jaccard similarity of at least SIMILARITY, word by word."""
    x, y = F.col(f"{a}.words"), F.col(f"{b}.words")
    shared = F.size(F.array_intersect(x, y))
    return shared >= (F.size(x) + F.size(y) - shared) * SIMILARITY - 1e-6


def _with_earlier_match(sets: DataFrame, store: IterationStore) -> DataFrame:
    """Ids of the ``sets`` (id, first, words and checksum) that are similar to one with a lesser ``first``.

    Most of them are similar to the earliest set with one of their rare words,
    which takes no more pairs than words. For the others, all earlier sets that
    may match are compared; only these sets travel with each of their words.
    """
    index = _prefixes(sets).drop("words")
    earliest = index.groupBy("word").agg(F.min(F.struct("first", *[c for c in index.columns if c not in ("first", "word")])).alias("e")).select("word", "e.*")
    later = _may_match("a", "b") & (F.col("b.first") < F.col("a.first"))
    pairs = index.alias("a").join(earliest.alias("b"), later).select(F.col("a.id").alias("id"), F.col("b.id").alias("earlier")).distinct()
    words = sets.select("id", "words")
    found = store.keep(pairs.alias("p").join(words.alias("a"), F.col("p.id") == F.col("a.id")).join(words.alias("b"), F.col("p.earlier") == F.col("b.id"))
                       .where(_similar("a", "b")).select("p.id").distinct())

    later = _first_shared("a", "b") & (F.col("b.first") < F.col("a.first"))
    late = store.keep(index.join(found, "id", "left_anti").alias("a").join(index.alias("b"), later, "left_semi").select("id").distinct())
    early = store.keep(index.alias("b").join(index.join(late, "id").alias("a"), later, "left_semi").select("id").distinct())
    others = (_prefixes(sets.join(late, "id")).alias("a").join(_prefixes(sets.join(early, "id")).alias("b"), later & _similar("a", "b"), "left_semi")
              .select("id").distinct())
    return store.keep(found.unionByName(others))


def similar_lines(documents: DataFrame) -> DataFrame:
    """Lines of ``documents`` (doc_id, text) that go: doc_id, line_no (from 0) and like ("same" or "similar").

    Lines rank by doc_id (null first), then by place. "same" lines have the
    text of an earlier line; "similar" ones share at least 0.8 of all words of
    both with one. Blank lines always stay, and null texts have none. In
    repeated rows the second row's lines count as copies of the first one's.
    """
    spark = documents.sparkSession
    store = IterationStore(spark, "similar-lines")
    key = [F.xxhash64(F.lit(s), "line").alias(f"h{s}") for s in (1, 2)]
    place = F.struct("doc_id", "line_no")
    lines = (documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")).where(F.col("line").rlike(r"\S"))
             .select("doc_id", "line_no", "line", *key))

    def distinct_lines(some: DataFrame, turn: int) -> DataFrame:
        found = some.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("copies"), F.first("line").alias("line"))
        number = F.monotonically_increasing_id() * LINE_TURNS + turn
        return store.keep(found.select("h1", "h2", "first", "copies", number.alias("id"), word_hashes(F.col("line")).alias("hashes")), **WORD_DICTIONARY)

    def with_partner(some: DataFrame, _: int) -> DataFrame:
        partner = _first_shared("a", "b") & (F.col("a.id") != F.col("b.id"))
        return store.keep(some.alias("a").join(some.alias("b"), partner, "left_semi").select("id").distinct())

    distinct = _in_turns(lines, "h1", LINE_TURNS, distinct_lines)
    words = rarest_first(F.col("hashes"), rarity_ranks(distinct)).alias("words")
    index = store.keep(_prefixes(_checksum(distinct.select("id", words))).drop("words"))
    near = store.keep(_in_turns(index, "word", PREFIX_TURNS, with_partner).distinct())
    # The few that may have a partner are compared in full.
    similar = _with_earlier_match(store.keep(_checksum(_narrowed(distinct, near).join(near, "id").select("id", "first", words)), **WORD_DICTIONARY), store)
    first_goes = distinct.join(similar, "id").select("first.doc_id", "first.line_no", F.lit("similar").alias("like"))
    copies = (lines.select("doc_id", "line_no", "h1", "h2").join(distinct.where("copies > 1").select("h1", "h2", "first"), ["h1", "h2"])
              .where(place != F.col("first")).select("doc_id", "line_no", F.lit("same").alias("like")))
    return first_goes.unionByName(copies)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all documents that an earlier line makes redundant."""
    return similar_lines(read_input(spark, folder, "documents"))
