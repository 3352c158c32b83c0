"""Removal of passages that many documents share, by hashing short runs of their words.

Texts are cut into units at line ends, after sentences and after words that
their own hash selects, so that a passage is cut alike wherever it begins.
Units are normalised and their digests grouped over the whole corpus. The
earliest occurrence of a unit stays. Elsewhere a run of repeated units goes once
it has PASSAGE words, so that short phrases which recur by chance stay. A line
that recurs as a whole goes from LINE words on.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.tokenizing import in_chunks
from reelhouse.session import IterationStore, read_input

#: Words in a row that must be repeated before they are removed.
PASSAGE = 25
#: Words of a line that is removed by itself when all of it is repeated.
LINE = 8
#: Words that a unit is known by at least. Shorter runs recur by chance, so the words before a unit count too.
KNOWN_BY = 12
#: One in so many words ends a unit by its hash.
SPACING = 8
#: A digest with more than one in so many of all repeated occurrences is frequent; there are fewer than this many.
FREQUENT = 1000
#: Numbers of lines start here, those of units at 0.
LINES = 1 << 30
WORD = re.compile(r"\S+")


@lru_cache(1 << 17)
def closes(word: str) -> bool:
    """Whether a unit ends after ``word``, wherever it stands."""
    return word[-1] in ".!?" or xxhash.xxh3_64_intdigest(word) % SPACING == 0


def units(text: str, line_floor: int = LINE) -> tuple[list[str], list[tuple[int, int]], list[tuple[int, int]]]:
    """The normalised words, and (first word, word behind) of each unit and of each line with ``line_floor`` words."""
    words, ends, lines = [], [0], []
    for line in text.lower().split("\n"):
        start, new = len(words), line.split()
        words += new
        ends += [i for i, w in enumerate(new, start + 1) if closes(w)]
        if ends[-1] < len(words):
            ends.append(len(words))
        if len(new) >= line_floor:
            lines.append((start, len(words)))
    return words, list(zip(ends, ends[1:])), lines


def version(text: str) -> int:
    return zlib.crc32(text.encode("utf-8", "surrogatepass"))


def digests(text: str, line_floor: int = LINE) -> list[tuple[int, int]]:
    """Number and hash of each unit, led by the words before it if it has fewer than KNOWN_BY, and of each line."""
    words, found, lines = units(text, line_floor)
    return [*((n, xxhash.xxh3_64_intdigest(" ".join(words[min(a, max(0, b - KNOWN_BY)):b]))) for n, (a, b) in enumerate(found)),
            *((n, xxhash.xxh3_64_intdigest("\n" + " ".join(words[a:b]))) for n, (a, b) in enumerate(lines, LINES))]


def repeated_spans(text: str, repeated: list[int], passage: int = PASSAGE, line_floor: int = LINE) -> list[tuple[int, int]]:
    """(start, end) in characters of what goes, given the numbers of repeated units and lines; white space behind it goes too."""
    words, found, lines = units(text, line_floor)
    runs: list[list[int]] = []
    for n in sorted(n for n in repeated if n < LINES):
        a, b = found[n]
        if runs and runs[-1][1] == a:
            runs[-1][1] = b
            continue
        known = min(a, max(0, b - KNOWN_BY))
        # The words before a unit are repeated with it, unless the earlier occurrence is these words themselves.
        if not any(words[known - p:b - p] == words[known:b] for p in range(1, min(known, b - known - 1) + 1)):
            a = known
        if runs and runs[-1][1] >= a:
            runs[-1][1] = b
        else:
            runs.append([a, b])
    gone: list[list[int]] = []
    for a, b in sorted([*(r for r in runs if r[1] - r[0] >= passage), *(list(lines[n - LINES]) for n in repeated if n >= LINES)]):
        if gone and gone[-1][1] >= a:
            gone[-1][1] = max(gone[-1][1], b)
        else:
            gone.append([a, b])
    starts = [m.start() for m in WORD.finditer(text)] if gone else []
    return [(starts[a] if a else 0, starts[b] if b < len(starts) else len(text)) for a, b in gone]


def _unit_rows(batches: Iterator[pa.RecordBatch], line_floor: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, texts in in_chunks(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            digest, doc, text_version, number = [], [], [], []
            for i, t in zip(ids, texts):
                found = digests(t, line_floor)
                digest += [d for _, d in found]
                doc += [i] * len(found)
                text_version += [version(t)] * len(found)
                number += [n for n, _ in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array(digest, np.uint64).view(np.int64)), pa.array(doc, pa.int64()), pa.array(text_version, pa.int64()), pa.array(number, pa.int32())],
                names=["digest", "doc_id", "version", "unit"])


def _cut(batches: Iterator[pa.RecordBatch], passage: int, line_floor: int) -> Iterator[pa.RecordBatch]:
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        texts, removed = [], []
        for t, repeated in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            gone = repeated_spans(t, repeated, passage, line_floor) if repeated else []
            edges = [0, *(x for s in gone for x in s), len(t)]
            texts.append("".join(t[a:b] for a, b in zip(edges[::2], edges[1::2])))
            removed.append([{"start": a, "end": b} for a, b in gone])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(removed, span)],
                                         names=["doc_id", "text", "removed"])


def remove_repeated_passages(documents: DataFrame, passage: int = PASSAGE, line_floor: int = LINE) -> DataFrame:
    """``documents`` (doc_id, text) as doc_id, text without repeated passages, and ``removed``.

    ``removed`` lists (start, end) of each passage in characters of the
    original text. Occurrences rank by doc_id (null first), then by place.
    Null texts count as empty. Repeated rows are one document and share their
    result; different texts with one id are told apart by their checksum.
    Repeated words go in runs of at least ``passage``, and whole repeated lines
    from ``line_floor`` words on; with 1 for both, every repeated unit goes.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    found = rows.mapInArrow(lambda batches: _unit_rows(batches, line_floor), "digest long, doc_id long, version long, unit int")
    place = F.struct("doc_id", "version", "unit")
    first = found.groupBy("digest").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    first = IterationStore(documents.sparkSession, "passages").keep(first)
    total = first.agg(F.sum("n")).first()[0] or 0
    # Occurrences of frequent digests are judged where they are. They then travel under keys of their own, not all to one task,
    # marked by a negative number.
    frequent = F.broadcast(first.where(F.col("n") > total / FREQUENT).select(F.col("digest").alias("_frequent"), F.col("first").alias("_first")))
    spread = found.join(frequent, F.col("digest") == F.col("_frequent"), "left").where(F.col("_first").isNull() | (place != F.col("_first"))).select(
        F.when(F.col("_first").isNull(), F.col("digest")).otherwise(F.xxhash64("doc_id", "version", "unit")).alias("digest"),
        "doc_id", "version", F.when(F.col("_first").isNull(), F.col("unit")).otherwise(-1 - F.col("unit")).alias("unit"))
    later = (spread.join(first.select("digest", "first"), "digest", "left").where((F.col("unit") < 0) | (place != F.col("first")))
             .groupBy(F.col("doc_id").alias("_doc"), "version")
             .agg(F.collect_set(F.when(F.col("unit") < 0, -1 - F.col("unit")).otherwise(F.col("unit"))).alias("units")))
    marked = rows.withColumn("_version", F.crc32(F.col("text").cast("binary"))).join(
        later, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("_version") == F.col("version")), "left")
    return marked.select("doc_id", "text", "units").mapInArrow(
        lambda batches: _cut(batches, passage, line_floor), "doc_id long, text string, removed array<struct<start: long, end: long>>")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one holds, and where they were."""
    return remove_repeated_passages(read_input(spark, folder, "documents"))
