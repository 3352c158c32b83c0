"""Token-id files: a corpus as Simple-8b coded binary shards in document order.

A shard holds, all little-endian: the magic bytes, four 64-bit counts
(documents, ids, blocks, words), the documents' ids with one flag byte each
(0: the id is null), their token counts, the first word of every block, and
the words. Any block can be decoded alone, and a range of them at once.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import simple8b
from reelhouse.llm.tokenizing import in_chunks, tokenizer
from reelhouse.session import new_run_dir, read_input

MAGIC = b"S8BTOK01"
#: Ids in a shard before the next one starts; a longer document makes its shard longer.
SHARD_IDS = 8_000_000
SHARD_ROWS = "part int, shard int, path string, first_id long, n_ids long"


def _storage(path: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(path)


def write_shard(path: str, doc_ids: list[int | None], tokens: list[np.ndarray]) -> int:
    """Write one shard under a name of its own, then move it into place; a repeated task replaces it whole."""
    ids = np.concatenate(tokens) if tokens else np.zeros(0, "<u4")
    words, offsets = simple8b.encode(ids)
    storage, target = _storage(path)
    unfinished = f"{target}.{uuid.uuid4().hex}"
    with storage.open_output_stream(unfinished) as out:
        out.write(MAGIC)
        out.write(np.array([len(doc_ids), len(ids), len(offsets) - 1, len(words)], "<i8").tobytes())
        out.write(np.array([d or 0 for d in doc_ids], "<i8").tobytes())
        out.write(bytes(d is not None for d in doc_ids))
        for a in (np.array([len(t) for t in tokens], "<i8"), offsets.astype("<i8"), words.astype("<u8")):
            out.write(a.tobytes())
    storage.move(unfinished, target)
    return len(ids)


def read_shard(path: str) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """(document ids, tokens per document, all ids in a row) of one shard."""
    storage, source = _storage(path)
    with storage.open_input_stream(source) as f:
        data = f.read()
    if data[:8] != MAGIC:
        raise ValueError(f"{path} is no token file")
    docs, n, blocks, words = np.frombuffer(data, "<i8", 4, 8).tolist()
    at = 40
    doc_ids = np.frombuffer(data, "<i8", docs, at).tolist()
    known = data[at + 8 * docs:at + 9 * docs]
    at += 9 * docs
    lengths = np.frombuffer(data, "<i8", docs, at)
    offsets = np.frombuffer(data, "<i8", blocks + 1, at + 8 * docs)
    packed = np.frombuffer(data, "<u8", words, at + 8 * (docs + blocks + 1))
    ids = simple8b.decode(packed, offsets, n)
    return [d if k else None for d, k in zip(doc_ids, known)], lengths, ids


def write_token_files(documents: DataFrame, folder: str, tokenizer_path: str, end_id: int,
                      shard_ids: int = SHARD_IDS) -> DataFrame:
    """Tokenise ``documents`` (doc_id, text) into shards under ``folder``; returns the shard list.

    Shards ascend by doc_id: rows are range-partitioned, so each task writes
    one stretch of ids. Each document ends with ``end_id``. Null texts count
    as empty; null ids come first; repeated ids stay, in text order. The list
    has (part, shard, path, first_id, n_ids), where first_id counts all ids
    before the shard. It is stored beside the shards.
    """
    spark = documents.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard, written = TaskContext.get().partitionId(), 0, 0
        held_ids, held, size = [], [], 0

        def flush() -> pa.RecordBatch:
            path = f"{folder}/part-{part:06d}-{shard:05d}.s8b"
            n = write_shard(path, held_ids, held)
            return pa.RecordBatch.from_pylist(
                [{"part": part, "shard": shard, "path": path, "first_id": written, "n_ids": n}],
                schema=pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("path", pa.string()),
                                  ("first_id", pa.int64()), ("n_ids", pa.int64())]))

        end = np.array([end_id], "<u4")
        for batch in batches:
            for ids, texts in in_chunks(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for doc, tokens in zip(ids, tokenizer(tokenizer_path).encode(texts)):
                    held_ids.append(doc)
                    held.append(np.concatenate([tokens, end]))
                    size += len(tokens) + 1
                    if size >= shard_ids:
                        yield flush()
                        shard, written, held_ids, held, size = shard + 1, written + size, [], [], 0
        if held:
            yield flush()

    rows = (documents.select(F.col("doc_id").cast("long"), "text")
            .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text"))
    rows.mapInArrow(write, SHARD_ROWS).write.parquet(f"{folder}/shards")
    shards = spark.read.parquet(f"{folder}/shards")
    # One number per partition gives every partition its first id.
    sizes = sorted((r[0], r[1]) for r in shards.groupBy("part").agg(F.sum("n_ids")).collect())
    starts = dict(zip((p for p, _ in sizes), accumulate((n for _, n in sizes), initial=0)))
    if not starts:
        return shards
    base = F.create_map(*[F.lit(x) for pair in starts.items() for x in pair])
    return shards.withColumn("first_id", F.col("first_id") + base[F.col("part")])


def read_token_files(shards: DataFrame) -> DataFrame:
    """Per document of the listed shards: doc_id, start (ids before it), n_tokens and the crc32 of its ids."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first in zip(*(batch.column(i).to_pylist() for i in (0, 1))):
                doc_ids, lengths, ids = read_shard(path)
                ids, ends = ids.astype("<u4"), np.cumsum(lengths)
                starts = ends - lengths
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(starts + first), pa.array(lengths), pa.array(crc, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    # A shard is one row but megabytes of work: spread the list over all tasks.
    spread = shards.select("path", "first_id").repartition(
        int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions")), "path")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and report each document as read back from them."""
    shards = write_token_files(read_input(spark, folder, "documents"), new_run_dir(spark, "token-files"),
                               os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)
    return read_token_files(shards)
