"""Packing documents into fixed-length training windows by multiway differencing.

Each document is cut into pieces. Full windows stand alone; the pieces left
over are divided among windows with the Karmarkar-Karp largest differencing
method: partial partitions merge two at a time, the fullest windows of one
with the emptiest of the other, always taking the two most uneven ones. The
windows come out nearly equal. If the fullest one is over capacity, the number
of windows rises and the pieces are divided again.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.tokenizing import in_chunks, tokenizer
from reelhouse.session import read_input

WINDOW = 1024
#: Longest piece that shares a window. Several pieces per window leave little to even out.
PIECE = 256
#: Pieces divided at a time.
GROUP = 1500
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def difference(sizes: list[int], windows: int) -> list[list[int]]:
    """Divide items of these sizes among ``windows`` lists of item numbers with nearly equal sums."""
    # A partial partition lists its used windows as (sum, items), fullest first; the others are empty.
    heap = [(-s, i, [(s, [i])]) for i, s in enumerate(sizes)]
    heapq.heapify(heap)
    made = len(sizes)
    while len(heap) > 1:
        one, two = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        if len(one) < len(two):
            one, two = two, one
        free = windows - len(one)
        shared = max(0, len(two) - free)
        # The fullest windows of one side meet the emptiest of the other; unused windows are emptiest of all.
        alone = two[:len(two) - shared]
        rest = two[len(two) - shared:]
        kept = one[:len(one) - shared]
        merged = kept + alone + [(a + b, x + y) for (a, x), (b, y) in zip(one[len(one) - shared:], reversed(rest))]
        merged.sort(key=lambda w: -w[0])
        least = merged[-1][0] if len(merged) == windows else 0
        heapq.heappush(heap, (least - merged[0][0], made, merged))
        made += 1
    used = [items for _, items in heap[0][2]] if heap else []
    return used


def pack(sizes: list[int], capacity: int) -> list[list[int]]:
    """Windows of at most ``capacity`` for items no larger than it: as few as differencing can fill evenly."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        packed = difference(sizes, windows)
        over = max((sum(sizes[i] for i in w) for w in packed), default=0) - capacity
        if over <= 0:
            return packed
        # One more window lowers the mean by about capacity / windows.
        windows += max(1, over * windows // (2 * capacity))


def pack_documents(documents: DataFrame, tokenizer_path: str, end_id: int, window: int = WINDOW,
                   piece: int = PIECE, group: int = GROUP) -> DataFrame:
    """Where each piece of ``documents`` (doc_id, text) lies: one row per piece.

    A document is its token ids and ``end_id``; a null text counts as empty.
    Every id lies in exactly one piece. Each task packs its own rows ``group``
    pieces at a time, so nothing is shuffled and memory stays bounded.
    Sequence ids are unique: the task's number and a count within it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        waiting: list[tuple] = []
        end = np.array([end_id], "<u4")

        def rows(found: list[tuple]) -> pa.RecordBatch:
            names = [c.split()[0] for c in PIECES.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=names)

        def divide() -> list[tuple]:
            nonlocal sequence
            placed = []
            for items in pack([p[2] for p in waiting], window):
                offset = 0
                for i in items:
                    placed.append((*waiting[i], sequence, offset))
                    offset += waiting[i][2]
                sequence += 1
            waiting.clear()
            return placed

        for batch in batches:
            for ids, texts in in_chunks(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                out = []
                for doc, tokens in zip(ids, tokenizer(tokenizer_path).encode(texts)):
                    tokens = np.concatenate([tokens, end])
                    n, at = len(tokens), 0
                    while at < n:
                        length = window if n - at >= window else min(piece, n - at)
                        row = (doc, at, length, zlib.crc32(tokens[at:at + length]), n)
                        if length == window:
                            out.append((*row, sequence, 0))
                            sequence += 1
                        else:
                            waiting.append(row)
                            if len(waiting) == group:
                                out += divide()
                        at += length
                if out:
                    yield rows(out)
        if waiting:
            yield rows(divide())

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into windows of at most 1024 tokens; one row per piece."""
    return pack_documents(read_input(spark, folder, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=0)
