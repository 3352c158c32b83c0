"""Near-duplicate texts: a Jaccard join on word shingles by chosen paths.

Each text is a set of five-word shingles. Sets that sampled tokens in common
share a path: from a common root, every set follows the branches of a few of
its sampled tokens, so similar sets stay together on some branch while others
part. Buckets that are small are compared in full; larger ones are split again
on further tokens. Several runs with other roots find what one has missed.

Two sets of similarity s meet in a run unless all branches part them. With two
branches a node that chance is 1 - (1 - s x)^2, where x is the same for the level
below: at least 0.93 for s = 0.8 at any depth. Four runs miss about 2 in 100,000.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.spans import mix, shingle_hashes
from reelhouse.llm.tokenizing import in_chunks
from reelhouse.operators.graph import linked_components
from reelhouse.session import IterationStore, read_input

WORDS = 5
SIMILARITY = 0.8
#: Tokens sampled per set, as minima under so many hash functions.
SAMPLED = 64
BRANCHES = 2
RUNS = 4
#: Sets compared in one block. A bucket above this size is split again.
BLOCK = 512
#: Splits of a bucket. Sets still together after these are alike, and are compared block by block.
DEPTH = 2
#: Sampled agreement from which two sets are compared exactly: five standard errors below the similarity.
LIKELY = 0.55

#: Characters that a task describes at a time.
CHARS = 500_000
#: Let Spark drop rows by a Bloom filter of bounded size before it shuffles them for a join.
PREFILTER = {
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1g",
}

_MULTIPLIERS = mix(np.arange(1, SAMPLED + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """Each text's distinct shingle hashes in ascending order."""
    hashes, counts = shingle_hashes(texts, WORDS)
    return [np.unique(s) for s in np.split(hashes, np.cumsum(counts)[:-1])] if len(texts) else []


def set_id(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def sample_tokens(sets: list[np.ndarray]) -> np.ndarray:
    """SAMPLED tokens per set (rows), 32 bits each; an empty set has zeros."""
    out = np.zeros((len(sets), SAMPLED), np.uint32)
    full = [i for i, s in enumerate(sets) if len(s)]
    if full:
        tokens = np.concatenate([sets[i] for i in full])
        starts = np.cumsum([0, *(len(sets[i]) for i in full[:-1])])
        for j, m in enumerate(_MULTIPLIERS):
            out[full, j] = np.minimum.reduceat((tokens * m) >> np.uint64(32), starts)
    return out


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, texts in in_chunks(batch.column(0).to_pylist(), batch.column(1).to_pylist(), CHARS):
            sets = shingle_sets(texts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array([set_id(s) for s in sets], pa.binary()),
                 pa.array([r.tobytes() for r in sample_tokens(sets)], pa.binary())], names=["doc_id", "node", "sampled"])


def _branch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(path, node, sampled) -> the paths one level down, BRANCHES for each row."""
    for batch in batches:
        path = batch.column(0).to_numpy(zero_copy_only=False).astype(np.uint64)
        tokens = np.frombuffer(b"".join(batch.column(2).to_pylist()), "<u4").reshape(-1, SAMPLED)
        rows = np.arange(len(path))
        for b in range(BRANCHES):
            # The path alone says which token comes next, the same for all sets in the bucket.
            which = mix(path + np.uint64(b + 1)) % np.uint64(SAMPLED // BRANCHES) + np.uint64(b * SAMPLED // BRANCHES)
            token = tokens[rows, which.astype(np.int64)].astype(np.uint64)
            below = mix(mix(path ^ (which << np.uint64(40))) + token)
            yield pa.RecordBatch.from_arrays([pa.array(below.view(np.int64)), batch.column(1)], names=["path", "node"])


def _in_blocks(members: DataFrame, group: str) -> DataFrame:
    """``members`` (group, node, n) dealt to tasks of two blocks each, so that every pair of members meets in one.

    Adds ``task``, ``block`` and ``own``: whether pairs inside the block are
    this task's to compare. A group of n members has n / BLOCK blocks.
    """
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    return (members.withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("task", F.xxhash64(group, F.least("block", "other"), F.greatest("block", "other")))
            .drop("other", "n"))


def _per_task(compare: Callable[[list[tuple]], list[tuple]], schema: pa.Schema) -> Callable:
    """Run ``compare`` on the rows of each task; rows arrive sorted by their first column."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            out: list[tuple] = []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if held and held[0][0] != row[0]:
                    out += compare(held)
                    held = []
                held.append(row)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), schema.types)], schema=schema)
        if held and (out := compare(held)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), schema.types)], schema=schema)
    return run


def _hang(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row that links lead to."""
    label = np.arange(len(linked))
    reach = linked | np.eye(len(linked), dtype=bool)
    while True:
        low = np.where(reach, label, len(label)).min(1)
        if (low == label).all():
            return label
        label = low


def _likely_links(rows: list[tuple]) -> list[tuple]:
    """(task, node, sampled, block) of one task -> a few links that keep likely partners connected."""
    if len(rows) < 2:
        return []
    tokens = np.frombuffer(b"".join(r[2] for r in rows), "<u4").reshape(-1, SAMPLED)
    if len(rows) == 2:
        return [(rows[0][1], rows[1][1])] if (tokens[0] == tokens[1]).mean() >= LIKELY else []
    same = np.zeros((len(rows), len(rows)), np.int16)
    for j in range(SAMPLED):
        same += tokens[:, j, None] == tokens[None, :, j]
    return _new_links(rows, same >= LIKELY * SAMPLED)


def _new_links(rows: list[tuple], near: np.ndarray) -> list[tuple]:
    """Links that join what is connected. Between two blocks one link joins what each block's own task has joined."""
    block = np.array([r[3] for r in rows])
    top = np.arange(len(rows))
    if len(set(block.tolist())) > 1:
        top = _hang(near & (block[:, None] == block[None, :]))
    return [(rows[i][1], rows[r][1]) for i, r in enumerate(_hang(near)) if i != r and top[i] == i]


def _exact_links(rows: list[tuple]) -> list[tuple]:
    """(task, node, block, copies, shingles) of one task -> per node its partners' copies, and a link that connects them."""
    if len(rows) < 2 and rows[0][3] < 2:
        return []
    sets = [np.frombuffer(r[4], "<u8") for r in rows]
    size, block = np.array([len(s) for s in sets]), np.array([r[2] for r in rows])
    if len(rows) == 2:
        shared = np.array([[size[0], n := len(np.intersect1d(*sets, assume_unique=True))], [n, size[1]]], np.float32)
    else:
        _, token, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(len(rows)), size)
        # Tokens of a single set can't be shared. The others get columns of their own, a few thousand at a time.
        column = np.cumsum(seen > 1) - 1
        common = seen[token] > 1
        token, owner = column[token[common]], owner[common]
        order = np.argsort(token, kind="stable")
        token, owner = token[order], owner[order]
        shared = np.zeros((len(rows), len(rows)), np.float32)
        for start in range(0, int((seen > 1).sum()), 4096):
            a, b = np.searchsorted(token, (start, start + 4096))
            has = np.zeros((len(rows), 4096), np.float32)
            has[owner[a:b], token[a:b] - start] = 1
            shared += has @ has.T
        np.fill_diagonal(shared, size)
    near = shared >= SIMILARITY * (size[:, None] + size[None, :] - shared) - 1e-4
    np.fill_diagonal(near, False)
    hang = _hang(near)
    if len(set(block)) > 1:
        near &= block[:, None] != block[None, :]  # pairs within a block are counted in its own task
    partners = near @ np.array([r[3] for r in rows], np.int64)
    return [(r[1], int(p), rows[h][1]) for r, p, h in zip(rows, partners, hang) if p or rows[h][1] != r[1]]


def _prefiltered(store: IterationStore, df: DataFrame) -> DataFrame:
    """Keep ``df``, computed with PREFILTER on."""
    conf = store.spark.conf
    before = {k: conf.get(k) for k in PREFILTER}
    try:
        for k, v in PREFILTER.items():
            conf.set(k, v)
        return store.keep(df)
    finally:
        for k, v in before.items():
            conf.set(k, v)


def near_duplicates(documents: DataFrame, runs: int = RUNS) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): doc_id, class_id and n_links.

    n_links counts the other documents whose shingle sets have a Jaccard
    similarity of at least 0.8 to its own, copies included. class_id is the
    smallest doc_id that links lead to. Texts of fewer than five words are one
    shingle; texts without words are equal to each other. Links are counted
    exactly, but for pairs that no run brings together (see above).
    """
    spark = documents.sparkSession
    store = IterationStore(spark, "near-duplicates")
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    described = store.keep(documents.mapInArrow(_describe, "doc_id long, node binary, sampled binary"))
    sets = store.keep(described.groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"), F.first("sampled").alias("sampled")))

    roots = F.explode(F.array(*[F.xxhash64(F.lit(r)) for r in range(runs)]))
    at, found = sets.select(roots.alias("path"), "node", "sampled"), []
    for depth in range(DEPTH):
        below = at.mapInArrow(_branch, "path long, node binary")
        below = below.join(below.groupBy("path").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "path")
        below = store.keep(below)
        last = depth == DEPTH - 1
        found.append(below if last else below.where(F.col("n") <= BLOCK))
        large = below.where(F.col("n") > BLOCK)
        if last or large.isEmpty():
            break
        at = large.join(sets.select("node", "sampled"), "node").select("path", "node", "sampled")
    buckets = found[0]
    for more in found[1:]:
        buckets = buckets.unionByName(more)

    pair = pa.schema([("a", pa.binary()), ("b", pa.binary())])
    likely = (_in_blocks(buckets, "path").join(sets.select("node", "sampled"), "node").select("task", "node", "sampled", "block")
              .repartition("task").sortWithinPartitions("task", "node")
              .mapInArrow(_per_task(_likely_links, pair), "a binary, b binary"))
    groups = linked_components(store.keep(likely.distinct()))
    members = store.keep(groups.join(groups.groupBy("component").agg(F.count(F.lit(1)).alias("n")), "component")
                         .join(sets.select("node", "doc_id", "copies"), "node"))

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in in_chunks(range(batch.num_rows), batch.column(0).to_pylist(), CHARS):
                sets = shingle_sets(texts)
                yield pa.RecordBatch.from_arrays([pa.array([set_id(s) for s in sets], pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary())],
                                                 names=["node", "shingles"])

    # Few documents have a likely partner. Plain equality lets Spark drop the others before the shuffle; null ids equal nothing.
    texts = documents.join(members.where("n > 1").select("doc_id"), "doc_id", "left_semi").unionByName(documents.where("doc_id is null"))
    whole = texts.select("text").mapInArrow(shingles, "node binary, shingles binary").dropDuplicates(["node"])
    counted = pa.schema([("node", pa.binary()), ("links", pa.int64()), ("b", pa.binary())])
    links = _prefiltered(
        store, _in_blocks(members.select("component", "node", "copies", "n"), "component").join(whole, "node")
        .select("task", "node", "block", "copies", "shingles").repartition("task").sortWithinPartitions("task", "node")
        .mapInArrow(_per_task(_exact_links, counted), "node binary, links long, b binary"))
    classes = linked_components(links.select(F.col("node").alias("a"), "b"))
    per_set = (sets.select("node", "doc_id", "copies").join(classes, "node", "left")
               .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    first = per_set.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    per_set = per_set.join(first, "component").select(
        "node", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return described.select("doc_id", "node").join(per_set, "node").select("doc_id", "class_id", "n_links")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of near-duplicates and its number of links to others."""
    return near_duplicates(read_input(spark, folder, "documents"))
