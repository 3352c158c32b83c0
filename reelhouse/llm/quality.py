"""Text quality by the votes of labelled neighbours in a latent-semantic space.

Texts become counts of terms: short patterns of letters, digits and signs,
words, and words that repeat the one before. Weighted by rarity over all documents and
reduced to a few latent dimensions, labelled texts are broadcast, and every
document is compared with each of them in blocks of exact cosine products. The
nearest ones vote for their label with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.spans import mix, shingle_hashes
from reelhouse.llm.tokenizing import in_chunks
from reelhouse.session import read_input

TERMS = 2048
LATENT = 48
NEIGHBOURS = 25
#: Labelled texts that the model keeps, picked by a hash of their id. Bounds the model and its broadcast.
MAX_LABELLED = 4096
#: Lowest score of a text that counts as good.
GOOD = 0.3

#: Terms that stand for patterns; term 0 counts repeated words, and the others are hashed words.
PATTERNS = 1024
#: Weight of a text's words beside its patterns.
WORDS = 0.5
#: Characters that a task scores at a time.
CHARS = 500_000

# Classes of bytes: letters of either case, digits, white space; a sign is its own class.
_CLASS = np.arange(256, dtype=np.uint64)
_CLASS[[*range(97, 123), *range(128, 256)]] = 1
_CLASS[65:91] = 2
_CLASS[48:58] = 3
_CLASS[[9, 10, 11, 12, 13, 32]] = 4
#: Marks either end of a text. No text in UTF-8 has this byte.
_BORDER = 254


def term_counts(texts: Sequence[str | None]) -> np.ndarray:
    """Counts per text (rows) and term (columns), each from its own text alone. An empty text has the terms of its two ends."""
    n, end = len(texts), bytes([_BORDER])
    whole = [end + (t or "").encode("utf-8", "surrogatepass") + end for t in texts]
    data = np.frombuffer(b"".join(whole), np.uint8)
    text = np.repeat(np.arange(n), list(map(len, whole)))
    kind = _CLASS[data]
    kind[data == _BORDER] = _BORDER
    # A run of one class counts once, but for signs, whose number tells shouting from a sentence's end.
    keep = np.concatenate([[True], (kind[1:] != kind[:-1]) | (kind[1:] > 4) | (text[1:] != text[:-1])])
    text, kind = text[keep], kind[keep]
    pad, owner = np.concatenate([kind, np.zeros(3, np.uint64)]), np.concatenate([text, np.full(3, -1)])
    grams = sum(np.where(owner[j:j + len(kind)] == text, pad[j:j + len(kind)] << np.uint64(8 * j), np.uint64(0)) for j in range(4))
    counts = np.bincount(text * TERMS + (mix(grams + np.uint64(1)) % np.uint64(PATTERNS - 1)).astype(np.int64) + 1, minlength=n * TERMS)
    words, per_text = shingle_hashes(texts, 1)
    owner = np.repeat(np.arange(n), per_text)
    counts += np.bincount(owner * TERMS + PATTERNS + (words % np.uint64(TERMS - PATTERNS)).astype(np.int64), minlength=n * TERMS)
    counts = counts.reshape(n, TERMS)
    again = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    counts[:, 0] = np.bincount(owner[1:][again], minlength=n)
    return counts


def _in_parts(texts: Sequence[str | None]) -> Iterator[list[str | None]]:
    """Texts in order, a bounded number of texts and characters at a time (a longer text comes alone)."""
    for i in range(0, len(texts), 512):
        part = texts[i:i + 512]
        yield from (chunk for _, chunk in in_chunks(part, part, CHARS))


def leading_axes(products: np.ndarray, n: int) -> np.ndarray:
    """About the first ``n`` eigenvectors of a symmetric matrix, by subspace iteration, which needs little memory beside it."""
    axes = np.linalg.qr(np.random.default_rng(0).normal(size=(len(products), 2 * n)).astype(np.float32))[0]
    for _ in range(40):
        axes = np.linalg.qr(products @ axes)[0]
    _, turned = np.linalg.eigh(axes.T @ products @ axes)
    return np.ascontiguousarray((axes @ turned)[:, ::-1][:, :n])


@dataclass
class NeighbourModel:
    rarity: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, counts: Sequence[np.ndarray], labels: np.ndarray, rarity: np.ndarray) -> NeighbourModel:
        """Learn from the counts of labelled texts, given in parts so that few are unfolded at a time."""
        products = np.zeros((TERMS, TERMS), np.float32)
        for part in counts:
            weighted = cls._weighted(part, rarity)
            products += weighted.T @ weighted
        model = cls(rarity, leading_axes(products, LATENT), np.zeros((0, LATENT), np.float32), labels)
        model.vectors = np.concatenate([model.vectors, *map(model.latent, counts)])
        return model

    @staticmethod
    def _weighted(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
        """Patterns with length one and words with length WORDS, whatever their numbers."""
        x = np.log1p(counts).astype(np.float32) * rarity
        for part, length in ((x[:, :PATTERNS], 1), (x[:, PATTERNS:], WORDS)):
            part *= length / np.maximum(np.linalg.norm(part, axis=1, keepdims=True), 1e-9)
        return x

    def latent(self, counts: np.ndarray) -> np.ndarray:
        x = self._weighted(counts, self.rarity) @ self.axes
        return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        """Share of good labels among the nearest labelled texts, each weighted by its similarity. Ties at the last place all vote."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        k, out = min(NEIGHBOURS, len(self.labels)), []
        for part in _in_parts(texts):
            near = np.round(self.latent(term_counts(part)) @ self.vectors.T, 5)
            last = np.partition(near, -k, axis=1)[:, -k, None]
            weight = np.where(near >= last, np.maximum(near, 1e-6), 0).astype(np.float64)
            out.append(weight @ self.labels / weight.sum(1))
        return np.clip(np.concatenate(out), 0, 1) if out else np.zeros(0)


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, by the crc32 of the id as text. Their labels are kept from the model."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_quality(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> NeighbourModel:
    """Fit on ``labels`` (doc_id, quality) outside the held-out fifth; term rarity counts all documents.

    Rows without an id or a label teach nothing. Without any label every score is 0.5.
    """
    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = np.zeros(TERMS, np.int64), 0
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for part in _in_parts(texts):
                seen += (term_counts(part) > 0).sum(0)
            n += len(texts)
        yield pa.RecordBatch.from_arrays([pa.array(range(-1, TERMS), pa.int32()), pa.array([n, *seen.tolist()])],
                                         names=["term", "n"])

    found = dict(documents.select("text").mapInArrow(frequencies, "term int, n long")
                 .groupBy("term").agg(F.sum("n")).collect())
    total = found.get(-1, 0)
    rarity = np.array([np.log((1 + total) / (1 + found.get(t, 0))) + 0.1 for t in range(TERMS)], np.float32)
    picked = (labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for marks, texts in in_chunks(batch.column(0).to_pylist(), batch.column(1).to_pylist(), CHARS):
                counts = np.minimum(term_counts(texts), 65535).astype("<u2")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(marks, pa.int32()), pa.array([c.tobytes() for c in counts], pa.binary())],
                    names=["quality", "counts"])

    # At most max_labelled rows of two bytes a term.
    taught = (documents.join(F.broadcast(picked), "doc_id").select(F.col("quality").cast("int"), "text")
              .mapInArrow(learn, "quality int, counts binary").toArrow())
    counts = [np.frombuffer(b"".join(part.column("counts").to_pylist()), "<u2").reshape(-1, TERMS) for part in taught.to_batches(max_chunksize=512)]
    return NeighbourModel.fit(counts, np.array(taught.column("quality").to_pylist(), np.float64), rarity)


def quality_score(spark: SparkSession, model: NeighbourModel) -> callable:
    """A column function: the score of a text column, 0 to 1."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score([t if isinstance(t, str) else "" for t in texts]))

    return score


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by its labelled neighbours; a fifth of the labels is held out for testing."""
    documents = read_input(spark, folder, "documents")
    score = quality_score(spark, fit_quality(documents, read_input(spark, folder, "labels")))
    return documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD).cast("int"))
