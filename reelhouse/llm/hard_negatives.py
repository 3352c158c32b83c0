"""Hard negatives for contrastive training, from exact integer scores.

Vectors are scaled to whole numbers. Their inner products come from float32
matrix products in a residue number system: both matrices are reduced modulo a
few small primes, where every sum stays exact in float32, and the signed score
follows from the remainders. A negative is hard for an anchor and one of its
positives if its score lies within a window below the positive's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.vectors import ROWS, Best, matrix, query_blocks, spread, usable
from reelhouse.session import IterationStore

#: Columns of the matrices multiplied at a time; longer vectors are summed up in parts.
WIDTH = 1024
#: Longer vectors take no part: scores must fit in 64 bits.
LONGEST = 2.0**62


class ResidueSystem:
    """Exact products of whole-number matrices whose results lie within ``bound``."""

    def __init__(self, width: int, bound: float):
        self.width = min(width, WIDTH)
        # A sum of ``width`` products of two remainders stays below 2^24, so float32 holds it exactly.
        p = 2 * int((2.0**24 / self.width) ** 0.5) + 1
        self.primes, product = [], 1
        while product <= 2 * bound + 1:
            while any(p % q == 0 for q in range(2, int(p**0.5) + 1)):
                p -= 1
            self.primes.append(p)
            product, p = product * p, p - 1

    @staticmethod
    def _nearest(x: np.ndarray, p: int) -> np.ndarray:
        """Remainders modulo ``p`` of least absolute value."""
        return x - p * np.rint(x / p)

    def residues(self, whole: np.ndarray) -> list[np.ndarray]:
        whole = whole.astype(np.float64)
        return [self._nearest(whole, p).astype(np.float32) for p in self.primes]

    def products(self, a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
        """The inner product of each row of ``a`` with each row of ``b``, both given by their residues."""
        digits: list[np.ndarray] = []
        total, place = np.zeros((len(a[0]), len(b[0])), np.int64), 1
        for i, p in enumerate(self.primes):
            rest = np.zeros(total.shape)
            for j in range(0, a[i].shape[1], self.width):
                rest += a[i][:, j:j + self.width] @ b[i][:, j:j + self.width].T
                rest = self._nearest(rest, p)
            # Chinese remaindering, one digit of a mixed-radix number per prime.
            for q, digit in zip(self.primes, digits):
                rest = self._nearest((rest - digit) * pow(q, -1, p), p)
            digits.append(rest)
            total += rest.astype(np.int64) * place
            place *= p
        return total


def _whole_rows(vectors: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    """(vec_id, label, anchor, whole, length): components as whole numbers, and the squared length."""
    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            whole = np.floor(matrix(batch.column("embedding")).astype(np.float64) * scale)
            length = (whole**2).sum(1)
            fits = length < LONGEST
            kept = batch.filter(pa.array(fits))
            yield pa.RecordBatch.from_arrays(
                [kept.column("vec_id"), kept.column("label"), kept.column("anchor"),
                 pa.array([row.tobytes() for row in whole[fits].astype("<i4")], pa.binary()), pa.array(length[fits])],
                names=["vec_id", "label", "anchor", "whole", "length"])

    rows = usable(vectors.where(F.col("label").isNotNull())).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"), "embedding")
    return rows.mapInArrow(scaled, "vec_id long, label long, anchor boolean, whole binary, length double")


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and whole components, a bounded number of rows at a time."""
    for batch in batches:
        for i in range(0, batch.num_rows, ROWS):
            part = batch.slice(i, ROWS)
            yield (part.column("vec_id").to_numpy(), part.column("label").to_numpy(), _whole(part.column("whole")))


def _whole(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i4").reshape(len(column), -1)


def _positives(rows: DataFrame, anchors: pa.Table, system: ResidueSystem, k: int) -> pa.Table:
    """(anchor_id, positive_id, positive_score): each anchor's ``k`` best other rows of its label."""
    shared = rows.sparkSession.sparkContext.broadcast(
        (anchors["vec_id"].to_numpy(), anchors["label"].to_numpy(), system.residues(_whole(anchors["whole"]))))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, classes, residues = shared.value
        best = Best(len(names), k, np.int64)
        for ids, labels, whole in _parts(batches):
            for label in np.unique(labels):
                at, same = np.flatnonzero(classes == label), labels == label
                if len(at):
                    scores = system.products([r[at] for r in residues], system.residues(whole[same]))
                    best.add(at, scores, ids[same], names[at][:, None] != ids[same])
        query, found, score = best.found()
        yield pa.RecordBatch.from_arrays([pa.array(names[query]), pa.array(found), pa.array(score)],
                                         names=["anchor_id", "positive_id", "positive_score"])

    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    found = (spread(rows).mapInArrow(scan, "anchor_id long, positive_id long, positive_score long")
             .withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).drop("place").toArrow())
    shared.destroy()
    return found


def _windows(scores: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest whole number between ``low`` and ``high`` percent of each score, without overflow."""
    hundreds, rest = np.divmod(scores, 100)
    return hundreds * low - (-rest * low) // 100, hundreds * high + (rest * high) // 100


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        low: int = 50, high: int = 95, scale: int = 256) -> DataFrame:
    """Hard negatives of each anchor and positive: anchor_id, positive_id, rank, negative_id, both scores.

    ``vectors`` holds vec_id, embedding and a whole-number label; ``is_anchor`` tells which rows are anchors.
    Components count as floor(``scale`` * x). An anchor's positives are its ``positives`` best-scored other
    rows of one label, its negatives rows of other labels with ``low`` to ``high`` percent of the positive's
    score, best first. Equal scores go by vec_id. A positive without such rows has no result.
    Rows take no part if their id, label or vector is null, if a component is null or not finite, or if
    scores could exceed 64 bits. Further columns are ignored.
    """
    spark = vectors.sparkSession
    store = IterationStore(spark, "hard-negatives")
    rows = store.keep(_whole_rows(vectors, is_anchor, scale))
    longest, size = rows.agg(F.max("length"), F.max(F.length("whole"))).first()
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    written: list[str] = []
    if longest is not None:
        system = ResidueSystem(size // 4, longest * 1.001)
        for anchors in query_blocks(rows.where("anchor").select("vec_id", "label", "whole"), [F.col("vec_id")]):
            found = _positives(rows, anchors, system, positives)
            names, pair_anchor = anchors["vec_id"].to_numpy(), found["anchor_id"].to_numpy()
            by_name = np.argsort(names)
            owner = by_name[np.searchsorted(names, pair_anchor, sorter=by_name)]
            score = found["positive_score"].to_numpy()
            # Each anchor's positives in columns; an empty window where there are fewer.
            place = np.arange(len(owner)) - np.searchsorted(np.sort(owner), np.sort(owner))
            sort = np.argsort(owner, kind="stable")
            pair = np.full((len(names), positives), -1)
            pair[owner[sort], place] = sort
            shared = spark.sparkContext.broadcast((
                anchors["label"].to_numpy(), system.residues(_whole(anchors["whole"])), pair,
                _windows(score, low, high), (pair_anchor, found["positive_id"].to_numpy(), score)))

            def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                classes, residues, pair, (least, most), pairs = shared.value
                best = Best(len(pairs[0]), negatives, np.int64)
                for ids, labels, whole in _parts(batches):
                    scores = system.products(residues, system.residues(whole))
                    other = classes[:, None] != labels
                    for column in pair.T:
                        at = np.flatnonzero(column >= 0)
                        one = column[at]
                        near = scores[at]
                        best.add(one, near, ids, other[at] & (near >= least[one][:, None]) & (near <= most[one][:, None]))
                query, found, score = best.found()
                yield pa.RecordBatch.from_arrays([*(pa.array(p[query]) for p in pairs), pa.array(found), pa.array(score)],
                                                 names=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

            written.append(f"{store.root}/found-{len(written)}")
            (spread(rows).mapInArrow(scan, schema).withColumn("rank", F.row_number().over(order))
             .where(F.col("rank") <= negatives).write.parquet(written[-1]))
            shared.destroy()
    result = spark.read.parquet(*written) if written else spark.createDataFrame([], schema + ", rank int")
    return result.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
