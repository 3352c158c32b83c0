"""Approximate nearest neighbours through partitions learned from a neighbour graph.

A bounded sample of the vectors is linked to its nearest neighbours, and the
graph is cut into partitions of equal size that keep neighbours together. A
small neural network learns which partitions a vector's neighbours lie in. It
gives each row of the table its partition and sends each query to its most
probable ones, where exact scores decide. How much probability a query must
cover is measured on sample rows that the network has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.vectors import ROWS, Best, matrix, query_blocks, spread, usable
from reelhouse.session import IterationStore, read_input

#: Vectors that the partitions are learned from, picked by a hash of their id.
SAMPLE = 8192
PARTITIONS = 32
#: Share of the true neighbours that a query's partitions must hold, measured on unseen sample rows.
RECALL = 0.96
HIDDEN = 128
#: Pairs scored exactly at a time.
PAIRS = 1 << 16


def nearest(queries: np.ndarray, rows: np.ndarray, own: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` rows with the largest inner product per query, but for the query's own place."""
    out = []
    for i in range(0, len(queries), ROWS):
        scores = queries[i:i + ROWS] @ rows.T
        scores[np.arange(len(scores)), own[i:i + ROWS]] = -np.inf
        out.append(np.argpartition(scores, -k, axis=1)[:, -k:])
    return np.concatenate(out)


def balanced_partitions(neighbours: np.ndarray, points: np.ndarray, parts: int, rounds: int = 8) -> np.ndarray:
    """Cut the neighbour graph into ``parts`` of nearly equal size with few links between them.

    Starts from halves along the widest direction, again and again. In each round the nodes with most
    neighbours in one partition choose first, and a full partition takes no more.
    """
    n, k = neighbours.shape
    part = np.zeros(n, np.int64)
    groups = [np.arange(n)]
    while len(groups) < parts:
        groups.sort(key=len)
        group = groups.pop()
        centred = points[group] - points[group].mean(0)
        order = np.argsort(centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1], kind="stable")
        groups += [group[order[:len(order) // 2]], group[order[len(order) // 2:]]]
    for i, group in enumerate(groups):
        part[group] = i
    source, target = np.repeat(np.arange(n), k), neighbours.ravel()
    room, best, fewest = -(-n * 21 // (parts * 20)), part, np.inf
    for _ in range(rounds):
        links = (np.bincount(source * parts + part[target], minlength=n * parts)
                 + np.bincount(target * parts + part[source], minlength=n * parts)).reshape(n, parts)
        cut = np.count_nonzero(part[source] != part[target])
        if cut >= fewest:
            break
        best, fewest, part = part, cut, part.copy()
        links[np.arange(n), part] += 1
        wishes, left = np.argsort(-links, axis=1, kind="stable"), np.full(parts, room)
        for node in np.argsort(-links.max(1), kind="stable"):
            chosen = next(p for p in wishes[node] if left[p])
            part[node] = chosen
            left[chosen] -= 1
    return best


@dataclass
class Router:
    """A network with one hidden layer, from a vector's direction to the partitions of its neighbours."""

    weights: list[np.ndarray]
    #: Probability that a query's partitions must cover together.
    cover: float = 1.0

    @staticmethod
    def _direction(x: np.ndarray) -> np.ndarray:
        return (x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300) * np.sqrt(x.shape[1])).astype(np.float32)

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        w, b, v, c = self.weights
        hidden = np.maximum(x @ w + b, 0)
        out = hidden @ v + c
        out = np.exp(out - out.max(1, keepdims=True))
        return hidden, out / out.sum(1, keepdims=True)

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return self._forward(self._direction(x))[1]

    def routes(self, x: np.ndarray) -> np.ndarray:
        """Whether each vector (down) must look into each partition (across)."""
        p = self.probabilities(x).astype(np.float64)
        order = np.argsort(-p, axis=1, kind="stable")
        before = np.cumsum(np.take_along_axis(p, order, 1), axis=1) - np.take_along_axis(p, order, 1)
        routed = np.zeros(p.shape, bool)
        np.put_along_axis(routed, order, (before < self.cover) | (self.cover >= 1), 1)
        return routed

    @classmethod
    def train(cls, x: np.ndarray, wanted: np.ndarray, epochs: int = 30, batch: int = 256) -> Router:
        """Fit to the shares ``wanted`` of each vector's neighbours by partition (Adam, cross-entropy)."""
        random, x = np.random.default_rng(0), cls._direction(x)
        w = random.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], HIDDEN))
        v = random.normal(0, (1 / HIDDEN) ** 0.5, (HIDDEN, wanted.shape[1]))
        self = cls([a.astype(np.float32) for a in (w, np.zeros(HIDDEN), v, np.zeros(wanted.shape[1]))])
        moments, step = [(np.zeros_like(a), np.zeros_like(a)) for a in self.weights], 0
        for epoch in range(epochs):
            order = random.permutation(len(x))
            for i in range(0, len(x), batch):
                at, step = order[i:i + batch], step + 1
                hidden, p = self._forward(x[at])
                error = (p - wanted[at]) / len(at)
                back = (error @ self.weights[2].T) * (hidden > 0)
                slopes = [x[at].T @ back, back.sum(0), hidden.T @ error, error.sum(0)]
                rate = 3e-3 * (1 - epoch / epochs) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
                for weight, slope, (m, s) in zip(self.weights, slopes, moments):
                    m += 0.1 * (slope - m)
                    s += 0.001 * (slope**2 - s)
                    weight -= (rate * m / (np.sqrt(s) + 1e-8)).astype(np.float32)
        return self


def fit_router(points: np.ndarray, k: int, partitions: int = PARTITIONS, recall: float = RECALL) -> Router:
    """Learn partitions from sample vectors in random order; the last eighth only measures recall."""
    points, n = points.astype(np.float32), len(points)
    taught, k = n - n // 8, min(k, n // 8)
    partitions = min(partitions, taught // max(k, 1))
    if k < 1 or partitions < 2:
        return Router([np.zeros(s, np.float32) for s in ((points.shape[1], 1), 1, (1, 1), 1)])
    neighbours = nearest(points[:taught], points[:taught], np.arange(taught), k)
    part = balanced_partitions(neighbours, points[:taught], partitions)
    wanted = np.bincount(np.repeat(np.arange(taught), k) * partitions + part[neighbours].ravel(), minlength=taught * partitions)
    router = Router.train(points[:taught], 0.5 * np.eye(partitions)[part] + 0.5 * wanted.reshape(taught, partitions) / k)
    # Rows lie where the network puts them, so that is where unseen rows must find their neighbours.
    home = router.probabilities(points).argmax(1)
    unseen = points[taught:]
    where = home[nearest(unseen, points, np.arange(taught, n), k)]
    for router.cover in [*np.linspace(0.5, 0.98, 25), 0.99, 0.995, 0.999, 1.0]:
        if np.take_along_axis(router.routes(unseen), where, 1).mean() >= recall:
            break
    return router


def nearest_rows(vectors: DataFrame, is_query: Column, k: int = 20, sample: int = SAMPLE) -> DataFrame:
    """The ``k`` rows found nearest to each query: query_id, rank, vec_id, score.

    ``vectors`` holds vec_id and embedding; ``is_query`` tells which rows are queries. Nearness is the inner
    product in double precision, equal scores go by vec_id, and a query is not its own neighbour. At most
    ``sample`` vectors teach the partitions; all rows are searched. Rows take no part if the id or the vector
    is null, the vector is zero, or a component is null or not finite. Further columns are ignored.
    """
    spark = vectors.sparkSession
    store = IterationStore(spark, "nearest")
    rows = usable(vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"),
                                 F.coalesce(is_query, F.lit(False)).alias("wanted")))
    rows = rows.where(F.exists("embedding", lambda x: x != 0))
    taught = rows.select("vec_id", "embedding").orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).toArrow()
    schema = "query_id long, vec_id long, score double"
    if not taught.num_rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    router = fit_router(matrix(taught["embedding"].combine_chunks()), k)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                part = router.probabilities(matrix(batch.column("embedding"))).argmax(1)
                yield batch.append_column("part", pa.array(part, pa.int32()))

    # Large partitions take up several files, small ones share them; a block of queries reads only the partitions it needs.
    index = store.keep(rows.mapInArrow(placed, "vec_id long, embedding array<double>, wanted boolean, part int")
                       .repartitionByRange("part", F.xxhash64("vec_id")).sortWithinPartitions("part"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    written: list[str] = []
    for queries in query_blocks(index.where("wanted").select("part", "vec_id", "embedding"), [F.col("part"), F.col("vec_id")]):
        points = matrix(queries["embedding"].combine_chunks())
        routed = router.routes(points)
        shared = spark.sparkContext.broadcast((queries["vec_id"].to_numpy(), points, routed))

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names, points, routed = shared.value
            lengths = np.linalg.norm(points, axis=1)
            best = Best(len(names), k, np.float64)
            for batch in batches:
                for i in range(0, batch.num_rows, ROWS):
                    piece = batch.slice(i, ROWS)
                    ids, parts, x = piece.column("vec_id").to_numpy(), piece.column("part").to_numpy(), matrix(piece.column("embedding"))
                    for part in np.unique(parts):
                        at, here = np.flatnonzero(routed[:, part]), np.flatnonzero(parts == part)
                        if not len(at):
                            continue
                        q, r = points[at], x[here]

                        def exact(a: np.ndarray, b: np.ndarray) -> np.ndarray:
                            """Sums in one order whatever the matrices' shapes, so that equal vectors score equally."""
                            return np.concatenate([(q[a[j:j + PAIRS]] * r[b[j:j + PAIRS]]).sum(1) for j in range(0, len(a), PAIRS)])

                        slack = 1e-14 * x.shape[1] * lengths[at].max() * np.linalg.norm(r, axis=1).max()
                        best.add(at, q @ r.T, ids[here], names[at][:, None] != ids[here], exact, slack)
            query, found, score = best.found()
            yield pa.RecordBatch.from_arrays([pa.array(names[query]), pa.array(found), pa.array(score)],
                                             names=["query_id", "vec_id", "score"])

        written.append(f"{store.root}/found-{len(written)}")
        needed = index.where(F.col("part").isin(np.flatnonzero(routed.any(0)).tolist())).select("vec_id", "embedding", "part")
        (spread(needed).mapInArrow(scan, schema).withColumn("rank", F.row_number().over(order))
         .where(F.col("rank") <= k).write.parquet(written[-1]))
        shared.destroy()
    result = spark.read.parquet(*written) if written else spark.createDataFrame([], schema + ", rank int")
    return result.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` found for every twentieth vector."""
    return nearest_rows(read_input(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
