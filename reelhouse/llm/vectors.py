"""Shared parts of the vector searches: usable rows, bounded blocks of queries, and running best lists.

A search compares queries with all rows without forming pairs as rows. Queries
go out in blocks of bounded size. Each task runs through its share of the
table, keeps the best rows per query while it does, and hands on only those.
There are as many tasks as cores, so what they hand on doesn't grow with the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.ranking import global_row_number

#: Queries compared at a time. Bounds each broadcast, and with ROWS the memory of a task.
QUERIES = 4096
#: Table rows compared at a time.
ROWS = 512


def usable(vectors: DataFrame, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """Rows with an id and a vector of finite numbers. Shorter vectors are filled up with zeros to the longest."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & (F.size(vector) > 0)).where(~odd)
    least, most = rows.agg(F.min(F.size(vector)), F.max(F.size(vector))).first()
    if least == most:
        return rows
    missing = F.array_repeat(F.lit(0).cast(rows.schema[vector].dataType.elementType), F.lit(most) - F.size(vector))
    return rows.withColumn(vector, F.concat(vector, missing))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of lists of equal length as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def query_blocks(queries: DataFrame, order: Sequence[Column], size: int = QUERIES) -> Iterator[pa.Table]:
    """The queries in the given total order, at most ``size`` at a time."""
    numbered = global_row_number(queries, order, "_row")
    last = numbered.agg(F.max("_row")).first()[0] or 0
    for start in range(0, last, size):
        yield numbered.where((F.col("_row") > start) & (F.col("_row") <= start + size)).drop("_row").toArrow()


def spread(rows: DataFrame) -> DataFrame:
    """``rows`` in as many tasks as there are cores, without a shuffle."""
    return rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism)


class Best:
    """The ``k`` highest scores per query so far. Equal scores go by the smaller id."""

    def __init__(self, queries: int, k: int, dtype: type):
        self.none = -np.inf if dtype is np.float64 else -np.iinfo(np.int64).max
        self.scores = np.full((queries, k), self.none, dtype)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max, np.int64)

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray | None = None,
            exact: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None, slack: float = 0) -> None:
        """Offer ``scores`` of the queries ``rows`` (down) and the table rows ``ids`` (across).

        ``exact`` computes the scores of pairs again that are within ``slack`` of the best lists.
        """
        k = self.scores.shape[1]
        hit = scores >= (self.scores[rows, -1] - slack)[:, None]
        if allowed is not None:
            hit &= allowed
        if np.count_nonzero(hit) > 4 * k * len(rows) and scores.shape[1] > k:
            kth = np.partition(np.where(hit, scores, self.none), -k, axis=1)[:, -k]
            hit &= scores >= (kth - slack)[:, None]
        at, column = np.nonzero(hit)
        if not len(at):
            return
        found = scores[at, column] if exact is None else exact(at, column)
        touched, group = np.unique(at, return_inverse=True)
        old = rows[touched]
        group = np.concatenate([group, np.repeat(np.arange(len(touched)), k)])
        value = np.concatenate([found, self.scores[old].ravel()])
        name = np.concatenate([ids[column], self.ids[old].ravel()])
        order = np.lexsort((name, -value, group))
        first = np.searchsorted(group[order], np.arange(len(touched)))
        best = order[first[:, None] + np.arange(k)]
        self.scores[old], self.ids[old] = value[best], name[best]

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, id, score) of all that was found."""
        query, place = np.nonzero(self.scores > self.none)
        return query, self.ids[query, place], self.scores[query, place]
