"""Left joins that fan a parent out over its children."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _keyed_left_join(parent: DataFrame, child: DataFrame, key: str, child_cols: Sequence[str]) -> DataFrame:
    kid = child.select(F.col(key).alias("_child_key"), *[F.col(c) for c in child_cols])
    return parent.join(kid, F.col(key) == F.col("_child_key"), "left").drop("_child_key")


def _null_children(parent: DataFrame, children: Sequence[tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    return parent.select(
        "*", *[F.lit(None).cast(child.schema[c].dataType).alias(c) for child, cols in children for c in cols]
    )


def left_join(parent: DataFrame, child: DataFrame, key: str, child_cols: Sequence[str]) -> DataFrame:
    """Pair each parent row with every child row of the same non-NULL key.

    A parent without children (or with a NULL key) keeps one row with NULL
    child columns. NULL-key parents skip the shuffle: they can never match and
    would otherwise all hash to one task.
    """
    return denormalize(parent, [(child, child_cols)], key)


def denormalize(parent: DataFrame, children: Sequence[tuple[DataFrame, Sequence[str]]], key: str) -> DataFrame:
    """Chain left joins on one key; sibling children multiply (max(1, a) x max(1, b) rows).

    NULL keys are split off once: keyed parents go through every join, and
    NULL-key parents are appended with NULL child columns.
    """
    keyed = parent.where(F.col(key).isNotNull())
    for child, cols in children:
        keyed = _keyed_left_join(keyed, child.where(F.col(key).isNotNull()), key, cols)
    return keyed.unionByName(_null_children(parent.where(F.col(key).isNull()), children))
