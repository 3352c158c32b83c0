"""Row-level merges expressed as joins.

Parquet tables have no MERGE, so both merge forms are joins whose result is
written as a new table version (see reelhouse.sources.tables). Keys compare
with plain equality: a NULL key never matches. Rows with a NULL key therefore
bypass the join entirely, which also keeps them from piling up in the single
task that NULL keys would hash to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _any_null(keys: Sequence[str]):
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def merge_upsert(
    target: DataFrame,
    source: DataFrame,
    key: str,
    version: str,
    updated: Sequence[str],
) -> DataFrame:
    """Guarded upsert: the new state of ``target`` after merging ``source``.

    New keys are inserted with all columns. A matched target row takes the
    ``updated`` columns (NULLs included) only when the source ``version`` is
    strictly greater; equal, older or NULL versions change nothing. Other
    columns keep their stored values. Nothing is deleted. ``source`` must hold
    at most one row per non-NULL key.
    """
    cols = target.columns
    source = source.select(*cols)
    t_null = target.where(F.col(key).isNull())
    s_null = source.where(F.col(key).isNull())
    t = target.where(F.col(key).isNotNull()).select(
        *[F.col(c).alias(f"t_{c}") for c in cols], F.lit(True).alias("t_present")
    )
    s = source.where(F.col(key).isNotNull()).select(
        *[F.col(c).alias(f"s_{c}") for c in cols], F.lit(True).alias("s_present")
    )
    joined = t.join(s, F.col(f"t_{key}") == F.col(f"s_{key}"), "full_outer")
    newer = F.col("s_present") & (F.col(f"s_{version}") > F.col(f"t_{version}"))
    out = []
    for c in cols:
        if c in updated:
            expr = F.when(F.col("t_present").isNull() | newer, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}"))
        else:
            expr = F.when(F.col("t_present").isNull(), F.col(f"s_{c}")).otherwise(F.col(f"t_{c}"))
        out.append(expr.alias(c))
    return joined.select(*out).unionByName(t_null).unionByName(s_null)


def upsert_counts(target: DataFrame, source: DataFrame, key: str, version: str) -> DataFrame:
    """What merge_upsert would do: one row of inserted, updated and unchanged counts.

    inserted counts source rows that match no stored key (NULL keys included),
    updated counts stored rows whose match is strictly newer, and unchanged is
    every other stored row. One join and one global aggregate.
    """
    t = target.select(F.col(key).alias("t_key"), F.col(version).alias("t_version"), F.lit(True).alias("t_on"))
    s = source.select(F.col(key).alias("s_key"), F.col(version).alias("s_version"), F.lit(True).alias("s_on"))
    joined = t.where(F.col("t_key").isNotNull()).join(
        s.where(F.col("s_key").isNotNull()), F.col("t_key") == F.col("s_key"), "full_outer"
    )
    flags = joined.select(
        F.col("t_on").isNull().cast("bigint").alias("ins"),
        (F.col("t_on") & F.coalesce(F.col("s_version") > F.col("t_version"), F.lit(False)))
        .cast("bigint").alias("upd"),
        F.col("t_on").isNotNull().cast("bigint").alias("stored"),
    )
    nulls = (
        t.where(F.col("t_key").isNull()).select(F.lit(0).cast("bigint").alias("ins"),
                                                F.lit(0).cast("bigint").alias("upd"),
                                                F.lit(1).cast("bigint").alias("stored"))
        .unionByName(
            s.where(F.col("s_key").isNull()).select(F.lit(1).cast("bigint").alias("ins"),
                                                    F.lit(0).cast("bigint").alias("upd"),
                                                    F.lit(0).cast("bigint").alias("stored"))
        )
    )
    totals = flags.unionByName(nulls).agg(
        F.coalesce(F.sum("ins"), F.lit(0)).alias("inserted"),
        F.coalesce(F.sum("upd"), F.lit(0)).alias("updated"),
        F.coalesce(F.sum("stored"), F.lit(0)).alias("stored"),
    )
    return totals.select(
        F.col("inserted").cast("bigint").alias("inserted"),
        F.col("updated").cast("bigint").alias("updated"),
        (F.col("stored") - F.col("updated")).cast("bigint").alias("unchanged"),
    )


def merge_insert_only(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``source`` whose composite key is absent from ``target``.

    The caller appends the result; stored rows are never touched. The source is
    not deduplicated here: two source rows with one new key are both inserted.
    Rows with any NULL key part never match, so they are always inserted.
    """
    source = source.select(*target.columns)
    null_part = source.where(_any_null(keys))
    keyed = source.where(~_any_null(keys))
    stored_keys = target.where(~_any_null(keys)).select(*keys)
    return keyed.join(stored_keys, list(keys), "left_anti").select(*target.columns).unionByName(null_part)
