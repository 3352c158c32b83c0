"""Replaying a sequence of merges in one pass.

A run of refreshes applies the same guarded upsert or insert-only merge again
and again, each time to the newest row per id that the refresh could see.
Rows of one load stamp become visible together and stay visible, so for each
id the source row only changes when a newer stamp becomes visible. That
makes the end state computable without running the merges one by one:

* an *epoch* is a (key, first refresh that sees a stamp) pair; its winner is
  the newest row visible by then;
* a guarded upsert keeps first-insert columns from the key's first epoch and
  takes updated columns from its last epoch (the newest row overall);
* an insert-only merge keeps, per child key, the rows of the first epoch
  that produced it, while rows whose key has a NULL part never match and are
  inserted once per refresh of the epochs that carry them.

Every step is a window over at most one row per (key, load stamp), so a hot
key costs a handful of rows per task, not its whole history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse import schemas as S
from reelhouse.operators.dedup import newest_per_key, order_columns

EPOCH, SPAN, BEST = "_epoch", "_span", "_best"


def epoch_winners(
    rows: DataFrame,
    key: str,
    tie_break: Sequence[tuple[str, str]],
    total: int | None,
    cumulative: bool,
    fingerprint: Sequence[str] | None = None,
) -> DataFrame:
    """One row per (key, epoch): the source row a merge sees from that epoch on.

    ``rows`` carries the row columns plus an integer ``_epoch`` (the index of
    the first merge that sees the row). With ``cumulative`` the source at an
    epoch is the newest row among all epochs so far (a replay over growing
    visibility); otherwise each epoch stands alone (a stream of load groups).
    ``_span`` is the number of merges that see this source: the distance to
    the key's next epoch, or to ``total + 1`` after the last one; each epoch
    counts once when ``total`` is None.
    """
    cols = [c for c in rows.columns if c != EPOCH]
    winners = newest_per_key(rows, [key, EPOCH], tie_break=tie_break, fingerprint=fingerprint)
    payload = F.struct(*[F.col(f"`{c}`") for c in cols])
    by_epoch = Window.partitionBy(key).orderBy(EPOCH)
    if cumulative:
        rank_order = [F.col(S.INGEST_TS).desc_nulls_last(), *order_columns(tie_break, rows)]
        ranked = winners.withColumn("_rank", F.row_number().over(Window.partitionBy(key).orderBy(*rank_order)))
        running = by_epoch.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        best = F.min_by(payload, F.col("_rank")).over(running)
    else:
        ranked = winners
        best = payload
    if total is None:
        span = F.lit(1)
    else:
        span = F.coalesce(F.lead(EPOCH).over(by_epoch), F.lit(total + 1)) - F.col(EPOCH)
    return ranked.select(F.col(key).alias("_key"), EPOCH, span.alias(SPAN), best.alias(BEST)).select(
        EPOCH, SPAN, f"{BEST}.*"
    )


def repeat_by_span(df: DataFrame) -> DataFrame:
    """Repeat each row ``_span`` times (rows inserted again by every merge that sees them)."""
    return df.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col(SPAN).cast("int")))).drop("_copy")


def upsert_end_state(projected: DataFrame, key: str, updated: Sequence[str]) -> DataFrame:
    """End state of a sequence of guarded upserts from an empty table.

    ``projected`` holds epoch winners already projected to the target columns
    plus ``_epoch`` and ``_span``. Keys take first-insert columns from their
    first epoch and updated columns from their last; NULL keys never match, so
    every merge inserts its NULL-key source row again.
    """
    cols = [c for c in projected.columns if c not in (EPOCH, SPAN)]
    keyed = projected.where(F.col(key).isNotNull())
    first = Window.partitionBy(key).orderBy(F.col(EPOCH).asc())
    last = Window.partitionBy(key).orderBy(F.col(EPOCH).desc())
    ends = keyed.select(
        "*", F.row_number().over(first).alias("_first"), F.row_number().over(last).alias("_last")
    ).where((F.col("_first") == 1) | (F.col("_last") == 1))
    frozen = ends.where(F.col("_first") == 1).select(*[F.col(c).alias(f"f_{c}") for c in cols])
    latest = ends.where(F.col("_last") == 1).select(*[F.col(c).alias(f"l_{c}") for c in cols])
    merged = frozen.join(latest, F.col(f"f_{key}") == F.col(f"l_{key}")).select(
        *[F.col(f"l_{c}" if c in updated else f"f_{c}").alias(c) for c in cols]
    )
    nulls = repeat_by_span(projected.where(F.col(key).isNull())).select(*cols)
    return merged.unionByName(nulls)


def insert_only_end_state(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows a sequence of insert-only merges adds to an empty table.

    ``candidates`` are the distinct child rows of each epoch (with ``_epoch``
    and ``_span``). A fully non-NULL key is inserted by the first epoch that
    produces it, with all of that epoch's rows for the key; a key with a NULL
    part never matches and is inserted by every merge that sees it.
    """
    cols = [c for c in candidates.columns if c not in (EPOCH, SPAN)]
    full = F.lit(True)
    for k in keys:
        full = full & F.col(k).isNotNull()
    keyed = candidates.where(full)
    first = F.min(EPOCH).over(Window.partitionBy(*keys))
    kept = keyed.withColumn("_first", first).where(F.col(EPOCH) == F.col("_first")).select(*cols)
    repeated = repeat_by_span(candidates.where(~full)).select(*cols)
    return kept.unionByName(repeated)
