"""Exact global row numbers without funnelling all rows through one task.

A window with no PARTITION BY sorts everything in a single task. Here the rows
are range-partitioned on the sort key, sorted inside each partition, and
numbered locally; the only thing the driver sees is one count per partition,
from which each partition's offset follows.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_number",
                      partitions: int | None = None) -> DataFrame:
    """Add a 1-based position in the total order ``order`` (which must be total)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        # monotonically_increasing_id holds the partition index in its upper
        # bits and the position inside the partition in its lower 33 bits.
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("bigint"), 33))
    )
    # Cut lineage so the range bounds are computed once and both passes see
    # the same partitions.
    ranged = ranged.checkpoint(eager=True)
    counts = dict(ranged.groupBy("_part").count().collect())
    parts = sorted(counts)
    starts = [0, *accumulate(counts[p] for p in parts)][:-1]
    offset = F.create_map(*[x for p, s in zip(parts, starts) for x in (F.lit(p), F.lit(s))]) if parts else None
    if offset is None:
        return ranged.drop("_part", "_local").withColumn(name, F.lit(None).cast("bigint"))
    return ranged.withColumn(name, offset[F.col("_part")] + F.col("_local") + 1).drop("_part", "_local")
