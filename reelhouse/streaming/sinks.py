"""Micro-batches stored as partitions, so that running one again replaces it.

Each partition belongs to one stream, told by its checkpoint folder, and one
batch of it. A stream with a new checkpoint therefore adds its rows instead of
being taken for batches that another one has written.
"""

from __future__ import annotations

import hashlib
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.session import path_exists


def write_batch(batch: DataFrame, root: str, checkpoint: str, batch_id: int) -> None:
    """Store a micro-batch under ``root``, in place of an earlier attempt at it."""
    stream = hashlib.sha256(checkpoint.encode()).hexdigest()[:12]
    (batch.withColumns({"_stream": F.lit(stream), "_batch": F.lit(batch_id)})
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_stream", "_batch").parquet(root))


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All rows stored under ``root`` by any stream."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(root).select(*schema.fieldNames())


def clock_micros() -> int:
    return time.time_ns() // 1000
