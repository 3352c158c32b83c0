"""Exact de-duplication of a document stream against everything seen before.

Arriving documents are reduced to a digest, their id and a locator of their
content. A stateful stream keeps, per digest and without expiry, how many
documents had it and which one stays. The state lives in RocksDB on the
executors' disks and in checkpoints on shared storage, so it outgrows memory
and survives lost executors, and a later run on the same folder goes on from it.
Where a digest was met more than once, the full texts are compared before
anything is called a copy.
"""

from __future__ import annotations

import string
import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.session import new_run_dir, read_input

#: Keep the state on disk. Each partition has a store of its own, most of them small, so reserve little disk and memory for one,
#: and let all stores of an executor share one cache, whatever their number.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "4",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "128",
}


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case and all else as it is; a null text counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def content_locator() -> Column:
    """Where a row of a Parquet table lies: its file and its number there."""
    return F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def _absorb(spark: SparkSession, folder: str) -> DataFrame:
    """Run the stream over all arrivals that it has not seen; returns the state, one row per digest."""
    arrivals = spark.readStream.schema(spark.read.parquet(f"{folder}/arrivals").schema).parquet(f"{folder}/arrivals")
    groups = arrivals.groupBy("digest").agg(F.max(F.struct("doc_id", "at")).alias("stays"), F.count(F.lit(1)).alias("n"))
    before = {k: spark.conf.get(k, None) for k in STATE_STORE}
    for k, v in STATE_STORE.items():
        spark.conf.set(k, v)
    try:
        query = (groups.writeStream.outputMode("update").format("noop")
                 .option("checkpointLocation", f"{folder}/state").trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    state = spark.read.format("statestore").load(f"{folder}/state")
    kept, counted = state.schema["value"].dataType.names[:2]
    return state.select("key.digest", F.col(f"value.{kept}").alias("stays"), F.col(f"value.{counted}").alias("n"))


def find_copies(documents: DataFrame, folder: str, at: Column | None = None,
                digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Which of ``documents`` (doc_id, text) are equal, and which row of each group stays.

    Of equal texts the row with the largest doc_id stays; among rows with the
    same id, the one with the last locator ``at``. Returns one row per input
    row: doc_id, at, keep_id, group_size, kept, digest. Null texts are equal to
    empty ones, and null ids rank below all others. ``folder`` keeps arrivals
    and state; another call with the same folder adds to them and returns
    all documents it has ever been given.
    """
    spark = documents.sparkSession
    # Unique over runs, as long as their clocks go forward.
    at = F.struct(F.lit(time.time_ns()).alias("run"), F.monotonically_increasing_id().alias("row")) if at is None else at
    text = normalised(F.col("text"))
    (documents.select(F.col("doc_id").cast("long"), at.alias("at"), digest(text).alias("digest"))
     .write.mode("append").parquet(f"{folder}/arrivals"))
    groups = spark.read.parquet(f"{folder}/arrivals").join(_absorb(spark, folder), "digest")
    found = groups.select("doc_id", "at", F.col("stays.doc_id").alias("keep_id"), F.col("n").alias("group_size"),
                          (F.col("at") == F.col("stays.at")).alias("kept"), "digest")
    found.write.mode("overwrite").parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")

    # Compare the bytes of every hit.
    hits = found.where("group_size > 1").groupBy("digest").agg(F.count(F.lit(1)))
    (documents.select(F.col("doc_id").cast("long"), digest(text).alias("digest"), text.alias("whole"))
     .join(hits.select("digest"), "digest", "left_semi").write.mode("overwrite").parquet(f"{folder}/hits"))
    hits = spark.read.parquet(f"{folder}/hits")
    # All texts of a digest are equal exactly if the least and the greatest are. Map tasks compare their own first.
    clashing = hits.groupBy("digest").agg(F.min("whole").alias("least"), F.max("whole").alias("greatest")).where("least != greatest").select("digest")
    if clashing.isEmpty():
        return found
    # Different texts with one digest: group these few by the text itself.
    texts = (documents.select(F.col("doc_id").cast("long"), at.alias("at"), digest(text).alias("digest"), text.alias("whole"))
             .join(clashing, "digest", "left_semi"))
    exact = texts.groupBy("digest", "whole").agg(F.max(F.struct("doc_id", "at")).alias("stays"), F.count(F.lit(1)).alias("n"))
    apart = texts.join(exact, ["digest", "whole"]).select(
        "doc_id", "at", F.col("stays.doc_id").alias("keep_id"), F.col("n").alias("group_size"),
        (F.col("at") == F.col("stays.at")).alias("kept"), "digest")
    return found.join(clashing, "digest", "left_anti").select(apart.columns).unionByName(apart)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the id that stays of its group of equal texts, and the group's size."""
    found = find_copies(read_input(spark, folder, "documents"), new_run_dir(spark, "exact-copies"), content_locator())
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
