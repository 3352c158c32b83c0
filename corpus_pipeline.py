"""From raw documents to packed training windows, in five stages.

Each stage takes the documents that the one before has kept, and all but the
last return the columns of ``documents``. run() writes every stage's result to
the shared folder and reads it back, so a stage never repeats an earlier one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import exact_dedup, jaccard_join, mixing, packing, quality
from reelhouse.session import new_run_dir, read_input


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the neighbours' vote rejects. The labels' texts come from the documents given."""
    score = quality.quality_score(spark, quality.fit_quality(docs, read_input(spark, sf_dir, "labels")))
    return docs.where(score("text") >= quality.GOOD)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts, keep the one with the largest doc_id."""
    at = exact_dedup.content_locator()
    found = exact_dedup.find_copies(docs, new_run_dir(spark, "pipeline-copies"), at)
    return docs.withColumn("_at", at).join(found.where("not kept").select(F.col("at").alias("_at")), "_at", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near-duplicates, keep the one with the smallest doc_id."""
    classes = jaccard_join.near_duplicates(docs)
    gone = classes.where(~F.col("doc_id").eqNullSafe(F.col("class_id"))).select("doc_id").distinct()
    return docs.join(gone, docs["doc_id"].eqNullSafe(gone["doc_id"]), "left_anti")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that sources, languages and topics level out."""
    weighed = docs.select(F.struct(*docs.columns).alias("_row"), "doc_id", "source", "lang", mixing.text_topic(F.col("text")).alias("topic"),
                          mixing.token_estimate(F.col("text")).alias("tokens"))
    return mixing.mix_documents(weighed, ["source", "lang", "topic"], "tokens").where("sampled").select("_row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into windows of 1024 tokens; one row per piece."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed pieces."""
    folder, docs = new_run_dir(spark, "corpus"), read_input(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
