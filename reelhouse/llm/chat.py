"""Training texts from a log of chat snapshots.

Chat logs often hold a conversation again after every turn. Each turn prefix
gets a rolling hash; a conversation whose whole hash is also a shorter prefix
of another one is a snapshot and goes. Only maximal conversations are rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.session import read_input


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """``turns`` with their position, and the hash of all turns up to each.

    The hash combines one hash per turn and position by exclusive or, twice
    with different seeds: 128 bits that a window keeps up to date turn by turn.
    """
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = by_turn.rowsBetween(Window.unboundedPreceding, 0)

    def rolling(seed: int) -> Column:
        return F.bit_xor(F.xxhash64(F.lit(seed), F.col("position"), F.coalesce("role", F.lit("\\0")),
                                    F.coalesce("text", F.lit("\\0")))).over(so_far)

    return (turns.withColumn("position", F.row_number().over(by_turn))
            .withColumn("prefix", F.struct(rolling(1).alias("a"), rolling(2).alias("b"), "position")))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The turns (conv_id, turn, role, text) of conversations that are no prefix of another one.

    Of equal conversations the smallest conv_id stays. Repeated rows of one
    turn count once; several texts of a turn follow each other in text order.
    Rows without a conv_id belong to no conversation and are left out; a null
    role or text is a value like any other.
    """
    turns = turns.select("conv_id", "turn", "role", "text").where("conv_id is not null").distinct()
    hashed = turn_prefixes(turns)
    known = hashed.select("conv_id", "position", "prefix")
    ends = known.groupBy("conv_id").agg(F.max_by("prefix", "position").alias("whole"))
    first = ends.groupBy("whole").agg(F.min("conv_id").alias("conv_id"))
    # Prefixes before the last turn; many conversations share them, so each counts once.
    shorter = (known.join(ends.select("conv_id", F.col("whole.position").alias("turns")), "conv_id")
               .where("position < turns").select(F.col("prefix").alias("whole")).distinct())
    return hashed.join(first.join(shorter, "whole", "left_anti").select("conv_id"), "conv_id", "left_semi").drop("prefix")


def render(turns: DataFrame) -> DataFrame:
    """One text per conversation: each turn between its role's opening mark and an end mark."""
    line = F.concat(F.lit("<|"), F.coalesce("role", F.lit("unknown")), F.lit("|>\n"), F.coalesce("text", F.lit("")), F.lit("<|end|>\n"))
    return turns.groupBy("conv_id").agg(
        F.count(F.lit(1)).alias("turns"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", line.alias("line")))), lambda t: t["line"]), "").alias("text"))


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The chat log's maximal conversations, rendered for training."""
    return render(maximal_conversations(read_input(spark, folder, "conversations")))
