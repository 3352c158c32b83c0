"""Mixing a corpus to target weights by iterative proportional fitting.

Documents fall into cells, one per combination of source, language and topic.
The cells' token weights are raked: scaled to the target share of each source,
then of each language, then of each topic, again and again until nothing
moves. Each document is then drawn with its cell's ratio of fitted to present
tokens, so the sample's marginals meet all targets at once. Cells too small for
their part are taken whole, and the others make up for them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.session import IterationStore, read_input

#: How far target shares lean to the corpus's own: 1 keeps them, 0 makes all values equal.
LEANING = 0.9
#: Share of all tokens that a levelled mix draws. More of them leave less room to level.
SHARE = 0.75


def token_estimate(text: Column) -> Column:
    """About one token per four bytes, and one for the end of the document."""
    return F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4) + 1


def text_topic(text: Column) -> Column:
    """What kind of text it is, by its form: a list, a record with figures, a short note or prose."""
    text = F.coalesce(text, F.lit(""))
    return (F.when(F.contains(text, F.lit(" | ")), "list").when(text.rlike("[0-9]{3}"), "record")
            .when(F.length(text) < 500, "note").otherwise("prose"))


def tempered_targets(cells: DataFrame, leaning: float = LEANING) -> DataFrame:
    """Target shares (dimension, value, share) proportional to present tokens ** ``leaning``."""
    dims = [c for c in cells.columns if c != "tokens"]
    by_value = (cells.select(F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dims])).alias("v"), "tokens")
                .groupBy("v.dimension", "v.value").agg(F.sum("tokens").alias("tokens")))
    weight = F.pow("tokens", F.lit(leaning))
    return by_value.select("dimension", "value", (weight / F.sum(weight).over(Window.partitionBy("dimension"))).alias("share"))


def _scale(rows: DataFrame, by: Sequence[str], ties: Sequence[str], weight: str, limit: str, total: Column) -> DataFrame:
    """``rows`` with ``weight`` scaled so that, per ``by``, the least of weight and ``limit`` sums up to ``total``.

    Rows reach their limits in the order of weight to limit. Each split of that
    order into full rows and others asks for a factor, and the largest is right.
    Where all limits together are below the total, every row reaches its limit.
    """
    ratio = F.col(weight) / F.col(limit)
    falling = Window.partitionBy(*by).orderBy(ratio.desc(), *[F.col(t).desc() for t in ties])
    rising = Window.partitionBy(*by).orderBy(ratio.asc(), *[F.col(t).asc() for t in ties])
    rows = rows.withColumn("_full", F.coalesce(F.sum(limit).over(falling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
    rows = rows.withColumn("_rest", F.sum(weight).over(rising.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    factor = F.max((total - F.col("_full")) / F.col("_rest")).over(Window.partitionBy(*by))
    return rows.withColumn(weight, F.col(weight) * factor).drop("_full", "_rest")


def rake(cells: DataFrame, targets: DataFrame, share: float | None = None, tolerance: float = 1e-6) -> DataFrame:
    """``cells`` with ``weight``: their shares of the draw, fitted to ``targets`` (dimension, value, share).

    All columns but ``tokens`` are dimensions. Values without a target get
    weight 0; targets of values that no cell has are spread over the others.
    With ``share``, that part of all tokens is drawn, and no cell gives more
    than it has: cells and values that fall short are taken whole, and the rest
    is fitted to what is left of the targets.
    Ends when a round moves no more than ``tolerance`` of the draw;
    if targets contradict each other, the last dimension's hold.
    """
    dims = [c for c in cells.columns if c != "tokens"]
    store = IterationStore(cells.sparkSession, "raking")
    state = cells.where("tokens > 0")
    for d in dims:
        wanted = targets.where(F.col("dimension") == d).select(F.col("value").alias("_value"), F.col("share").alias(f"_{d}"))
        state = state.join(wanted, F.col(d).eqNullSafe(F.col("_value"))).drop("_value").where(f"`_{d}` > 0")
    state = store.keep(state)
    total = state.agg(F.sum("tokens").cast("double")).first()[0] or 1.0
    state = state.withColumn("_limit", F.lit(float("inf")) if share is None else F.col("tokens") / (share * total))
    start = state
    for d in dims:
        values = start.groupBy(F.col(d).alias("_value")).agg(F.first(f"_{d}").alias("_share"), F.sum("_limit").alias("_room"))
        values = _scale(values.withColumn("_all", F.lit(0)), ["_all"], ["_value"], "_share", "_room", F.lit(1.0))
        values = values.select("_value", F.least("_share", "_room").alias("_target"))
        state = state.drop(f"_{d}").join(values, F.col(d).eqNullSafe(F.col("_value"))).drop("_value").withColumnRenamed("_target", f"_{d}")
    state = store.keep(state.withColumn("_scaled", F.col("tokens") / total))
    weight = F.least("_scaled", "_limit")
    while True:
        state = state.withColumn("_before", weight)
        for d in dims:
            state = _scale(state, [d], dims, "_scaled", "_limit", F.col(f"_{d}"))
        state = store.keep(state)
        moved = state.agg(F.sum(F.abs(weight - F.col("_before")))).first()[0]
        if moved is None or moved < tolerance:
            return state.select(*cells.columns, weight.alias("weight"))


def mix_documents(documents: DataFrame, dims: Sequence[str], tokens: str, targets: DataFrame | None = None,
                  seed: int = 7, share: float | None = None) -> DataFrame:
    """``documents`` with ``probability`` and ``sampled``: a draw whose token shares meet ``targets``.

    ``dims`` and ``tokens`` name columns. ``share`` of all tokens is drawn, SHARE
    if neither it nor targets are given. Cells that have too few tokens are then
    taken whole. Targets without a share are met exactly: probabilities are as
    large as they can be while all cells keep their proportions. No document is
    repeated. The draw depends on doc_id and ``seed`` alone: repeated rows share
    their fate, and reruns agree. Null values of a dimension form a value of
    their own.
    """
    if targets is None and share is None:
        share = SHARE
    cells = documents.groupBy(*dims).agg(F.sum(tokens).alias("tokens"))
    cells = IterationStore(documents.sparkSession, "cells").keep(cells)
    fitted = rake(cells, tempered_targets(cells) if targets is None else targets, share)
    ratio = F.col("weight") / F.col("tokens")
    # A cell that is taken whole has the largest ratio there can be.
    most, total = fitted.agg(F.max(ratio), F.sum("tokens").cast("double")).first()
    most = (most if share is None else 1 / (share * (total or 1.0))) or 1.0
    drawn = fitted.select(*[F.col(d).alias(f"_cell_{d}") for d in dims], F.least(ratio / most, F.lit(1.0)).alias("probability"))
    point = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 40)) / float(1 << 40)
    # One row per cell: a handful beside the documents, which Spark broadcasts when its measured size allows.
    return (documents.drop("probability", "sampled")
            .join(drawn, [F.col(d).eqNullSafe(F.col(f"_cell_{d}")) for d in dims], "left").drop(*[f"_cell_{d}" for d in dims])
            .withColumn("probability", F.coalesce("probability", F.lit(0.0)))
            .withColumn("sampled", point < F.col("probability")))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability in a mix with levelled sources, languages and topics, and whether it is drawn."""
    documents = read_input(spark, folder, "documents").select(
        "doc_id", "source", "lang", text_topic(F.col("text")).alias("topic"), token_estimate(F.col("text")).alias("tokens"))
    return mix_documents(documents, ["source", "lang", "topic"], "tokens")
