"""Graph steps over a bipartite (group, node) incidence, e.g. movie to company.

Neither step materialises node pairs: a group with k nodes costs k rows, not
k squared, so a movie listing many companies or a company on a third of all
movies stays cheap. Iterations checkpoint their state to the shared folder
to keep lineage short and to survive lost executors.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import IterationStore


def linked_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b): the smallest node reachable from it.

    Alternates two steps on the edge list. Seen from each node, its larger
    neighbours, then its smaller ones, are linked to the smallest neighbour
    instead. Paths shorten by a factor per round, so a chain of n links takes
    about log n rounds. Ends when every node hangs on its component's smallest
    node and the edges no longer change.
    """
    store = IterationStore(edges.sparkSession, "components")
    up = store.keep(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    mark = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
    before = up.agg(F.count(F.lit(1)), mark).first()
    while True:
        both = up.where("u != v").select("u", "v").union(up.where("u != v").select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(
            F.struct(F.greatest("v", "m").alias("u"), F.least("v", "m").alias("v")),
            F.struct("u", F.col("m").alias("v")))).alias("e")).select("e.u", "e.v").where("u != v").distinct()
        up = store.keep(small)
        now = up.agg(F.count(F.lit(1)), mark).first()
        if now == before:
            break
        before = now
    nodes = edges.select("a").union(edges.select("b")).distinct().withColumnRenamed("a", "node")
    return nodes.join(up.select(F.col("u").alias("node"), "v"), "node", "left").select(
        "node", F.coalesce("v", "node").alias("component"))


def connected_components(incidence: DataFrame, group: str, node: str) -> DataFrame:
    """(node, component): the smallest node id reachable through shared groups."""
    inc = incidence.select(F.col(group).alias("g"), F.col(node).alias("a")).distinct()
    # Each group's members hang on its smallest one: k links for k members.
    edges = inc.join(inc.groupBy("g").agg(F.min("a").alias("b")), "g").select("a", "b")
    return linked_components(edges).withColumnRenamed("node", node)


def weighted_pagerank(
    incidence: DataFrame, group: str, node: str, damping: float = 0.85, tol: float = 1e-8,
    check_every: int = 10,
) -> DataFrame:
    """PageRank on the co-membership graph: w(a, b) = groups holding both a and b.

    With x(b) = r(b) / W(b) and S(m) the sum of x over group m, the walk's
    inflow to a is the sum over a's groups of S(m) - x(a), since a group of k
    nodes links each member to the other k - 1 (W(b) = sum of k - 1).

    Nodes with W = 0 spread their rank evenly. That term only rescales the
    solution of r = (1 - d) / N + d * inflow(r), so the iteration runs
    without it (no global sum per step) and the result is normalised to sum 1
    at the end. Unlinked nodes keep (1 - d) / N throughout, so only linked
    nodes iterate, with Chebyshev acceleration (see below). Stops when the
    next correction is below ``tol`` relative for every node.
    """
    spark = incidence.sparkSession
    store = IterationStore(spark, "pagerank")
    inc = store.keep(incidence.select(F.col(group).alias("g"), F.col(node).alias("n")).distinct())
    sizes = inc.groupBy("g").agg(F.count(F.lit(1)).alias("k"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Incidence of groups with at least two nodes, laid out by group so the
    # per-group window needs no shuffle.
    linked = store.keep(inc.join(sizes.where(F.col("k") > 1), "g").select("g", "n", "k"))
    links = linked.select("g", "n").repartition(parts, "g").persist()
    weight = store.keep(linked.groupBy("n").agg(F.sum(F.col("k") - 1).alias("W")))
    total = inc.select("n").distinct().count()
    if total == 0:
        return spark.createDataFrame([], f"{node} bigint, rank_score double")
    base = (1.0 - damping) / total
    # Chebyshev iteration for (I - d M) r = base on linked nodes. M = W D^-1
    # with W symmetric is similar to a symmetric matrix, so the spectrum of
    # I - d M lies in [1 - d, 1 + d]; with those bounds the error shrinks by
    # about (1 - sqrt(1 - d^2)) / d per step (0.56 for d = 0.85) instead of d.
    theta, delta = 1.0, damping
    sigma = theta / delta
    rho = 1.0 / sigma
    state = weight.select("n", "W", F.lit(0.0).alias("r"), F.lit(base).alias("res"),
                          F.lit(base / theta).alias("step"))
    by_group = Window.partitionBy("g")
    for i in count(1):
        # M applied to the step: inflow(a) = sum over a's groups of S(m) - x(a), x = step / W.
        # The node state rides along the link rows and back, so each step
        # reads the previous state once and plans grow linearly.
        per_link = links.join(state, "n").withColumn(
            "x", F.col("step") / F.col("W")).withColumn("S", F.sum("x").over(by_group))
        moved = per_link.groupBy("n").agg(
            F.sum(F.col("S") - F.col("x")).alias("m_step"), F.first("W").alias("W"), F.first("r").alias("r"),
            F.first("res").alias("res"), F.first("step").alias("step"),
        )
        rho_next = 1.0 / (2.0 * sigma - rho)
        res_next = F.col("res") - (F.col("step") - F.lit(damping) * F.col("m_step"))
        state = moved.select(
            "n", "W", (F.col("r") + F.col("step")).alias("r"), res_next.alias("res"),
            (F.lit(rho_next * rho) * F.col("step") + F.lit(2.0 * rho_next / delta) * res_next).alias("step"),
        )
        rho = rho_next
        if i % check_every == 0:
            state = store.keep(state)
            change = state.agg(F.max(F.abs(F.col("step")) / F.col("r"))).first()[0]
            if change is None or change < tol:
                break
    rank = state.select("n", (F.col("r") + F.col("step")).alias("r"))
    links.unpersist()
    unlinked = inc.select("n").distinct().join(weight, "n", "left_anti").select("n", F.lit(base).alias("r"))
    final = rank.select("n", "r").unionByName(unlinked)
    norm = final.agg(F.sum("r")).first()[0]
    return final.select(F.col("n").alias(node), (F.col("r") / F.lit(norm)).alias("rank_score"))
