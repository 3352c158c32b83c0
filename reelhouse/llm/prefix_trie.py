"""The trie of a log's conversations, with totals over each node's subtree.

Conversations that begin alike share a path. A node stands for one sequence of
first turns, told by a hash that grows turn by turn. For totals over subtrees
every node would have to meet all its ancestors, or each depth take a round.
Instead, depths are cut into bands of fixed height, and a node meets only its
ancestors in its own band. The top nodes of the bands form a smaller trie,
summed up in the same way, and their finished totals go to the nodes of the
band above. Rounds grow with the logarithm of the depth, and a node is copied
at most twice as often as a band is high.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import IterationStore

#: Depths in a band.
HEIGHT = 8
#: Turn numbers in a section. A conversation's turns are numbered and hashed section by section, so a huge one spreads over tasks.
SECTION = 1024
#: Range of conversation ids that are joined to one text before a list's digest is taken.
IDS = 4096

KEY = ["depth", "a", "b"]


def _with_earlier(rows: DataFrame, **totals: tuple[Column, callable]) -> DataFrame:
    """Add what the earlier sections of the conversation come to, per name: (aggregate of a section, aggregate of those).

    Most conversations have only one section and take no part in the shuffle's other side.
    """
    before = Window.partitionBy("conv_id").orderBy("section").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (rows.groupBy("conv_id", "section").agg(*[one.alias(name) for name, (one, _) in totals.items()])
               .select(F.col("conv_id").alias("_c"), F.col("section").alias("_s"), *[every(name).over(before).alias(name) for name, (_, every) in totals.items()])
               .dropna(subset=list(totals)))
    return rows.join(earlier, (F.col("conv_id") == F.col("_c")) & F.col("section").eqNullSafe(F.col("_s")), "left").drop("_c", "_s").fillna(
        0, list(totals))


def turn_digests(turns: DataFrame, section: int = SECTION) -> DataFrame:
    """(conv_id, turn, section, bytes, content): what the trie needs of each turn, without its text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.floor(F.col("turn") / section).alias("section"),
        F.octet_length(text).alias("bytes"), F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256)).alias("content"))


def turn_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each node on each conversation's path: conv_id, depth, a, b, parent_a, parent_b, bytes.

    ``turns`` comes from turn_digests. a and b are 120 bits that tell the first ``depth`` turns: a hash of each
    turn and its position, combined by exclusive or. The root (depth 0) is on every path. ``bytes`` is the
    length of the last turn's text.
    """
    by_turn = Window.partitionBy("conv_id", "section").orderBy("turn", "content")
    rows = _with_earlier(turns.withColumn("place", F.row_number().over(by_turn)), n=(F.count(F.lit(1)), F.sum))
    depth = (F.col("place") + F.col("n")).cast("int")
    digest = F.sha2(F.concat(depth.cast("string").cast("binary"), F.lit(b":"), "content"), 256)
    rows = rows.select("conv_id", "section", "place", depth.alias("depth"), "bytes", *[
        F.conv(F.substring(digest, start, 15), 16, 10).cast("long").alias(name) for name, start in (("last_a", 1), ("last_b", 16))])
    rows = _with_earlier(rows, a=(F.bit_xor("last_a"), F.bit_xor), b=(F.bit_xor("last_b"), F.bit_xor))
    so_far = Window.partitionBy("conv_id", "section").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({h: F.col(h).bitwiseXOR(F.bit_xor(f"last_{h}").over(so_far)) for h in ("a", "b")})
    paths = rows.select("conv_id", *KEY, *[F.col(h).bitwiseXOR(F.col(f"last_{h}")).alias(f"parent_{h}") for h in ("a", "b")], "bytes")
    ids = conversations.select(F.col("conv_id").cast("long")).dropna().union(turns.select("conv_id")).distinct()
    return paths.unionByName(ids.selectExpr("conv_id", "0 depth", "0L a", "0L b", "0L parent_a", "0L parent_b", "0 bytes"))


def subtree_totals(store: IterationStore, paths: DataFrame, nodes: DataFrame, values: list[str], height: int = HEIGHT) -> DataFrame:
    """depth, a, b and the sum of each of ``values`` over the node's subtree.

    ``nodes`` holds depth, a, b, the values, and as conv_id one conversation whose path in ``paths``
    (conv_id, depth, a, b) goes through the node.
    """
    band = F.floor(F.col("depth") / height)
    steps = paths.select("conv_id", band.alias("band"), *KEY)
    names = nodes.select("conv_id", *KEY)

    def at_ancestors(rows: DataFrame, at: Column) -> DataFrame:
        """The values of each row, once for each ancestor in the band ``at`` (for its own band, also for itself)."""
        rows = rows.select("conv_id", F.col("depth").alias("own"), at.alias("band"), *values)
        return rows.join(steps, ["conv_id", "band"]).where("depth <= own").select(*KEY, *values)

    def summed(rows: DataFrame) -> DataFrame:
        return store.keep(rows.groupBy(*KEY).agg(*[F.sum(v).alias(v) for v in values]))

    inside = summed(at_ancestors(nodes, band))
    if (nodes.agg(F.max("depth")).first()[0] or 0) < height:
        return inside
    top = F.col("depth") % height == 0
    smaller = (F.col("depth") / height).cast("int").alias("depth")
    finished = subtree_totals(store, paths.where(top).select("conv_id", smaller, "a", "b"),
                              inside.where(top).join(names, KEY).select("conv_id", smaller, "a", "b", *values), values, height)
    below = finished.where("depth > 0").withColumn("depth", F.col("depth") * height).join(names, KEY)
    return summed(inside.unionByName(at_ancestors(below, band - 1)))


def id_list_digests(members: DataFrame, key: list[str]) -> DataFrame:
    """``key`` and sha256: the digest of each group's distinct ``conv_id`` in ascending order, joined by commas.

    Ids are first joined over fixed ranges, so even a list of many millions is hashed piece by piece.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, digest = None, None

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(key, group)) | {"sha256": digest.hexdigest()}], schema=out)

        for batch in batches:
            out = pa.schema([*(batch.schema.field(k) for k in key), ("sha256", pa.string())])
            rows = []
            for *found, ids in zip(*(batch.column(c).to_pylist() for c in [*key, "ids"])):
                if found == group:
                    digest.update(b",")
                else:
                    if group is not None:
                        rows.append(dict(zip(key, group)) | {"sha256": digest.hexdigest()})
                    group, digest = found, hashlib.sha256()
                digest.update(ids.encode())
            yield pa.RecordBatch.from_pylist(rows, schema=out)
        if group is not None:
            yield row()

    pieces = members.groupBy(*key, F.floor(F.col("conv_id") / IDS).alias("piece")).agg(
        F.array_join(F.array_sort(F.collect_set("conv_id")).cast("array<string>"), ",").alias("ids"))
    ordered = pieces.repartition(*key).sortWithinPartitions(*key, "piece")
    return ordered.mapInArrow(digests, ", ".join(f"{k} {members.schema[k].dataType.simpleString()}" for k in key) + ", sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, height: int = HEIGHT, section: int = SECTION) -> DataFrame:
    """One row per distinct sequence of first turns (role, text), from the empty one on.

    conv_id is the smallest of the ``n_convs`` conversations that start with it; with ``depth`` it names the
    node, and parent_conv_id names its parent (null for the root). n_children counts the nodes right below,
    n_leaves the childless ones in the subtree, the node included. saved_tokens estimates what shared prefixes
    save: over the subtree, the bytes of each node's last text times the conversations but one.
    ends_sha256 tells which conversations end here, as a digest of their ids in order.

    ``turns`` holds conv_id, turn, role, text. Turns go by number (null first), and those of equal
    number by a hash of role and text; a null role or text counts as empty, and repeated rows are turns of their own. ``conversations`` (conv_id) may
    add some without turns. Rows without a conv_id are left out; further columns are ignored.
    """
    store = IterationStore(turns.sparkSession, "trie")
    digests = store.keep(turn_digests(turns, section))
    paths = store.keep(turn_paths(digests, digests if conversations is None else conversations))
    nodes = store.keep(paths.groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.first("parent_a").alias("parent_a"),
        F.first("parent_b").alias("parent_b"), F.first("bytes").alias("bytes")))
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(
        F.count(F.lit(1)).alias("n_children"))
    nodes = store.keep(nodes.join(children, KEY, "left").fillna(0, ["n_children"]))
    totals = subtree_totals(store, paths.select("conv_id", *KEY), nodes.select(
        "conv_id", *KEY, (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens")), ["n_leaves", "saved_tokens"], height)
    last = paths.groupBy("conv_id").agg(F.max(F.struct(*KEY)).alias("end")).select("conv_id", "end.*")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"),
                           F.col("conv_id").alias("parent_conv_id"))
    # Many nodes can share a parent; adaptive execution splits such a key, as parents are unique.
    return (nodes.join(totals, KEY).join(id_list_digests(last, KEY), KEY, "left").join(parents, ["depth", "parent_a", "parent_b"], "left")
            .select("conv_id", F.col("depth").cast("long"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
