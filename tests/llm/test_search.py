"""Vector searches and the conversation trie against brute force, on small made-up rows that include odd ones."""

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelhouse.llm.hard_negatives import ResidueSystem, mine_hard_negatives
from reelhouse.llm.learned_partitions import balanced_partitions, fit_router, nearest, nearest_rows
from reelhouse.llm.prefix_trie import conversation_trie

VECTORS = "vec_id long, embedding array<float>, label int, rank string, score string, part string, anchor string, query_id int, wanted int"


def vectors(spark, rows):
    """Rows with nulls, numbers that are not finite, and columns named like the operators' own."""
    odd = [(None, [1.0, 0.0, 0.0], 1), (9001, None, 1), (9002, [1.0, None, 0.0], 1), (9003, [float("nan"), 0.0, 0.0], 1),
           (9004, [float("inf"), 0.0, 0.0], 1), (9005, [], 1), (9006, [1.0, 0.0, 0.0], None)]
    return spark.createDataFrame([(i, e, c, "x", "x", "x", "x", 1, 2) for i, e, c in [*rows, *odd]], VECTORS)


def random_rows(n, width, groups=4, seed=0):
    """Vectors around a few centres, every seventh one repeated exactly."""
    random_ = np.random.default_rng(seed)
    centres = random_.normal(size=(groups, width))
    x = centres[np.arange(n) % groups] + random_.normal(size=(n, width)) * 0.4
    x[7::7] = x[0]
    x = (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)
    return [(i, v.tolist(), int(c)) for i, (v, c) in enumerate(zip(x, random_.integers(0, 3, n)))]


@given(st.integers(1, 1500), st.sampled_from([1, 300, 2**20, 2**25]), st.integers(0, 99))
@settings(max_examples=40, deadline=None)
def test_residue_products_are_exact(width, size, seed):
    random_ = np.random.default_rng(seed)
    a, b = (random_.integers(-size, size + 1, (n, width)) for n in (3, 5))
    system = ResidueSystem(width, float(size) ** 2 * width)
    exact = [[sum(int(x) * int(y) for x, y in zip(r, c)) for c in b] for r in a]
    assert system.products(system.residues(a), system.residues(b)).tolist() == exact


def test_hard_negatives_match_all_pairs(spark):
    rows = random_rows(300, 8)
    short = (5000, [0.5, 0.5], 1)
    found = mine_hard_negatives(vectors(spark, [*rows, short]), F.col("vec_id") % 10 == 0).collect()
    assert {tuple(r) for r in found} == _hard_negatives([*rows, short])


def _hard_negatives(rows):
    whole = {i: ([math.floor(256 * x) for x in e], c) for i, e, c in rows if e}
    out = set()
    for a in (i for i in whole if i % 10 == 0):
        scores = sorted(((-sum(x * y for x, y in zip(whole[a][0], v)), i) for i, (v, _) in whole.items() if i != a))
        for p, positive in [s for s in scores if whole[s[1]][1] == whole[a][1]][:5]:
            hard = [s for s in scores if whole[s[1]][1] != whole[a][1] and 50 * -p <= 100 * -s[0] <= 95 * -p][:3]
            out |= {(a, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(hard, 1)}
    return out


def test_hard_negatives_of_few_or_no_rows(spark):
    rows = vectors(spark, [(0, [1.0, 0.0], 1), (1, [1.0, 0.0], 2)])
    assert mine_hard_negatives(rows, rows.vec_id == 0).collect() == []
    none = spark.createDataFrame([], VECTORS)
    assert mine_hard_negatives(none, none.vec_id == 0).collect() == []


def test_nearest_rows_find_nine_of_ten_and_score_exactly(spark):
    rows = random_rows(1200, 12, groups=30)
    table = vectors(spark, [*rows, (7000, [0.0] * 12, 1)])
    found = defaultdict(list)
    for r in nearest_rows(table, table.vec_id % 20 == 0, k=10).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    x = np.array([e for _, e, _ in rows], np.float64)
    exact = {i: np.lexsort((np.arange(len(x)), -(x * x[i]).sum(1))) for i in range(0, 1200, 20)}
    hits = [len({v for v, _ in found[i]} & set([j for j in order if j != i][:10])) for i, order in exact.items()]
    assert set(found) == set(exact) and np.mean(hits) >= 9
    for i, near in found.items():
        assert len(near) == 10 and near == sorted(near, key=lambda n: (-n[1], n[0]))
        assert np.allclose([s for _, s in near], [x[i] @ x[v] for v, _ in near], rtol=0, atol=1e-12)


def test_nearest_rows_of_small_tables(spark):
    none, few = spark.createDataFrame([], VECTORS), vectors(spark, [(0, [1.0, 0.0], 1), (1, [0.5, 0.0], 1), (2, [1.0, 0.0], 1)])
    assert nearest_rows(none, none.vec_id == 0).collect() == []
    # The odd row without a label has a usable vector.
    assert [tuple(r) for r in nearest_rows(few, few.vec_id == 0).orderBy("rank").collect()] == [
        (0, 1, 2, 1.0), (0, 2, 9006, 1.0), (0, 3, 1, 0.5)]


def test_separate_groups_need_few_partitions():
    x = np.array([e for _, e, _ in random_rows(4000, 32, groups=64, seed=3)])
    x = x[np.random.default_rng(1).permutation(len(x))]
    part = balanced_partitions(nearest(x, x, np.arange(len(x)), 10), x, 16)
    assert np.bincount(part).max() <= 4000 / 16 * 1.05 + 1
    assert fit_router(x, 10, 16).routes(x).mean() < 0.5


TURNS = "conv_id long, turn long, role string, text string, depth string, a string, b string, band string, section string, bytes string"


def trie(conversations):
    """Every node by brute force, from a list of turns per conversation."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(int)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
        ends[turns].append(c)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, own in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += children[node] == 0
            saved[node[:d]] += (len(own) - 1) * len(node[-1][1].encode()) if node else 0
    return {(min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children[node], leaves[node], saved[node],
             hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()) for node, own in members.items()}


@pytest.mark.parametrize("height,section", [(8, 1024), (2, 3)])
def test_trie_matches_brute_force(spark, height, section):
    r = random.Random(5)
    talks = {c: tuple((r.choice("ua"), r.choice(["yes", "nö", ""])) for _ in range(r.choice([0, 1, 2, 5, 9]))) for c in range(0, 90_000, 1000)}
    talks |= {c: talks[0] + (("u", "more"),) * 30 for c in (5, 6, 7)} | {9: ()}
    rows = [(c, i, role or None, text or None, *"xxxxxx") for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in [*talks, None]], "conv_id long")
    found = conversation_trie(spark.createDataFrame([*rows, (None, 1, "u", "nobody's", *"xxxxxx")], TURNS), ids, height, section)
    assert {tuple(n) for n in found.collect()} == trie(talks)


def test_trie_of_odd_turns(spark):
    """Turns without a number come first, those of equal number in one order everywhere, and repeated rows stay."""
    rows = [(1, None, "u", "b"), (1, 3, "u", "z"), (1, 3, "a", "z"), (1, 3, "a", "z"), (2, 1, "u", "b" * 100_000)]
    same = [(i, *r[1:]) for i in (3, 4) for r in reversed(rows[:4])]
    found = {tuple(n) for n in conversation_trie(spark.createDataFrame([(*r, *"xxxxxx") for r in rows + same], TURNS)).collect()}
    orders = [(("a", "z"), ("a", "z"), ("u", "z")), (("u", "z"), ("a", "z"), ("a", "z"))]
    assert found in [trie({c: (("u", "b"), *order) for c in (1, 3, 4)} | {2: (("u", "b" * 100_000),)}) for order in orders]
    assert conversation_trie(spark.createDataFrame([], TURNS)).collect() == []
