"""Sketch accuracy, graph results and model quality against exact computations."""

from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from reelhouse.plans import analytics, learning
from reelhouse.plans.catalog_reports import NEWEST_KEYED_MOVIES_SQL
from reelhouse.session import read_input
from tests.oracle import duckdb_connection


def test_distinct_ids_per_language_within_bounds(spark, medium):
    got = {r[0]: r[1] for r in analytics.approx_distinct_ids_per_language(spark, medium).collect()}
    con = duckdb_connection(medium)
    exact = dict(con.execute("SELECT original_language, count(DISTINCT id) FROM movie_records GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert got[k] == v if v <= 100 else abs(got[k] - v) <= 0.05 * v


def test_popularity_quantiles_rank_error(spark, medium):
    got = {r["genre_id"]: r for r in analytics.approx_popularity_quantiles(spark, medium).collect()}
    con = duckdb_connection(medium)
    rows = con.execute("""
        WITH n AS (SELECT id, _ingest_ts, max(popularity) AS p,
                          list_distinct(flatten(list([g.id for g in genres if g.id IS NOT NULL]))) AS gs
                   FROM movie_records WHERE id IS NOT NULL GROUP BY id, _ingest_ts
                   QUALIFY _ingest_ts = max(_ingest_ts) OVER (PARTITION BY id))
        SELECT g, list_sort(list(p)) FROM n, UNNEST(gs) AS u(g) WHERE p IS NOT NULL GROUP BY g""").fetchall()
    assert set(got) == {g for g, _ in rows}
    for g, values in rows:
        n = len(values)
        assert got[g]["movies"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = int(np.ceil(q * n))
            slack = max(1, int(0.01 * n))
            allowed = values[max(0, target - 1 - slack): target + slack]
            assert got[g][name] in allowed


def test_top_companies_bounds(spark, medium):
    got = {r[0]: r[1] for r in analytics.approx_top_companies(spark, medium).collect()}
    con = duckdb_connection(medium)
    total = con.execute("SELECT count(*) FROM movie_records").fetchall()[0][0]
    exact = dict(con.execute("""SELECT c, count(*) FROM (SELECT list_distinct([x.id for x in production_companies
                 if x.id IS NOT NULL]) AS cs FROM movie_records), UNNEST(cs) AS u(c) GROUP BY c""").fetchall())
    for c, n in exact.items():
        if n >= 0.005 * total:
            assert c in got
        if n < 0.0025 * total:
            assert c not in got
    for c, n in got.items():
        assert abs(n - exact[c]) <= 0.001 * total


def test_pagerank_matches_exact_solution(spark, small):
    got = {r[0]: r[1] for r in analytics.company_influence_rank(spark, small).collect()}
    con = duckdb_connection(small)
    inc = con.execute(f"""SELECT DISTINCT n.id, c.id FROM ({NEWEST_KEYED_MOVIES_SQL}) n,
                          UNNEST(n.production_companies) AS u(c) WHERE c.id IS NOT NULL""").fetchall()
    nodes = sorted({c for _, c in inc})
    idx = {c: i for i, c in enumerate(nodes)}
    groups = defaultdict(list)
    for m, c in inc:
        groups[m].append(idx[c])
    n = len(nodes)
    w = np.zeros((n, n))
    for members in groups.values():
        for a in members:
            for b in members:
                if a != b:
                    w[a, b] += 1
    out = w.sum(1)
    p = np.zeros((n, n))
    for b in range(n):
        if out[b] > 0:
            p[:, b] = w[b, :] / out[b]
    dangling = (out == 0).astype(float)
    exact = np.linalg.solve(np.eye(n) - 0.85 * (p + np.outer(np.ones(n), dangling) / n), np.full(n, 0.15 / n))
    assert set(got) == set(nodes)
    assert max(abs(got[c] - exact[idx[c]]) / exact[idx[c]] for c in nodes) < 1e-6


def test_deciles_are_balanced(spark, medium):
    rows = analytics.popularity_quantile_bands_exact(spark, medium).groupBy("decile").count().collect()
    sizes = sorted(r["count"] for r in rows)
    assert len(rows) == 10 and sizes[-1] - sizes[0] <= 1


def test_sample_is_reproducible_and_stratified(spark, medium):
    a = {r["movie_id"] for r in analytics.stratified_movie_sample(spark, medium).collect()}
    b = {r["movie_id"] for r in analytics.stratified_movie_sample(spark, medium).repartition(5).collect()}
    assert a == b and a


def test_sample_takes_the_same_share_of_every_language(spark, medium):
    counts = lambda df: {r[0]: r[1] for r in df.groupBy("movie_original_language").count().collect()}
    taken = counts(analytics.stratified_movie_sample(spark, medium))
    assert taken == {k: -(-n // 10) for k, n in counts(read_input(spark, medium, "movie_catalog")).items()}


def test_long_chains_are_one_component(spark):
    from reelhouse.operators.graph import linked_components

    chain = spark.createDataFrame([(i, i + 1) for i in range(300)], "a int, b int")
    assert {r["component"] for r in linked_components(chain).collect()} == {0}


def test_revenue_model_quality(spark, medium):
    bronze = read_input(spark, medium, "movie_records")
    predictions = learning.revenue_model(spark, medium)
    assert predictions.where(F.col("predicted_revenue") <= 0).count() == 0
    assert learning.revenue_r2(predictions, bronze) >= 0.5


def test_genre_tagger_quality(spark, medium):
    tags = learning.genre_tagger(spark, medium)
    docs = learning.labelled_genres(read_input(spark, medium, "movie_records"))
    truth = docs.where(F.pmod("movie_id", F.lit(5)) == 0).select("movie_id", F.explode("labels").alias("genre_id"))
    hits = tags.join(truth, ["movie_id", "genre_id"]).count()
    assert 2 * hits / (tags.count() + truth.count()) >= 0.6
