"""Merge semantics against DuckDB's MERGE INTO on random tables, and refresh properties."""

from collections import Counter

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelhouse.operators.merge import merge_insert_only, merge_upsert
from reelhouse.plans.refresh import refresh_all_layers, seed_movie_state
from reelhouse.session import read_input, run_prefix
from reelhouse.sources.tables import GOLD, SILVER, Lakehouse

KEYS = st.one_of(st.none(), st.integers(0, 6))
VERSIONS = st.one_of(st.none(), st.integers(0, 3))
ROW = st.tuples(KEYS, VERSIONS, st.sampled_from(["a", "b", "c"]), st.sampled_from(["x", "y"]))
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
SCHEMA = "k bigint, v bigint, upd string, frozen string"


def _duck(target, source, merge_sql):
    con = duckdb.connect()
    con.execute(f"CREATE TABLE t ({SCHEMA.replace('string', 'varchar')})")
    con.execute(f"CREATE TABLE s ({SCHEMA.replace('string', 'varchar')})")
    if target:
        con.executemany("INSERT INTO t VALUES (?, ?, ?, ?)", target)
    if source:
        con.executemany("INSERT INTO s VALUES (?, ?, ?, ?)", source)
    con.execute(merge_sql)
    return Counter(con.execute("SELECT * FROM t").fetchall())


@SETTINGS
@given(target=st.lists(ROW, max_size=8), source=st.lists(ROW, max_size=8))
def test_upsert_matches_merge_into(spark, target, source):
    seen, unique = set(), []
    for r in source:  # the upsert source holds one row per non-NULL key
        if r[0] is None or r[0] not in seen:
            unique.append(r)
            seen.add(r[0])
    t, s = spark.createDataFrame(target, SCHEMA), spark.createDataFrame(unique, SCHEMA)
    got = Counter(tuple(r) for r in merge_upsert(t, s, "k", "v", ["v", "upd"]).collect())
    want = _duck(target, unique, """MERGE INTO t USING s ON t.k = s.k
        WHEN MATCHED AND s.v > t.v THEN UPDATE SET v = s.v, upd = s.upd
        WHEN NOT MATCHED THEN INSERT VALUES (s.k, s.v, s.upd, s.frozen)""")
    assert got == want


@SETTINGS
@given(target=st.lists(ROW, max_size=8), source=st.lists(ROW, max_size=8))
def test_insert_only_matches_merge_into(spark, target, source):
    t, s = spark.createDataFrame(target, SCHEMA), spark.createDataFrame(source, SCHEMA)
    added = merge_insert_only(t, s, ["k", "v"])
    got = Counter(tuple(r) for r in t.unionByName(added).collect())
    want = _duck(target, source, """MERGE INTO t USING s ON t.k = s.k AND t.v = s.v
        WHEN NOT MATCHED THEN INSERT VALUES (s.k, s.v, s.upd, s.frozen)""")
    assert got == want


def test_refresh_properties(spark, small, scratch):
    lake = Lakehouse(spark, scratch, run_prefix(scratch) + "p")
    seed_movie_state(lake, read_input(spark, small, "movie_catalog"), read_input(spark, small, "movie_genre_links"))
    m, s = read_input(spark, small, "movie_records"), read_input(spark, small, "series_records")

    keys = {"movies_curated": "movie_id", "movies_genres": "movie_id", "series_curated": "series_id",
            "series_seasons": "series_id"}

    def keyed(table):
        return Counter(tuple(r) for r in lake.read(SILVER, table).where(F.col(keys[table]).isNotNull()).collect())

    stored = {r["movie_id"]: r for r in read_input(spark, small, "movie_catalog").where("movie_id IS NOT NULL").collect()}
    refresh_all_layers(lake, m, s)
    first = {t: keyed(t) for t in ("movies_curated", "movies_genres", "series_curated", "series_seasons")}
    links_after_first = lake.read(SILVER, "movies_genres").count()
    refresh_all_layers(lake, m, s)
    for table, rows in first.items():
        assert keyed(table) == rows, table
    assert lake.read(SILVER, "movies_genres").count() >= links_after_first
    frozen = ["imdb_id", "movie_title", "localized_title", "movie_original_language", "movie_tagline",
              "movie_overview", "movie_budget", "movie_length"]
    for r in lake.read(SILVER, "movies_curated").where("movie_id IS NOT NULL").collect():
        old = stored.get(r["movie_id"])
        if old is not None:
            assert r["as_of"] >= old["as_of"]
            assert all(r[c] == old[c] for c in frozen)
    curated = lake.read(SILVER, "series_curated").where("series_id IS NOT NULL")
    genres = lake.read(SILVER, "series_genres").groupBy("series_id").count().withColumnRenamed("count", "g")
    seasons = lake.read(SILVER, "series_seasons").groupBy("series_id").count().withColumnRenamed("count", "s")
    expected = (curated.join(genres, "series_id", "left").join(seasons, "series_id", "left")
                .select(F.greatest(F.coalesce("g", F.lit(0)), F.lit(1)) * F.greatest(F.coalesce("s", F.lit(0)), F.lit(1)))
                .groupBy().sum().first()[0])
    nulls = lake.read(SILVER, "series_curated").where("series_id IS NULL").count()
    assert lake.read(GOLD, "series_details").count() == expected + nulls
