"""Streaming jobs: late, split and repeated deliveries give the table that one delivery gives."""

import datetime as dt
import os

from pyspark.sql import functions as F

from reelhouse import schemas as S
from reelhouse.sources.parts import KeyedParts
from reelhouse.streaming import jobs
from reelhouse.streaming.sinks import read_batches
from tests.helpers import STAMP_A, STAMP_B, movies


def test_landing_stream_restarts_without_repeats(spark, scratch):
    # Made-up landing lines: two accepted, one truncated.
    src = os.path.join(scratch, "in")
    lines = [("landing/movies.ndjson", 1, '{"id": 1}'), ("landing/movies.ndjson", 2, '{"id": 2'), ("landing/movies.ndjson", 3, '{"id": 3}')]
    spark.createDataFrame(lines, jobs.LANDING_SCHEMA).write.parquet(os.path.join(src, "landing_lines.parquet"))
    out, ckpt = os.path.join(scratch, "lake"), os.path.join(scratch, "ckpt")
    for _ in range(2):
        jobs.landing_to_bronze(jobs.stream_input(spark, src, "landing_lines", jobs.LANDING_SCHEMA), out, ckpt)
    bronze = read_batches(spark, f"{out}/bronze", S.MOVIE_BRONZE).collect()
    assert sorted(r["id"] for r in bronze) == [1, 3]
    assert len({r[S.INGEST_TS] for r in bronze}) == 1
    assert [r["reason"] for r in read_batches(spark, f"{out}/quarantine", S.QUARANTINE).collect()] == ["not_json"]


def _curated(spark, scratch, deliveries):
    """Run the curated stream after each delivery; a delivery is a checkpoint name and rows."""
    src = os.path.join(scratch, "in")
    stored = spark.createDataFrame([], S.MOVIES_CURATED)
    for checkpoint, rows in deliveries:
        if rows:
            movies(spark, *rows).coalesce(1).write.mode("append").parquet(os.path.join(src, "movie_records.parquet"))
        table = jobs.curated_upsert_stream(jobs.stream_input(spark, src, "movie_records", S.MOVIE_BRONZE, files_per_batch=1), stored,
                                           os.path.join(scratch, "lake"), os.path.join(scratch, checkpoint))
    return sorted((r["movie_id"] or 0, r["movie_revenue"] or 0) for r in table.read().collect())


FIRST = [{"id": 1, "revenue": 10, "_ingest_ts": STAMP_A}, {"id": None, "_ingest_ts": STAMP_A}]
SECOND = [{"id": 1, "revenue": 20, "_ingest_ts": STAMP_B}, {"id": 2, "revenue": 5, "_ingest_ts": STAMP_B}]
EXPECTED = [(0, 0), (1, 20), (2, 5)]


def test_a_late_older_load_changes_nothing(spark, scratch):
    assert _curated(spark, scratch, [("c", SECOND), ("c", FIRST)]) == EXPECTED


def test_a_load_may_arrive_in_parts(spark, scratch):
    again = [{"id": None, "_ingest_ts": STAMP_A}]
    assert _curated(spark, scratch, [("c", FIRST), ("c", again), ("c", SECOND[:1]), ("c", SECOND[1:])]) == EXPECTED


def test_a_new_checkpoint_adds_new_rows_only(spark, scratch):
    assert _curated(spark, scratch, [("c", FIRST), ("other", SECOND), ("third", [])]) == EXPECTED


def test_a_small_load_leaves_other_parts_alone(spark, scratch):
    stored = spark.createDataFrame([(i, *[None] * 14, dt.datetime(2020, 1, 1)) for i in range(100)], S.MOVIES_CURATED)
    loads = [[{"id": i, "revenue": i, "_ingest_ts": STAMP_A} for i in range(100)], [{"id": 7, "revenue": 70, "_ingest_ts": STAMP_B}]]
    src, root = os.path.join(scratch, "in"), os.path.join(scratch, "lake")
    seen = []
    for rows in loads:
        movies(spark, *rows).coalesce(1).write.mode("append").parquet(os.path.join(src, "movie_records.parquet"))
        table = jobs.curated_upsert_stream(jobs.stream_input(spark, src, "movie_records", S.MOVIE_BRONZE), stored, root, os.path.join(scratch, "c"))
        seen.append({p: v[-1] for p, v in table.versions().items()})
    changed = [p for p in seen[1] if seen[0][p] != seen[1][p]]
    assert changed == table.touched(spark.createDataFrame([(7,)], "movie_id long")) and len(seen[1]) > 20
    state = KeyedParts(spark, f"{root}/movie_loads", jobs.columns_of(S.MOVIE_BRONZE, jobs.MOVIE_FINGERPRINT), "id")
    assert [p for p, v in state.versions().items() if len(v) > 1] == changed
    # What the second load read: the stored rows of its own part.
    assert all(f"_part={changed[0]}/" in f for f in table.read(changed, first=True).inputFiles())
    revenue = {r.movie_id: r.movie_revenue for r in table.read().collect()}
    assert revenue[7] == 70 and revenue[8] == 8 and len(revenue) == 100


def test_a_change_that_fails_leaves_the_table(spark, scratch):
    table = KeyedParts(spark, scratch + "/t", S.MOVIES_GENRES, "movie_id", 4)
    rows = spark.createDataFrame([(i, 1, "a") for i in range(20)] + [(None, 1, "b")], S.MOVIES_GENRES)
    table.replace(rows)
    try:
        table.fold(rows, lambda r: r.withColumn("genre_name", F.when(F.col("movie_id") == 3, F.raise_error(F.lit("stop"))).otherwise("c")))
    except Exception as stopped:
        assert "stop" in str(stopped)
    assert sorted(r.genre_name for r in table.read().collect()) == ["a"] * 20 + ["b"]
    table.fold(rows.where("movie_id = 3"), lambda r: r.distinct())
    assert table.read().count() == 21


def test_results_grow_with_the_batch(spark, scratch):
    """Only hours and movies of the second load get new results; a movie may also lose its popularity."""
    src = os.path.join(scratch, "in")
    loads = [[{"id": i, "popularity": float(i), "_ingest_ts": STAMP_A + i * 3_600_000_000} for i in range(60)],
             [{"id": 59, "popularity": None, "_ingest_ts": STAMP_B * 2}, {"id": 58, "popularity": 1.5, "_ingest_ts": STAMP_B * 2}]]
    stream = lambda: jobs.stream_input(spark, src, "movie_records", S.MOVIE_BRONZE)
    for rows in loads:
        movies(spark, *rows).coalesce(1).write.mode("append").parquet(os.path.join(src, "movie_records.parquet"))
        volume = jobs.load_volume_stream(stream().selectExpr("'movies' dataset", "id", "_ingest_ts"), scratch + "/v", scratch + "/cv")
        top = jobs.trending_stream(stream(), scratch + "/t", scratch + "/ct")
    assert sum(len(v) > 1 for v in volume.versions().values()) <= 1 and sum(len(v) > 1 for v in top.versions().values()) <= 2
    assert sorted((r.row_count, r.distinct_ids) for r in volume.read().collect()) == [(1, 1)] * 60 + [(2, 2)]
    assert [r.movie_id for r in jobs.top_trending(top.read()).orderBy("rank").collect()] == [*range(57, 47, -1)]
