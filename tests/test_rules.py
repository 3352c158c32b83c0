"""Semantic rules of the silver and gold jobs on small hand-made rows."""

import datetime as dt
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelhouse import schemas as S
from reelhouse.functions import json_lines, strict_date
from reelhouse.functions.json_lines import json_values, line_problem
from reelhouse.plans import gold, movies, series
from reelhouse.plans.runs import freshness
from reelhouse.sources.tables import SchemaMismatch, conform
from tests.helpers import STAMP_A, STAMP_B, genres, movies as movie_rows, seasons, series as series_rows


def _empty_curated(spark):
    return spark.createDataFrame([], S.MOVIES_CURATED)


def _refresh(spark, stored, *loads):
    for load in loads:
        stored = spark.createDataFrame(movies.refresh_movies_curated(stored, load).collect(), S.MOVIES_CURATED)
    return stored


def test_ties_pick_one_row_for_every_partitioning(spark):
    a = movie_rows(spark, {"id": 1, "title": "X", "popularity": 1.0, "genres": genres((1, "Drama")), "_ingest_ts": STAMP_A},
                   {"id": 1, "title": "Y", "popularity": 1.0, "genres": genres((2, "Comedy")), "_ingest_ts": STAMP_A})
    picks = set()
    for n in (1, 3, 8):
        cur = movies.movies_curated_source(a.repartition(n)).collect()
        links = movies.movie_genre_rows(movies.newest_movies(a.repartition(n))).collect()
        assert len(cur) == 1
        picks.add((cur[0]["localized_title"], tuple(sorted(r["genre_name"] for r in links))))
    assert len(picks) == 1
    title, names = picks.pop()
    assert (title, names) in {("X", ("Drama",)), ("Y", ("Comedy",))}


@pytest.mark.parametrize("stamp", [STAMP_A, STAMP_A - 1, None])
def test_guard_needs_a_strictly_newer_version(spark, stamp):
    stored = _refresh(spark, _empty_curated(spark), movie_rows(spark, {"id": 1, "revenue": 10, "_ingest_ts": STAMP_A}))
    source = movies.curated_movie_rows(movie_rows(spark, {"id": 1, "revenue": 20, "_ingest_ts": stamp}))
    out = movies.merge_upsert(stored, source, "movie_id", "as_of", S.MOVIES_UPDATED).collect()
    assert [r["movie_revenue"] for r in out] == [10]


def test_newer_null_overwrites_and_absent_movies_stay(spark):
    a = movie_rows(spark, {"id": 1, "revenue": 10, "_ingest_ts": STAMP_A}, {"id": 2, "revenue": 5, "_ingest_ts": STAMP_A})
    b = movie_rows(spark, {"id": 1, "revenue": None, "_ingest_ts": STAMP_B})
    out = {r["movie_id"]: r for r in _refresh(spark, _empty_curated(spark), a, b).collect()}
    assert out[1]["movie_revenue"] is None
    assert out[1]["as_of"] == dt.datetime(2025, 7, 24, 0, 0, 0, 123456)
    assert out[2]["movie_revenue"] == 5


def test_updates_are_partial_so_history_matters(spark):
    a = movie_rows(spark, {"id": 1, "original_title": "Old", "budget": 5, "revenue": 10, "_ingest_ts": STAMP_A})
    b = movie_rows(spark, {"id": 1, "original_title": "New", "budget": 6, "revenue": 20, "_ingest_ts": STAMP_B})
    two = _refresh(spark, _empty_curated(spark), a, b).collect()[0]
    assert (two["movie_title"], two["movie_budget"], two["movie_revenue"]) == ("Old", 5, 20)
    one = _refresh(spark, _empty_curated(spark), a.unionByName(b)).collect()[0]
    assert (one["movie_title"], one["movie_budget"], one["movie_revenue"]) == ("New", 6, 20)


def test_null_ids_are_inserted_on_every_refresh(spark):
    a = movie_rows(spark, {"id": None, "title": "p", "_ingest_ts": STAMP_A}, {"id": None, "title": "q", "_ingest_ts": STAMP_A})
    once = _refresh(spark, _empty_curated(spark), a)
    assert once.count() == 1
    assert _refresh(spark, once, a).count() == 2


def test_children_only_accumulate_and_keep_two_names(spark):
    stored = spark.createDataFrame([], S.MOVIES_GENRES)
    a = movie_rows(spark, {"id": 1, "genres": genres((1, "Drama"), (2, "Comedy")), "_ingest_ts": STAMP_A})
    b = movie_rows(spark, {"id": 1, "genres": genres((1, "Melodrama"), (3, "Crime")), "_ingest_ts": STAMP_B})
    stored = stored.unionByName(movies.new_movie_genre_links(stored, a))
    stored = spark.createDataFrame(stored.collect(), S.MOVIES_GENRES)
    stored = stored.unionByName(movies.new_movie_genre_links(stored, b))
    assert sorted((r["genre_id"], r["genre_name"]) for r in stored.collect()) == [(1, "Drama"), (2, "Comedy"), (3, "Crime")]
    twice = movie_rows(spark, {"id": 1, "genres": genres((1, "Drama"), (1, "Drama"), (1, "Drame")), "_ingest_ts": STAMP_A})
    assert movies.new_movie_genre_links(spark.createDataFrame([], S.MOVIES_GENRES), twice).count() == 2


def test_empty_null_and_null_element_arrays(spark):
    rows = movie_rows(spark, {"id": 1, "genres": [], "_ingest_ts": STAMP_A}, {"id": 2, "genres": None, "_ingest_ts": STAMP_A},
                      {"id": 3, "genres": [None], "_ingest_ts": STAMP_A})
    out = movies.movie_genre_rows(rows).collect()
    assert [(r["movie_id"], r["genre_id"], r["genre_name"]) for r in out] == [(3, None, None)]


def test_first_season_element_wins(spark):
    rows = series_rows(spark, {"id": 7, "seasons": seasons((10, "First", 1, 8, "2020-01-01"), (10, "Second", 1, 12, "")),
                               "_ingest_ts": STAMP_A})
    out = series.series_season_rows(rows).collect()
    assert [(r["season_id"], r["season_name"], r["season_episode_count"]) for r in out] == [(10, "First", 8)]


def test_dates_only_forgive_the_empty_string(spark):
    ok = spark.createDataFrame([("",), (None,), ("2020-02-29",)], "d string")
    assert [r[0] for r in ok.select(strict_date("d")).collect()] == [None, None, dt.date(2020, 2, 29)]
    for bad in (" ", "2020", "2021-02-30", " 2020-01-01"):
        with pytest.raises(Exception, match="invalid"):
            spark.createDataFrame([(bad,)], "d string").select(strict_date("d")).collect()


def test_as_of_ignores_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Jakarta")
        row = movies.movies_curated_source(movie_rows(spark, {"id": 1, "_ingest_ts": STAMP_A})).collect()[0]
        assert row["as_of"] == dt.datetime(2025, 7, 23, 0, 0, 0, 123456)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_gold_fans_out_over_genres_and_seasons(spark):
    def one(i, g, s):
        return {"id": i, "genres": genres(*[(k, f"G{k}") for k in range(g)]),
                "seasons": seasons(*[(100 * i + k, f"S{k}", k + 1, 1, "") for k in range(s)]), "_ingest_ts": STAMP_A}

    rows = series_rows(spark, one(1, 2, 3), one(2, 0, 3), one(3, 2, 0), one(4, 0, 0))
    newest = series.newest_series(rows)
    details = gold.series_details(series.curated_series_rows(newest), series.series_genre_rows(newest),
                                  series.series_season_rows(newest))
    assert details.count() == 6 + 3 + 2 + 1
    twins = movie_rows(spark, {"id": 1, "title": "T", "_ingest_ts": STAMP_A}, {"id": 2, "title": "T", "_ingest_ts": STAMP_A})
    cur = movies.movies_curated_source(twins)
    assert gold.movies_details(cur, spark.createDataFrame([], S.MOVIES_GENRES)).distinct().count() == 1
    assert gold.movies_details(cur, spark.createDataFrame([], S.MOVIES_GENRES)).count() == 2


def test_writes_check_columns_and_types(spark):
    target = S.struct(("a", S.LONG), ("b", S.STRING))
    reordered = spark.createDataFrame([("x", 1)], "b string, a bigint")
    assert conform(reordered, target).columns == ["a", "b"]
    with pytest.raises(SchemaMismatch):
        conform(spark.createDataFrame([(1, "x", 2)], "a bigint, b string, c int"), target)
    with pytest.raises(SchemaMismatch):
        conform(spark.createDataFrame([(4.7, "x")], "a double, b string"), target)


def test_json_values_are_split_and_compacted(spark):
    # Made-up documents: one pretty-printed with a NULL and non-ASCII text, one holding two values.
    docs = spark.createDataFrame([
        ("a.json", '{\n  "id": 1,\n  "name": "Caf\\u00e9 漢",\n  "x": null,\n  "v": 1.0\n}\n'),
        ("b.json", '{"id": 2} {"id": 3}'),
    ], "member string, content string")
    out = docs.select("member", json_values("member")(F.col("content")).alias("v")).collect()
    got = {r["member"]: r["v"] for r in out}
    assert got["a.json"] == ['{"id":1,"name":"Café 漢","x":null,"v":1.0}']
    assert got["b.json"] == ['{"id":2}', '{"id":3}']
    bad = spark.createDataFrame([("c.json", '{"id": ')], "member string, content string")
    with pytest.raises(Exception, match="c.json"):
        bad.select(json_values("member")(F.col("content"))).collect()


def test_few_texts_are_python_strings_at_a_time():
    """A full batch of texts (made up, 20 MB) is split with little memory beside Arrow's own."""
    texts = pa.array(['{"id": %d, "text": "%s"}' % (i, "x" * 2000) for i in range(10_000)])
    lists = json_lines._make_lister(json_lines._make_splitter(), json_lines.TEXTS)
    tracemalloc.start()
    out = lists(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(out) == len(texts) and out[9999].as_py()[0].startswith('{"id":9999,')
    assert peak < 4 << 20


def test_line_reasons(spark):
    # Made-up landing lines covering each rejection reason.
    lines = spark.createDataFrame([
        ("",), ("   ",), ('{"id": 1',), ('{"id": 1} {"id": 2}',), ('[{"id": 1}]',), ('{"id": 95.5}',),
        ('{"id": "95"}',), ('{"title": 5}',), ('{"genres": [{"id": 1.5}]}',), ('{"id": 1, "extra": {"x": 1}}',),
        ('  {"id": null, "adult": true}  ',),
    ], "value string")
    got = [r[0] for r in lines.select(line_problem(S.MOVIE_DOC)(F.col("value"))).collect()]
    assert got == ["blank", "blank", "not_json", "not_json", "not_object", "type_mismatch", "type_mismatch",
                   "type_mismatch", "type_mismatch", None, None]


def test_freshness_window(spark):
    newest = dt.datetime(2025, 7, 23, 12, 0, tzinfo=dt.timezone.utc)
    stamp = int(newest.timestamp() * 1_000_000)
    table = movie_rows(spark, {"id": 1, "_ingest_ts": stamp})
    empty = movie_rows(spark)
    rows = freshness({"fresh": table}, newest + dt.timedelta(minutes=59)).collect()
    assert rows[0]["fresh"] is True
    rows = freshness({"stale": table, "empty": empty}, newest + dt.timedelta(minutes=61)).collect()
    assert {r["table_name"]: r["fresh"] for r in rows} == {"stale": False, "empty": False}


def test_json_folder_scan_reads_one_level(spark, scratch):
    import os

    from reelhouse.sources.archive import scan_json_files

    os.makedirs(os.path.join(scratch, "docs", "sub"))
    # Made-up documents.
    for path, text in (("docs/a.json", '{"id": 1}'), ("docs/_b.json", '{"id": 2}'), ("docs/b.txt", "note"), ("docs/sub/c.json", '{"id": 3}')):
        with open(os.path.join(scratch, path), "w") as f:
            f.write(text)
    rows = scan_json_files(spark, os.path.join(scratch, "docs")).collect()
    assert sorted(r["content"] for r in rows) == ['{"id": 1}', '{"id": 2}']


def test_gold_summary_groups_filters_and_limits(spark):
    rows = spark.createDataFrame([("Drama", 5), ("Drama", 7), ("Crime", 1), (None, 2)], "genre_name string, movie_revenue bigint")
    out = gold.gold_summary(rows, ["genre_name"], {"revenue": F.sum("movie_revenue")},
                            where=F.col("genre_name").isNotNull(), top=1, order_by=[F.col("revenue").desc()])
    assert [tuple(r) for r in out.collect()] == [("Drama", 12)]


def test_season_drift_compares_first_and_newest_counts(spark):
    from reelhouse.plans.bronze_reports import season_drift

    rows = series_rows(
        spark,
        {"id": 7, "seasons": seasons((10, "S1", 1, 8, ""), (11, "S2", 2, 3, "")), "_ingest_ts": STAMP_A},
        {"id": 7, "seasons": seasons((10, "S1", 1, 8, ""), (11, "S2", 2, 12, ""), (12, "S3", 3, 1, "")),
         "_ingest_ts": STAMP_B},
    )
    out = [(r["season_id"], r["first_episode_count"], r["latest_episode_count"]) for r in season_drift(rows).collect()]
    assert out == [(11, 3, 12)]


def test_stale_links_are_the_dropped_genres(spark):
    from reelhouse.plans.catalog_reports import stale_links

    links = spark.createDataFrame([(1, 1, "Drama"), (1, 2, "Comedy"), (2, 5, "Crime"), (None, 1, "Drama")],
                                  S.MOVIES_GENRES)
    newest = movies.newest_movies(movie_rows(spark, {"id": 1, "genres": genres((1, "Drama")), "_ingest_ts": STAMP_B}))
    assert [tuple(r) for r in stale_links(links, newest).collect()] == [(1, 2, "Comedy")]


def test_archive_member_selection_and_value_order(spark):
    from reelhouse.sources.archive import compact_members

    # Made-up archive members covering the selection rules.
    members = spark.createDataFrame([
        ("movies/movies/1.json", '{"id": 1}\n{"id": 2}'),
        ("movies/movies/_2.json", '{"id": 3}'),
        ("movies/movies/3.JSON", '{"id": 4}'),
        ("movies/movies/sub/4.json", '{"id": 5}'),
        ("movies/movies/5.json.bak", '{"id": '),
        ("movies/movies/notes.txt", "hello"),
        ("movies/movies/dir/", None),
        ("series/series/9.json", '{"id": 9}'),
    ], "member string, content string")
    rows = sorted((r["member"], r["seq"], r["value"]) for r in compact_members(members, "movies").collect())
    assert rows == [("movies/movies/1.json", 1, '{"id":1}'), ("movies/movies/1.json", 2, '{"id":2}'),
                    ("movies/movies/_2.json", 1, '{"id":3}')]


def test_unknown_fields_count_single_object_lines(spark):
    from reelhouse.sources.landing import unknown_fields

    # Made-up landing lines: two carry an unknown field (one of them badly typed), the rest are not single objects.
    lines = spark.createDataFrame([
        ("landing/movies.ndjson", 3, '{"id": 1, "extra": 2}'),
        ("landing/movies.ndjson", 5, '{"id": "x", "extra": 3, "Id": 1}'),
        ("landing/movies.ndjson", 7, '[{"extra": 1}]'),
        ("landing/movies.ndjson", 9, '{"extra": 1} {"z": 1}'),
        ("landing/series.ndjson", 1, '{"id": 1, "extra": 2, "seasons": []}'),
    ], "path string, line_no bigint, value string")
    got = sorted(tuple(r) for r in unknown_fields(lines).collect())
    assert got == [("landing/movies.ndjson", "Id", 1, 5), ("landing/movies.ndjson", "extra", 2, 3),
                   ("landing/series.ndjson", "extra", 1, 1)]
