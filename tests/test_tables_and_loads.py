"""Table versions, restarts and the bronze loader's guarantees."""

import os

import pytest
from pyspark.sql import functions as F

from reelhouse import schemas as S
from reelhouse.sources.bronze import LoadRejected, load_bronze
from reelhouse.sources.tables import BRONZE, SILVER, Lakehouse
from reelhouse.session import run_prefix


def _lake(spark, scratch, tag="t"):
    return Lakehouse(spark, scratch, run_prefix(scratch) + tag)


def _lines(spark, *values):
    return spark.createDataFrame([("landing/movies.ndjson", i + 1, v) for i, v in enumerate(values)],
                                 "path string, line_no bigint, value string")


def test_replace_is_atomic_and_attach_finds_the_last_complete_version(spark, scratch):
    lake = _lake(spark, scratch)
    lake.declare(SILVER, "t", S.MOVIES_GENRES)
    lake.replace(SILVER, "t", spark.createDataFrame([(1, 1, "a")], S.MOVIES_GENRES))
    failing = spark.createDataFrame([(2, 2, "b")], S.MOVIES_GENRES).select(
        F.col("movie_id"), F.col("genre_id"), F.raise_error(F.lit("stop")).cast("string").alias("genre_name"))
    with pytest.raises(Exception):
        lake.replace(SILVER, "t", failing)
    assert [tuple(r) for r in lake.read(SILVER, "t").collect()] == [(1, 1, "a")]
    fresh = _lake(spark, scratch, "u")  # a new session's catalog knows nothing yet
    assert fresh.attach(SILVER, "t")
    assert [tuple(r) for r in fresh.read(SILVER, "t").collect()] == [(1, 1, "a")]


def test_append_twice_then_overwrite(spark, scratch):
    # Made-up landing lines.
    lake = _lake(spark, scratch)
    lines = _lines(spark, '{"id": 1}', '{"id": 2}', '{"id": 3}')
    counts = [load_bronze(lake, lines, "movies", S.MOVIE_DOC, "append").rows for _ in range(2)]
    assert counts == [3, 3] and lake.read(BRONZE, "movies").count() == 6
    result = load_bronze(lake, lines, "movies", S.MOVIE_DOC, "overwrite", stamp=42)
    table = lake.read(BRONZE, "movies")
    assert result.rows == 3 and table.count() == 3
    assert {r[0] for r in table.select(S.INGEST_TS).collect()} == {42}
    assert table.schema == S.MOVIE_BRONZE
    with pytest.raises(ValueError):
        load_bronze(lake, lines, "movies", S.MOVIE_DOC, "upsert")


def test_quarantine_and_strict_loads(spark, scratch):
    # Made-up landing lines with one blank, one truncated and one badly typed line.
    lake = _lake(spark, scratch)
    lines = _lines(spark, '{"id": 1, "title": "ok"}', "  ", '{"id": 2', '{"id": 3.5}', '{"id": 4, "unknown": [1]}')
    result = load_bronze(lake, lines, "movies", S.MOVIE_DOC, stamp=7)
    assert result.rows == 2 and result.rejected == 2
    assert sorted(r["id"] for r in lake.read(BRONZE, "movies").collect()) == [1, 4]
    q = lake.read(BRONZE, "movies_quarantine").collect()
    assert sorted((r["line_no"], r["reason"]) for r in q) == [(3, "not_json"), (4, "type_mismatch")]
    strict_lake = _lake(spark, scratch, "strict")
    with pytest.raises(LoadRejected):
        load_bronze(strict_lake, lines, "movies", S.MOVIE_DOC, strict=True)
    assert not strict_lake.exists(BRONZE, "movies")


def test_replace_never_reads_what_it_writes(spark, scratch):
    lake = _lake(spark, scratch)
    lake.declare(SILVER, "t", S.MOVIES_GENRES)
    lake.replace(SILVER, "t", spark.createDataFrame([(1, 1, "a")], S.MOVIES_GENRES))
    first = lake.location(SILVER, "t")
    lake.replace(SILVER, "t", lake.read(SILVER, "t").withColumn("genre_id", F.col("genre_id") + 1))
    assert lake.location(SILVER, "t") != first
    assert [tuple(r) for r in lake.read(SILVER, "t").collect()] == [(1, 2, "a")]
    assert os.path.isdir(first.replace("file:", ""))


def test_refresh_runs_user_queries_per_layer(spark, small, scratch):
    import os

    from reelhouse.plans.refresh import refresh_all_layers, seed_movie_state
    from reelhouse.session import read_input

    sql_dir = os.path.join(scratch, "sql")
    os.makedirs(os.path.join(sql_dir, "gold"))
    with open(os.path.join(sql_dir, "gold", "genre_counts.sql"), "w") as f:
        f.write("SELECT genre_name, count(*) AS n FROM {gold}.movies_details GROUP BY genre_name")
    lake = _lake(spark, scratch)
    seed_movie_state(lake, None, None)
    counts = refresh_all_layers(lake, read_input(spark, small, "movie_records"),
                                read_input(spark, small, "series_records"), sql_dir=sql_dir)
    assert counts["genre_counts"] == lake.read("gold", "movies_details").select("genre_name").distinct().count()


def test_gate_skips_a_stale_refresh(spark, scratch):
    import datetime as dt

    from reelhouse.plans.refresh import refresh_if_fresh, seed_movie_state
    from tests.helpers import STAMP_A, movies, series

    lake = _lake(spark, scratch)
    seed_movie_state(lake, None, None)
    m, s = movies(spark, {"id": 1, "_ingest_ts": STAMP_A}), series(spark)
    loaded = dt.datetime.fromtimestamp(STAMP_A / 1e6, dt.timezone.utc)
    assert refresh_if_fresh(lake, m, s, loaded + dt.timedelta(hours=2)) is None
    assert lake.read("silver", "movies_curated").count() == 0
    counts = refresh_if_fresh(lake, m, s, loaded + dt.timedelta(minutes=30))
    assert counts["movies_curated"] == 1


def test_prefix_inference_quarantines_late_fields_and_types(spark, scratch):
    from reelhouse.plans.ingest import load_inferred

    # Made-up landing lines.
    lake, lines = _lake(spark, scratch), _lines(spark, '{"x": 1}', '{"x": 2, "y": "late"}', '{"x": 1.5}')
    for mode, rows in (("append", 1), ("append", 2), ("overwrite", 1)):
        assert load_inferred(lake, lines, "things", infer_rows=1, stamp=1, write_mode=mode).count() == rows
    reasons = {r["reason"] for r in lake.read("bronze", "things_quarantine").collect()}
    assert reasons == {"unknown_field", "type_mismatch"}


def test_any_white_space_around_a_line_is_trimmed(spark, scratch):
    # Made-up landing lines: a tab alone, and one wrapped in non-breaking spaces.
    lines = _lines(spark, "\t", '\u00a0{"id": 7}\u00a0')
    result = load_bronze(_lake(spark, scratch), lines, "movies", S.MOVIE_DOC, strict=True)
    assert (result.rows, result.rejected) == (1, 0)


def test_landing_is_read_as_text_and_replaced_whole(spark, scratch):
    from reelhouse.sources.archive import write_landing

    for value in ("old", "new"):
        write_landing(spark.createDataFrame([("m", 1, value)], "member string, seq long, value string"), scratch, "movies")
    assert [r[0] for r in spark.read.text(f"{scratch}/landing/movies.ndjson").collect()] == ["new"]


def test_archives_are_expanded_into_their_files(spark, scratch):
    import zipfile

    from reelhouse.sources.archive import expand_archives

    with zipfile.ZipFile(f"{scratch}/a.zip", "w") as z:
        z.writestr("movies/movies/1.json", '{"id": 1}')
        z.writestr("series/series/2.json", '{"id": 2}')
    assert {r["member"] for r in expand_archives(spark, scratch).collect()} == {"movies/movies/1.json", "series/series/2.json"}


def test_user_queries_keep_braces_and_built_in_tables(spark, scratch):
    import os

    from reelhouse.plans.refresh import run_user_queries

    lake = _lake(spark, scratch)
    os.makedirs(f"{scratch}/sql/silver")
    with open(f"{scratch}/sql/silver/years.sql", "w") as f:
        f.write("SELECT regexp_like('1999', '^[0-9]{4}$') AS year")
    run_user_queries(lake, "silver", f"{scratch}/sql", lambda t: None)
    assert lake.read("silver", "years").first()["year"]
    os.rename(f"{scratch}/sql/silver/years.sql", f"{scratch}/sql/silver/movies_curated.sql")
    with pytest.raises(ValueError, match="built-in"):
        run_user_queries(lake, "silver", f"{scratch}/sql", lambda t: None)


def test_command_line_load_and_refresh(spark, scratch):
    import os

    from reelhouse import cli

    # Made-up landing file.
    landing = os.path.join(scratch, "movies.ndjson")
    with open(landing, "w") as f:
        f.write('{"id": 1, "title": "A", "genres": [{"id": 7, "name": "Drama"}]}\n\n{"id": 2, "title": "B"}\n')
    warehouse = os.path.join(scratch, "warehouse")
    report = cli.main(["load", "--warehouse", warehouse, "--filepath", landing, "--table_name", "movies"])
    assert report["rows"] == 2 and report["rejected"] == 0
    counts = cli.main(["refresh", "--warehouse", warehouse])
    assert counts["movies_curated"] == 2 and counts["movies_genres"] == 1 and counts["movies_details"] == 2
    # Another dataset, loaded in both modes, is there for the queries of a later session.
    other = ["load", "--warehouse", warehouse, "--filepath", landing, "--table_name", "people", "--write_mode"]
    assert [cli.main([*other, mode])["rows"] for mode in ("append", "append", "overwrite")] == [2, 4, 2]
    (name,) = {t.database + "." + t.name for d in spark.catalog.listDatabases() for t in spark.catalog.listTables(d.name) if t.name == "people"}
    spark.sql(f"DROP TABLE {name}")
    cli.main(["refresh", "--warehouse", warehouse])
    assert spark.table(name).count() == 2
    with pytest.raises(SystemExit):
        cli.main(["load", "--warehouse", warehouse, "--filepath", landing, "--table_name", "movies",
                  "--write_mode", "upsert"])


def test_command_line_ingests_an_archive(spark, scratch):
    import os
    import zipfile

    from reelhouse import cli

    # A made-up export archive: two movie documents in one file, one series document, and noise.
    exports = os.path.join(scratch, "exports")
    os.makedirs(exports)
    with zipfile.ZipFile(os.path.join(exports, "export.zip"), "w") as z:
        z.writestr("movies/movies/1.json", '{\n  "id": 1,\n  "title": "A"\n}\n{"id": 2, "title": "B"}')
        z.writestr("movies/movies/notes.txt", "not a document")
        z.writestr("movies/movies/extra/3.json", '{"id": 3}')
        z.writestr("series/series/7.json", '{"id": 7, "seasons": [{"id": 70, "season_number": 1}]}')
        z.writestr(zipfile.ZipInfo("series/series/batch/"), b"")
    report = cli.main(["ingest", "--warehouse", os.path.join(scratch, "wh"), "--archive-dir", exports])
    assert report["movies"]["rows"] == 2 and report["series"]["rows"] == 1


def test_fields_bind_by_name_whatever_the_key_order(spark, scratch):
    from reelhouse.plans.movies import movie_genre_rows
    from reelhouse.operators.dedup import newest_movies

    # Made-up landing lines whose genre objects list their keys in different orders.
    lake = _lake(spark, scratch)
    lines = _lines(spark, '{"id": 1, "genres": [{"id": 7, "name": "Drama"}]}',
                   '{"genres": [{"name": "Drama", "id": 7}], "id": 2}')
    load_bronze(lake, lines, "movies", S.MOVIE_DOC, stamp=5)
    rows = sorted(tuple(r) for r in movie_genre_rows(newest_movies(lake.read(BRONZE, "movies"))).collect())
    assert rows == [(1, 7, "Drama"), (2, 7, "Drama")]


def test_lines_nested_without_end_go_to_quarantine(spark, scratch):
    # Made-up landing lines: one nested more deeply than any reader takes, one deeply in a field that no column has.
    deep = ['{"id": 1, "x": ' + "[" * n + "]" * n + "}" for n in (100_000, 1500)]
    lake = _lake(spark, scratch)
    result = load_bronze(lake, _lines(spark, *deep, '{"id": 2, "popularity": ' + "1" * 1500 + "}", '{"id": 3}'), "movies", S.MOVIE_DOC)
    reasons = {r["line_no"]: r["reason"] for r in lake.read(BRONZE, "movies_quarantine").collect()}
    assert result.rows + result.rejected == 4 and reasons[1] == "not_json" and 4 not in reasons


def test_half_surrogate_pairs_stay_escapes(spark):
    from reelhouse.functions.json_lines import json_values

    # Made-up document with half an emoji.
    df = spark.createDataFrame([("a.json", '{"t": "x\\ud83d", "u": "\\ud83d\\ude00é"}')], "member string, content string")
    assert df.select(json_values("member")("content")).first()[0] == ['{"t":"x\\ud83d","u":"😀é"}']


def test_numbers_beyond_64_bits_load_with_an_inferred_schema(spark, scratch):
    from reelhouse.plans.ingest import load_inferred

    # Made-up landing lines.
    table = load_inferred(_lake(spark, scratch), _lines(spark, '{"n": 123456789012345678901234567890}', '{"n": 1}'), "big")
    assert sorted(r["n"] for r in table.collect()) == [1.0, 1.2345678901234568e29]


def test_strict_load_starts_again_without_invalid_lines(spark, scratch, caplog):
    from reelhouse.plans.ingest import load_all_or_valid

    # Made-up landing lines.
    lake = _lake(spark, scratch)
    result = load_all_or_valid(lake, _lines(spark, '{"id": 1}', '{"id": "x"}', " ", '{"id": 1}'), "movies", S.MOVIE_DOC)
    table = lake.read(BRONZE, "movies")
    assert result.rows == 2 and [(r["id"], r[S.INGEST_TS]) for r in table.collect()] == [(1, result.stamp)] * 2
    assert "1 lines rejected" in caplog.text


def test_ndjson_files_scan_into_declared_rows(spark, scratch):
    from reelhouse.session import write_text
    from reelhouse.sources.landing import scan_ndjson

    # Made-up landing files, the second one truncated.
    write_text(spark, f"{scratch}/a.ndjson", '{"title": "x", "id": 1, "genres": [{"name": "g", "id": 2}], "more": 1}\n{"id": 2}\n')
    write_text(spark, f"{scratch}/b.ndjson", '{"id": 1}\n{"id"')
    rows = scan_ndjson(spark, f"{scratch}/a.ndjson", S.MOVIE_DOC)
    assert rows.schema == S.MOVIE_DOC and sorted((r.id, r.title, r.genres) for r in rows.collect()) == [(1, "x", [(2, "g")]), (2, None, None)]
    with pytest.raises(Exception, match="MALFORMED"):
        scan_ndjson(spark, f"{scratch}/b.ndjson", S.MOVIE_DOC).collect()
