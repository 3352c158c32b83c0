"""Runs over several layers, and loads without a declared schema."""

import datetime as dt
import json
import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from reelhouse import schemas as S
from reelhouse.plans import whole_runs
from reelhouse.plans.ingest import load_undeclared
from reelhouse.plans.refresh import refresh_all_layers, seed_movie_state
from reelhouse.session import path_exists, read_input, run_prefix, write_text
from reelhouse.sources.tables import BRONZE, GOLD, SILVER, Lakehouse, SchemaMismatch
from tests.oracle import _norm, diff, spark_rows


def _lake(spark, scratch, tag="w"):
    return Lakehouse(spark, scratch, run_prefix(scratch) + tag)


def _gold_rows(doc):
    """The gold rows of one movie document."""
    date = doc.get("release_date") or None
    names = {(g["id"], g["name"]) for g in doc.get("genres") or [] if g} if doc.get("id") is not None else set()
    rest = [doc.get(c) for c in ("budget", "revenue", "runtime", "status", "popularity", "vote_average", "vote_count")]
    return Counter(tuple(_norm(v) for v in (
        name, doc.get("original_title"), doc.get("title"), doc.get("original_language"), date and dt.date.fromisoformat(date), *rest))
        for _, name in names or {(None, None)})


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01"])
def test_gold_follows_from_the_archive(spark, data_root, name):
    folder = os.path.join(data_root, name)
    documents = {}
    for m in pq.read_table(os.path.join(folder, "archive_members.parquet")).to_pylist():
        if m["content"] is not None and re.fullmatch(r"movies/movies/[^/]+\.json", m["member"]):
            text, at = m["content"].strip(), 0
            while at < len(text):
                doc, at = json.JSONDecoder().raw_decode(text, at)
                at += len(text[at:]) - len(text[at:].lstrip())
                documents.setdefault(doc.get("id"), []).append(doc)
    found = spark_rows(whole_runs.archive_to_gold(spark, folder))
    assert sum(found.values()) > 0
    for versions in sorted(documents.values(), key=len):  # where documents of one id differ, any one may win
        rows = next(r for r in map(_gold_rows, versions) if r <= found)
        found -= rows
    assert not found


@pytest.mark.parametrize("bad", ['{"id": 1', '{"id": "x"}', '[1]', ""])
def test_a_bad_document_leaves_every_layer_untouched(spark, scratch, bad):
    # Made-up archive files; the last one of the second dataset is bad.
    files = [("movies/movies/1.json", '{"id": 1}'), ("series/series/1.json", '{"id": 1}'), ("series/series/2.json", bad)]
    lake = _lake(spark, scratch)
    with pytest.raises(Exception, match="series/series/2.json"):
        whole_runs.build_from_archive(lake, spark.createDataFrame(files, "member string, content string"))
    assert not any(path_exists(spark, f"{scratch}/{layer}") for layer in ("landing", BRONZE, SILVER, GOLD))


def test_a_bad_date_stops_before_gold(spark, scratch):
    files = [("movies/movies/1.json", '{"id": 1, "release_date": "soon"}')]
    lake = _lake(spark, scratch)
    with pytest.raises(Exception, match="release_date"):
        whole_runs.build_from_archive(lake, spark.createDataFrame(files, "member string, content string"))
    assert lake.read(BRONZE, "movies").count() == 1 and not lake.exists(GOLD, "movies_details")


def test_user_tables_match_sql_and_other_braces_stay(spark, small, scratch):
    assert diff(whole_runs.user_layer_tables(spark, small), whole_runs.USER_LAYER_TABLES_SQL, small) is None
    lake = _lake(spark, scratch)
    seed_movie_state(lake, None, None)
    write_text(spark, f"{scratch}/sql/gold/odd.sql", "SELECT '{gold} {x} {silver}.nothing' AS t, count(*) AS n FROM {silver}.movies_curated")
    bronze = read_input(spark, small, "movie_records"), read_input(spark, small, "series_records")
    counts = refresh_all_layers(lake, *bronze, sql_dir=f"{scratch}/sql")
    assert [tuple(r) for r in lake.read(GOLD, "odd").collect()] == [("{gold} {x} {silver}.nothing", counts["movies_curated"])]
    write_text(spark, f"{scratch}/sql/silver/movies_genres.sql", "SELECT 1 AS x")
    with pytest.raises(ValueError, match="built-in"):
        refresh_all_layers(lake, *bronze, sql_dir=f"{scratch}/sql")


def test_gated_runs_report_what_they_did(spark, small):
    rows = whole_runs.gated_refresh_layers(spark, small).collect()
    newest = max(read_input(spark, small, t).agg({S.INGEST_TS: "max"}).first()[0] for t in ("movie_records", "series_records"))
    for run_at in whole_runs.RUNS:
        fresh = run_at.timestamp() * 1e6 - newest <= 3600e6
        of_run = [r for r in rows if r.run_at == run_at.astimezone().replace(tzinfo=None)]
        assert len(of_run) == 7 and {(r.outcome, r.row_count is None) for r in of_run} == {("rebuilt", False) if fresh else ("skipped", True)}


def test_undeclared_files_keep_every_line(spark, scratch):
    """Fields that first appear, or first need a wider type, far down in the file count too."""
    # Made-up people.
    people = [{"id": i, "name": f" Ä {i} ", "born": None, "score": 1} for i in range(12_000)] + [{"id": 1, "name": "", "tags": ["x"], "score": 0.5}]
    write_text(spark, f"{scratch}/people.ndjson", "\n".join(map(json.dumps, people)))
    lake = _lake(spark, scratch)
    loads = [load_undeclared(lake, f"{scratch}/people.ndjson", "crew", m) for m in ("append", "append", "overwrite", "append")]
    table = lake.read(BRONZE, "crew")
    assert [r.rows for r in loads] == [12_001] * 4 and loads == sorted(loads, key=lambda r: r.stamp)
    assert {f.name: f.dataType.simpleString() for f in table.schema} == {
        "born": "string", "id": "bigint", "name": "string", "score": "double", "tags": "array<string>", S.INGEST_TS: "bigint"}
    found = Counter((r.id, r.name, r.score, r[S.INGEST_TS]) for r in table.collect())
    assert found == Counter((p["id"], p["name"], p["score"], r.stamp) for p in people for r in loads[2:])


def test_undeclared_files_must_fit_the_stored_table(spark, scratch):
    lake = _lake(spark, scratch)
    for name, text in (("a", '{"id": 1, "x": 1.5}'), ("b", '{"id": 2, "x": 3}\n{"id": null}'), ("c", '{"id": "2"}'), ("d", '{"id": 2, "new": 1}')):
        write_text(spark, f"{scratch}/{name}.ndjson", text)
    load_undeclared(lake, f"{scratch}/a.ndjson", "t")
    load_undeclared(lake, f"{scratch}/b.ndjson", "t")
    for name in "cd":
        with pytest.raises(SchemaMismatch):
            load_undeclared(lake, f"{scratch}/{name}.ndjson", "t")
    with pytest.raises(ValueError, match="write_mode"):
        load_undeclared(lake, f"{scratch}/a.ndjson", "t", "upsert")
    assert sorted((r.id or 0, r.x) for r in lake.read(BRONZE, "t").collect() if r.x) == [(1, 1.5), (2, 3.0)]
