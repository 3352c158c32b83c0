"""Audit, retention and profiles of bronze tables."""

import json
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelhouse import schemas as S
from reelhouse.plans import bronze_care
from reelhouse.plans.movies import movies_curated_source, new_movie_genre_links
from reelhouse.session import read_input, run_prefix
from reelhouse.sources.tables import BRONZE, Lakehouse
from tests.helpers import STAMP_A, genres, movies
from tests.oracle import spark_rows


def _fits(value, dt):
    name = dt["type"] if isinstance(dt, dict) else dt
    if value is None:
        return True
    if name == "array":
        return isinstance(value, list) and all(_fits(v, dt["elementType"]) for v in value)
    if name == "struct":
        return isinstance(value, dict) and all(_fits(value.get(f["name"]), f["type"]) for f in dt["fields"])
    kinds = {"long": int, "double": (int, float), "string": str, "boolean": bool}
    return isinstance(value, kinds[name]) and (name == "boolean" or not isinstance(value, bool))


def _shaped(value, dt):
    """A JSON value as the table holds it, comparable with ==."""
    if value is None or not isinstance(dt, dict):
        return float(value) if dt == "double" and value is not None else value
    if dt["type"] == "array":
        return tuple(_shaped(v, dt["elementType"]) for v in value)
    return tuple(_shaped(value.get(f["name"]), f["type"]) for f in dt["fields"])


def _audit_by_hand(folder):
    """Every document compared with every bronze row of its id."""
    out = set()
    members = pq.read_table(os.path.join(folder, "archive_members.parquet")).to_pylist()
    for dataset, table in (("movies", "movie_records"), ("series", "series_records")):
        schema = S.DOC_SCHEMAS[dataset].jsonValue()
        rows = {}
        for r in pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist():
            rows.setdefault(r["id"], []).append({f["name"]: _shaped(r[f["name"]], f["type"]) for f in schema["fields"]})
        for m in members:
            if m["content"] is None or not re.fullmatch(f"{dataset}/{dataset}/[^/]+\\.json", m["member"]):
                continue
            docs, at, text = [], 0, m["content"].strip()
            try:
                while at < len(text):
                    value, at = json.JSONDecoder().raw_decode(text, at)
                    docs.append(value)
                    at += len(text[at:]) - len(text[at:].lstrip())
            except ValueError:
                docs = []
            if not docs or not all(isinstance(d, dict) and _fits(d, schema) for d in docs):
                out.add((m["member"], None, None, "unreadable", None))
                continue
            for seq, doc in enumerate(docs, 1):
                known = rows.get(doc.get("id")) if doc.get("id") is not None else None
                if not known:
                    out.add((m["member"], seq, doc.get("id"), "missing", None))
                    continue
                out |= {(m["member"], seq, doc["id"], "differs", f["name"]) for f in schema["fields"]
                        if all(_shaped(doc.get(f["name"]), f["type"]) != r[f["name"]] for r in known)}
    return out


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_audit_matches_a_comparison_with_every_row(spark, data_root, name):
    folder = os.path.join(data_root, name)
    if not os.path.isdir(folder):
        pytest.skip("no such table set")
    found = [tuple(r) for r in bronze_care.archive_bronze_audit(spark, folder).collect()]
    assert len(found) == len(set(found)) and set(found) == _audit_by_hand(folder)


def test_audit_of_made_up_documents(spark):
    bronze = movies(spark, {"id": 1, "title": "a", "genres": genres((1, None), (2, "x")), "popularity": 0.0, "_ingest_ts": 1},
                    {"id": 1, "title": "b", "_ingest_ts": 2}, {"id": None, "title": "c", "_ingest_ts": 2})
    # Made-up archive files.
    files = {"1": '{"title": "b", "id": 1, "popularity": -0.0, "genres": [{"name": null, "id": 1}, {"id": 2, "name": "x"}]}',
             "2": '{"id": 1, "title": "A", "genres": [{"id": 2, "name": "x"}, {"id": 1}]}\n{"id": 7}', "3": '{"title": "c"}', "4": "", "5": "[]",
             "6": '{"id": 1.5}', "7": "[" * 100_000}
    members = spark.createDataFrame([(f"movies/movies/{n}.json", c) for n, c in files.items()], "member string, content string")
    found = {(r.member[14:-5], r.seq, r.id, r.problem, r.column_name)
             for r in bronze_care.audit_archive(members, bronze, "movies", S.MOVIE_DOC).collect()}
    assert found == {("2", 1, 1, "differs", "title"), ("2", 1, 1, "differs", "genres"), ("2", 2, 7, "missing", None), ("3", 1, None, "missing", None),
                     *((n, None, None, "unreadable", None) for n in "4567")}


def test_pruned_bronze_refreshes_to_the_same_tables(spark, medium, scratch):
    lake = Lakehouse(spark, scratch, run_prefix(scratch))
    lake.adopt(BRONZE, "movies", f"{medium}/movie_records.parquet", S.MOVIE_BRONZE)
    full = read_input(spark, medium, "movie_records")
    first = bronze_care.prune_bronze(lake, "movies")
    pruned = lake.read(BRONZE, "movies")
    assert first.kept == pruned.count() and first.kept + first.dropped == full.count() and first.dropped > 0
    assert pruned.schema == S.MOVIE_BRONZE
    for source in (movies_curated_source, lambda b: new_movie_genre_links(spark.createDataFrame([], S.MOVIES_GENRES), b)):
        assert spark_rows(source(pruned)) == spark_rows(source(full))
    before = spark_rows(pruned)
    assert bronze_care.prune_bronze(lake, "movies") == bronze_care.Pruned(first.kept, 0)
    assert spark_rows(lake.read(BRONZE, "movies")) == before


def test_retention_bounds(spark):
    day = 24 * 3600 * 1_000_000
    stamps = {1: [0, -30 * day, -30 * day - 1], 2: [-40 * day, -40 * day, -50 * day], None: [-31 * day, -90 * day]}
    bronze = movies(spark, *[{"id": i, "_ingest_ts": STAMP_A + t} for i, ts in stamps.items() for t in ts])
    kept = sorted(((r.id or 0, (r[S.INGEST_TS] - STAMP_A) // day) for r in bronze_care.rows_to_keep(bronze, 30).collect()))
    assert kept == [(0, -31), (1, -30), (1, 0), (2, -40), (2, -40)]
    assert bronze_care.rows_to_keep(movies(spark), 30).count() == 0


def test_profile_scans_each_table_once(spark, small):
    plan = bronze_care.bronze_column_profile(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 2


def test_blank_is_not_null(spark):
    rows = movies(spark, *[{"title": t, "genres": g, "_ingest_ts": 1} for t, g in ((" \t ", []), ("", None), (None, genres(None)), ("x", []))])
    found = {r.column_name: (r.null_rows, r.blank_rows) for r in bronze_care.column_profile(rows, "t").where(F.col("total_rows") == 4).collect()}
    assert found["title"] == (1, 2) and found["genres"] == (1, 2) and found["budget"] == (4, 0) and len(found) == 25
