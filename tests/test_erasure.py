"""Erasing people from archive, landing and bronze. The JSON texts and people here are made up for the tests."""

import json
import os
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from reelhouse.functions.json_people import people_in, without_people
from reelhouse.plans.erasure import ARCHIVE, LANDING, LAYERS, QUARANTINE, erase_every_tenth_person, erase_people
from reelhouse.session import new_run_dir, run_prefix
from reelhouse.sources.tables import BRONZE, Lakehouse
from tests.helpers import STAMP_A, series

TEXTS = {
    '{"a": 1.10, "created_by": [{"id": 10, "name": "x"}, {"id": 11}, {"id": null}, null]} {"created_by": [{"id": 10}]}':
        ([10, 11, 10], '{"a": 1.10, "created_by": [{"id": 11}, {"id": null}, null]} {"created_by": []}'),
    '[{"created_by": [ {"id":"20"} ]}, 5]': ([20], '[{"created_by": []}, 5]'),
    '{"deeper": {"created_by": [{"id": 10}]}, "created_by": null}': ([], None),
    ' {"half": "\\ud83d", "created_by":[{"id":7}]}\n': ([7], None),
    '{"n": ' + "9" * 5000 + "}": ([], None),
    "[" * 100_000: (None, None),
    '{"created_by": [{"id": 10}]} trailing': (None, None),
    '{"created_by": [{"id": 10},]}': (None, None),
    '{"n": NaN}': (None, None),
    " ": (None, None),
}


def test_people_are_found_and_cut_out_of_json_text(spark):
    rows = spark.createDataFrame([(t,) for t in TEXTS], "t string").withColumn("people", people_in()("t"))
    assert {r.t: r.people for r in rows.collect()} == {t: people for t, (people, _) in TEXTS.items()}
    gone = F.array(F.lit(10).cast("bigint"), F.lit(20).cast("bigint"))
    readable = rows.where("people is not null").select("t", without_people()("t", gone).alias("new"))
    assert {r.t: r.new for r in readable.collect()} == {t: new or t for t, (people, new) in TEXTS.items() if people is not None}


def _lake(spark, members, lines, shows):
    run = new_run_dir(spark, "erase-test")
    lake = Lakehouse(spark, run, run_prefix(run))
    for layer, df in ((ARCHIVE, members), (LANDING, lines), (BRONZE, shows)):
        lake.declare(layer, LAYERS[layer][0], df.schema)
        lake.append(layer, LAYERS[layer][0], df)
    return lake


def test_a_second_run_removes_nothing(spark):
    members = spark.createDataFrame([(str(i), t) for i, t in enumerate([*TEXTS, None])], "member string, content string")
    lines = spark.createDataFrame([], "path string, value string")
    person = {"id": 10, "credit_id": None, "name": "x", "gender": None, "profile_path": None}
    shows = series(spark, {"id": 1, "_ingest_ts": STAMP_A, "created_by": [person, None, person | {"id": None}]}, {"id": 2, "_ingest_ts": STAMP_A})
    lake = _lake(spark, members, lines, shows)
    first = {(r.layer, r.person_id): (r.removed, r.remaining) for r in erase_people(lake, lambda i: i.isin(10, 20)).collect()}
    assert first == {(ARCHIVE, 10): (2, 0), (ARCHIVE, 11): (0, 1), (ARCHIVE, 20): (1, 0), (ARCHIVE, 7): (0, 1), (BRONZE, 10): (1, 0)}
    assert lake.read(ARCHIVE, "members").count() == 6  # a member without content stays
    assert lake.read(QUARANTINE, "archive_members").count() == 5
    created = {r.id: r.created_by for r in lake.read(BRONZE, "series").collect()}
    assert created[2] is None and [p and p.id for p in created[1]] == [None, None]
    again = erase_people(lake, lambda i: i.isin(10, 20)).collect()
    assert {(r.layer, r.person_id, r.removed, r.remaining) for r in again} == {(ARCHIVE, 11, 0, 1), (ARCHIVE, 7, 0, 1)}
    assert lake.read(QUARANTINE, "archive_members").count() == 5


def _people_by_hand(text):
    """People of a text by plain parsing, or none if any of it isn't JSON."""
    docs, at = [], 0
    try:
        text = text.strip(" \t\r\n")
        while at < len(text):
            value, at = json.JSONDecoder().raw_decode(text, at)
            docs += value if isinstance(value, list) else [value]
            at += len(text[at:]) - len(text[at:].lstrip(" \t\r\n"))
    except ValueError:
        return []
    return [p["id"] for d in docs if isinstance(d, dict) for p in d.get("created_by") or [] if p and p.get("id") is not None]


def test_counts_equal_plain_parsing_of_all_layers(spark, small):
    def read(name, column):
        return [v for v in pq.read_table(os.path.join(small, f"{name}.parquet"), columns=[column]).column(0).to_pylist() if v is not None]

    found = {ARCHIVE: Counter(p for t in read("archive_members", "content") for p in _people_by_hand(t)),
             LANDING: Counter(p for t in read("landing_lines", "value") for p in _people_by_hand(t)),
             BRONZE: Counter(p["id"] for people in read("series_records", "created_by") for p in people if p and p["id"] is not None)}
    expected = {(layer, p, n if p % 10 == 0 else 0, 0 if p % 10 == 0 else n) for layer, counts in found.items() for p, n in counts.items()}
    assert {tuple(r) for r in erase_every_tenth_person(spark, small).collect()} == expected
    assert any(removed for _, _, removed, _ in expected)
