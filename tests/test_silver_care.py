"""Repairs of silver, published changes of gold, and widened bronze tables."""

import pytest
from pyspark.sql import functions as F

from reelhouse import schemas as S
from reelhouse.plans import silver_care
from reelhouse.plans.ingest import load_widened
from reelhouse.session import read_input, run_prefix
from reelhouse.sources.landing import LANDING_PATHS
from reelhouse.sources.tables import BRONZE, GOLD, SILVER, Lakehouse, SchemaMismatch
from tests.helpers import genres, movies
from tests.oracle import spark_rows


def test_a_second_repair_changes_nothing(spark, small):
    lake, bronze = silver_care._stored_movies(spark, small, "repair-test"), read_input(spark, small, "movie_records")
    first = silver_care.repair_movies(lake, bronze)
    tables = [(SILVER, "movies_curated"), (SILVER, "movies_genres"), (GOLD, "movies_details")]
    before = [spark_rows(lake.read(*t)) for t in tables]
    second = silver_care.repair_movies(lake, bronze)
    assert first.links_removed > 0 and second == silver_care.Repaired(first.movies, 0)
    assert [spark_rows(lake.read(*t)) for t in tables] == before


def _published(spark, folder, label):
    lake = silver_care._stored_movies(spark, folder, label)
    silver_care.gold.run_movies_details(lake, lake.read(SILVER, "movies_curated"), lake.read(SILVER, "movies_genres"))
    return lake, read_input(spark, folder, "landing_lines").where(F.col("path") == LANDING_PATHS["movies"])


def test_changes_lead_from_the_old_gold_to_the_new(spark, medium):
    lake, lines = _published(spark, medium, "publish-test")
    gold = spark_rows(lake.read(GOLD, "movies_details"))
    changes = silver_care.publish_load(lake, lines, silver_care.PUBLISHED).collect()
    assert len(changes) == len({tuple(r)[:-1] for r in changes}) > 0
    for *row, change in spark_rows(spark.createDataFrame(changes, lake.read(GOLD, "movies_changes").schema)):
        gold[tuple(row)] += change
    assert +gold == spark_rows(lake.read(GOLD, "movies_details")) and min(gold.values()) >= 0


def test_a_failed_run_publishes_nothing_and_can_be_repeated(spark, small, monkeypatch):
    lake, lines = _published(spark, small, "publish-stop")
    lines = lines.where(~F.col("value").contains('"id":null'))
    expected = spark_rows(silver_care.publish_load(*(whole := _published(spark, small, "publish-whole"))[:1], lines, silver_care.PUBLISHED))
    before = spark_rows(lake.read(GOLD, "movies_details"))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(silver_care, "row_changes", stop)
        silver_care.publish_load(lake, lines, silver_care.PUBLISHED)
    assert spark_rows(lake.read(GOLD, "movies_details")) == before and not lake.exists(GOLD, "movies_changes")
    assert spark_rows(silver_care.publish_load(lake, lines, silver_care.PUBLISHED)) == expected
    assert lake.read(BRONZE, "movies").count() == whole[0].read(BRONZE, "movies").count()


def test_widened_tables_keep_older_rows(spark, scratch):
    lake = Lakehouse(spark, scratch, run_prefix(scratch) + "o")
    company = [{"id": 1, "logo_path": "l", "name": "n", "origin_country": "x"}]
    rows = movies(spark, *[{"id": i, "production_companies": c, "genres": genres((1, "g")), "_ingest_ts": 1} for i, c in enumerate([company, [], None, [None]])])
    old = rows.drop("belongs_to_collection").withColumn(
        "production_companies", F.transform("production_companies", lambda c: F.when(c.isNotNull(), c.dropFields("origin_country"))))
    lake.declare(BRONZE, "movies", old.schema)
    lake.replace(BRONZE, "movies", old)
    wrong = S.struct(*[(f.name, S.STRING if f.name == "budget" else f.dataType) for f in S.MOVIE_DOC.fields])
    with pytest.raises(SchemaMismatch):
        load_widened(lake, old, "movies", wrong)
    assert lake.schema(BRONZE, "movies") == old.schema
    # Made-up landing lines, one of them truncated.
    lines = spark.createDataFrame([("p", 1, '{"id": 9, "belongs_to_collection": {"id": 5}}'), ("p", 2, '{"id')], "path string, line_no bigint, value string")
    assert load_widened(lake, lines, "movies", S.MOVIE_DOC, 2).rejected == 1
    later = Lakehouse(spark, scratch, run_prefix(scratch) + "later")  # a session whose catalog knows nothing yet
    later.attach_all()
    for table in (lake.read(BRONZE, "movies"), later.read(BRONZE, "movies")):
        assert table.schema == S.MOVIE_BRONZE
        found = {r.id: r for r in table.collect()}
        assert [found[i].production_companies for i in range(4)] == [[(1, "l", "n", None)], [], None, [None]]
        assert found[0].belongs_to_collection is None and found[9].belongs_to_collection.id == 5 and len(found) == 5
