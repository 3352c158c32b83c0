"""Physical plan shape of the hot paths."""

from reelhouse.operators.dedup import newest_movies
from reelhouse.plans import movies
from reelhouse.session import read_input


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_newest_row_is_limited_before_the_shuffle(spark, small):
    plan = _plan(newest_movies(read_input(spark, small, "movie_records")).select("id", "title"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scans_read_only_needed_columns(spark, small):
    df = movies.movies_curated_source(read_input(spark, small, "movie_records"))
    plan = _plan(df)
    assert "ReadSchema" in plan
    for unused in ("production_companies", "spoken_languages", "belongs_to_collection", "poster_path"):
        assert unused not in plan, unused


def test_core_jobs_stay_in_the_jvm(spark, small):
    bronze = read_input(spark, small, "movie_records")
    for df in (movies.movies_curated_source(bronze), movies.movie_genre_rows(movies.newest_movies(bronze))):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_per_genre_is_limited_before_the_shuffle(spark, small):
    from reelhouse.plans.catalog_reports import top_per_genre

    df = top_per_genre(read_input(spark, small, "movie_catalog"), read_input(spark, small, "movie_genre_links"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_popularity_quantiles_scan_bronze_once(spark, small):
    from reelhouse.plans.analytics import popularity_quantiles

    assert _plan(popularity_quantiles(read_input(spark, small, "movie_records"))).count("FileScan") == 1


def test_replay_joins_loads_without_a_shuffle_on_the_stamp(spark, small):
    from reelhouse.plans.replay_jobs import visible_rows

    bronze = read_input(spark, small, "movie_records")
    epochs = bronze.select(bronze["_ingest_ts"].alias("stamp")).distinct().selectExpr("stamp", "1 AS _epoch")
    plan = _plan(visible_rows(bronze, epochs))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
