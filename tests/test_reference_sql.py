"""Each query against the DuckDB SQL that states its result, over the small and the dirty table sets."""

import importlib
import os

import pytest

from tests.oracle import diff

CASES = [
    ("refresh", "movies_curated_first_refresh"), ("refresh", "movies_curated_refresh"),
    ("refresh", "movies_genres_refresh"), ("refresh", "series_curated_first_refresh"),
    ("refresh", "series_genres_first_refresh"), ("refresh", "series_seasons_first_refresh"),
    ("refresh", "refresh_merge_counts"), ("refresh", "movies_details_rebuild"),
    ("refresh", "series_details_rebuild"), ("refresh", "refresh_rerun_after_stop"),
    ("refresh", "genre_revenue_after_refresh"), ("dashboards", "gold_movies_dashboard"),
    ("bronze_reports", "bronze_duplicate_report"), ("bronze_reports", "conflicting_ties"),
    ("bronze_reports", "hot_key_report"), ("bronze_reports", "genre_name_variants"),
    ("bronze_reports", "stamp_calendar"), ("bronze_reports", "bronze_invalid_dates"),
    ("bronze_reports", "movie_field_changes"), ("bronze_reports", "movie_version_history"),
    ("bronze_reports", "vote_count_regressions"), ("bronze_reports", "series_status_transitions"),
    ("catalog_reports", "genre_revenue_summary"), ("catalog_reports", "top_movies_per_genre"),
    ("catalog_reports", "movies_per_release_year"), ("catalog_reports", "language_breakdown"),
    ("catalog_reports", "catalog_bronze_reconcile"), ("catalog_reports", "catalog_as_of_audit"),
    ("catalog_reports", "frozen_column_drift"), ("catalog_reports", "collection_summary"),
    ("catalog_reports", "company_portfolio"), ("catalog_reports", "movies_by_country"),
    ("catalog_reports", "series_per_network"), ("catalog_reports", "series_episode_consistency"),
    ("catalog_reports", "series_runtime_stats"), ("catalog_reports", "season_gaps"),
    ("catalog_reports", "genre_cooccurrence"), ("catalog_reports", "series_genre_summary"),
    ("catalog_reports", "stale_genre_links"), ("bronze_reports", "season_episode_drift"),
    ("bridges", "movie_companies_bridge"), ("bridges", "movie_spoken_languages_bridge"),
    ("bridges", "series_networks_bridge"), ("bridges", "series_creators_bridge"),
    ("runs", "load_run_outcomes"), ("runs", "orphan_stamps"), ("runs", "freshness_gate"),
    ("runs", "freshness_check"),
    ("analytics", "popularity_quantile_bands_exact"), ("analytics", "company_coproduction_components"),
    ("analytics", "approx_top_companies"), ("bronze_care", "prune_bronze_history"), ("bronze_care", "bronze_column_profile"),
    ("forecasting", "popularity_training_table"), ("silver_care", "repair_silver_movies"),
]
STREAM_CASES = ["stream_dedup_bronze", "stream_load_volume", "stream_trending_movies", "stream_freshness_monitor"]


def _check(spark, module, name, folder):
    mod = importlib.import_module(module)
    problem = diff(getattr(mod, name)(spark, folder), getattr(mod, name.upper() + "_SQL"), folder)
    assert problem is None, problem


@pytest.mark.parametrize("module,name", CASES)
def test_matches_reference_sql(spark, small, module, name):
    _check(spark, f"reelhouse.plans.{module}", name, small)


@pytest.mark.parametrize("module,name", CASES)
def test_matches_reference_sql_on_dirty_rows(spark, data_root, module, name):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no dirty table set")
    _check(spark, f"reelhouse.plans.{module}", name, folder)


@pytest.mark.parametrize("name", STREAM_CASES)
def test_stream_matches_reference_sql(spark, small, name):
    _check(spark, "reelhouse.streaming.jobs", name, small)
