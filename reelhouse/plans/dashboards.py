"""Dashboard queries over the gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.plans.gold import gold_summary
from reelhouse.plans.refresh import movies_details_rebuild, series_details_rebuild


def _total(column: str):
    return F.coalesce(F.sum(column), F.lit(0)).cast("bigint")


def gold_movies_dashboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Titles, money and vote-weighted rating per genre and release year, from the rebuilt gold movie table."""
    rated = F.col("movie_vote_average").isNotNull() & F.col("movie_vote_count").isNotNull()
    votes = F.sum(F.when(rated, F.col("movie_vote_count")))
    points = F.sum(F.when(rated, F.col("movie_vote_average") * F.col("movie_vote_count")))
    gold = movies_details_rebuild(spark, sf_dir).withColumn("release_year", F.year("movie_release_date"))
    return gold_summary(gold, ["genre_name", "release_year"], {
        "titles": F.count(F.lit(1)), "budget": _total("movie_budget"), "revenue": _total("movie_revenue"),
        "rating": F.when(votes != 0, points / votes)})


def gold_series_dashboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Seasons and episodes aired per genre and year, from the rebuilt gold series table."""
    gold = series_details_rebuild(spark, sf_dir).withColumn("air_year", F.year("season_air_date"))
    return gold_summary(gold, ["genre_name", "air_year"], {
        "seasons": F.count("season_number"), "episodes": _total("season_episode_count")})


GOLD_MOVIES_DASHBOARD_SQL = """
SELECT l.genre_name, CAST(year(c.movie_release_date) AS INTEGER) AS release_year, count(*) AS titles,
       CAST(coalesce(sum(c.movie_budget), 0) AS BIGINT) AS budget, CAST(coalesce(sum(c.movie_revenue), 0) AS BIGINT) AS revenue,
       sum(c.movie_vote_average * c.movie_vote_count)
         / nullif(sum(c.movie_vote_count) FILTER (WHERE c.movie_vote_average IS NOT NULL), 0) AS rating
FROM movie_catalog c LEFT JOIN movie_genre_links l ON l.movie_id = c.movie_id
GROUP BY 1, 2
"""
