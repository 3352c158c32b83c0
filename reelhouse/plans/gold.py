"""Gold tables: denormalised movie and series details for dashboards.

Gold rows carry no ids and fan out over children: a movie gives
max(1, genre links) rows, a series max(1, genres) x max(1, seasons). Identical
rows are legitimate and kept, so per-title totals must come from silver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from reelhouse import schemas as S
from reelhouse.operators.joins import denormalize, left_join
from reelhouse.sources.tables import GOLD, Lakehouse

MOVIES_DETAILS_SQL = """
SELECT l.genre_name, c.movie_title, c.localized_title, c.movie_original_language, c.movie_release_date,
       c.movie_budget, c.movie_revenue, c.movie_length, c.movie_status, c.movie_popularity,
       c.movie_vote_average, c.movie_vote_count
FROM movie_catalog c LEFT JOIN movie_genre_links l ON c.movie_id = l.movie_id
"""


def movies_details(curated: DataFrame, genres: DataFrame) -> DataFrame:
    """Curated movies left-joined to their genre links, at movie-by-genre grain."""
    return left_join(curated, genres, "movie_id", ["genre_name"]).select(*S.MOVIES_DETAILS_COLUMNS)


def series_details(curated: DataFrame, genres: DataFrame, seasons: DataFrame) -> DataFrame:
    """Curated series left-joined to genre links and to seasons."""
    season_cols = ["season_number", "season_name", "season_air_date", "season_episode_count"]
    return denormalize(
        curated, [(genres, ["genre_name"]), (seasons, season_cols)], "series_id"
    ).select(*S.SERIES_DETAILS_COLUMNS)


def run_movies_details(lake: Lakehouse, curated: DataFrame, genres: DataFrame) -> DataFrame:
    lake.rebuild(GOLD, "movies_details", movies_details(curated, genres))
    return lake.read(GOLD, "movies_details")


def run_series_details(lake: Lakehouse, curated: DataFrame, genres: DataFrame, seasons: DataFrame) -> DataFrame:
    lake.rebuild(GOLD, "series_details", series_details(curated, genres, seasons))
    return lake.read(GOLD, "series_details")


def gold_summary(
    gold_table: DataFrame,
    by: Sequence[str],
    measures: dict[str, Column],
    where: Column | None = None,
    top: int | None = None,
    order_by: Sequence[Column] | None = None,
) -> DataFrame:
    """A dashboard aggregate over a gold table: filter, group, aggregate, order, optionally keep the top rows.

    Gold rows repeat a title once per genre (and season), so measures of the
    title itself (budget, revenue, episode totals) are only meaningful grouped
    at that grain, for example per genre; per-title totals belong to silver.
    ``top`` keeps the first rows in ``order_by`` order (a distributed top-k).
    """
    df = gold_table if where is None else gold_table.where(where)
    out = df.groupBy(*by).agg(*[expr.alias(name) for name, expr in measures.items()])
    if order_by is not None:
        out = out.orderBy(*order_by)
    return out.limit(top) if top is not None else out
