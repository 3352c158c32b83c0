"""Silver series jobs: curated series, series-to-genre links and seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse import schemas as S
from reelhouse.functions import micros_to_wall_time, strict_date
from reelhouse.operators.dedup import SERIES_TIE_BREAK, first_per_key, newest_series
from reelhouse.operators.merge import merge_insert_only, merge_upsert
from reelhouse.operators.unnest import unnest_structs
from reelhouse.sources.tables import SILVER, Lakehouse


def _order_sql(spec) -> str:
    return ", ".join(f"{c} {d.upper()} NULLS LAST" for c, d in spec)


# Window order that picks the newest bronze series row per id, as SQL text.
SERIES_NEWEST_ORDER_SQL = "_ingest_ts DESC, " + _order_sql(SERIES_TIE_BREAK)

NEWEST_SERIES_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {SERIES_NEWEST_ORDER_SQL}) AS rn
  FROM series_records
) WHERE rn = 1
"""

CURATED_SERIES_COLUMNS_SQL = """
id AS series_id, original_name AS series_original_name, name AS localized_name,
CAST(NULLIF(first_air_date, '') AS DATE) AS first_air_date,
CAST(NULLIF(last_air_date, '') AS DATE) AS last_air_date,
number_of_seasons, number_of_episodes, last_episode_to_air.episode_number AS latest_episode,
next_episode_to_air.episode_number AS next_episode, status AS series_status, type AS series_type,
in_production, original_language, overview, popularity AS series_popularity,
vote_average AS series_vote_average, vote_count AS series_vote_count, make_timestamp(_ingest_ts) AS as_of
"""

SERIES_SEASON_ROWS_SQL = f"""
WITH newest AS ({NEWEST_SERIES_SQL}),
elems AS (
  SELECT id AS series_id, s.pos AS pos, s.e AS e
  FROM newest, UNNEST(list_transform(seasons, lambda x, i: {{'e': x, 'pos': i}})) AS u(s)
),
cand AS (
  SELECT series_id, e.id AS season_id, e.season_number AS season_number, e.name AS season_name,
         CAST(NULLIF(e.air_date, '') AS DATE) AS season_air_date, e.overview AS season_overview,
         e.episode_count AS season_episode_count,
         row_number() OVER (PARTITION BY series_id, e.id ORDER BY pos) AS rn
  FROM elems
)
SELECT series_id, season_id, season_number, season_name, season_air_date, season_overview, season_episode_count
FROM cand WHERE rn = 1
"""


def curated_series_rows(newest: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project newest bronze series rows onto the 18 curated columns."""
    return newest.select(
        *[F.col(k) for k in keep],
        F.col("id").alias("series_id"),
        F.col("original_name").alias("series_original_name"),
        F.col("name").alias("localized_name"),
        strict_date("first_air_date", "first_air_date").alias("first_air_date"),
        strict_date("last_air_date", "last_air_date").alias("last_air_date"),
        F.col("number_of_seasons"),
        F.col("number_of_episodes"),
        F.col("last_episode_to_air.episode_number").alias("latest_episode"),
        F.col("next_episode_to_air.episode_number").alias("next_episode"),
        F.col("status").alias("series_status"),
        F.col("type").alias("series_type"),
        F.col("in_production"),
        F.col("original_language"),
        F.col("overview"),
        F.col("popularity").alias("series_popularity"),
        F.col("vote_average").alias("series_vote_average"),
        F.col("vote_count").alias("series_vote_count"),
        micros_to_wall_time(S.INGEST_TS).alias("as_of"),
    )


def series_genre_rows(newest: DataFrame) -> DataFrame:
    """Distinct (series_id, genre_id, genre_name) from newest rows' genres arrays."""
    return unnest_structs(
        newest, {"series_id": "id"}, "genres", {"genre_id": "id", "genre_name": "name"}
    ).distinct()


def series_season_rows(newest: DataFrame) -> DataFrame:
    """One season row per (series_id, season_id): the element that comes first in the array."""
    cand = unnest_structs(
        newest,
        {"series_id": "id"},
        "seasons",
        {
            "season_id": "id", "season_number": "season_number", "season_name": "name",
            "air_date": "air_date", "season_overview": "overview", "season_episode_count": "episode_count",
        },
        position="_pos",
    )
    first = first_per_key(cand, ["series_id", "season_id"], "_pos")
    return first.select(
        "series_id", "season_id", "season_number", "season_name",
        strict_date("air_date", "seasons.air_date").alias("season_air_date"),
        "season_overview", "season_episode_count",
    )


def _newest(bronze: DataFrame, newest: DataFrame | None) -> DataFrame:
    return newest_series(bronze) if newest is None else newest


def refresh_series_curated(stored: DataFrame, bronze: DataFrame, newest: DataFrame | None = None) -> DataFrame:
    """New state of the curated series table after one guarded upsert."""
    source = curated_series_rows(_newest(bronze, newest))
    return merge_upsert(stored, source, "series_id", "as_of", S.SERIES_UPDATED)


def new_series_genre_links(stored: DataFrame, bronze: DataFrame, newest: DataFrame | None = None) -> DataFrame:
    return merge_insert_only(stored, series_genre_rows(_newest(bronze, newest)), ["series_id", "genre_id"])


def new_series_seasons(stored: DataFrame, bronze: DataFrame, newest: DataFrame | None = None) -> DataFrame:
    return merge_insert_only(stored, series_season_rows(_newest(bronze, newest)), ["series_id", "season_id"])


# -- jobs over a lakehouse ------------------------------------------------------

def run_series_curated(lake: Lakehouse, bronze: DataFrame, newest: DataFrame | None = None) -> DataFrame:
    lake.declare(SILVER, "series_curated", S.SERIES_CURATED)
    state = refresh_series_curated(lake.read(SILVER, "series_curated"), bronze, newest)
    lake.replace(SILVER, "series_curated", state)
    return lake.read(SILVER, "series_curated")


def run_series_genres(lake: Lakehouse, bronze: DataFrame, newest: DataFrame | None = None) -> DataFrame:
    lake.declare(SILVER, "series_genres", S.SERIES_GENRES)
    lake.append(SILVER, "series_genres", new_series_genre_links(lake.read(SILVER, "series_genres"), bronze, newest))
    return lake.read(SILVER, "series_genres")


def run_series_seasons(lake: Lakehouse, bronze: DataFrame, newest: DataFrame | None = None) -> DataFrame:
    lake.declare(SILVER, "series_seasons", S.SERIES_SEASONS)
    lake.append(SILVER, "series_seasons", new_series_seasons(lake.read(SILVER, "series_seasons"), bronze, newest))
    return lake.read(SILVER, "series_seasons")
