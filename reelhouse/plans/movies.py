"""Silver movie jobs: the curated movie table and the movie-to-genre links.

Both start from the newest bronze row per movie id (NULL ids form one group)
with a shared tie-break, so the curated row and its genre links always come
from the same bronze row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse import schemas as S
from reelhouse.functions import micros_to_wall_time, strict_date
from reelhouse.operators.dedup import MOVIE_TIE_BREAK, newest_movies
from reelhouse.operators.merge import merge_insert_only, merge_upsert, upsert_counts
from reelhouse.operators.unnest import unnest_structs
from reelhouse.sources.tables import SILVER, Lakehouse


def _order_sql(spec) -> str:
    return ", ".join(f"{c} {d.upper()} NULLS LAST" for c, d in spec)


# Window order that picks the newest bronze movie row per id, as SQL text.
MOVIE_NEWEST_ORDER_SQL = "_ingest_ts DESC, " + _order_sql(MOVIE_TIE_BREAK)

NEWEST_MOVIES_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {MOVIE_NEWEST_ORDER_SQL}) AS rn
  FROM movie_records
) WHERE rn = 1
"""

CURATED_MOVIE_COLUMNS_SQL = """
id AS movie_id, imdb_id, original_title AS movie_title, title AS localized_title,
original_language AS movie_original_language, CAST(NULLIF(release_date, '') AS DATE) AS movie_release_date,
tagline AS movie_tagline, overview AS movie_overview, budget AS movie_budget, revenue AS movie_revenue,
runtime AS movie_length, status AS movie_status, popularity AS movie_popularity,
vote_average AS movie_vote_average, vote_count AS movie_vote_count, make_timestamp(_ingest_ts) AS as_of
"""


def curated_movie_rows(newest: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project newest bronze movie rows onto the 16 curated columns."""
    return newest.select(
        *[F.col(k) for k in keep],
        F.col("id").alias("movie_id"),
        F.col("imdb_id"),
        F.col("original_title").alias("movie_title"),
        F.col("title").alias("localized_title"),
        F.col("original_language").alias("movie_original_language"),
        strict_date("release_date", "release_date").alias("movie_release_date"),
        F.col("tagline").alias("movie_tagline"),
        F.col("overview").alias("movie_overview"),
        F.col("budget").alias("movie_budget"),
        F.col("revenue").alias("movie_revenue"),
        F.col("runtime").alias("movie_length"),
        F.col("status").alias("movie_status"),
        F.col("popularity").alias("movie_popularity"),
        F.col("vote_average").alias("movie_vote_average"),
        F.col("vote_count").alias("movie_vote_count"),
        micros_to_wall_time(S.INGEST_TS).alias("as_of"),
    )


def movie_genre_rows(newest: DataFrame) -> DataFrame:
    """Distinct (movie_id, genre_id, genre_name) from newest rows' genres arrays.

    Names compare exactly, so one genre id under two names gives two rows.
    """
    return unnest_structs(
        newest, {"movie_id": "id"}, "genres", {"genre_id": "id", "genre_name": "name"}
    ).distinct()


def movies_curated_source(bronze: DataFrame, newest: DataFrame | None = None) -> DataFrame:
    """The curated upsert's source: one projected row per id group."""
    return curated_movie_rows(newest_movies(bronze) if newest is None else newest)


def refresh_movies_curated(stored: DataFrame, bronze: DataFrame, newest: DataFrame | None = None) -> DataFrame:
    """New state of the curated movie table after one guarded upsert.

    ``newest`` may carry the newest rows already computed for this bronze
    table, so several silver jobs share one dedup.
    """
    return merge_upsert(stored, movies_curated_source(bronze, newest), "movie_id", "as_of", S.MOVIES_UPDATED)


def new_movie_genre_links(stored: DataFrame, bronze: DataFrame, newest: DataFrame | None = None) -> DataFrame:
    """Links from the newest bronze rows whose (movie_id, genre_id) is not yet stored."""
    rows = movie_genre_rows(newest_movies(bronze) if newest is None else newest)
    return merge_insert_only(stored, rows, ["movie_id", "genre_id"])


def movie_refresh_counts(stored: DataFrame, bronze: DataFrame) -> DataFrame:
    """Rows one curated movie upsert would insert, update and leave unchanged."""
    return upsert_counts(stored, movies_curated_source(bronze), "movie_id", "as_of")


# -- jobs over a lakehouse ------------------------------------------------------

def run_movies_curated(lake: Lakehouse, bronze: DataFrame, newest: DataFrame | None = None) -> DataFrame:
    """Declare silver.movies_curated if absent, upsert, and swap in the new state."""
    lake.declare(SILVER, "movies_curated", S.MOVIES_CURATED)
    new_state = refresh_movies_curated(lake.read(SILVER, "movies_curated"), bronze, newest)
    lake.replace(SILVER, "movies_curated", new_state)
    return lake.read(SILVER, "movies_curated")


def run_movies_genres(lake: Lakehouse, bronze: DataFrame, newest: DataFrame | None = None) -> DataFrame:
    """Declare silver.movies_genres if absent and append only the unseen links.

    The anti-join reads the files listed when the job is planned; the append
    adds new files beside them, so reading and appending one table is safe.
    """
    lake.declare(SILVER, "movies_genres", S.MOVIES_GENRES)
    added = new_movie_genre_links(lake.read(SILVER, "movies_genres"), bronze, newest)
    lake.append(SILVER, "movies_genres", added)
    return lake.read(SILVER, "movies_genres")
