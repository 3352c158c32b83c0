"""Silver and gold refresh jobs over the stored catalogue state.

Each job runs in a lakehouse of its own under the session's shared folder:
it declares its tables, seeds the stored state it starts from, performs the
merge or rebuild, and returns the table as written.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse import schemas as S
from reelhouse.operators.dedup import MOVIE_FINGERPRINT, SERIES_FINGERPRINT, newest_movies, newest_series
from reelhouse.plans import gold, movies, series
from reelhouse.session import new_run_dir, path_exists, read_input, run_prefix
from reelhouse.sources.tables import BRONZE, GOLD, SILVER, Lakehouse

MOVIES_CURATED_FIRST_REFRESH_SQL = (
    f"SELECT {movies.CURATED_MOVIE_COLUMNS_SQL} FROM ({movies.NEWEST_MOVIES_SQL})"
)

_MOVIE_SOURCE_CTE = f"src AS (SELECT {movies.CURATED_MOVIE_COLUMNS_SQL} FROM ({movies.NEWEST_MOVIES_SQL}))"


def _guarded(col: str, updated: list[str]) -> str:
    if col in updated:
        return f"CASE WHEN s.as_of > t.as_of THEN s.{col} ELSE t.{col} END AS {col}"
    return f"t.{col}"


MOVIES_CURATED_REFRESH_SQL = f"""
WITH {_MOVIE_SOURCE_CTE}
SELECT {", ".join(_guarded(f.name, S.MOVIES_UPDATED) for f in S.MOVIES_CURATED.fields)}
FROM movie_catalog t LEFT JOIN src s ON t.movie_id = s.movie_id
UNION ALL
SELECT * FROM src s
WHERE s.movie_id IS NULL OR NOT EXISTS (SELECT 1 FROM movie_catalog t WHERE t.movie_id = s.movie_id)
"""

MOVIE_GENRE_CANDIDATES_SQL = f"""
SELECT DISTINCT n.id AS movie_id, g.id AS genre_id, g.name AS genre_name
FROM ({movies.NEWEST_MOVIES_SQL}) n, UNNEST(n.genres) AS u(g)
"""

MOVIES_GENRES_REFRESH_SQL = f"""
WITH cand AS ({MOVIE_GENRE_CANDIDATES_SQL})
SELECT movie_id, genre_id, genre_name FROM movie_genre_links
UNION ALL
SELECT * FROM cand c
WHERE NOT EXISTS (SELECT 1 FROM movie_genre_links t WHERE t.movie_id = c.movie_id AND t.genre_id = c.genre_id)
"""

SERIES_CURATED_FIRST_REFRESH_SQL = (
    f"SELECT {series.CURATED_SERIES_COLUMNS_SQL} FROM ({series.NEWEST_SERIES_SQL})"
)

SERIES_GENRES_FIRST_REFRESH_SQL = f"""
SELECT DISTINCT n.id AS series_id, g.id AS genre_id, g.name AS genre_name
FROM ({series.NEWEST_SERIES_SQL}) n, UNNEST(n.genres) AS u(g)
"""

SERIES_SEASONS_FIRST_REFRESH_SQL = series.SERIES_SEASON_ROWS_SQL

REFRESH_MERGE_COUNTS_SQL = f"""
WITH {_MOVIE_SOURCE_CTE}
SELECT
  (SELECT count(*) FROM src s WHERE s.movie_id IS NULL
      OR NOT EXISTS (SELECT 1 FROM movie_catalog t WHERE t.movie_id = s.movie_id)) AS inserted,
  (SELECT count(*) FROM movie_catalog t JOIN src s ON t.movie_id = s.movie_id WHERE s.as_of > t.as_of) AS updated,
  (SELECT count(*) FROM movie_catalog) -
  (SELECT count(*) FROM movie_catalog t JOIN src s ON t.movie_id = s.movie_id WHERE s.as_of > t.as_of) AS unchanged
"""

MOVIES_DETAILS_REBUILD_SQL = gold.MOVIES_DETAILS_SQL

SERIES_DETAILS_REBUILD_SQL = f"""
WITH cur AS ({SERIES_CURATED_FIRST_REFRESH_SQL}),
gen AS ({SERIES_GENRES_FIRST_REFRESH_SQL}),
sea AS ({series.SERIES_SEASON_ROWS_SQL})
SELECT g.genre_name, c.series_original_name, c.localized_name, c.first_air_date, c.last_air_date,
       c.number_of_seasons, c.number_of_episodes, c.latest_episode, c.next_episode, c.series_status,
       c.series_type, c.in_production, c.original_language, s.season_number, s.season_name,
       s.season_air_date, s.season_episode_count, c.series_popularity, c.series_vote_average,
       c.series_vote_count
FROM cur c LEFT JOIN gen g ON c.series_id = g.series_id LEFT JOIN sea s ON c.series_id = s.series_id
"""


def _lake(spark: SparkSession, label: str) -> Lakehouse:
    d = new_run_dir(spark, label)
    return Lakehouse(spark, d, run_prefix(d))


def seed_movie_state(lake: Lakehouse, catalog: DataFrame | str | None, links: DataFrame | None) -> None:
    """Declare the movie silver tables and load stored state into them.

    ``catalog`` may be the path of stored curated movies, which is then used in
    place (the upsert always writes a new version); links are copied, since
    the link table is appended to.
    """
    if isinstance(catalog, str):
        lake.adopt(SILVER, "movies_curated", catalog, S.MOVIES_CURATED)
    else:
        lake.declare(SILVER, "movies_curated", S.MOVIES_CURATED)
        if catalog is not None:
            lake.replace(SILVER, "movies_curated", catalog)
    lake.declare(SILVER, "movies_genres", S.MOVIES_GENRES)
    if links is not None:
        lake.replace(SILVER, "movies_genres", links)


def _stored(sf_dir: str, name: str) -> str:
    return f"{sf_dir.rstrip('/')}/{name}.parquet"


def movies_curated_first_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the curated movie table from bronze on an empty target."""
    lake = _lake(spark, "movies-curated-first")
    return movies.run_movies_curated(lake, read_input(spark, sf_dir, "movie_records"))


def movies_curated_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the newest bronze version of each movie into the stored curated table."""
    lake = _lake(spark, "movies-curated")
    seed_movie_state(lake, _stored(sf_dir, "movie_catalog"), None)
    return movies.run_movies_curated(lake, read_input(spark, sf_dir, "movie_records"))


def movies_genres_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add unseen (movie, genre) links of the newest bronze rows to the stored links."""
    lake = _lake(spark, "movies-genres")
    seed_movie_state(lake, None, read_input(spark, sf_dir, "movie_genre_links"))
    return movies.run_movies_genres(lake, read_input(spark, sf_dir, "movie_records"))


def series_curated_first_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the curated series table from bronze on an empty target."""
    lake = _lake(spark, "series-curated-first")
    return series.run_series_curated(lake, read_input(spark, sf_dir, "series_records"))


def series_genres_first_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the series-to-genre links from bronze on an empty target."""
    lake = _lake(spark, "series-genres-first")
    return series.run_series_genres(lake, read_input(spark, sf_dir, "series_records"))


def series_seasons_first_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the season table from bronze on an empty target."""
    lake = _lake(spark, "series-seasons-first")
    return series.run_series_seasons(lake, read_input(spark, sf_dir, "series_records"))


def refresh_merge_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows one curated movie upsert would insert, update and leave unchanged."""
    return movies.movie_refresh_counts(
        read_input(spark, sf_dir, "movie_catalog"), read_input(spark, sf_dir, "movie_records")
    )


def movies_details_rebuild(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild gold.movies_details from the stored curated movies and links."""
    lake = _lake(spark, "movies-details")
    return gold.run_movies_details(
        lake, read_input(spark, sf_dir, "movie_catalog"), read_input(spark, sf_dir, "movie_genre_links")
    )


def series_details_rebuild(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the three silver series tables from bronze, then rebuild gold.series_details."""
    lake = _lake(spark, "series-details")
    bronze = read_input(spark, sf_dir, "series_records")
    newest = newest_series(bronze.select(*SERIES_FINGERPRINT)).persist()
    cur = series.run_series_curated(lake, bronze, newest)
    gen = series.run_series_genres(lake, bronze, newest)
    sea = series.run_series_seasons(lake, bronze, newest)
    out = gold.run_series_details(lake, cur, gen, sea)
    newest.unpersist()
    return out


class RefreshStopped(RuntimeError):
    """Raised by a stop hook to end a refresh part-way (used to exercise restarts)."""


def user_queries(spark: SparkSession, sql_dir: str | None, layer: str) -> list[tuple[str, str]]:
    """(table name, SQL text) of every ``<sql_dir>/<layer>/*.sql`` file, in name order."""
    if not sql_dir or not path_exists(spark, f"{sql_dir}/{layer}"):
        return []
    files = spark.read.option("pathGlobFilter", "*.sql").text(f"{sql_dir}/{layer}", wholetext=True)
    return sorted((name[: -len(".sql")], text) for name, text in files.select("_metadata.file_name", "value").collect())


#: Tables that the refresh or the loads write themselves.
BUILT_IN = {"movies", "series", "movies_curated", "movies_genres", "series_curated", "series_genres", "series_seasons",
            "movies_details", "series_details"}


def run_user_queries(lake: Lakehouse, layer: str, sql_dir: str | None, after_write) -> list[str]:
    """Run each user SELECT of a layer and save it as its own table of that layer.

    A file holds one Spark SQL SELECT and names tables as ``{bronze}.table``, ``{silver}.table`` and
    ``{gold}.table``. Braces that don't name an existing table stay as written.
    """
    def named(match: re.Match) -> str:
        return lake.name(*match.groups()) if lake.exists(*match.groups()) else match[0]

    made = []
    for table, text in user_queries(lake.spark, sql_dir, layer):
        if table in BUILT_IN:
            raise ValueError(f"{table}.sql would overwrite a built-in table; give the file another name")
        lake.rebuild(layer, table, lake.spark.sql(re.sub(r"\{(bronze|silver|gold)\}\.(\w+)", named, text)))
        after_write(table)
        made.append(table)
    return made


def refresh_all_layers(lake: Lakehouse, movie_bronze: DataFrame, series_bronze: DataFrame,
                       after_write=None, sql_dir: str | None = None) -> dict[str, int]:
    """Run every silver job, then every gold job; return each table's row count.

    Each table write is atomic on its own, and a rerun over unchanged input
    leaves every non-NULL-key row as it was, so a refresh stopped between or
    during writes is simply run again. ``after_write(table)`` is called after
    each table write. SQL files under ``sql_dir/silver`` and ``sql_dir/gold``
    run after the built-in jobs of their layer, each saved as its own table.
    """
    done = after_write or (lambda table: None)
    # Each dataset's newest rows feed several silver tables: dedup once, keep
    # the result (one row per id) for the length of the refresh.
    newest_m = newest_movies(movie_bronze.select(*MOVIE_FINGERPRINT)).persist()
    newest_s = newest_series(series_bronze.select(*SERIES_FINGERPRINT)).persist()
    cur = movies.run_movies_curated(lake, movie_bronze, newest_m)
    done("movies_curated")
    gen = movies.run_movies_genres(lake, movie_bronze, newest_m)
    done("movies_genres")
    s_cur = series.run_series_curated(lake, series_bronze, newest_s)
    done("series_curated")
    s_gen = series.run_series_genres(lake, series_bronze, newest_s)
    done("series_genres")
    s_sea = series.run_series_seasons(lake, series_bronze, newest_s)
    done("series_seasons")
    newest_m.unpersist()
    newest_s.unpersist()
    extra = [(SILVER, t) for t in run_user_queries(lake, SILVER, sql_dir, done)]
    gold.run_movies_details(lake, cur, gen)
    done("movies_details")
    gold.run_series_details(lake, s_cur, s_gen, s_sea)
    done("series_details")
    extra += [(GOLD, t) for t in run_user_queries(lake, GOLD, sql_dir, done)]
    names = [
        (SILVER, "movies_curated"), (SILVER, "movies_genres"), (SILVER, "series_curated"),
        (SILVER, "series_genres"), (SILVER, "series_seasons"), (GOLD, "movies_details"),
        (GOLD, "series_details"), *extra,
    ]
    return {t: lake.read(layer, t).count() for layer, t in names}


def refresh_layers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the whole silver-then-gold refresh on the stored state and report row counts."""
    lake = _lake(spark, "refresh-layers")
    seed_movie_state(lake, _stored(sf_dir, "movie_catalog"), read_input(spark, sf_dir, "movie_genre_links"))
    counts = refresh_all_layers(
        lake, read_input(spark, sf_dir, "movie_records"), read_input(spark, sf_dir, "series_records")
    )
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")


def refresh_rerun_after_stop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stop a refresh during a write and after a write, run it again, and return the curated movies.

    The first attempt dies while writing the curated table: its snapshot never
    completes and the catalog still points at the stored version. The second
    attempt stops right after that table's write. The rerun starts from
    whatever was committed; because the upsert only changes rows for strictly
    newer versions, the non-NULL-key rows end exactly as after one
    uninterrupted refresh.
    """
    lake = _lake(spark, "refresh-rerun")
    seed_movie_state(lake, _stored(sf_dir, "movie_catalog"), read_input(spark, sf_dir, "movie_genre_links"))
    m, s = read_input(spark, sf_dir, "movie_records"), read_input(spark, sf_dir, "series_records")

    def stop(table: str) -> None:
        raise RefreshStopped(f"stopped after writing {table}")

    before = lake.location(SILVER, "movies_curated")
    dying = movies.refresh_movies_curated(lake.read(SILVER, "movies_curated"), m).withColumn(
        "movie_title", F.raise_error(F.lit("stopped during the write")).cast("string"))
    try:
        lake.replace(SILVER, "movies_curated", dying)
    except Exception:
        pass
    if lake.location(SILVER, "movies_curated") != before:
        raise RuntimeError("a failed write must leave the previous version in place")
    try:
        refresh_all_layers(lake, m, s, after_write=stop)
    except RefreshStopped:
        pass
    refresh_all_layers(lake, m, s)
    return lake.read(SILVER, "movies_curated").where(F.col("movie_id").isNotNull())


REFRESH_RERUN_AFTER_STOP_SQL = f"SELECT * FROM ({MOVIES_CURATED_REFRESH_SQL}) WHERE movie_id IS NOT NULL"


def refresh_if_fresh(lake: Lakehouse, movie_bronze: DataFrame, series_bronze: DataFrame, now,
                     max_age=None, sql_dir: str | None = None) -> dict[str, int] | None:
    """Run the layer refresh only when a bronze table received a load within ``max_age`` of ``now``.

    Returns the table row counts, or None when every bronze table is stale
    (an empty table counts as stale) and the refresh was skipped.
    """
    import datetime as dt

    from reelhouse.plans.runs import any_fresh

    age = max_age or dt.timedelta(hours=1)
    if not any_fresh({"movie_records": movie_bronze, "series_records": series_bronze}, now, age):
        return None
    return refresh_all_layers(lake, movie_bronze, series_bronze, sql_dir=sql_dir)


def genre_revenue_after_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many movies, and how much revenue, per genre once the stored tables are refreshed from bronze.

    Upserts the newest bronze movies into the stored curated table and adds
    their unseen genre links, then counts each curated movie once per genre.
    """
    from reelhouse.plans.catalog_reports import genre_revenue

    lake = _lake(spark, "genre-revenue")
    seed_movie_state(lake, _stored(sf_dir, "movie_catalog"), read_input(spark, sf_dir, "movie_genre_links"))
    bronze = read_input(spark, sf_dir, "movie_records")
    newest = newest_movies(bronze.select(*MOVIE_FINGERPRINT)).persist()
    curated = movies.run_movies_curated(lake, bronze, newest)
    links = movies.run_movies_genres(lake, bronze, newest)
    newest.unpersist()
    return genre_revenue(curated, links)


GENRE_REVENUE_AFTER_REFRESH_SQL = f"""
WITH cur AS ({MOVIES_CURATED_REFRESH_SQL}),
links AS ({MOVIES_GENRES_REFRESH_SQL})
SELECT g.genre_name, count(*) AS movies, CAST(coalesce(sum(c.movie_revenue), 0) AS BIGINT) AS revenue
FROM (SELECT movie_id, movie_revenue FROM cur WHERE movie_id IS NOT NULL) c
LEFT JOIN (SELECT DISTINCT movie_id, genre_name FROM links) g ON c.movie_id = g.movie_id
GROUP BY g.genre_name
"""
