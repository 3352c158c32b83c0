"""Repairs of stale silver tables, and changes of gold for downstream consumers."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse import schemas as S
from reelhouse.functions import micros_to_wall_time
from reelhouse.functions.json_lines import line_problem, trimmed
from reelhouse.operators.dedup import MOVIE_FINGERPRINT, newest_movies, newest_per_key
from reelhouse.operators.joins import left_join
from reelhouse.plans import gold, movies
from reelhouse.plans.refresh import seed_movie_state
from reelhouse.session import IterationStore, new_run_dir, read_input, run_prefix
from reelhouse.sources.bronze import load_bronze
from reelhouse.sources.landing import LANDING_PATHS, READ_ALL, stamp_ingest
from reelhouse.sources.tables import BRONZE, GOLD, SILVER, Lakehouse

log = logging.getLogger(__name__)


def _stored_movies(spark: SparkSession, folder: str, label: str) -> Lakehouse:
    run = new_run_dir(spark, label)
    lake = Lakehouse(spark, run, run_prefix(run))
    seed_movie_state(lake, f"{folder.rstrip('/')}/movie_catalog.parquet", read_input(spark, folder, "movie_genre_links"))
    return lake


# -- repair --------------------------------------------------------------------------------

@dataclass
class Repaired:
    """Movies taken anew from bronze, and stored links that are gone."""

    movies: int
    links_removed: int


def repair_movies(lake: Lakehouse, bronze: DataFrame) -> Repaired:
    """Replace stored movies and their genre links by those of the newest bronze rows, then rebuild gold from them.

    A movie whose stored row is newer than bronze stays, and so do movies that bronze lacks. Rows without an id go.
    Each silver table is replaced once its new state is complete; repairing again changes nothing.
    """
    curated, links = lake.read(SILVER, "movies_curated"), lake.read(SILVER, "movies_genres")
    newest = newest_movies(bronze.select(*MOVIE_FINGERPRINT).where("id is not null"))
    stored = curated.groupBy(F.col("movie_id").alias("id")).agg(F.max("as_of").alias("_stored"))
    stale = newest.join(stored, "id", "left").where(F.col("_stored").isNull() | (F.col("_stored") <= micros_to_wall_time(S.INGEST_TS)))
    stale = IterationStore(lake.spark, "stale-movies").keep(stale.drop("_stored"))
    repaired = stale.select(F.col("id").alias("movie_id"))

    def others(table: DataFrame) -> DataFrame:
        return table.where("movie_id is not null").join(repaired, "movie_id", "left_anti")

    fresh = movies.movie_genre_rows(stale)
    gone = links.join(fresh, [links[c].eqNullSafe(fresh[c]) for c in links.columns], "left_anti").join(repaired, "movie_id", "left_semi")
    result = Repaired(repaired.count(), gone.count() + links.where("movie_id is null").count())
    lake.replace(SILVER, "movies_genres", others(links).select(*links.columns).unionByName(fresh))
    lake.replace(SILVER, "movies_curated", others(curated).select(*curated.columns).unionByName(movies.curated_movie_rows(stale)))
    gold.run_movies_details(lake, lake.read(SILVER, "movies_curated"), lake.read(SILVER, "movies_genres"))
    log.info("repaired %d movies, removed %d links", result.movies, result.links_removed)
    return result


def repair_silver_movies(spark: SparkSession, folder: str) -> DataFrame:
    """The stored movies and genre links after a repair from bronze, one row per movie and link."""
    lake = _stored_movies(spark, folder, "repair-movies")
    repair_movies(lake, read_input(spark, folder, "movie_records"))
    return left_join(lake.read(SILVER, "movies_curated"), lake.read(SILVER, "movies_genres"), "movie_id", ["genre_id", "genre_name"]).select(
        "movie_id", "genre_id", *S.MOVIES_DETAILS_COLUMNS, "as_of")


REPAIR_SILVER_MOVIES_SQL = f"""
WITH newest AS (SELECT * FROM ({movies.NEWEST_MOVIES_SQL}) n WHERE id IS NOT NULL
                AND NOT EXISTS (SELECT 1 FROM movie_catalog c WHERE c.movie_id = n.id AND c.as_of > make_timestamp(n._ingest_ts))),
curated AS (SELECT {movies.CURATED_MOVIE_COLUMNS_SQL} FROM newest
            UNION ALL SELECT * FROM movie_catalog WHERE movie_id NOT IN (SELECT id FROM newest)),
links AS (SELECT DISTINCT n.id AS movie_id, g.id AS genre_id, g.name AS genre_name FROM newest n, UNNEST(n.genres) AS u(g)
          UNION ALL SELECT movie_id, genre_id, genre_name FROM movie_genre_links WHERE movie_id NOT IN (SELECT id FROM newest))
SELECT c.movie_id, l.genre_id, {", ".join(S.MOVIES_DETAILS_COLUMNS)}, as_of FROM curated c LEFT JOIN links l ON c.movie_id = l.movie_id
"""


# -- changes ------------------------------------------------------------------------------------

def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each distinct row whose number of copies differs, with ``change``, its copies in ``after`` minus those in ``before``."""
    columns = after.columns
    both = before.select(*columns, F.lit(-1).cast("long").alias("change")).unionByName(after.select("*", F.lit(1).cast("long").alias("change")))
    return both.groupBy(*columns).agg(F.sum("change").alias("change")).where("change != 0")


def newest_lines(lines: DataFrame, schema: T.StructType, stamp: int) -> DataFrame:
    """The valid lines as stamped rows; per id, the one with the largest line_no."""
    valid = lines.where(line_problem(schema)(F.col("value")).isNull())
    parsed = valid.select("line_no", F.from_json(trimmed("value"), schema, READ_ALL).alias("doc")).select("line_no", "doc.*")
    return stamp_ingest(newest_per_key(parsed, ["id"], version="line_no", fingerprint=["id"]).drop("line_no"), stamp)


def publish_load(lake: Lakehouse, lines: DataFrame, stamp: int) -> DataFrame:
    """Take one load of movies through all layers; ``gold.movies_changes`` then holds the gold rows that it changed.

    Changes are measured against the gold table that consumers have, and it is replaced last. So a run that fails
    on its way publishes nothing, and the same call again completes it: a load that bronze has isn't appended again,
    and merging it again changes nothing (but for rows without an id, which every merge adds).
    """
    lake.declare(BRONZE, "movies", S.MOVIE_BRONZE)
    if lake.read(BRONZE, "movies").where(F.col(S.INGEST_TS) == stamp).isEmpty():
        load_bronze(lake, lines, "movies", S.MOVIE_DOC, stamp=stamp)
    newest = IterationStore(lake.spark, "newest-lines").keep(newest_lines(lines, S.MOVIE_DOC, stamp))
    curated, links = movies.run_movies_curated(lake, newest, newest), movies.run_movies_genres(lake, newest, newest)
    after = IterationStore(lake.spark, "new-gold").keep(gold.movies_details(curated, links))
    lake.rebuild(GOLD, "movies_changes", row_changes(lake.read(GOLD, "movies_details"), after))
    lake.rebuild(GOLD, "movies_details", after)
    return lake.read(GOLD, "movies_changes")


#: Stamp of the load that the registered query publishes: 2025-09-01 00:00 UTC.
PUBLISHED = 1_756_684_800_000_000


def publish_gold_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The gold movie rows that one new landing file adds or removes."""
    lake = _stored_movies(spark, folder, "publish-changes")
    gold.run_movies_details(lake, lake.read(SILVER, "movies_curated"), lake.read(SILVER, "movies_genres"))
    lines = read_input(spark, folder, "landing_lines").where(F.col("path") == LANDING_PATHS["movies"])
    return publish_load(lake, lines, PUBLISHED)
