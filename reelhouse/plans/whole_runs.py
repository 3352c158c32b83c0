"""Runs over several layers: from the archive to gold, refreshes behind a freshness gate, and refreshes with own queries."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from reelhouse import schemas as S
from reelhouse.plans.refresh import BUILT_IN, MOVIES_GENRES_REFRESH_SQL, refresh_all_layers, refresh_if_fresh, seed_movie_state
from reelhouse.session import new_run_dir, read_input, run_prefix, write_text
from reelhouse.sources import archive
from reelhouse.sources.bronze import load_bronze
from reelhouse.sources.tables import BRONZE, GOLD, Lakehouse

log = logging.getLogger(__name__)


def _lake(spark: SparkSession, label: str) -> Lakehouse:
    run = new_run_dir(spark, label)
    return Lakehouse(spark, run, run_prefix(run))


# -- archive to gold ----------------------------------------------------------------------

def build_from_archive(lake: Lakehouse, members: DataFrame) -> dict[str, int]:
    """Fill landing, bronze, silver and gold from archive members, layer by layer; returns rows per table.

    The first failure ends the run, and later layers stay as they were. All documents of both datasets are
    checked before the first landing file is written, so an unreadable one changes nothing at all.
    """
    landed = {}
    for dataset in archive.DATASETS:
        landed[dataset] = archive.checked_members(members, dataset, S.DOC_SCHEMAS[dataset]).persist(StorageLevel.MEMORY_AND_DISK)
        log.info("checked %d documents of %s", landed[dataset].count(), dataset)
    for dataset, documents in landed.items():
        archive.write_landing(documents, lake.root, dataset)
        documents.unpersist()
    loaded = {d: load_bronze(lake, archive.read_landing(lake.spark, lake.root, d), d, S.DOC_SCHEMAS[d], strict=True).rows for d in landed}
    return loaded | refresh_all_layers(lake, *(lake.read(BRONZE, d) for d in archive.DATASETS))


def archive_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """The gold movie table of a lakehouse built from the export archive alone."""
    lake = _lake(spark, "archive-to-gold")
    build_from_archive(lake, read_input(spark, folder, "archive_members"))
    return lake.read(GOLD, "movies_details")


# -- refreshes behind a gate ------------------------------------------------------------------

#: Instants of the two scheduled runs that the registered query shows.
RUNS = [dt.datetime(2025, 8, 30, hour, 30, tzinfo=dt.timezone.utc) for hour in (6, 12)]


def gated_runs(lake: Lakehouse, movie_bronze: DataFrame, series_bronze: DataFrame, runs: list[dt.datetime]) -> DataFrame:
    """What each scheduled run did to each table: run_at, table_name, outcome ('rebuilt' or 'skipped'), row_count.

    A run goes ahead only if a bronze table received a load within the hour before it.
    """
    tables, report = sorted(BUILT_IN - set(archive.DATASETS)), []
    for run_at in runs:
        counts = refresh_if_fresh(lake, movie_bronze, series_bronze, run_at)
        log.info("run at %s: %s", run_at, "skipped" if counts is None else counts)
        report += [(run_at, t, "skipped" if counts is None else "rebuilt", (counts or {}).get(t)) for t in tables]
    return lake.spark.createDataFrame(report, "run_at timestamp, table_name string, outcome string, row_count bigint")


def gated_refresh_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Two scheduled refreshes of all layers, each only if bronze was loaded within the hour before."""
    lake = _lake(spark, "gated-refresh")
    seed_movie_state(lake, f"{folder.rstrip('/')}/movie_catalog.parquet", read_input(spark, folder, "movie_genre_links"))
    return gated_runs(lake, read_input(spark, folder, "movie_records"), read_input(spark, folder, "series_records"), RUNS)


# -- refreshes with own queries ------------------------------------------------------------------

#: Countries of each movie, on all rows of its newest load.
MOVIES_COUNTRIES_QUERY = """
SELECT DISTINCT id AS movie_id, country.iso_3166_1 AS country
FROM {bronze}.movies JOIN (SELECT id AS newest_id, max(_ingest_ts) AS newest FROM {bronze}.movies GROUP BY id)
  ON id = newest_id AND _ingest_ts = newest
LATERAL VIEW explode(production_countries) AS country
WHERE country.iso_3166_1 <> ''
"""

#: Movies per country and genre.
COUNTRY_GENRES_QUERY = """
SELECT country, genre_name, count(DISTINCT movie_id) AS movies
FROM {silver}.movies_countries JOIN {silver}.movies_genres USING (movie_id)
GROUP BY country, genre_name
"""


def user_layer_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Movies per country and genre, from query files that join the refresh; read by name in a later session."""
    lake = _lake(spark, "user-layers")
    for table, dataset in (("movie_records", "movies"), ("series_records", "series")):
        lake.adopt(BRONZE, dataset, f"{folder.rstrip('/')}/{table}.parquet", S.BRONZE_SCHEMAS[dataset])
    seed_movie_state(lake, f"{folder.rstrip('/')}/movie_catalog.parquet", read_input(spark, folder, "movie_genre_links"))
    write_text(spark, f"{lake.root}/sql/silver/movies_countries.sql", MOVIES_COUNTRIES_QUERY)
    write_text(spark, f"{lake.root}/sql/gold/country_genres.sql", COUNTRY_GENRES_QUERY)
    refresh_all_layers(lake, lake.read(BRONZE, "movies"), lake.read(BRONZE, "series"), sql_dir=f"{lake.root}/sql")
    later = Lakehouse(spark.newSession(), lake.root, lake.prefix)
    later.attach_all()
    return later.read(GOLD, "country_genres")


USER_LAYER_TABLES_SQL = f"""
WITH links AS ({MOVIES_GENRES_REFRESH_SQL}),
countries AS (
  SELECT DISTINCT id AS movie_id, c.iso_3166_1 AS country
  FROM (SELECT * FROM movie_records WHERE id IS NOT NULL QUALIFY _ingest_ts = max(_ingest_ts) OVER (PARTITION BY id)),
       UNNEST(production_countries) AS u(c)
  WHERE c.iso_3166_1 <> '')
SELECT country, genre_name, count(DISTINCT movie_id) AS movies FROM countries JOIN links USING (movie_id) GROUP BY ALL
"""
