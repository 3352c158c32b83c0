"""Link tables flattened from each title's newest bronze row.

Each element of a nested array becomes one (title, child) row; NULL or empty
arrays give nothing, a NULL element gives NULL child columns, and exact
repeats are removed. NULL ids form one group, like everywhere in silver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators.dedup import newest_movies, newest_series
from reelhouse.operators.unnest import unnest_structs
from reelhouse.plans.movies import NEWEST_MOVIES_SQL
from reelhouse.plans.series import NEWEST_SERIES_SQL
from reelhouse.session import read_input


def bridge(newest: DataFrame, parent: str, array: str, fields: dict[str, str]) -> DataFrame:
    return unnest_structs(newest, {parent: "id"}, array, fields).distinct()


def _bridge_sql(newest_sql: str, parent: str, array: str, fields: dict[str, str]) -> str:
    cols = ", ".join(f"e.{src} AS {out}" for out, src in fields.items())
    return f"SELECT DISTINCT n.id AS {parent}, {cols} FROM ({newest_sql}) n, UNNEST(n.{array}) AS u(e)"


_COMPANIES = {"company_id": "id", "company_name": "name", "origin_country": "origin_country"}
_LANGUAGES = {"language": "iso_639_1", "language_name": "name"}
_NETWORKS = {"network_id": "id", "network_name": "name", "origin_country": "origin_country"}
_CREATORS = {"person_id": "id", "credit_id": "credit_id", "person_name": "name", "gender": "gender"}


def movie_companies_bridge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Movie-to-production-company links."""
    m = newest_movies(read_input(spark, sf_dir, "movie_records"), extra=("production_companies",))
    return bridge(m, "movie_id", "production_companies", _COMPANIES)


def movie_spoken_languages_bridge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Movie-to-spoken-language links."""
    m = newest_movies(read_input(spark, sf_dir, "movie_records"), extra=("spoken_languages",))
    return bridge(m, "movie_id", "spoken_languages", _LANGUAGES)


def series_networks_bridge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Series-to-network links."""
    s = newest_series(read_input(spark, sf_dir, "series_records"), extra=("networks",))
    return bridge(s, "series_id", "networks", _NETWORKS)


def series_creators_bridge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Series-to-creator links."""
    s = newest_series(read_input(spark, sf_dir, "series_records"), extra=("created_by",))
    return bridge(s, "series_id", "created_by", _CREATORS)


MOVIE_COMPANIES_BRIDGE_SQL = _bridge_sql(NEWEST_MOVIES_SQL, "movie_id", "production_companies", _COMPANIES)
MOVIE_SPOKEN_LANGUAGES_BRIDGE_SQL = _bridge_sql(NEWEST_MOVIES_SQL, "movie_id", "spoken_languages", _LANGUAGES)
SERIES_NETWORKS_BRIDGE_SQL = _bridge_sql(NEWEST_SERIES_SQL, "series_id", "networks", _NETWORKS)
SERIES_CREATORS_BRIDGE_SQL = _bridge_sql(NEWEST_SERIES_SQL, "series_id", "created_by", _CREATORS)
