"""Training rows for popularity forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.schemas import INGEST_TS
from reelhouse.session import read_input

WEEK = 7 * 24 * 3600 * 1_000_000


def forecast_rows(bronze: DataFrame, ahead: int = WEEK) -> DataFrame:
    """What was known of each movie at a load, beside its popularity at its first load ``ahead`` microseconds later or more.

    A state is the largest popularity, vote count and average among the movie's rows of a load. Only the label
    columns look ahead. Windows hold one row per load of a movie, however often a load repeats it.
    """
    states = bronze.where("id is not null").groupBy(F.col("id").alias("movie_id"), INGEST_TS).agg(
        *[F.max(c).alias(c) for c in ("popularity", "vote_count", "vote_average")])
    loads = Window.partitionBy("movie_id").orderBy(INGEST_TS)
    later = loads.rangeBetween(ahead, Window.unboundedFollowing)
    return states.select(
        "*", (F.row_number().over(loads) - 1).cast("long").alias("earlier_loads"), F.lag("popularity").over(loads).alias("previous_popularity"),
        F.min(INGEST_TS).over(later).alias("label_ts"), F.first("popularity").over(later).alias("label_popularity")).where("label_ts is not null")


def popularity_training_table(spark: SparkSession, folder: str) -> DataFrame:
    """Each movie's state at each load, with its popularity a week or more later."""
    return forecast_rows(read_input(spark, folder, "movie_records"))


POPULARITY_TRAINING_TABLE_SQL = f"""
WITH s AS (SELECT id AS movie_id, _ingest_ts, max(popularity) AS popularity, max(vote_count) AS vote_count, max(vote_average) AS vote_average
           FROM movie_records WHERE id IS NOT NULL GROUP BY ALL)
SELECT s.*, (SELECT count(*) FROM s e WHERE e.movie_id = s.movie_id AND e._ingest_ts < s._ingest_ts) AS earlier_loads,
       (SELECT arg_max_null(e.popularity, e._ingest_ts) FROM s e WHERE e.movie_id = s.movie_id AND e._ingest_ts < s._ingest_ts) AS previous_popularity,
       l.label_ts, p.popularity AS label_popularity
FROM s JOIN (SELECT a.movie_id, a._ingest_ts, min(b._ingest_ts) AS label_ts FROM s a JOIN s b
             ON a.movie_id = b.movie_id AND b._ingest_ts >= a._ingest_ts + {WEEK} GROUP BY ALL) l
  ON l.movie_id = s.movie_id AND l._ingest_ts = s._ingest_ts
JOIN s p ON p.movie_id = s.movie_id AND p._ingest_ts = l.label_ts
"""
