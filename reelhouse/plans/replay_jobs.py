"""Recreate silver tables from the run log and bronze, as the logged refreshes built them.

Refreshes are the successful layer_refresh runs in start order. A bronze row
is visible to a refresh started at t when its stamp belongs to a successful
load of its dataset that ended by t (a missing end counts from the start), or,
for a stamp no load attempt used, when the stamp itself is at or before t.
Each refresh merged the newest visible row per id; reelhouse.operators.replay
turns that sequence into one pass. Its steps (the schedule, the per-stamp table
and the source rows of all merges) are written to a folder that the caller
names. A stopped replay that is run again on that folder goes on behind its last
finished step; use a new folder once bronze or the run log has changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse import schemas as S
from reelhouse.functions import micros_to_instant, strict_date
from reelhouse.operators.dedup import (
    MOVIE_FINGERPRINT, MOVIE_TIE_BREAK, SERIES_FINGERPRINT, SERIES_TIE_BREAK, first_per_key,
)
from reelhouse.operators.replay import EPOCH, SPAN, epoch_winners, insert_only_end_state, upsert_end_state
from reelhouse.operators.unnest import unnest_structs
from reelhouse.plans.movies import curated_movie_rows
from reelhouse.plans.runs import LOAD, REFRESH, SUCCESS, last_load_before_refresh
from reelhouse.plans.series import curated_series_rows
from reelhouse.session import FinishedSteps, new_run_dir, read_input


def refresh_schedule(runs: DataFrame, gated: bool = False, max_age_hours: float = 1.0) -> DataFrame:
    """Successful refreshes numbered 1..K in start order: (r, t).

    With ``gated`` a refresh only counts when a successful load ended within
    ``max_age_hours`` before it started. The run log is a small operational
    table, so numbering it with one ordered window is deliberate.
    """
    clean = runs.distinct()
    ref = clean.where((F.col("workflow") == REFRESH) & (F.col("state") == SUCCESS)).select(
        "run_id", "attempt", F.col("started_at").alias("t")
    )
    if gated:
        fresh = last_load_before_refresh(runs, max_age_hours).where(F.col("fresh")).select("run_id", "attempt")
        ref = ref.join(fresh, ["run_id", "attempt"], "left_semi")
    w = Window.orderBy("t", "run_id", "attempt")
    return ref.select(F.row_number().over(w).alias("r"), "t")


def stamp_epochs(runs: DataFrame, bronze: DataFrame, task: str, schedule: DataFrame) -> DataFrame:
    """(stamp, _epoch): the first refresh that sees each bronze stamp; never-visible stamps are dropped."""
    loads = runs.distinct().where(
        (F.col("workflow") == LOAD) & (F.col("task") == task) & F.col("ingest_ts").isNotNull()
    )
    ok = loads.where(F.col("state") == SUCCESS).groupBy(F.col("ingest_ts").alias("_ok_ts")).agg(
        F.min(F.coalesce("ended_at", "started_at")).alias("_ok_at")
    )
    tried = loads.select(F.col("ingest_ts").alias("_tried_ts")).distinct()
    stamps = bronze.select(F.col(S.INGEST_TS).alias("stamp")).distinct()
    s = stamps.join(ok, F.col("stamp") == F.col("_ok_ts"), "left").join(
        tried, F.col("stamp") == F.col("_tried_ts"), "left"
    )
    visible_from = (
        F.when(F.col("_ok_at").isNotNull(), F.col("_ok_at"))
        .when(F.col("_tried_ts").isNotNull(), F.lit(None).cast("timestamp"))
        .otherwise(micros_to_instant("stamp"))
    )
    events = s.select(
        visible_from.alias("at"), F.lit(0).alias("kind"), "stamp", F.lit(None).cast("int").alias("r")
    ).where(F.col("at").isNotNull()).unionByName(
        schedule.select(F.col("t").alias("at"), F.lit(1).alias("kind"), F.lit(None).cast("bigint").alias("stamp"),
                        F.col("r").cast("int").alias("r"))
    )
    # A stamp visible at instant x is seen by the first refresh starting at or after x.
    ahead = Window.orderBy("at", "kind").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return events.select("stamp", "kind", F.first("r", ignorenulls=True).over(ahead).alias(EPOCH)).where(
        (F.col("kind") == 0) & F.col(EPOCH).isNotNull()
    ).select("stamp", EPOCH)


# The per-stamp table has one row per load; it is broadcast when it has at
# most this many rows, and joined by shuffle (with adaptive skew splitting)
# beyond that.
BROADCAST_STAMPS = 1_000_000


def visible_rows(bronze: DataFrame, epochs: DataFrame) -> DataFrame:
    """Bronze rows with the first refresh that sees them.

    One load can hold a large share of bronze, so the join on the stamp must
    not send a whole load to one task: the per-stamp side is broadcast after
    checking its size.
    """
    small = epochs.count() <= BROADCAST_STAMPS
    side = F.broadcast(epochs) if small else epochs
    return bronze.join(side, bronze[S.INGEST_TS] == side["stamp"]).drop("stamp")


def _merge_sources(runs: DataFrame, bronze: DataFrame, dataset: str, folder: str, gated: bool = False) -> DataFrame:
    """The source row of every merge of the replay, one per id and first refresh that saw it."""
    steps = FinishedSteps(runs.sparkSession, folder)
    tie, keep = (MOVIE_TIE_BREAK, MOVIE_FINGERPRINT) if dataset == "movies" else (SERIES_TIE_BREAK, SERIES_FINGERPRINT)

    def winners() -> DataFrame:
        schedule = steps.keep("schedule", lambda: refresh_schedule(runs, gated))
        epochs = steps.keep("stamps", lambda: stamp_epochs(runs, bronze, dataset, schedule))
        return epoch_winners(visible_rows(bronze, epochs).select(*keep, EPOCH), "id", tie, schedule.count(), cumulative=True,
                             fingerprint=keep)

    return steps.keep("sources", winners)


def replay_curated(runs: DataFrame, bronze: DataFrame, dataset: str, folder: str, gated: bool = False) -> DataFrame:
    """The curated table of ``dataset`` after replaying every logged refresh from empty; finished steps stay in ``folder``."""
    movies = dataset == "movies"
    winners = _merge_sources(runs, bronze, dataset, folder, gated)
    project = curated_movie_rows if movies else curated_series_rows
    projected = project(winners, keep=(EPOCH, SPAN))
    key = "movie_id" if movies else "series_id"
    updated = S.MOVIES_UPDATED if movies else S.SERIES_UPDATED
    cols = (S.MOVIES_CURATED if movies else S.SERIES_CURATED).fieldNames()
    return upsert_end_state(projected, key, updated).select(*cols)


def replay_movie_genres(runs: DataFrame, bronze: DataFrame, folder: str) -> DataFrame:
    winners = _merge_sources(runs, bronze, "movies", folder)
    cand = unnest_structs(
        winners, {"movie_id": "id", EPOCH: EPOCH, SPAN: SPAN}, "genres", {"genre_id": "id", "genre_name": "name"}
    ).distinct()
    return insert_only_end_state(cand, ["movie_id", "genre_id"]).select(*S.MOVIES_GENRES.fieldNames())


def season_candidates(winners: DataFrame) -> DataFrame:
    """Per epoch, the first season element per (series, season id), mapped to the season columns."""
    cand = unnest_structs(
        winners, {"series_id": "id", EPOCH: EPOCH, SPAN: SPAN}, "seasons",
        {"season_id": "id", "season_number": "season_number", "season_name": "name", "air_date": "air_date",
         "season_overview": "overview", "season_episode_count": "episode_count"},
        position="_pos",
    )
    first = first_per_key(cand, ["series_id", EPOCH, "season_id"], "_pos")
    return first.select(
        "series_id", "season_id", "season_number", "season_name",
        strict_date("air_date", "seasons.air_date").alias("season_air_date"),
        "season_overview", "season_episode_count", EPOCH, SPAN,
    )


def replay_seasons(runs: DataFrame, bronze: DataFrame, folder: str) -> DataFrame:
    winners = _merge_sources(runs, bronze, "series", folder)
    return insert_only_end_state(season_candidates(winners), ["series_id", "season_id"]).select(
        *S.SERIES_SEASONS.fieldNames()
    )


def replay_movies_curated_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The curated movie table as the logged refreshes built it."""
    return replay_curated(read_input(spark, sf_dir, "workflow_runs"), read_input(spark, sf_dir, "movie_records"),
                          "movies", new_run_dir(spark, "replay"))


def replay_movies_genres_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The movie genre links as the logged refreshes built them."""
    return replay_movie_genres(read_input(spark, sf_dir, "workflow_runs"), read_input(spark, sf_dir, "movie_records"),
                          new_run_dir(spark, "replay"))


def replay_series_curated_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The curated series table as the logged refreshes built it."""
    return replay_curated(read_input(spark, sf_dir, "workflow_runs"), read_input(spark, sf_dir, "series_records"),
                          "series", new_run_dir(spark, "replay"))


def replay_series_seasons_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The season table as the logged refreshes built it."""
    return replay_seasons(read_input(spark, sf_dir, "workflow_runs"), read_input(spark, sf_dir, "series_records"),
                          new_run_dir(spark, "replay"))


def gated_replay_movies_curated(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The curated movie table if refreshes had run only after a load in the previous hour."""
    return replay_curated(read_input(spark, sf_dir, "workflow_runs"), read_input(spark, sf_dir, "movie_records"),
                          "movies", new_run_dir(spark, "replay"), gated=True)
