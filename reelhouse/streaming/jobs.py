"""Streaming jobs: bronze read as a stream, kept current micro-batch by micro-batch.

Sources are Parquet folders read with Structured Streaming. Each job keeps
its progress in a checkpoint folder and stores micro-batches so that one that
runs again replaces itself: a restart neither loses nor repeats input. The registered
queries run each stream to the end of the available input
(``availableNow``) and return the result table.

Loads (rows sharing one ``_ingest_ts``) count in ascending stamp order, as
separate merges would apply them, whatever order they arrive in. Tables and
stream state are split by key, and a micro-batch touches only the parts of
its keys.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse import schemas as S
from reelhouse.functions import micros_to_instant
from reelhouse.functions.json_lines import line_problem, trimmed
from reelhouse.operators.dedup import MOVIE_FINGERPRINT, MOVIE_TIE_BREAK, SERIES_FINGERPRINT, SERIES_TIE_BREAK, one_per_stamp
from reelhouse.operators.merge import merge_insert_only, merge_upsert
from reelhouse.operators.replay import EPOCH, epoch_winners, insert_only_end_state, upsert_end_state
from reelhouse.operators.unnest import unnest_structs
from reelhouse.plans.movies import curated_movie_rows
from reelhouse.plans.replay_jobs import season_candidates
from reelhouse.session import new_run_dir, read_input
from reelhouse.sources.landing import LANDING_PATHS, parse_accepted
from reelhouse.sources.parts import KeyedParts
from reelhouse.streaming.sinks import clock_micros, read_batches, write_batch

LANDING_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])


def columns_of(schema: T.StructType, names: list[str]) -> T.StructType:
    return T.StructType([schema[n] for n in names])


def stream_input(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                 files_per_batch: int | None = None) -> DataFrame:
    """Stream the table ``<name>.parquet`` in ``folder``: a single file, or a folder of part files."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}.parquet")
    is_dir = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory()
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_dir:
        return reader.parquet(path.toString())
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def run_available(writer) -> None:
    """Process everything available now, then stop."""
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _stamp_groups(batch: DataFrame) -> DataFrame:
    """Load groups of a micro-batch, each its own epoch, in stamp order."""
    return batch.withColumn(EPOCH, F.col(S.INGEST_TS))


# -- landing to bronze ---------------------------------------------------------------

def landing_to_bronze(lines: DataFrame, root: str, checkpoint: str) -> None:
    """Validate, stamp and append each micro-batch of movie landing lines.

    Accepted lines go to ``<root>/bronze`` and rejected ones (with path,
    line_no and reason) to ``<root>/quarantine``. Each micro-batch gets one
    stamp, above all earlier ones.
    """
    spark, problem = lines.sparkSession, line_problem(S.MOVIE_DOC)
    stamps = columns_of(S.MOVIE_BRONZE, [S.INGEST_TS])  # one row per micro-batch

    def apply(batch: DataFrame, batch_id: int) -> None:
        last = read_batches(spark, f"{root}/stamps", stamps).agg(F.max(S.INGEST_TS)).first()[0] or 0
        stamp = max(clock_micros(), last + 1)
        write_batch(spark.createDataFrame([(stamp,)], stamps), f"{root}/stamps", checkpoint, batch_id)
        checked = (
            batch.where(F.col("path") == F.lit(LANDING_PATHS["movies"])).withColumn("value", trimmed("value"))
            .where(F.col("value") != F.lit("")).withColumn("reason", problem(F.col("value")))
            .persist()
        )
        write_batch(checked.where(F.col("reason").isNotNull()).select(
            "path", "line_no", "reason", "value", F.lit(stamp).cast("bigint").alias(S.INGEST_TS)),
            f"{root}/quarantine", checkpoint, batch_id)
        write_batch(parse_accepted(checked.where(F.col("reason").isNull()), S.MOVIE_DOC, stamp), f"{root}/bronze", checkpoint, batch_id)
        checked.unpersist()

    run_available(lines.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint))


def stream_landing_to_bronze(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Landing lines ingested continuously into bronze movies, one stamp per micro-batch."""
    run = new_run_dir(spark, "stream-landing")
    landing_to_bronze(stream_input(spark, sf_dir, "landing_lines", LANDING_SCHEMA), run, f"{run}/_checkpoint")
    return read_batches(spark, f"{run}/bronze", S.MOVIE_BRONZE)


# -- tables kept current from loads ------------------------------------------------------

def keep_current(source: DataFrame, state: KeyedParts, reduce: Callable[[DataFrame], DataFrame], table: KeyedParts,
                 derive: Callable[[DataFrame, DataFrame], DataFrame], checkpoint: str, mode: str = "append") -> None:
    """Keep ``table`` current with the loads of a stream, in the parts that each micro-batch touches.

    A load may arrive in several micro-batches, after a newer one, or again. So ``state`` holds what each
    load had to say on each key, ``reduce`` merges new rows into it whatever their order, and
    ``derive(start, state)`` gives the table's rows from those it had before the stream and from the state.
    A micro-batch that runs again after a stop changes nothing further.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*state.schema.fieldNames())
        if not batch.isEmpty():
            parts = state.fold(batch, reduce)
            table.replace(derive(table.read(parts, first=True), state.read(parts)))

    run_available(source.writeStream.outputMode(mode).foreachBatch(apply).option("checkpointLocation", checkpoint))


def started(table: KeyedParts, stored: DataFrame) -> KeyedParts:
    """``table``, holding ``stored`` as its first change if it is new."""
    if not table.versions():
        table.replace(stored)
    return table


# -- curated upsert per load group ---------------------------------------------------------

def group_upserts(batch: DataFrame) -> DataFrame:
    """Load groups folded into one upsert source (movies).

    Per id: first-insert columns from its first group, updated columns from
    its last; NULL ids give one row per group.
    """
    winners = epoch_winners(_stamp_groups(batch.select(*MOVIE_FINGERPRINT)), "id", MOVIE_TIE_BREAK, None,
                            cumulative=False, fingerprint=MOVIE_FINGERPRINT)
    projected = curated_movie_rows(winners, keep=(EPOCH, "_span"))
    return upsert_end_state(projected, "movie_id", S.MOVIES_UPDATED).select(*S.MOVIES_CURATED.fieldNames())


def first_and_last(rows: DataFrame) -> DataFrame:
    """Each movie's best row in its first and in its last load; one row per load for NULL ids. All that upserts need."""
    of_id = Window.partitionBy("id")
    stamp = F.col(S.INGEST_TS)
    return (one_per_stamp(rows, "id", MOVIE_TIE_BREAK, MOVIE_FINGERPRINT)
            .withColumns({"_first": F.min(stamp).over(of_id), "_last": F.max(stamp).over(of_id)})
            .where(F.col("id").isNull() | (stamp == F.col("_first")) | (stamp == F.col("_last"))).drop("_first", "_last"))


def curated_upsert_stream(bronze: DataFrame, stored: DataFrame, root: str, checkpoint: str) -> KeyedParts:
    """The curated movies under ``root``, at first ``stored``, after one guarded upsert per load of the stream."""
    spark = bronze.sparkSession
    table = started(KeyedParts(spark, f"{root}/movies_curated", S.MOVIES_CURATED, "movie_id"), stored)
    state = KeyedParts(spark, f"{root}/movie_loads", columns_of(S.MOVIE_BRONZE, MOVIE_FINGERPRINT), "id")
    keep_current(bronze, state, first_and_last, table,
                 lambda start, loads: merge_upsert(start, group_upserts(loads), "movie_id", "as_of", S.MOVIES_UPDATED), checkpoint)
    return table


def stream_movies_curated_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The curated movie table kept current from bronze read as a stream."""
    run = new_run_dir(spark, "stream-curated")
    return curated_upsert_stream(stream_input(spark, sf_dir, "movie_records", S.MOVIE_BRONZE),
                                 read_input(spark, sf_dir, "movie_catalog"), run, f"{run}/_checkpoint").read()


# -- insert-only links per load group -----------------------------------------------------

def with_first_seen(start: DataFrame, candidates: DataFrame, keys: list[str]) -> DataFrame:
    """``start`` and, per new key, the row of the first load that has it."""
    added = insert_only_end_state(candidates, keys).select(*start.columns)
    return start.unionByName(merge_insert_only(start, added, keys))


def genre_candidates(batch: DataFrame) -> DataFrame:
    winners = epoch_winners(_stamp_groups(batch.select(*MOVIE_FINGERPRINT)), "id", MOVIE_TIE_BREAK, None,
                            cumulative=False, fingerprint=MOVIE_FINGERPRINT)
    return unnest_structs(
        winners, {"movie_id": "id", EPOCH: EPOCH, "_span": "_span"}, "genres", {"genre_id": "id", "genre_name": "name"}
    ).distinct()


def genre_link_stream(bronze: DataFrame, stored: DataFrame, root: str, checkpoint: str) -> KeyedParts:
    """The movie genre links under ``root``, at first ``stored``, after one insert-only merge per load of the stream."""
    spark = bronze.sparkSession
    table = started(KeyedParts(spark, f"{root}/movies_genres", S.MOVIES_GENRES, "movie_id"), stored)
    state = KeyedParts(spark, f"{root}/movie_loads", columns_of(S.MOVIE_BRONZE, MOVIE_FINGERPRINT), "id")
    keep_current(bronze, state, lambda rows: one_per_stamp(rows, "id", MOVIE_TIE_BREAK, MOVIE_FINGERPRINT), table,
                 lambda start, loads: with_first_seen(start, genre_candidates(loads), ["movie_id", "genre_id"]), checkpoint)
    return table


def stream_genre_links_insert_only(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Movie genre links accumulated from bronze read as a stream."""
    run = new_run_dir(spark, "stream-genres")
    return genre_link_stream(stream_input(spark, sf_dir, "movie_records", S.MOVIE_BRONZE),
                             read_input(spark, sf_dir, "movie_genre_links"), run, f"{run}/_checkpoint").read()


def seasons_per_group(batch: DataFrame) -> DataFrame:
    winners = epoch_winners(_stamp_groups(batch.select(*SERIES_FINGERPRINT)), "id", SERIES_TIE_BREAK, None,
                            cumulative=False, fingerprint=SERIES_FINGERPRINT)
    return season_candidates(winners)


def season_stream(bronze: DataFrame, root: str, checkpoint: str) -> KeyedParts:
    """The seasons under ``root`` after one insert-only merge per load of the stream."""
    spark = bronze.sparkSession
    table = KeyedParts(spark, f"{root}/series_seasons", S.SERIES_SEASONS, "series_id")
    state = KeyedParts(spark, f"{root}/series_loads", columns_of(S.SERIES_BRONZE, SERIES_FINGERPRINT), "id")
    # The table starts empty, so all of it comes from the state.
    keep_current(bronze, state, lambda rows: one_per_stamp(rows, "id", SERIES_TIE_BREAK, SERIES_FINGERPRINT), table,
                 lambda _, loads: with_first_seen(spark.createDataFrame([], S.SERIES_SEASONS), seasons_per_group(loads),
                                                  ["series_id", "season_id"]), checkpoint)
    return table


def stream_series_seasons_insert_only(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The season table accumulated from bronze series read as a stream."""
    run = new_run_dir(spark, "stream-seasons")
    return season_stream(stream_input(spark, sf_dir, "series_records", S.SERIES_BRONZE), run, f"{run}/_checkpoint").read()


# -- stateless and aggregating streams ------------------------------------------------------

def distinct_rows_stream(bronze: DataFrame, root: str, checkpoint: str) -> KeyedParts:
    """The distinct rows of a bronze stream under ``root``. Repeats share their stamp, so a load meets only the parts of its stamps."""
    table = KeyedParts(bronze.sparkSession, f"{root}/distinct", bronze.schema, S.INGEST_TS)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            table.fold(batch, DataFrame.distinct)

    run_available(bronze.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint))
    return table


def stream_dedup_bronze(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bronze movie rows streamed with exact repeats dropped, however late they arrive."""
    run = new_run_dir(spark, "stream-dedup")
    return distinct_rows_stream(stream_input(spark, sf_dir, "movie_records", S.MOVIE_BRONZE), run, f"{run}/_checkpoint").read()


def _both_streams(spark: SparkSession, sf_dir: str, cols: list[str]) -> DataFrame:
    m = stream_input(spark, sf_dir, "movie_records", S.MOVIE_BRONZE).select(F.lit("movies").alias("dataset"), *cols)
    s = stream_input(spark, sf_dir, "series_records", S.SERIES_BRONZE).select(F.lit("series").alias("dataset"), *cols)
    return m.unionByName(s)


def _complete_to(result: DataFrame, path: str, finish, checkpoint: str) -> None:
    """Run an aggregation in complete mode; ``path`` holds ``finish`` of the newest full result."""
    run_available(result.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: finish(batch).write.mode("overwrite").parquet(path)))


LOAD_VOLUME_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("row_count", T.LongType()), T.StructField("distinct_ids", T.LongType()),
])


def load_volume_stream(rows: DataFrame, root: str, checkpoint: str) -> KeyedParts:
    """Rows and distinct ids per dataset and UTC hour, from a stream of (dataset, id, _ingest_ts).

    The stream counts per (dataset, hour, id) and hands on only counts that changed, so one hour holding a
    whole load spreads over tasks. They replace their predecessors, and their hours are summed up again.
    """
    keys = ["dataset", "window_start", "id"]
    counts = rows.groupBy("dataset", F.window(micros_to_instant(S.INGEST_TS), "1 hour").alias("w"), "id").agg(F.count(F.lit(1)).alias("n"))
    table = KeyedParts(rows.sparkSession, f"{root}/volume", LOAD_VOLUME_SCHEMA, "window_start")
    state = KeyedParts(rows.sparkSession, f"{root}/counts", T.StructType([
        *LOAD_VOLUME_SCHEMA.fields[:2], T.StructField("id", T.LongType()), T.StructField("n", T.LongType())]), "window_start")
    keep_current(counts.select("dataset", F.col("w.start").alias("window_start"), "id", "n"), state,
                 lambda r: r.groupBy(*keys).agg(F.max("n").alias("n")), table,
                 lambda _, r: r.groupBy("dataset", "window_start").agg(F.sum("n").alias("row_count"), F.count("id").alias("distinct_ids")),
                 checkpoint, "update")
    return table


def stream_load_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bronze rows and distinct ids per dataset and UTC hour of their load stamp."""
    run = new_run_dir(spark, "stream-volume")
    return load_volume_stream(_both_streams(spark, sf_dir, ["id", S.INGEST_TS]), run, f"{run}/_checkpoint").read()


NEWEST_SCHEMA = T.StructType([
    T.StructField("movie_id", T.LongType()), T.StructField("ingest_ts", T.LongType()), T.StructField("popularity", T.DoubleType())])


def top_trending(latest: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` movies by popularity at their newest stamp (ties by id), from (movie_id, ingest_ts, popularity)."""
    order = [F.col("popularity").desc(), F.col("movie_id").asc()]
    ranked = latest.where(F.col("popularity").isNotNull()).orderBy(*order).limit(top)
    return ranked.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "movie_id", "popularity", "ingest_ts")


def trending_stream(bronze: DataFrame, root: str, checkpoint: str, top: int = 10) -> KeyedParts:
    """The ``top`` movies of each part of the ids by their newest load; the overall top is among them.

    The stream hands on only movies with new rows. Their parts are ranked again, the others keep their rows.
    """
    # Largest stamp first, then the largest popularity at that stamp (NULL sorts lowest).
    newest = F.max(F.struct(F.col(S.INGEST_TS).alias("ingest_ts"), "popularity"))
    changed = bronze.where("id is not null").groupBy(F.col("id").alias("movie_id")).agg(newest.alias("n")).select("movie_id", "n.*")
    state = KeyedParts(bronze.sparkSession, f"{root}/newest", NEWEST_SCHEMA, "movie_id")
    table = KeyedParts(bronze.sparkSession, f"{root}/trending", NEWEST_SCHEMA, "movie_id")
    in_part = Window.partitionBy(table.part()).orderBy(F.col("popularity").desc_nulls_last(), "movie_id")
    keep_current(changed, state, lambda r: r.groupBy("movie_id").agg(F.max(F.struct("ingest_ts", "popularity")).alias("n")).select("movie_id", "n.*"),
                 table, lambda _, r: r.withColumn("_rank", F.row_number().over(in_part)).where(F.col("_rank") <= top), checkpoint, "update")
    return table


def stream_trending_movies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten most popular movies by their newest load, maintained as bronze streams in."""
    run = new_run_dir(spark, "stream-trending")
    return top_trending(trending_stream(stream_input(spark, sf_dir, "movie_records", S.MOVIE_BRONZE), run, f"{run}/_checkpoint").read())


GAP_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()), T.StructField("gap_start", T.TimestampType()),
    T.StructField("gap_end", T.TimestampType()), T.StructField("gap_hours", T.DoubleType()),
])


def load_gaps(stamps: DataFrame, max_gap_hours: float) -> DataFrame:
    """Consecutive load stamps per dataset further apart than ``max_gap_hours``."""
    w = Window.partitionBy("dataset").orderBy(S.INGEST_TS)
    pairs = stamps.select("dataset", F.lag(S.INGEST_TS).over(w).alias("_a"), F.col(S.INGEST_TS).alias("_b"))
    hours = (F.col("_b") - F.col("_a")) / F.lit(3_600_000_000.0)
    return pairs.where(F.col("_a").isNotNull() & (hours > F.lit(max_gap_hours))).select(
        "dataset", micros_to_instant("_a").alias("gap_start"), micros_to_instant("_b").alias("gap_end"),
        hours.alias("gap_hours"),
    )


def stream_freshness_monitor(spark: SparkSession, sf_dir: str, max_gap_hours: float = 96.0) -> DataFrame:
    """Gaps of more than ``max_gap_hours`` between consecutive bronze loads, per dataset."""
    run = new_run_dir(spark, "stream-freshness")
    stamps = _both_streams(spark, sf_dir, [S.INGEST_TS]).groupBy("dataset", S.INGEST_TS).count()
    path = f"{run}/gaps"
    _complete_to(stamps, path, lambda b: load_gaps(b, max_gap_hours), f"{run}/_checkpoint")
    return spark.read.schema(GAP_SCHEMA).parquet(path)


# -- reference SQL ------------------------------------------------------------------------

STREAM_DEDUP_BRONZE_SQL = "SELECT DISTINCT * FROM movie_records"

STREAM_LOAD_VOLUME_SQL = """
SELECT dataset, timezone('UTC', date_trunc('hour', make_timestamp(_ingest_ts))) AS window_start,
       count(*) AS row_count, count(DISTINCT id) AS distinct_ids
FROM (SELECT 'movies' AS dataset, id, _ingest_ts FROM movie_records
      UNION ALL SELECT 'series', id, _ingest_ts FROM series_records)
GROUP BY 1, 2
"""

STREAM_TRENDING_MOVIES_SQL = """
WITH n AS (
  SELECT id, _ingest_ts, max(popularity) AS popularity FROM movie_records
  WHERE id IS NOT NULL GROUP BY id, _ingest_ts
  QUALIFY _ingest_ts = max(_ingest_ts) OVER (PARTITION BY id)
)
SELECT CAST(row_number() OVER (ORDER BY popularity DESC, id) AS INTEGER) AS rank, id AS movie_id, popularity,
       _ingest_ts AS ingest_ts
FROM n WHERE popularity IS NOT NULL ORDER BY popularity DESC, id LIMIT 10
"""

STREAM_FRESHNESS_MONITOR_SQL = """
WITH s AS (SELECT DISTINCT 'movies' AS dataset, _ingest_ts FROM movie_records
           UNION SELECT DISTINCT 'series', _ingest_ts FROM series_records),
p AS (SELECT dataset, lag(_ingest_ts) OVER (PARTITION BY dataset ORDER BY _ingest_ts) AS a, _ingest_ts AS b FROM s)
SELECT dataset, timezone('UTC', make_timestamp(a)) AS gap_start, timezone('UTC', make_timestamp(b)) AS gap_end,
       (b - a) / 3600000000.0 AS gap_hours
FROM p WHERE a IS NOT NULL AND (b - a) / 3600000000.0 > 96
"""
