"""Reports over the workflow run log and load freshness.

The run log records every task attempt of the load and refresh workflows.
These jobs tie it to the stamps actually present in bronze and decide whether
a refresh had fresh input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse import schemas as S
from reelhouse.functions import micros_to_instant
from reelhouse.session import read_input

LOAD, REFRESH, SUCCESS = "catalog_load", "layer_refresh", "success"
TASK_TABLES = (("movies", "movie_records"), ("series", "series_records"))


def clean_runs(runs: DataFrame) -> DataFrame:
    """The run log with exact repeats removed."""
    return runs.distinct()


def load_outcomes(runs: DataFrame, movie_bronze: DataFrame, series_bronze: DataFrame) -> DataFrame:
    """Per load run and task: attempts, final state, stamp used and bronze rows carrying it."""
    loads = clean_runs(runs).where(F.col("workflow") == LOAD)
    per = loads.groupBy("run_id", "task").agg(
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.max_by("state", "attempt").alias("final_state"),
        F.max(F.when(F.col("state") == SUCCESS, F.col("ingest_ts"))).alias("ingest_ts"),
    )
    counts = (
        movie_bronze.groupBy(S.INGEST_TS).agg(F.count(F.lit(1)).alias("n")).withColumn("_task", F.lit("movies"))
        .unionByName(series_bronze.groupBy(S.INGEST_TS).agg(F.count(F.lit(1)).alias("n")).withColumn("_task", F.lit("series")))
    )
    j = per.join(counts, (per["task"] == counts["_task"]) & (per["ingest_ts"] == counts[S.INGEST_TS]), "left")
    return j.select("run_id", "task", "attempts", "final_state", "ingest_ts",
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("bronze_rows"))


def load_run_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each logged load run and task: attempts, final state, stamp and bronze rows."""
    return load_outcomes(read_input(spark, sf_dir, "workflow_runs"),
                         read_input(spark, sf_dir, "movie_records"), read_input(spark, sf_dir, "series_records"))


LOAD_RUN_OUTCOMES_SQL = """
WITH r AS (SELECT DISTINCT * FROM workflow_runs WHERE workflow = 'catalog_load'),
p AS (SELECT run_id, task, CAST(count(*) AS INTEGER) AS attempts, arg_max(state, attempt) AS final_state,
             max(CASE WHEN state = 'success' THEN ingest_ts END) AS ingest_ts FROM r GROUP BY run_id, task),
c AS (SELECT 'movies' AS task, _ingest_ts, count(*) AS n FROM movie_records GROUP BY 2
      UNION ALL SELECT 'series', _ingest_ts, count(*) FROM series_records GROUP BY 2)
SELECT p.run_id, p.task, p.attempts, p.final_state, p.ingest_ts, CAST(coalesce(c.n, 0) AS BIGINT) AS bronze_rows
FROM p LEFT JOIN c ON p.task = c.task AND p.ingest_ts = c._ingest_ts
"""


def orphans(runs: DataFrame, movie_bronze: DataFrame, series_bronze: DataFrame) -> DataFrame:
    """Bronze stamps with no successful load logged, and logged stamps that left no rows."""
    ok = (
        runs.where((F.col("workflow") == LOAD) & (F.col("state") == SUCCESS) & F.col("ingest_ts").isNotNull())
        .select(F.col("task").alias("dataset"), F.col("ingest_ts").alias("logged")).distinct()
    )
    present = (
        movie_bronze.groupBy(S.INGEST_TS).agg(F.count(F.lit(1)).alias("n")).withColumn("dataset", F.lit("movies"))
        .unionByName(series_bronze.groupBy(S.INGEST_TS).agg(F.count(F.lit(1)).alias("n")).withColumn("dataset", F.lit("series")))
    )
    j = present.join(ok, (present["dataset"] == ok["dataset"]) & (present[S.INGEST_TS] == ok["logged"]), "full_outer")
    return j.where(F.col("logged").isNull() | F.col(S.INGEST_TS).isNull()).select(
        F.coalesce(present["dataset"], ok["dataset"]).alias("dataset"),
        F.coalesce(F.col(S.INGEST_TS), F.col("logged")).alias("ingest_ts"),
        F.when(F.col("logged").isNull(), F.lit("unlogged")).otherwise(F.lit("empty")).alias("issue"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("row_count"),
    )


def orphan_stamps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bronze stamps with no successful logged load, and successful loads that left no rows."""
    return orphans(read_input(spark, sf_dir, "workflow_runs"),
                   read_input(spark, sf_dir, "movie_records"), read_input(spark, sf_dir, "series_records"))


ORPHAN_STAMPS_SQL = """
WITH ok AS (SELECT DISTINCT task AS dataset, ingest_ts FROM workflow_runs
            WHERE workflow = 'catalog_load' AND state = 'success' AND ingest_ts IS NOT NULL),
b AS (SELECT 'movies' AS dataset, _ingest_ts AS ingest_ts, count(*) AS n FROM movie_records GROUP BY 2
      UNION ALL SELECT 'series', _ingest_ts, count(*) FROM series_records GROUP BY 2)
SELECT dataset, ingest_ts, 'unlogged' AS issue, CAST(n AS BIGINT) AS row_count FROM b
WHERE NOT EXISTS (SELECT 1 FROM ok WHERE ok.dataset = b.dataset AND ok.ingest_ts = b.ingest_ts)
UNION ALL
SELECT dataset, ingest_ts, 'empty', CAST(0 AS BIGINT) FROM ok
WHERE NOT EXISTS (SELECT 1 FROM b WHERE ok.dataset = b.dataset AND ok.ingest_ts = b.ingest_ts)
"""


def last_load_before_refresh(runs: DataFrame, max_age_hours: float = 1.0) -> DataFrame:
    """For each refresh attempt, the latest successful load end at or before its start.

    An as-of lookup done as one ordered pass: load ends and refresh starts are
    merged into a single timeline and each refresh carries forward the last
    load end seen. Load ends sort before refresh starts at the same instant
    ("at or before"). The run log is a small operational table, so the single
    ordered window is deliberate.
    """
    clean = clean_runs(runs)
    ends = clean.where(
        (F.col("workflow") == LOAD) & (F.col("state") == SUCCESS) & F.col("ended_at").isNotNull()
    ).select(F.col("ended_at").alias("t"), F.lit(0).alias("kind"), F.col("ended_at").alias("load_end"),
             F.lit(None).cast("string").alias("run_id"), F.lit(None).cast("int").alias("attempt"))
    starts = clean.where(F.col("workflow") == REFRESH).select(
        F.col("started_at").alias("t"), F.lit(1).alias("kind"), F.lit(None).cast("timestamp").alias("load_end"),
        "run_id", "attempt",
    )
    w = Window.orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, 0)
    timeline = ends.unionByName(starts).withColumn("last_load_end", F.last("load_end", ignorenulls=True).over(w))
    out = timeline.where(F.col("kind") == 1).select(
        "run_id", "attempt", F.col("t").alias("started_at"), "last_load_end"
    )
    limit = int(max_age_hours * 3600 * 1_000_000)
    age = F.unix_micros(F.col("started_at")) - F.unix_micros(F.col("last_load_end"))
    return out.withColumn("fresh", F.coalesce(age <= F.lit(limit), F.lit(False)))


def freshness_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether a successful load finished within the hour before each refresh started."""
    return last_load_before_refresh(read_input(spark, sf_dir, "workflow_runs"))


FRESHNESS_GATE_SQL = """
WITH r AS (SELECT DISTINCT * FROM workflow_runs),
f AS (SELECT run_id, attempt, started_at FROM r WHERE workflow = 'layer_refresh'),
g AS (SELECT f.run_id, f.attempt, f.started_at,
             (SELECT max(ended_at) FROM r WHERE workflow = 'catalog_load' AND state = 'success'
                AND ended_at IS NOT NULL AND ended_at <= f.started_at) AS last_load_end
      FROM f)
SELECT run_id, attempt, started_at, last_load_end,
       coalesce(started_at - last_load_end <= INTERVAL 1 HOUR, false) AS fresh
FROM g
"""


def freshness(tables: dict[str, DataFrame], now: dt.datetime, max_age: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Per table: newest stamp as an instant, and whether it lies within ``max_age`` of ``now``."""
    now_us = int((now if now.tzinfo else now.replace(tzinfo=dt.timezone.utc)).timestamp() * 1_000_000)
    limit = int(max_age.total_seconds() * 1_000_000)
    parts = [
        df.agg(F.max(S.INGEST_TS).alias("_ts")).select(
            F.lit(name).alias("table_name"), micros_to_instant("_ts").alias("newest"),
            F.coalesce((F.lit(now_us) - F.col("_ts")) <= F.lit(limit), F.lit(False)).alias("fresh"),
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def any_fresh(tables: dict[str, DataFrame], now: dt.datetime, max_age: dt.timedelta = dt.timedelta(hours=1)) -> bool:
    """The gate: True when at least one bronze table received a load within ``max_age``."""
    return not freshness(tables, now, max_age).where(F.col("fresh")).isEmpty()


#: The instant that the registered check asks about.
CHECKED_AT = dt.datetime(2025, 8, 30, 6, 44, tzinfo=dt.timezone.utc)


def freshness_check(spark: SparkSession, sf_dir: str, now: dt.datetime = CHECKED_AT) -> DataFrame:
    """Whether each bronze table received a load within the hour before ``now``."""
    return freshness({t: read_input(spark, sf_dir, t) for _, t in TASK_TABLES}, now)


FRESHNESS_CHECK_SQL = f"""
SELECT table_name, timezone('UTC', make_timestamp(stamp)) AS newest,
       coalesce(epoch_us(TIMESTAMP '{CHECKED_AT:%Y-%m-%d %H:%M:%S}') - stamp <= 3600000000, false) AS fresh
FROM (SELECT 'movie_records' AS table_name, max(_ingest_ts) AS stamp FROM movie_records
      UNION ALL SELECT 'series_records', max(_ingest_ts) FROM series_records)
"""
