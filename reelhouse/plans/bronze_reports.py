"""Audits of the bronze tables: repeats, ambiguous ties, hot keys, drift and history.

These answer questions a data team asks before and after a refresh: how much
of a load is exact repetition, where the newest version of an id is
ambiguous, which ids dominate (and will skew shuffles), and how tracked fields
move from load to load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse import schemas as S
from reelhouse.functions import is_calendar_date, micros_to_instant, micros_to_wall_time
from reelhouse.operators.dedup import (
    MOVIE_FINGERPRINT, MOVIE_TIE_BREAK, SERIES_FINGERPRINT, SERIES_TIE_BREAK, one_per_stamp,
)
from reelhouse.plans.movies import MOVIE_NEWEST_ORDER_SQL
from reelhouse.plans.series import SERIES_NEWEST_ORDER_SQL
from reelhouse.session import read_input

DATASETS = (("movies", "movie_records"), ("series", "series_records"))


def _both(spark: SparkSession, sf_dir: str):
    return [(d, read_input(spark, sf_dir, t)) for d, t in DATASETS]


# -- repeats per load -----------------------------------------------------------

def duplicate_report(dataset: str, bronze: DataFrame) -> DataFrame:
    """Rows, distinct rows and exact repeats per load stamp.

    Whole rows are grouped first (one shuffle keyed on every column, so even a
    hot id spreads over tasks), then the per-row counts roll up per stamp.
    """
    per_row = bronze.groupBy(*[F.col(f"`{c}`") for c in bronze.columns]).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.groupBy(F.col(S.INGEST_TS).alias("ingest_ts")).agg(
        F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")
    ).select(
        F.lit(dataset).alias("dataset"), "ingest_ts", "row_count", "distinct_rows",
        (F.col("row_count") - F.col("distinct_rows")).alias("repeats"),
    )


def bronze_duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows and exact repeats per load in both bronze tables."""
    a, b = [duplicate_report(d, df) for d, df in _both(spark, sf_dir)]
    return a.unionByName(b)


BRONZE_DUPLICATE_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{d}' AS dataset, _ingest_ts AS ingest_ts, CAST(sum(_n) AS BIGINT) AS row_count,
       CAST(count(*) AS BIGINT) AS distinct_rows, CAST(sum(_n) - count(*) AS BIGINT) AS repeats
FROM (SELECT *, count(*) AS _n FROM {t} GROUP BY ALL) GROUP BY _ingest_ts"""
    for d, t in DATASETS
)


# -- ambiguous newest versions --------------------------------------------------

def ties_at_newest(dataset: str, bronze: DataFrame) -> DataFrame:
    """Ids whose newest stamp holds at least two different rows."""
    per_row = bronze.groupBy(*[F.col(f"`{c}`") for c in bronze.columns]).agg(F.count(F.lit(1)).alias("_n"))
    per_stamp = per_row.groupBy("id", S.INGEST_TS).agg(
        F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")
    )
    # At most one row per (id, load) remains, so this window is small per id.
    w = Window.partitionBy("id").orderBy(F.col(S.INGEST_TS).desc())
    newest = per_stamp.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    return newest.where(F.col("distinct_rows") >= 2).select(
        F.lit(dataset).alias("dataset"), "id", F.col(S.INGEST_TS).alias("ingest_ts"), "row_count", "distinct_rows"
    )


def conflicting_ties(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ids whose newest load holds several different rows."""
    a, b = [ties_at_newest(d, df) for d, df in _both(spark, sf_dir)]
    return a.unionByName(b)


CONFLICTING_TIES_SQL = " UNION ALL ".join(
    f"""SELECT '{d}' AS dataset, id, _ingest_ts AS ingest_ts, row_count, distinct_rows FROM (
  SELECT id, _ingest_ts, CAST(sum(_n) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS distinct_rows
  FROM (SELECT *, count(*) AS _n FROM {t} GROUP BY ALL) GROUP BY id, _ingest_ts
  QUALIFY _ingest_ts = max(_ingest_ts) OVER (PARTITION BY id)
) WHERE distinct_rows >= 2"""
    for d, t in DATASETS
)


# -- hot keys -------------------------------------------------------------------

def hot_keys(dataset: str, bronze: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` ids holding the most rows, with their share of the table."""
    counts = bronze.groupBy("id").agg(F.count(F.lit(1)).alias("row_count"))
    total = bronze.count()
    head = counts.orderBy(F.col("row_count").desc(), F.col("id").asc_nulls_last()).limit(top)
    w = Window.orderBy(F.col("row_count").desc(), F.col("id").asc_nulls_last())
    return head.select(
        F.lit(dataset).alias("dataset"),
        F.row_number().over(w).cast("int").alias("rank"),
        "id",
        "row_count",
        (F.col("row_count") / F.lit(float(total) if total else None)).alias("share"),
    )


def hot_key_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twenty ids holding the most bronze rows per dataset."""
    a, b = [hot_keys(d, df) for d, df in _both(spark, sf_dir)]
    return a.unionByName(b)


HOT_KEY_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (
  SELECT '{d}' AS dataset,
         CAST(row_number() OVER (ORDER BY row_count DESC, id ASC NULLS LAST) AS INTEGER) AS rank,
         id, row_count, row_count / sum(row_count) OVER () AS share
  FROM (SELECT id, count(*) AS row_count FROM {t} GROUP BY id)
) WHERE rank <= 20"""
    for d, t in DATASETS
)


# -- genre names ----------------------------------------------------------------

def name_variants(dataset: str, bronze: DataFrame) -> DataFrame:
    """Genre ids carrying two or more distinct names across all loads."""
    pairs = (
        bronze.select(F.explode("genres").alias("g"))
        .select(F.col("g.id").alias("genre_id"), F.col("g.name").alias("name"))
        .where(F.col("genre_id").isNotNull() & F.col("name").isNotNull())
        .distinct()
    )
    return (
        pairs.groupBy("genre_id")
        .agg(F.sort_array(F.collect_list("name")).alias("names"), F.count(F.lit(1)).alias("name_count"))
        .where(F.col("name_count") >= 2)
        .select(F.lit(dataset).alias("dataset"), "genre_id", "names", "name_count")
    )


def genre_name_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Genre ids that appear in bronze under more than one name."""
    a, b = [name_variants(d, df) for d, df in _both(spark, sf_dir)]
    return a.unionByName(b)


GENRE_NAME_VARIANTS_SQL = " UNION ALL ".join(
    f"""SELECT '{d}' AS dataset, genre_id, list_sort(list(name)) AS names, CAST(count(*) AS BIGINT) AS name_count
FROM (SELECT DISTINCT g.id AS genre_id, g.name AS name FROM {t}, UNNEST(genres) AS u(g)
      WHERE g.id IS NOT NULL AND g.name IS NOT NULL)
GROUP BY genre_id HAVING count(*) >= 2"""
    for d, t in DATASETS
)


# -- stamps -----------------------------------------------------------------------

def stamps(dataset: str, bronze: DataFrame) -> DataFrame:
    """Every load stamp with its stored as_of value, UTC date and row count."""
    return bronze.groupBy(F.col(S.INGEST_TS).alias("ingest_ts")).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(dataset).alias("dataset"),
        "ingest_ts",
        micros_to_wall_time("ingest_ts").alias("as_of"),
        F.to_date(micros_to_wall_time("ingest_ts")).alias("load_date"),
        "row_count",
    )


def stamp_calendar(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load stamps of both bronze tables with as_of, UTC date and row count."""
    a, b = [stamps(d, df) for d, df in _both(spark, sf_dir)]
    return a.unionByName(b)


STAMP_CALENDAR_SQL = " UNION ALL ".join(
    f"""SELECT '{d}' AS dataset, _ingest_ts AS ingest_ts, make_timestamp(_ingest_ts) AS as_of,
       CAST(make_timestamp(_ingest_ts) AS DATE) AS load_date, count(*) AS row_count
FROM {t} GROUP BY _ingest_ts"""
    for d, t in DATASETS
)


# -- dates that would stop a refresh -------------------------------------------------

def invalid_dates(dataset: str, bronze: DataFrame, fields: list[str], season_field: bool) -> DataFrame:
    def bad(c: Column) -> Column:
        return c.isNotNull() & (c != F.lit("")) & ~is_calendar_date(c)

    parts = [
        bronze.where(bad(F.col(f))).select(
            F.lit(dataset).alias("dataset"), "id", F.col(S.INGEST_TS).alias("ingest_ts"),
            F.lit(f).alias("field"), F.col(f).alias("value"),
        )
        for f in fields
    ]
    if season_field:
        seasons = bronze.select("id", S.INGEST_TS, F.explode("seasons").alias("s")).select(
            "id", S.INGEST_TS, F.col("s.air_date").alias("value")
        )
        parts.append(
            seasons.where(bad(F.col("value"))).select(
                F.lit(dataset).alias("dataset"), "id", F.col(S.INGEST_TS).alias("ingest_ts"),
                F.lit("seasons.air_date").alias("field"), "value",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bronze_invalid_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bronze date strings that the silver date rule would reject."""
    (_, m), (_, s) = _both(spark, sf_dir)
    return invalid_dates("movies", m, ["release_date"], False).unionByName(
        invalid_dates("series", s, ["first_air_date", "last_air_date"], True)
    )


def _bad_sql(c: str) -> str:
    return (f"({c} IS NOT NULL AND {c} <> '' AND NOT (regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"AND try_cast({c} AS DATE) IS NOT NULL))")


BRONZE_INVALID_DATES_SQL = f"""
SELECT 'movies' AS dataset, id, _ingest_ts AS ingest_ts, 'release_date' AS field, release_date AS value
FROM movie_records WHERE {_bad_sql('release_date')}
UNION ALL
SELECT 'series', id, _ingest_ts, 'first_air_date', first_air_date FROM series_records WHERE {_bad_sql('first_air_date')}
UNION ALL
SELECT 'series', id, _ingest_ts, 'last_air_date', last_air_date FROM series_records WHERE {_bad_sql('last_air_date')}
UNION ALL
SELECT 'series', id, ts, 'seasons.air_date', v FROM (
  SELECT id, _ingest_ts AS ts, s.air_date AS v FROM series_records, UNNEST(seasons) AS u(s)
) WHERE {_bad_sql('v')}
"""


# -- load-to-load changes ------------------------------------------------------------

MOVIE_TRACKED = [
    ("title", "string"), ("original_title", "string"), ("release_date", "string"), ("status", "string"),
    ("budget", "bigint"), ("revenue", "bigint"), ("runtime", "bigint"),
]


def movie_per_stamp(bronze: DataFrame) -> DataFrame:
    """One row per (non-NULL id, stamp), chosen with the catalogue tie-break."""
    return one_per_stamp(bronze.where(F.col("id").isNotNull()), "id", MOVIE_TIE_BREAK, MOVIE_FINGERPRINT)


def field_changes(bronze: DataFrame) -> DataFrame:
    """Every change of a tracked movie field between an id's consecutive stamps."""
    per = movie_per_stamp(bronze).select("id", S.INGEST_TS, *[c for c, _ in MOVIE_TRACKED])
    w = Window.partitionBy("id").orderBy(S.INGEST_TS)
    prev = per.select(
        "id", S.INGEST_TS, F.lag(S.INGEST_TS).over(w).alias("previous_ts"),
        *[F.col(c) for c, _ in MOVIE_TRACKED],
        *[F.lag(c).over(w).alias(f"_prev_{c}") for c, _ in MOVIE_TRACKED],
    ).where(F.col("previous_ts").isNotNull())
    changes = F.array(*[
        F.struct(F.lit(c).alias("field"), F.col(f"_prev_{c}").cast("string").alias("old_value"),
                 F.col(c).cast("string").alias("new_value"),
                 (~F.col(c).eqNullSafe(F.col(f"_prev_{c}"))).alias("changed"))
        for c, _ in MOVIE_TRACKED
    ])
    return prev.select(
        F.col("id").alias("movie_id"), F.col(S.INGEST_TS).alias("ingest_ts"), "previous_ts",
        F.explode(changes).alias("x"),
    ).where(F.col("x.changed")).select("movie_id", "ingest_ts", "previous_ts", "x.field", "x.old_value", "x.new_value")


def movie_field_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Changes of key movie fields between consecutive loads, with old and new values."""
    return field_changes(read_input(spark, sf_dir, "movie_records"))


_PER_STAMP_MOVIES_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id, _ingest_ts ORDER BY {MOVIE_NEWEST_ORDER_SQL}) AS rn
  FROM movie_records WHERE id IS NOT NULL
) WHERE rn = 1
"""

MOVIE_FIELD_CHANGES_SQL = f"""
WITH p AS ({_PER_STAMP_MOVIES_SQL}),
l AS (
  SELECT id, _ingest_ts, lag(_ingest_ts) OVER w AS previous_ts,
  {", ".join(f"{c}, lag({c}) OVER w AS p_{c}" for c, _ in MOVIE_TRACKED)}
  FROM p WINDOW w AS (PARTITION BY id ORDER BY _ingest_ts)
)
{" UNION ALL ".join(
    f"SELECT id AS movie_id, _ingest_ts AS ingest_ts, previous_ts, '{c}' AS field, CAST(p_{c} AS VARCHAR) AS old_value, "
    f"CAST({c} AS VARCHAR) AS new_value FROM l WHERE previous_ts IS NOT NULL AND {c} IS DISTINCT FROM p_{c}"
    for c, _ in MOVIE_TRACKED)}
"""


def version_history(bronze: DataFrame) -> DataFrame:
    """Type-2 history: one row per period in which the tracked values stayed the same."""
    cols = [c for c, _ in MOVIE_TRACKED]
    per = movie_per_stamp(bronze).select("id", S.INGEST_TS, *cols)
    w = Window.partitionBy("id").orderBy(S.INGEST_TS)
    tracked = F.struct(*[F.col(c) for c in cols])
    starts = per.withColumn("_prev", F.lag(tracked).over(w)).where(
        F.col("_prev").isNull() | ~tracked.eqNullSafe(F.col("_prev"))
    )
    # _prev is NULL only on an id's first stamp: a struct of NULL fields is
    # not NULL itself.
    return starts.select(
        F.col("id").alias("movie_id"),
        micros_to_instant(S.INGEST_TS).alias("valid_from"),
        micros_to_instant(F.lead(S.INGEST_TS).over(w)).alias("valid_to"),
        F.lead(S.INGEST_TS).over(w).isNull().alias("is_current"),
        *cols,
    )


def movie_version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Type-2 history of each movie's tracked attributes, written as silver.movie_history.

    The history is a pure function of bronze, so a rerun over more loads
    rebuilds a table that extends the previous one: closed periods stay as they
    were and only the current ones may end.
    """
    from reelhouse.session import new_run_dir, run_prefix
    from reelhouse.sources.tables import SILVER, Lakehouse

    run = new_run_dir(spark, "movie-history")
    lake = Lakehouse(spark, run, run_prefix(run))
    lake.rebuild(SILVER, "movie_history", version_history(read_input(spark, sf_dir, "movie_records")))
    return lake.read(SILVER, "movie_history")


MOVIE_VERSION_HISTORY_SQL = f"""
WITH p AS ({_PER_STAMP_MOVIES_SQL}),
s AS (
  SELECT *, lag({{{", ".join(f"'{c}': {c}" for c, _ in MOVIE_TRACKED)}}}) OVER (PARTITION BY id ORDER BY _ingest_ts) AS prev,
         {{{", ".join(f"'{c}': {c}" for c, _ in MOVIE_TRACKED)}}} AS cur
  FROM p
),
v AS (SELECT * FROM s WHERE prev IS NULL OR prev IS DISTINCT FROM cur)
SELECT id AS movie_id, timezone('UTC', make_timestamp(_ingest_ts)) AS valid_from,
       timezone('UTC', make_timestamp(lead(_ingest_ts) OVER (PARTITION BY id ORDER BY _ingest_ts))) AS valid_to,
       lead(_ingest_ts) OVER (PARTITION BY id ORDER BY _ingest_ts) IS NULL AS is_current,
       {", ".join(c for c, _ in MOVIE_TRACKED)}
FROM v
"""


def vote_regressions(bronze: DataFrame) -> DataFrame:
    """Loads where a movie's largest vote count fell below the previous load's."""
    per = (
        bronze.where(F.col("id").isNotNull() & F.col("vote_count").isNotNull())
        .groupBy("id", S.INGEST_TS)
        .agg(F.max("vote_count").alias("vote_count"))
    )
    w = Window.partitionBy("id").orderBy(S.INGEST_TS)
    return (
        per.select(
            F.col("id").alias("movie_id"), F.col(S.INGEST_TS).alias("ingest_ts"),
            F.lag(S.INGEST_TS).over(w).alias("previous_ts"), "vote_count",
            F.lag("vote_count").over(w).alias("previous_vote_count"),
        ).where(F.col("vote_count") < F.col("previous_vote_count"))
    )


def vote_count_regressions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Loads where a movie's vote count went down."""
    return vote_regressions(read_input(spark, sf_dir, "movie_records"))


VOTE_COUNT_REGRESSIONS_SQL = """
SELECT * FROM (
  SELECT id AS movie_id, _ingest_ts AS ingest_ts, lag(_ingest_ts) OVER w AS previous_ts, vc AS vote_count,
         lag(vc) OVER w AS previous_vote_count
  FROM (SELECT id, _ingest_ts, max(vote_count) AS vc FROM movie_records
        WHERE id IS NOT NULL AND vote_count IS NOT NULL GROUP BY id, _ingest_ts)
  WINDOW w AS (PARTITION BY id ORDER BY _ingest_ts)
) WHERE vote_count < previous_vote_count
"""


def status_transitions(bronze: DataFrame) -> DataFrame:
    """Counts of (from_status, to_status) changes between an id's consecutive loads."""
    per = one_per_stamp(bronze.where(F.col("id").isNotNull()), "id", SERIES_TIE_BREAK, SERIES_FINGERPRINT).select(
        "id", S.INGEST_TS, "status"
    )
    w = Window.partitionBy("id").orderBy(S.INGEST_TS)
    pairs = per.select(
        F.lag("status").over(w).alias("from_status"), F.col("status").alias("to_status"),
        F.lag(S.INGEST_TS).over(w).alias("_prev_ts"),
    ).where(F.col("_prev_ts").isNotNull() & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    return pairs.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))


def series_status_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How series statuses change from one load to the next."""
    return status_transitions(read_input(spark, sf_dir, "series_records"))


SERIES_STATUS_TRANSITIONS_SQL = f"""
WITH p AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id, _ingest_ts ORDER BY {SERIES_NEWEST_ORDER_SQL}) AS rn
    FROM series_records WHERE id IS NOT NULL) WHERE rn = 1
),
l AS (SELECT lag(status) OVER w AS from_status, status AS to_status, lag(_ingest_ts) OVER w AS pt
      FROM p WINDOW w AS (PARTITION BY id ORDER BY _ingest_ts))
SELECT from_status, to_status, count(*) AS transitions FROM l
WHERE pt IS NOT NULL AND from_status IS DISTINCT FROM to_status GROUP BY ALL
"""


# -- insert-only drift -------------------------------------------------------------------

def season_drift(bronze: DataFrame) -> DataFrame:
    """Seasons whose episode count in the newest row differs from the first row that listed them.

    The season table is insert-only, so it keeps the first count; this shows
    where the source has moved on. Per (series, stamp) one row (catalogue
    tie-break), per (series, stamp, season id) its first array element.
    """
    from reelhouse.operators.dedup import first_per_key
    from reelhouse.operators.unnest import unnest_structs

    per = one_per_stamp(bronze.where(F.col("id").isNotNull()), "id", SERIES_TIE_BREAK, SERIES_FINGERPRINT)
    cand = unnest_structs(
        per, {"series_id": "id", "ts": S.INGEST_TS}, "seasons", {"season_id": "id", "episodes": "episode_count"},
        position="_pos",
    ).where(F.col("season_id").isNotNull())
    first = first_per_key(cand, ["series_id", "ts", "season_id"], "_pos")
    newest_ts = per.groupBy(F.col("id").alias("series_id")).agg(F.max(S.INGEST_TS).alias("newest_ts"))
    w = Window.partitionBy("series_id", "season_id").orderBy("ts")
    ranked = first.withColumn("_r", F.row_number().over(w))
    earliest = ranked.where(F.col("_r") == 1).select(
        "series_id", "season_id", F.col("ts").alias("first_ts"), F.col("episodes").alias("first_episode_count"))
    latest = first.join(newest_ts, "series_id").where(F.col("ts") == F.col("newest_ts")).select(
        "series_id", "season_id", F.col("ts").alias("latest_ts"), F.col("episodes").alias("latest_episode_count"))
    return earliest.join(latest, ["series_id", "season_id"]).where(
        ~F.col("first_episode_count").eqNullSafe(F.col("latest_episode_count"))
    )


def season_episode_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Seasons whose episode count changed since the first load that listed them."""
    return season_drift(read_input(spark, sf_dir, "series_records"))


SEASON_EPISODE_DRIFT_SQL = f"""
WITH p AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id, _ingest_ts ORDER BY {SERIES_NEWEST_ORDER_SQL}) AS rn
    FROM series_records WHERE id IS NOT NULL) WHERE rn = 1
),
c AS (
  SELECT p.id AS series_id, p._ingest_ts AS ts, s.e.id AS season_id, s.e.episode_count AS episodes, s.pos AS pos
  FROM p, UNNEST(list_transform(p.seasons, lambda x, i: {{'e': x, 'pos': i}})) AS u(s) WHERE s.e.id IS NOT NULL
),
f AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY series_id, ts, season_id ORDER BY pos) = 1),
e AS (SELECT series_id, season_id, ts AS first_ts, episodes AS first_episode_count FROM f
      QUALIFY row_number() OVER (PARTITION BY series_id, season_id ORDER BY ts) = 1),
l AS (SELECT series_id, season_id, ts AS latest_ts, episodes AS latest_episode_count FROM f
      WHERE ts = (SELECT max(_ingest_ts) FROM p WHERE p.id = f.series_id))
SELECT e.series_id, e.season_id, first_ts, first_episode_count, latest_ts, latest_episode_count
FROM e JOIN l USING (series_id, season_id)
WHERE first_episode_count IS DISTINCT FROM latest_episode_count
"""
