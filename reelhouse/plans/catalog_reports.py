"""Dashboard summaries of the catalogue.

Summaries over the stored curated tables (movie_catalog, movie_genre_links)
and over each title's newest bronze row. Gold rows fan out over genres and
seasons, so per-title measures are always summed from silver-shaped rows,
once per title and group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions import is_calendar_date
from reelhouse.operators.dedup import newest_movies, newest_series
from reelhouse.plans.movies import NEWEST_MOVIES_SQL
from reelhouse.plans.series import NEWEST_SERIES_SQL
from reelhouse.session import read_input


def _sum0(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def _movies(spark: SparkSession, sf_dir: str, *extra: str) -> DataFrame:
    """Newest bronze row per non-NULL movie id (``extra``: further arrays the report reads)."""
    return newest_movies(read_input(spark, sf_dir, "movie_records").where(F.col("id").isNotNull()), extra)


def _series(spark: SparkSession, sf_dir: str, *extra: str) -> DataFrame:
    return newest_series(read_input(spark, sf_dir, "series_records").where(F.col("id").isNotNull()), extra)


NEWEST_KEYED_MOVIES_SQL = f"SELECT * FROM ({NEWEST_MOVIES_SQL}) WHERE id IS NOT NULL"
NEWEST_KEYED_SERIES_SQL = f"SELECT * FROM ({NEWEST_SERIES_SQL}) WHERE id IS NOT NULL"


# -- over the stored curated tables ---------------------------------------------------

def genre_revenue(catalog: DataFrame, links: DataFrame) -> DataFrame:
    """Movies and revenue per genre name, each movie counted once per genre."""
    movies = catalog.where(F.col("movie_id").isNotNull()).select("movie_id", "movie_revenue")
    genres = links.where(F.col("movie_id").isNotNull()).select(
        F.col("movie_id").alias("_mid"), "genre_name"
    ).distinct()
    paired = movies.join(genres, F.col("movie_id") == F.col("_mid"), "left")
    return paired.groupBy("genre_name").agg(
        F.count(F.lit(1)).alias("movies"), _sum0("movie_revenue").alias("revenue")
    )


def genre_revenue_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many movies, and how much revenue, per genre."""
    return genre_revenue(read_input(spark, sf_dir, "movie_catalog"), read_input(spark, sf_dir, "movie_genre_links"))


GENRE_REVENUE_SUMMARY_SQL = """
SELECT g.genre_name, count(*) AS movies, CAST(coalesce(sum(c.movie_revenue), 0) AS BIGINT) AS revenue
FROM (SELECT movie_id, movie_revenue FROM movie_catalog WHERE movie_id IS NOT NULL) c
LEFT JOIN (SELECT DISTINCT movie_id, genre_name FROM movie_genre_links) g ON c.movie_id = g.movie_id
GROUP BY g.genre_name
"""


def top_per_genre(catalog: DataFrame, links: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most popular movies of each genre.

    The ``<= top`` filter on row_number lets Spark keep only the top rows per
    genre in each map task before the shuffle, so a genre holding most movies
    stays cheap.
    """
    movies = catalog.where(F.col("movie_id").isNotNull() & F.col("movie_popularity").isNotNull()).select(
        "movie_id", "localized_title", "movie_popularity"
    )
    genres = links.where(F.col("movie_id").isNotNull() & F.col("genre_name").isNotNull()).select(
        F.col("movie_id").alias("_mid"), "genre_name"
    ).distinct()
    paired = movies.join(genres, F.col("movie_id") == F.col("_mid"))
    w = Window.partitionBy("genre_name").orderBy(
        F.col("movie_popularity").desc(), F.col("movie_id").asc(), F.col("localized_title").asc_nulls_last()
    )
    return (
        paired.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("genre_name", F.col("rank").cast("int").alias("rank"), "movie_id", "localized_title", "movie_popularity")
    )


def top_movies_per_genre(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ten most popular curated movies per genre."""
    return top_per_genre(read_input(spark, sf_dir, "movie_catalog"), read_input(spark, sf_dir, "movie_genre_links"))


TOP_MOVIES_PER_GENRE_SQL = """
SELECT * FROM (
  SELECT g.genre_name,
         CAST(row_number() OVER (PARTITION BY g.genre_name ORDER BY c.movie_popularity DESC, c.movie_id ASC,
                                 c.localized_title ASC NULLS LAST) AS INTEGER) AS rank,
         c.movie_id, c.localized_title, c.movie_popularity
  FROM movie_catalog c
  JOIN (SELECT DISTINCT movie_id, genre_name FROM movie_genre_links WHERE genre_name IS NOT NULL) g
    ON c.movie_id = g.movie_id
  WHERE c.movie_popularity IS NOT NULL
) WHERE rank <= 10
"""


def per_release_year(catalog: DataFrame) -> DataFrame:
    keyed = catalog.where(F.col("movie_id").isNotNull())
    return keyed.groupBy(F.year("movie_release_date").alias("release_year")).agg(
        F.count(F.lit(1)).alias("movies"),
        F.avg(F.when(F.col("movie_length") > 0, F.col("movie_length"))).alias("avg_length"),
        _sum0("movie_revenue").alias("revenue"),
    )


def movies_per_release_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Curated movies per release year: count, average runtime, total revenue."""
    return per_release_year(read_input(spark, sf_dir, "movie_catalog"))


MOVIES_PER_RELEASE_YEAR_SQL = """
SELECT CAST(year(movie_release_date) AS INTEGER) AS release_year, count(*) AS movies,
       avg(CASE WHEN movie_length > 0 THEN movie_length END) AS avg_length,
       CAST(coalesce(sum(movie_revenue), 0) AS BIGINT) AS revenue
FROM movie_catalog WHERE movie_id IS NOT NULL GROUP BY 1
"""


def languages(catalog: DataFrame) -> DataFrame:
    keyed = catalog.where(F.col("movie_id").isNotNull())
    total = keyed.count()
    return keyed.groupBy("movie_original_language").agg(
        F.count(F.lit(1)).alias("movies"),
        F.avg(F.when(F.col("movie_vote_count") > 0, F.col("movie_vote_average"))).alias("avg_vote"),
    ).select(
        "movie_original_language", "movies",
        (F.col("movies") / F.lit(float(total) if total else None)).alias("share"), "avg_vote",
    )


def language_breakdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of curated movies per original language."""
    return languages(read_input(spark, sf_dir, "movie_catalog"))


LANGUAGE_BREAKDOWN_SQL = """
SELECT movie_original_language, count(*) AS movies, count(*) / sum(count(*)) OVER () AS share,
       avg(CASE WHEN movie_vote_count > 0 THEN movie_vote_average END) AS avg_vote
FROM movie_catalog WHERE movie_id IS NOT NULL GROUP BY movie_original_language
"""


def reconcile(catalog: DataFrame, bronze: DataFrame) -> DataFrame:
    a = catalog.where(F.col("movie_id").isNotNull()).select(F.col("movie_id").alias("a")).distinct()
    b = bronze.where(F.col("id").isNotNull()).select(F.col("id").alias("b")).distinct()
    j = a.join(b, F.col("a") == F.col("b"), "full_outer").where(F.col("a").isNull() | F.col("b").isNull())
    return j.select(
        F.coalesce("a", "b").alias("movie_id"),
        F.when(F.col("b").isNull(), F.lit("catalog_only")).otherwise(F.lit("bronze_only")).alias("side"),
    )


def catalog_bronze_reconcile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Movie ids present only in the stored curated table, or only in bronze."""
    return reconcile(read_input(spark, sf_dir, "movie_catalog"), read_input(spark, sf_dir, "movie_records"))


CATALOG_BRONZE_RECONCILE_SQL = """
SELECT movie_id, 'catalog_only' AS side FROM (SELECT DISTINCT movie_id FROM movie_catalog WHERE movie_id IS NOT NULL)
WHERE movie_id NOT IN (SELECT id FROM movie_records WHERE id IS NOT NULL)
UNION ALL
SELECT id, 'bronze_only' FROM (SELECT DISTINCT id FROM movie_records WHERE id IS NOT NULL)
WHERE id NOT IN (SELECT movie_id FROM movie_catalog WHERE movie_id IS NOT NULL)
"""


def as_of_audit(catalog: DataFrame, bronze: DataFrame) -> DataFrame:
    """Stored rows whose as_of matches no bronze stamp; 'future' when later than all stamps."""
    from reelhouse.functions import micros_to_wall_time

    walls = bronze.select(micros_to_wall_time("_ingest_ts").alias("_w")).distinct()
    newest = walls.agg(F.max("_w").cast("string")).first()[0]  # as text, which no time zone shifts
    orphan = catalog.join(walls, catalog["as_of"] == walls["_w"], "left_anti")
    future = F.lit(True) if newest is None else (F.col("as_of") > F.lit(newest).cast("timestamp_ntz"))
    return orphan.select(
        "movie_id", "as_of", F.when(future, F.lit("future")).otherwise(F.lit("unknown")).alias("issue")
    )


def catalog_as_of_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored curated rows whose as_of matches no bronze stamp."""
    return as_of_audit(read_input(spark, sf_dir, "movie_catalog"), read_input(spark, sf_dir, "movie_records"))


CATALOG_AS_OF_AUDIT_SQL = """
WITH s AS (SELECT DISTINCT make_timestamp(_ingest_ts) AS w FROM movie_records)
SELECT c.movie_id, c.as_of,
       CASE WHEN (SELECT max(w) FROM s) IS NULL OR c.as_of > (SELECT max(w) FROM s) THEN 'future' ELSE 'unknown' END AS issue
FROM movie_catalog c WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.w = c.as_of)
"""


def frozen_drift(catalog: DataFrame, newest: DataFrame) -> DataFrame:
    """Stored first-insert values that the newest bronze row has since changed."""
    pairs = [
        ("imdb_id", "imdb_id"), ("movie_title", "original_title"), ("localized_title", "title"),
        ("movie_original_language", "original_language"), ("movie_tagline", "tagline"),
        ("movie_budget", "budget"), ("movie_length", "runtime"),
    ]
    n = newest.select(F.col("id").alias("_id"), *[F.col(b).alias(f"_n_{b}") for _, b in pairs])
    j = catalog.where(F.col("movie_id").isNotNull()).join(n, F.col("movie_id") == F.col("_id"))
    diffs = F.array(*[
        F.struct(F.lit(a).alias("column_name"), F.col(a).cast("string").alias("stored"),
                 F.col(f"_n_{b}").cast("string").alias("latest"),
                 (~F.col(a).eqNullSafe(F.col(f"_n_{b}"))).alias("differs"))
        for a, b in pairs
    ])
    return j.select("movie_id", F.explode(diffs).alias("d")).where(F.col("d.differs")).select(
        "movie_id", "d.column_name", "d.stored", "d.latest"
    )


def frozen_column_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where stored curated movies keep first-insert values the newest bronze row has changed."""
    return frozen_drift(read_input(spark, sf_dir, "movie_catalog"), _movies(spark, sf_dir))


_DRIFT_PAIRS = [
    ("imdb_id", "imdb_id"), ("movie_title", "original_title"), ("localized_title", "title"),
    ("movie_original_language", "original_language"), ("movie_tagline", "tagline"),
    ("movie_budget", "budget"), ("movie_length", "runtime"),
]
FROZEN_COLUMN_DRIFT_SQL = f"""
WITH n AS ({NEWEST_KEYED_MOVIES_SQL}),
j AS (SELECT c.*, {", ".join(f"n.{b} AS n_{b}" for _, b in _DRIFT_PAIRS)} FROM movie_catalog c JOIN n ON c.movie_id = n.id)
{" UNION ALL ".join(
    f"SELECT movie_id, '{a}' AS column_name, CAST({a} AS VARCHAR) AS stored, CAST(n_{b} AS VARCHAR) AS latest "
    f"FROM j WHERE {a} IS DISTINCT FROM n_{b}" for a, b in _DRIFT_PAIRS)}
"""


# -- over each title's newest bronze row ------------------------------------------------

def collections(newest: DataFrame) -> DataFrame:
    rows = newest.where(F.col("belongs_to_collection.id").isNotNull())
    valid = F.when(is_calendar_date(F.col("release_date")), F.to_date("release_date", "yyyy-MM-dd"))
    return rows.groupBy(F.col("belongs_to_collection.id").alias("collection_id")).agg(
        F.count(F.lit(1)).alias("movies"), _sum0("revenue").alias("revenue"), F.min(valid).alias("first_release")
    )


def collection_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Movies, total revenue and first release per collection."""
    return collections(_movies(spark, sf_dir, "belongs_to_collection"))


COLLECTION_SUMMARY_SQL = f"""
SELECT belongs_to_collection.id AS collection_id, count(*) AS movies,
       CAST(coalesce(sum(revenue), 0) AS BIGINT) AS revenue,
       min(CASE WHEN regexp_full_match(release_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                THEN try_cast(release_date AS DATE) END) AS first_release
FROM ({NEWEST_KEYED_MOVIES_SQL}) WHERE belongs_to_collection.id IS NOT NULL GROUP BY 1
"""


def _distinct_ids(array: str, field: str) -> Column:
    return F.array_distinct(F.filter(F.transform(F.col(array), lambda x: x[field]), lambda v: v.isNotNull()))


def portfolios(newest: DataFrame) -> DataFrame:
    rows = newest.select(
        F.explode(_distinct_ids("production_companies", "id")).alias("company_id"),
        "budget", "revenue", "vote_average", "vote_count",
    )
    return rows.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("movies"), _sum0("budget").alias("budget"), _sum0("revenue").alias("revenue"),
        F.avg(F.when(F.col("vote_count") > 0, F.col("vote_average"))).alias("avg_vote"),
    )


def company_portfolio(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per production company: movies, total budget and revenue, average vote."""
    return portfolios(_movies(spark, sf_dir, "production_companies"))


COMPANY_PORTFOLIO_SQL = f"""
WITH n AS ({NEWEST_KEYED_MOVIES_SQL}),
c AS (SELECT DISTINCT n.id, p.id AS company_id, n.budget, n.revenue, n.vote_average, n.vote_count
      FROM n, UNNEST(n.production_companies) AS u(p) WHERE p.id IS NOT NULL)
SELECT company_id, count(*) AS movies, CAST(coalesce(sum(budget), 0) AS BIGINT) AS budget,
       CAST(coalesce(sum(revenue), 0) AS BIGINT) AS revenue,
       avg(CASE WHEN vote_count > 0 THEN vote_average END) AS avg_vote
FROM c GROUP BY company_id
"""


def countries(newest: DataFrame) -> DataFrame:
    rows = newest.select(F.explode(_distinct_ids("production_countries", "iso_3166_1")).alias("country"), "revenue")
    return rows.groupBy("country").agg(F.count(F.lit(1)).alias("movies"), _sum0("revenue").alias("revenue"))


def movies_by_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Movies and total revenue per production country."""
    return countries(_movies(spark, sf_dir, "production_countries"))


MOVIES_BY_COUNTRY_SQL = f"""
WITH n AS ({NEWEST_KEYED_MOVIES_SQL}),
c AS (SELECT DISTINCT n.id, p.iso_3166_1 AS country, n.revenue
      FROM n, UNNEST(n.production_countries) AS u(p) WHERE p.iso_3166_1 IS NOT NULL)
SELECT country, count(*) AS movies, CAST(coalesce(sum(revenue), 0) AS BIGINT) AS revenue FROM c GROUP BY country
"""


def networks(newest: DataFrame) -> DataFrame:
    rows = newest.select(F.explode(_distinct_ids("networks", "id")).alias("network_id"), "number_of_episodes")
    return rows.groupBy("network_id").agg(
        F.count(F.lit(1)).alias("series"), _sum0("number_of_episodes").alias("episodes")
    )


def series_per_network(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Series and their episodes per network."""
    return networks(_series(spark, sf_dir, "networks"))


SERIES_PER_NETWORK_SQL = f"""
WITH n AS ({NEWEST_KEYED_SERIES_SQL}),
c AS (SELECT DISTINCT n.id, p.id AS network_id, n.number_of_episodes
      FROM n, UNNEST(n.networks) AS u(p) WHERE p.id IS NOT NULL)
SELECT network_id, count(*) AS series, CAST(coalesce(sum(number_of_episodes), 0) AS BIGINT) AS episodes
FROM c GROUP BY network_id
"""


def first_season_per_id(seasons: Column) -> Column:
    """Season elements with a non-NULL id, keeping the first element per id (in array order)."""
    return F.filter(
        seasons,
        lambda x, i: x["id"].isNotNull()
        & ~F.exists(F.slice(seasons, 1, i), lambda y: F.coalesce(y["id"] == x["id"], F.lit(False))),
    )


def episode_consistency(newest: DataFrame) -> DataFrame:
    kept = first_season_per_id(F.col("seasons"))
    rows = newest.select(
        F.col("id").alias("series_id"),
        F.col("number_of_seasons").alias("reported_seasons"),
        F.greatest(F.coalesce(F.size(kept), F.lit(0)), F.lit(0)).cast("bigint").alias("counted_seasons"),
        F.col("number_of_episodes").alias("reported_episodes"),
        F.coalesce(
            F.aggregate(kept, F.lit(0).cast("bigint"), lambda acc, x: acc + F.coalesce(x["episode_count"], F.lit(0))),
            F.lit(0),
        ).cast("bigint").alias("counted_episodes"),
    )
    return rows.where(
        ~F.col("reported_seasons").eqNullSafe(F.col("counted_seasons"))
        | ~F.col("reported_episodes").eqNullSafe(F.col("counted_episodes"))
    )


def series_episode_consistency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Series whose reported season and episode totals disagree with their season list."""
    return episode_consistency(_series(spark, sf_dir))


SERIES_EPISODE_CONSISTENCY_SQL = f"""
WITH n AS ({NEWEST_KEYED_SERIES_SQL}),
el AS (SELECT n.id AS sid, s.pos AS pos, s.e.id AS season_id, s.e.episode_count AS episodes
       FROM n, UNNEST(list_transform(n.seasons, lambda x, i: {{'e': x, 'pos': i}})) AS u(s)),
f AS (SELECT sid, episodes FROM el WHERE season_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY sid, season_id ORDER BY pos) = 1),
c AS (SELECT sid AS id, count(*) AS cs, coalesce(sum(episodes), 0) AS ce FROM f GROUP BY sid)
SELECT n.id AS series_id, n.number_of_seasons AS reported_seasons, CAST(coalesce(c.cs, 0) AS BIGINT) AS counted_seasons,
       n.number_of_episodes AS reported_episodes, CAST(coalesce(c.ce, 0) AS BIGINT) AS counted_episodes
FROM n LEFT JOIN c ON n.id = c.id
WHERE n.number_of_seasons IS DISTINCT FROM coalesce(c.cs, 0) OR n.number_of_episodes IS DISTINCT FROM coalesce(c.ce, 0)
"""


def runtime_stats(newest: DataFrame) -> DataFrame:
    rt = F.filter(F.col("episode_run_time"), lambda x: x.isNotNull())
    rows = newest.select(F.col("id").alias("series_id"), rt.alias("rt")).where(F.size("rt") > 0)
    return rows.select(
        "series_id",
        F.size("rt").cast("bigint").alias("runtimes"),
        F.array_min("rt").alias("min_runtime"),
        F.array_max("rt").alias("max_runtime"),
        (F.aggregate("rt", F.lit(0.0), lambda acc, x: acc + x.cast("double")) / F.size("rt")).alias("avg_runtime"),
    )


def series_runtime_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per series, the episode run times listed in its newest bronze row."""
    return runtime_stats(_series(spark, sf_dir, "episode_run_time"))


SERIES_RUNTIME_STATS_SQL = f"""
SELECT n.id AS series_id, count(r) AS runtimes, min(r) AS min_runtime, max(r) AS max_runtime, avg(r) AS avg_runtime
FROM ({NEWEST_KEYED_SERIES_SQL}) n, UNNEST(n.episode_run_time) AS u(r)
WHERE r IS NOT NULL GROUP BY n.id
"""


def gaps(newest: DataFrame) -> DataFrame:
    numbers = F.filter(F.transform(F.col("seasons"), lambda x: x["season_number"]), lambda v: v.isNotNull())
    rows = newest.select(F.col("id").alias("series_id"), numbers.alias("nums")).select(
        "series_id", "nums", F.array_max("nums").alias("top")
    ).where(F.col("top") >= 1)
    return rows.select(
        "series_id",
        F.explode(F.array_except(F.sequence(F.lit(1).cast("bigint"), F.col("top")), F.col("nums"))).alias("missing_season"),
    )


def season_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Missing season numbers between 1 and each series' highest season number."""
    return gaps(_series(spark, sf_dir))


SEASON_GAPS_SQL = f"""
WITH n AS ({NEWEST_KEYED_SERIES_SQL}),
s AS (SELECT n.id, x.season_number AS sn FROM n, UNNEST(n.seasons) AS u(x) WHERE x.season_number IS NOT NULL),
m AS (SELECT id, max(sn) AS top FROM s GROUP BY id HAVING max(sn) >= 1),
k AS (SELECT m.id, g.k FROM m, UNNEST(range(1, m.top + 1)) AS g(k))
SELECT k.id AS series_id, CAST(k.k AS BIGINT) AS missing_season FROM k
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.id = k.id AND s.sn = k.k)
"""


def cooccurrence(newest: DataFrame) -> DataFrame:
    """Movies per pair of genres found together on a movie.

    Movies are first counted per distinct genre set (a partial aggregate), and
    pairs are expanded once per distinct set and weighted by its count, so the
    pair rows grow with the number of genre combinations, not of movies.
    """
    ids = F.sort_array(_distinct_ids("genres", "id"))
    sets = newest.select(ids.alias("genre_set")).where(F.size("genre_set") >= 2).groupBy("genre_set").agg(
        F.count(F.lit(1)).alias("n"))
    pairs = F.flatten(F.transform(
        F.col("genre_set"), lambda a, i: F.transform(F.slice(F.col("genre_set"), i + 2, F.size(F.col("genre_set"))),
                                                     lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")))
    ))
    rows = sets.select(F.explode(pairs).alias("p"), "n").select("p.genre_a", "p.genre_b", "n")
    return rows.groupBy("genre_a", "genre_b").agg(F.sum("n").alias("movies"))


def genre_cooccurrence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often two genres occur together on a movie's newest bronze row."""
    return cooccurrence(_movies(spark, sf_dir))


GENRE_COOCCURRENCE_SQL = f"""
WITH n AS ({NEWEST_KEYED_MOVIES_SQL}),
g AS (SELECT DISTINCT n.id, x.id AS gid FROM n, UNNEST(n.genres) AS u(x) WHERE x.id IS NOT NULL)
SELECT a.gid AS genre_a, b.gid AS genre_b, count(*) AS movies
FROM g a JOIN g b ON a.id = b.id AND a.gid < b.gid GROUP BY 1, 2
"""


def series_genres_summary(newest: DataFrame) -> DataFrame:
    """Series and their episodes per genre id, each series counted once per genre."""
    rows = newest.select(F.explode(_distinct_ids("genres", "id")).alias("genre_id"), "number_of_episodes")
    return rows.groupBy("genre_id").agg(F.count(F.lit(1)).alias("series"), _sum0("number_of_episodes").alias("episodes"))


def series_genre_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Series and total episodes per genre from each series' newest bronze row."""
    return series_genres_summary(_series(spark, sf_dir))


SERIES_GENRE_SUMMARY_SQL = f"""
WITH n AS ({NEWEST_KEYED_SERIES_SQL}),
g AS (SELECT DISTINCT n.id, x.id AS genre_id, n.number_of_episodes
      FROM n, UNNEST(n.genres) AS u(x) WHERE x.id IS NOT NULL)
SELECT genre_id, count(*) AS series, CAST(coalesce(sum(number_of_episodes), 0) AS BIGINT) AS episodes
FROM g GROUP BY genre_id
"""


def stale_links(links: DataFrame, newest: DataFrame) -> DataFrame:
    """Stored genre links whose genre id no longer appears on the movie's newest bronze row.

    Links are insert-only, so genres the source dropped stay; movies absent
    from bronze are left out, since nothing newer is known about them.
    """
    current = newest.select(F.col("id").alias("movie_id"), F.explode(_distinct_ids("genres", "id")).alias("genre_id"))
    known = newest.select(F.col("id").alias("movie_id"))
    keyed = links.where(F.col("movie_id").isNotNull() & F.col("genre_id").isNotNull())
    return keyed.join(known, "movie_id", "left_semi").join(current, ["movie_id", "genre_id"], "left_anti").select(
        "movie_id", "genre_id", "genre_name")


def stale_genre_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored movie genre links that the newest bronze rows no longer carry."""
    return stale_links(read_input(spark, sf_dir, "movie_genre_links"), _movies(spark, sf_dir))


STALE_GENRE_LINKS_SQL = f"""
WITH n AS ({NEWEST_KEYED_MOVIES_SQL})
SELECT l.movie_id, l.genre_id, l.genre_name FROM movie_genre_links l
WHERE l.movie_id IS NOT NULL AND l.genre_id IS NOT NULL
  AND EXISTS (SELECT 1 FROM n WHERE n.id = l.movie_id)
  AND NOT EXISTS (SELECT 1 FROM n, UNNEST(n.genres) AS u(g) WHERE n.id = l.movie_id AND g.id = l.genre_id)
"""
