"""Catalogue analytics: sketches, exact ranking, sampling and the company network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse import schemas as S
from reelhouse.operators.dedup import newest_movies
from reelhouse.operators.graph import connected_components, weighted_pagerank
from reelhouse.operators.ranking import global_row_number
from reelhouse.plans.catalog_reports import NEWEST_KEYED_MOVIES_SQL
from reelhouse.session import read_input


def distinct_ids_per_language(bronze: DataFrame) -> DataFrame:
    """Distinct non-NULL movie ids per original language, from one HyperLogLog sketch each (about 1% error at most)."""
    return bronze.groupBy("original_language").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("id", 14)), F.lit(0)).cast("bigint").alias("approx_ids"))


def approx_distinct_ids_per_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated distinct movie ids per original language across all bronze loads."""
    return distinct_ids_per_language(read_input(spark, sf_dir, "movie_records"))


def newest_stamp_popularity(bronze: DataFrame) -> DataFrame:
    """Per non-NULL id: its newest stamp and the largest popularity at that stamp.

    One partial aggregate per (id, stamp), then a top-1 per id over those few
    rows (at most one per load).
    """
    per_stamp = bronze.where(F.col("id").isNotNull()).groupBy("id", S.INGEST_TS).agg(
        F.max("popularity").alias("popularity")
    )
    w = Window.partitionBy("id").orderBy(F.col(S.INGEST_TS).desc())
    return per_stamp.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def popularity_quantiles(bronze: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p50, p90 and p99 of movie popularity per genre id (rank error at most n / accuracy).

    A movie counts with its largest popularity at its newest stamp, in every
    genre that any row there lists. Rows are reduced to one per (id, stamp,
    genre) before the shuffle, and only an id's newest stamp goes further.
    """
    listed = F.array_distinct(F.filter(F.transform("genres", lambda g: g["id"]), lambda v: v.isNotNull()))
    per_stamp = (bronze.where(F.col("id").isNotNull()).select("id", S.INGEST_TS, "popularity", F.explode_outer(listed).alias("genre_id"))
                 .groupBy("id", S.INGEST_TS, "genre_id").agg(F.max("popularity").alias("popularity")))
    newest = per_stamp.withColumn("_r", F.rank().over(Window.partitionBy("id").orderBy(F.col(S.INGEST_TS).desc()))).where("_r = 1")
    per_genre = (newest.withColumn("popularity", F.max("popularity").over(Window.partitionBy("id")))
                 .where("genre_id IS NOT NULL AND popularity IS NOT NULL"))
    q = F.percentile_approx("popularity", [0.5, 0.9, 0.99], accuracy)
    return per_genre.groupBy("genre_id").agg(F.count(F.lit(1)).alias("movies"), q.alias("q")).select(
        "genre_id", "movies", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def approx_popularity_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Popularity quantiles per genre from each movie's newest bronze rows."""
    return popularity_quantiles(read_input(spark, sf_dir, "movie_records"))


def top_companies(bronze: DataFrame, share: float = 0.00375) -> DataFrame:
    """Companies on at least ``share`` of all bronze rows, with their row counts.

    Counts are exact (a partial aggregate per company, so a company on a third
    of all rows costs one row per task before the shuffle); the cut at 0.375%
    sits between the must-list (0.5%) and must-not-list (0.25%) bounds of a
    heavy-hitter report.
    """
    total = bronze.count()
    per_company = bronze.select(
        F.explode(F.array_distinct(F.filter(F.transform("production_companies", lambda c: c["id"]),
                                            lambda v: v.isNotNull()))).alias("company_id")
    ).groupBy("company_id").agg(F.count(F.lit(1)).alias("approx_rows"))
    return per_company.where(F.col("approx_rows") >= F.lit(share * total))


def approx_top_companies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Production companies occurring on the most bronze movie rows."""
    return top_companies(read_input(spark, sf_dir, "movie_records"))


APPROX_TOP_COMPANIES_SQL = """
WITH c AS (
  SELECT company_id, count(*) AS approx_rows
  FROM (SELECT list_distinct([x.id FOR x IN production_companies IF x.id IS NOT NULL]) AS cs FROM movie_records),
       UNNEST(cs) AS u(company_id)
  GROUP BY company_id
)
SELECT company_id, approx_rows FROM c WHERE approx_rows >= 0.00375 * (SELECT count(*) FROM movie_records)
"""


def popularity_deciles(bronze: DataFrame) -> DataFrame:
    """Exact popularity decile of every movie (position by popularity, then id)."""
    movies = newest_stamp_popularity(bronze).where(F.col("popularity").isNotNull()).select(
        F.col("id").alias("movie_id"), "popularity"
    )
    ranked = global_row_number(movies, [F.col("popularity").asc(), F.col("movie_id").asc()], "_pos")
    n = ranked.count()
    return ranked.select("movie_id", "popularity", F.ceil(F.lit(10.0) * F.col("_pos") / F.lit(n)).cast("int").alias("decile"))


def popularity_quantile_bands_exact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each movie's popularity decile among all movies, from its newest bronze rows."""
    return popularity_deciles(read_input(spark, sf_dir, "movie_records"))


POPULARITY_QUANTILE_BANDS_EXACT_SQL = """
WITH n AS (
  SELECT id, _ingest_ts, max(popularity) AS popularity FROM movie_records WHERE id IS NOT NULL
  GROUP BY id, _ingest_ts QUALIFY _ingest_ts = max(_ingest_ts) OVER (PARTITION BY id)
)
SELECT id AS movie_id, popularity,
       CAST(ceil(10.0 * row_number() OVER (ORDER BY popularity, id) / count(*) OVER ()) AS INTEGER) AS decile
FROM n WHERE popularity IS NOT NULL
"""


def stratified_sample(catalog: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A reproducible sample with the same ``fraction`` of every original language, rounded up to whole rows.

    Each language gives its rows with the smallest hashes. Where to cut follows
    from counts per language and range of hashes, so only the range that the
    cut falls into is sorted, however large a language is.
    """
    w = Window.partitionBy("_language").orderBy("_range")
    hashed = catalog.withColumn("_hash", F.xxhash64(F.lit(seed), "movie_id", "localized_title", "as_of")).withColumn(
        "_range", F.pmod("_hash", F.lit(4096)))
    counts = hashed.groupBy(F.col("movie_original_language").alias("_language"), F.col("_range").alias("_r")).agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumnRenamed("_r", "_range")
    cuts = counts.select("_language", F.col("_range").alias("_of"), (F.sum("_n").over(w) - F.col("_n")).alias("_before"),
                         F.ceil(F.sum("_n").over(Window.partitionBy("_language")) * F.lit(fraction)).alias("_quota")).where("_before < _quota")
    near = hashed.join(cuts, F.col("movie_original_language").eqNullSafe(F.col("_language")) & (F.col("_range") == F.col("_of")))
    place = F.row_number().over(Window.partitionBy("_language", "_range").orderBy("_hash", *catalog.columns))
    return near.withColumn("_place", place).where("_before + _place <= _quota").select(*catalog.columns)


def stratified_movie_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A reproducible 10% sample of curated movies in every original language."""
    return stratified_sample(read_input(spark, sf_dir, "movie_catalog"))


def company_incidence(bronze: DataFrame) -> DataFrame:
    """(movie id, company id) pairs of each movie's newest bronze row."""
    newest = newest_movies(bronze.where(F.col("id").isNotNull()), extra=("production_companies",))
    return newest.select(
        "id", F.explode(F.array_distinct(F.filter(F.transform("production_companies", lambda c: c["id"]),
                                                  lambda v: v.isNotNull()))).alias("company_id")
    )


def coproduction_components(bronze: DataFrame) -> DataFrame:
    comps = connected_components(company_incidence(bronze), "id", "company_id")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "component").select("company_id", F.col("component").alias("component_id"), "size")


def company_coproduction_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Production companies grouped into clusters linked by co-producing movies."""
    return coproduction_components(read_input(spark, sf_dir, "movie_records"))


COMPANY_COPRODUCTION_COMPONENTS_SQL = f"""
WITH RECURSIVE inc AS (
  SELECT DISTINCT n.id AS m, c.id AS company FROM ({NEWEST_KEYED_MOVIES_SQL}) n, UNNEST(n.production_companies) AS u(c)
  WHERE c.id IS NOT NULL
),
edges AS (SELECT a.company AS src, b.company AS dst FROM inc a JOIN inc b ON a.m = b.m),
reach(src, dst) AS (
  SELECT src, dst FROM edges
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src
),
comp AS (SELECT src AS company_id, min(dst) AS component_id FROM reach GROUP BY src)
SELECT company_id, component_id, count(*) OVER (PARTITION BY component_id) AS size FROM comp
"""


def company_influence_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Production companies ranked by a damped random walk over co-production."""
    return weighted_pagerank(company_incidence(read_input(spark, sf_dir, "movie_records")), "id", "company_id")
