"""Learned models over the catalogue: revenue regression and genre tagging.

Both train on each movie's newest bronze row, hold out ids with id mod 5 = 0,
score the held-out movies, and store the trained model under a folder so
later loads can be scored without retraining.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.dedup import newest_movies
from reelhouse.session import new_run_dir, read_input


def _held_out(c: Column) -> Column:
    return F.pmod(c, F.lit(5)) == 0


# -- revenue ----------------------------------------------------------------------------

REVENUE_FEATURES = ["log_budget", "log_votes", "popularity_f", "vote_average_f", "runtime_f", "release_year_f"]


def revenue_features(newest: DataFrame) -> DataFrame:
    """Numeric features of a movie row; revenue itself is never a feature."""
    year = F.year(F.try_to_date(F.col("release_date"), "yyyy-MM-dd"))
    return newest.select(
        F.col("id").alias("movie_id"), "revenue",
        F.log1p(F.greatest(F.col("budget"), F.lit(0))).alias("log_budget"),
        F.log1p(F.coalesce(F.greatest(F.col("vote_count"), F.lit(0)), F.lit(0))).alias("log_votes"),
        F.coalesce(F.col("popularity"), F.lit(0.0)).alias("popularity_f"),
        F.coalesce(F.col("vote_average"), F.lit(0.0)).alias("vote_average_f"),
        F.coalesce(F.col("runtime"), F.lit(0)).cast("double").alias("runtime_f"),
        F.coalesce(year, F.lit(2000)).cast("double").alias("release_year_f"),
    )


def labelled_revenue(bronze: DataFrame) -> DataFrame:
    newest = newest_movies(bronze.where(F.col("id").isNotNull()))
    released = newest.where((F.col("status") == "Released") & (F.col("budget") > 0) & (F.col("revenue") > 0))
    return revenue_features(released).withColumn("label", F.log(F.col("revenue").cast("double")))


def train_revenue_model(train: DataFrame) -> PipelineModel:
    """Least squares on log revenue (one pass over the data with the normal-equation solver)."""
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=REVENUE_FEATURES, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", solver="normal", regParam=1e-6),
    ])
    return pipeline.fit(train)


def predict_revenue(model: PipelineModel, features: DataFrame) -> DataFrame:
    return model.transform(features).select("movie_id", F.exp("prediction").alias("predicted_revenue"))


def revenue_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on released movies, store the model, and predict revenue of the held-out ones."""
    data = labelled_revenue(read_input(spark, sf_dir, "movie_records"))
    model = train_revenue_model(data.where(~_held_out(F.col("movie_id"))))
    model.write().overwrite().save(f"{new_run_dir(spark, 'revenue-model')}/model")
    return predict_revenue(model, data.where(_held_out(F.col("movie_id"))))


# -- genre tagging ----------------------------------------------------------------------

TOKEN_SPLIT = r"[^\p{L}\p{N}]+"
#: Hashed words. Bounds the model's size, whatever the vocabulary.
FEATURES = 1 << 16
#: Movies that a word's share of a genre is mixed with, at the genre's usual share, before it counts as evidence.
PRIOR = 2.0
#: Least probability of a tag.
LIKELY = 0.4


def word_features(text: Column) -> Column:
    """The distinct words of a text, lower-cased and hashed."""
    words = F.filter(F.split(F.lower(text), TOKEN_SPLIT), lambda t: t != "")
    return F.array_distinct(F.transform(words, lambda t: F.pmod(F.xxhash64(t), F.lit(FEATURES)).cast("int")))


def labelled_genres(bronze: DataFrame) -> DataFrame:
    """(movie_id, features, labels) of the movies with an overview and a genre, from each one's newest row."""
    newest = newest_movies(bronze.where(F.col("id").isNotNull()))
    genre_ids = F.array_distinct(F.filter(F.transform("genres", lambda g: g["id"]), lambda v: v.isNotNull()))
    docs = newest.where("overview <> ''").select(
        F.col("id").alias("movie_id"), word_features(F.col("overview")).alias("features"), genre_ids.alias("labels"))
    return docs.where(F.size("labels") > 0)


def train_genre_tagger(train: DataFrame) -> DataFrame:
    """A linear model per genre over all words: (feature, genre_id, weight).

    A word speaks for a genre as far as it raises the genre's share among the movies that have the word. Rare
    words are drawn towards the usual share instead of being dropped. The cube of the rise counts as the
    chance that the word alone settles the genre, and a text has the genre unless all its words fail to.
    So the weights, logarithms of a word's chance to fail, add up. Training counts words in one pass.
    """
    movies = train.count()
    usual = train.select(F.explode("labels").alias("genre_id")).groupBy("genre_id").agg((F.count(F.lit(1)) / F.lit(movies)).alias("usual"))
    # The genre None counts every movie with the word.
    counts = (train.select("features", F.explode(F.concat("labels", F.array(F.lit(None).cast("long")))).alias("genre_id"))
              .select(F.explode("features").alias("feature"), "genre_id").groupBy("feature", "genre_id").agg(F.count(F.lit(1)).alias("n")))
    with_word = counts.where("genre_id is null").select("feature", F.col("n").alias("movies"))
    share = (F.col("n") + PRIOR * F.col("usual")) / (F.col("movies") + PRIOR)
    rise = F.least(F.greatest(share - F.col("usual"), F.lit(0.0)), F.lit(0.98))
    return (counts.join(with_word, "feature").join(usual, "genre_id")
            .select("feature", "genre_id", F.log(1 - F.pow(rise, F.lit(3.0))).alias("weight")).where("weight < 0"))


def tag_genres(model: DataFrame, docs: DataFrame) -> DataFrame:
    """(movie_id, genre_id) for every likely genre of a text, and for the likeliest one in any case (ties: smaller id).

    The model has at most FEATURES weights a genre, so it is sent to all tasks.
    """
    weights = model.toPandas()
    if weights.empty:
        return docs.sparkSession.createDataFrame([], "movie_id long, genre_id long")
    genres, column = np.unique(weights["genre_id"], return_inverse=True)
    table = np.zeros((FEATURES, len(genres)), np.float32)
    table[weights["feature"], column] = weights["weight"]
    shared = docs.sparkSession.sparkContext.broadcast((genres, table))

    @F.pandas_udf("array<long>")
    def tags(features: pd.Series) -> pd.Series:
        genres, table = shared.value
        chances = (1 - np.exp(table[f].sum(0)) for f in features)
        return pd.Series([genres[(c >= LIKELY) | (np.arange(len(c)) == c.argmax())] for c in chances], dtype=object)

    return docs.select("movie_id", F.explode(tags("features")).alias("genre_id"))


def genre_tagger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learn from overviews which words speak for which genre, store the model, and tag the held-out movies."""
    docs = labelled_genres(read_input(spark, sf_dir, "movie_records"))
    model = f"{new_run_dir(spark, 'genre-tagger')}/model"
    train_genre_tagger(docs.where(~_held_out(F.col("movie_id")))).write.parquet(model)
    return tag_genres(spark.read.parquet(model), docs.where(_held_out(F.col("movie_id"))))


def revenue_r2(predictions: DataFrame, bronze: DataFrame) -> float:
    """Held-out R squared of log revenue, for quality checks."""
    truth = labelled_revenue(bronze).select("movie_id", "label")
    j = predictions.join(truth, "movie_id").select("label", F.log("predicted_revenue").alias("p"))
    mean = j.agg(F.avg("label")).first()[0]
    sse, sst = j.agg(F.sum((F.col("label") - F.col("p")) ** 2), F.sum((F.col("label") - F.lit(mean)) ** 2)).first()
    return 1.0 - sse / sst if sst else math.nan
