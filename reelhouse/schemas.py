"""Declared schemas of the bronze, silver and gold tables.

Bronze schemas follow the catalogue's JSON documents field by field; silver
and gold schemas are the curated shapes the refresh jobs produce.
"""

from pyspark.sql import types as T

LONG, DOUBLE, BOOL, STRING = T.LongType(), T.DoubleType(), T.BooleanType(), T.StringType()
DATE, NTZ = T.DateType(), T.TimestampNTZType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    """A nullable struct from (name, type) pairs, in order."""
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def array(t: T.DataType) -> T.ArrayType:
    return T.ArrayType(t, True)


INGEST_TS = "_ingest_ts"

_COMPANY = struct(("id", LONG), ("logo_path", STRING), ("name", STRING), ("origin_country", STRING))


def _episode(vote_average: T.DataType) -> T.StructType:
    return struct(
        ("air_date", STRING), ("episode_number", LONG), ("id", LONG), ("name", STRING), ("overview", STRING),
        ("production_code", STRING), ("season_number", LONG), ("show_id", LONG), ("still_path", STRING),
        ("vote_average", vote_average), ("vote_count", LONG),
    )


# Bronze movie document, in the order the documents list their fields.
MOVIE_DOC = struct(
    ("adult", BOOL), ("backdrop_path", STRING),
    ("belongs_to_collection", struct(("id", LONG), ("name", STRING), ("poster_path", STRING), ("backdrop_path", STRING))),
    ("budget", LONG), ("genres", array(struct(("id", LONG), ("name", STRING)))), ("homepage", STRING),
    ("id", LONG), ("imdb_id", STRING), ("original_language", STRING), ("original_title", STRING),
    ("overview", STRING), ("popularity", DOUBLE), ("poster_path", STRING),
    ("production_companies", array(_COMPANY)),
    ("production_countries", array(struct(("iso_3166_1", STRING), ("name", STRING)))),
    ("release_date", STRING), ("revenue", LONG), ("runtime", LONG),
    ("spoken_languages", array(struct(("iso_639_1", STRING), ("name", STRING)))),
    ("status", STRING), ("tagline", STRING), ("title", STRING), ("video", BOOL),
    ("vote_average", DOUBLE), ("vote_count", LONG),
)

# Bronze series document. next_episode_to_air.vote_average is a whole number
# in the documents, unlike its twin last_episode_to_air.vote_average.
SERIES_DOC = struct(
    ("backdrop_path", STRING),
    ("created_by", array(struct(("id", LONG), ("credit_id", STRING), ("name", STRING), ("gender", LONG),
                                ("profile_path", STRING)))),
    ("episode_run_time", array(LONG)), ("first_air_date", STRING),
    ("genres", array(struct(("id", LONG), ("name", STRING)))), ("homepage", STRING), ("id", LONG),
    ("in_production", BOOL), ("languages", array(STRING)), ("last_air_date", STRING),
    ("last_episode_to_air", _episode(DOUBLE)), ("name", STRING), ("next_episode_to_air", _episode(LONG)),
    ("networks", array(struct(("name", STRING), ("id", LONG), ("logo_path", STRING), ("origin_country", STRING)))),
    ("number_of_episodes", LONG), ("number_of_seasons", LONG), ("origin_country", array(STRING)),
    ("original_language", STRING), ("original_name", STRING), ("overview", STRING), ("popularity", DOUBLE),
    ("poster_path", STRING), ("production_companies", array(_COMPANY)),
    ("seasons", array(struct(("air_date", STRING), ("episode_count", LONG), ("id", LONG), ("name", STRING),
                             ("overview", STRING), ("poster_path", STRING), ("season_number", LONG)))),
    ("status", STRING), ("type", STRING), ("vote_average", DOUBLE), ("vote_count", LONG),
)

MOVIE_BRONZE = struct(*[(f.name, f.dataType) for f in MOVIE_DOC.fields], (INGEST_TS, LONG))
SERIES_BRONZE = struct(*[(f.name, f.dataType) for f in SERIES_DOC.fields], (INGEST_TS, LONG))

DOC_SCHEMAS = {"movies": MOVIE_DOC, "series": SERIES_DOC}
BRONZE_SCHEMAS = {"movies": MOVIE_BRONZE, "series": SERIES_BRONZE}

MOVIES_CURATED = struct(
    ("movie_id", LONG), ("imdb_id", STRING), ("movie_title", STRING), ("localized_title", STRING),
    ("movie_original_language", STRING), ("movie_release_date", DATE), ("movie_tagline", STRING),
    ("movie_overview", STRING), ("movie_budget", LONG), ("movie_revenue", LONG), ("movie_length", LONG),
    ("movie_status", STRING), ("movie_popularity", DOUBLE), ("movie_vote_average", DOUBLE),
    ("movie_vote_count", LONG), ("as_of", NTZ),
)
# Columns a newer bronze version overwrites; every other column keeps the
# value it had when the movie was first inserted.
MOVIES_UPDATED = [
    "movie_release_date", "movie_revenue", "movie_status", "movie_popularity",
    "movie_vote_average", "movie_vote_count", "as_of",
]

MOVIES_GENRES = struct(("movie_id", LONG), ("genre_id", LONG), ("genre_name", STRING))

SERIES_CURATED = struct(
    ("series_id", LONG), ("series_original_name", STRING), ("localized_name", STRING), ("first_air_date", DATE),
    ("last_air_date", DATE), ("number_of_seasons", LONG), ("number_of_episodes", LONG), ("latest_episode", LONG),
    ("next_episode", LONG), ("series_status", STRING), ("series_type", STRING), ("in_production", BOOL),
    ("original_language", STRING), ("overview", STRING), ("series_popularity", DOUBLE),
    ("series_vote_average", DOUBLE), ("series_vote_count", LONG), ("as_of", NTZ),
)
SERIES_UPDATED = [
    "first_air_date", "last_air_date", "number_of_seasons", "number_of_episodes",
    "latest_episode", "next_episode", "series_status", "series_type", "in_production",
    "series_popularity", "series_vote_average", "series_vote_count", "as_of",
]

SERIES_GENRES = struct(("series_id", LONG), ("genre_id", LONG), ("genre_name", STRING))
SERIES_SEASONS = struct(
    ("series_id", LONG), ("season_id", LONG), ("season_number", LONG), ("season_name", STRING),
    ("season_air_date", DATE), ("season_overview", STRING), ("season_episode_count", LONG),
)

MOVIES_DETAILS_COLUMNS = [
    "genre_name", "movie_title", "localized_title", "movie_original_language",
    "movie_release_date", "movie_budget", "movie_revenue", "movie_length", "movie_status",
    "movie_popularity", "movie_vote_average", "movie_vote_count",
]
SERIES_DETAILS_COLUMNS = [
    "genre_name", "series_original_name", "localized_name", "first_air_date", "last_air_date",
    "number_of_seasons", "number_of_episodes", "latest_episode", "next_episode",
    "series_status", "series_type", "in_production", "original_language",
    "season_number", "season_name", "season_air_date", "season_episode_count",
    "series_popularity", "series_vote_average", "series_vote_count",
]

QUARANTINE = struct(("path", STRING), ("line_no", LONG), ("reason", STRING), ("value", STRING), (INGEST_TS, LONG))
