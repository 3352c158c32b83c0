"""Keep one row per key.

newest_per_key is the top-1-per-group step every silver job starts with. It is a
row_number window with a literal ``== 1`` filter, which Spark plans as a
WindowGroupLimit on both sides of the shuffle: each map task forwards at most
one row per key, so a key holding a third of all rows costs one row per task,
not a third of the data in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.schemas import INGEST_TS

# Tie-breaks among differing rows that share an id's newest stamp. The order
# is total on the scalar fields and ends in a hash of the whole row, so the
# chosen row never depends on partitioning or input order.
MOVIE_TIE_BREAK = [
    ("popularity", "desc"), ("vote_count", "desc"), ("vote_average", "desc"),
    ("revenue", "desc"), ("budget", "desc"), ("runtime", "desc"),
    ("title", "asc"), ("original_title", "asc"), ("release_date", "asc"), ("status", "asc"),
    ("imdb_id", "asc"), ("original_language", "asc"), ("tagline", "asc"), ("overview", "asc"),
]
SERIES_TIE_BREAK = [
    ("popularity", "desc"), ("vote_count", "desc"), ("vote_average", "desc"),
    ("number_of_seasons", "desc"), ("number_of_episodes", "desc"),
    ("name", "asc"), ("original_name", "asc"), ("status", "asc"), ("type", "asc"),
    ("first_air_date", "asc"), ("last_air_date", "asc"), ("original_language", "asc"),
    ("overview", "asc"),
]


# Columns hashed as the last tie-break. They cover everything the silver
# jobs read (the tie-break columns, the curated columns and the child
# arrays), so those jobs never need the other nested columns of bronze and
# still agree on the chosen row. A job that reads another array adds it.
MOVIE_FINGERPRINT = ["id", INGEST_TS, *[c for c, _ in MOVIE_TIE_BREAK], "genres"]
SERIES_FINGERPRINT = [
    "id", INGEST_TS, *[c for c, _ in SERIES_TIE_BREAK], "in_production", "last_episode_to_air",
    "next_episode_to_air", "genres", "seasons",
]


def order_columns(spec: Sequence[tuple[str, str]], df: DataFrame | None = None) -> list[Column]:
    """Turn (column, direction) pairs into sort columns with NULLs last.

    Columns absent from ``df`` (when given) are skipped, so the same tie-break
    serves projections of a bronze table.
    """
    present = set(df.columns) if df is not None else None
    out = []
    for name, direction in spec:
        if present is not None and name not in present:
            continue
        c = F.col(name)
        out.append(c.desc_nulls_last() if direction == "desc" else c.asc_nulls_last())
    return out


def row_fingerprint(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """A deterministic hash over ``columns`` (default: every column), nested values included."""
    names = [c for c in (columns if columns is not None else df.columns) if c in df.columns]
    return F.xxhash64(*[F.col(f"`{c}`") for c in names])


def newest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    version: str = INGEST_TS,
    tie_break: Sequence[tuple[str, str]] = (),
    fingerprint: Sequence[str] | None = None,
) -> DataFrame:
    """Keep the row with the largest ``version`` per key (NULL keys form one group).

    Ties are broken by ``tie_break`` and then by a hash of the ``fingerprint``
    columns (default: the whole row). Only the columns named here and those
    used downstream are read from the source.
    """
    order = [F.col(version).desc_nulls_last(), *order_columns(tie_break, df), row_fingerprint(df, fingerprint)]
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def newest_movies(df: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Newest bronze movie row per id, with the catalogue's tie-break.

    ``extra`` names further columns the caller reads (another array), so ties
    that differ only there are still broken deterministically.
    """
    return newest_per_key(df, ["id"], tie_break=MOVIE_TIE_BREAK, fingerprint=[*MOVIE_FINGERPRINT, *extra])


def newest_series(df: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Newest bronze series row per id, with the catalogue's tie-break."""
    return newest_per_key(df, ["id"], tie_break=SERIES_TIE_BREAK, fingerprint=[*SERIES_FINGERPRINT, *extra])


def one_per_stamp(df: DataFrame, key: str, tie_break: Sequence[tuple[str, str]],
                  fingerprint: Sequence[str] | None = None) -> DataFrame:
    """One row per (key, stamp), chosen by the same tie-break as newest_per_key."""
    return newest_per_key(df, [key, INGEST_TS], version=INGEST_TS, tie_break=tie_break, fingerprint=fingerprint)


def first_per_key(df: DataFrame, keys: Sequence[str], position: str) -> DataFrame:
    """Keep the row with the smallest ``position`` per key (NULL keys grouped)."""
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(F.col(position).asc())
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
