"""Brute-force replay of logged refreshes in DuckDB, one merge per refresh.

An independent statement of what replaying the refresh history produces: it
walks the refreshes in order and applies each merge literally, so the
one-pass Spark replay can be checked against it.
"""

from __future__ import annotations

from collections import Counter

from reelhouse.plans.movies import CURATED_MOVIE_COLUMNS_SQL, MOVIE_NEWEST_ORDER_SQL
from reelhouse.plans.series import CURATED_SERIES_COLUMNS_SQL, SERIES_NEWEST_ORDER_SQL
from reelhouse.schemas import MOVIES_CURATED, MOVIES_UPDATED, SERIES_CURATED, SERIES_UPDATED
from tests.oracle import _norm, duckdb_connection


def _refreshes(con, gated: bool) -> list:
    con.execute("CREATE OR REPLACE TEMP TABLE runs AS SELECT DISTINCT * FROM workflow_runs")
    rows = con.execute("""
        SELECT started_at FROM runs WHERE workflow = 'layer_refresh' AND state = 'success'
        ORDER BY started_at, run_id, attempt""").fetchall()
    out = []
    for (t,) in rows:
        if gated:
            last = con.execute("""SELECT max(ended_at) FROM runs WHERE workflow = 'catalog_load'
                                  AND state = 'success' AND ended_at <= ?""", [t]).fetchall()[0][0]
            if last is None or (t - last).total_seconds() > 3600:
                continue
        out.append(t)
    return out


def _visible_sql(table: str, task: str) -> str:
    return f"""
        SELECT * FROM {table} b WHERE
          b._ingest_ts IN (SELECT ingest_ts FROM runs WHERE workflow = 'catalog_load' AND task = '{task}'
                           AND state = 'success' AND coalesce(ended_at, started_at) <= $t)
          OR (b._ingest_ts NOT IN (SELECT ingest_ts FROM runs WHERE workflow = 'catalog_load' AND task = '{task}'
                                    AND ingest_ts IS NOT NULL)
              AND timezone('UTC', make_timestamp(b._ingest_ts)) <= $t)"""


def _newest_sql(table: str, task: str, order: str, groups: bool = False) -> str:
    visible = f"SELECT * FROM {table} WHERE _ingest_ts = $t" if groups else _visible_sql(table, task)
    return f"""SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY {order}) AS rn FROM ({visible})
      ) WHERE rn = 1"""


def _steps(con, table: str, groups: bool, gated: bool) -> list:
    if groups:
        con.execute("CREATE OR REPLACE TEMP TABLE runs AS SELECT DISTINCT * FROM workflow_runs")
        return [r[0] for r in con.execute(f"SELECT DISTINCT _ingest_ts FROM {table} ORDER BY 1").fetchall()]
    return _refreshes(con, gated)


def replay_curated(folder: str, dataset: str, gated: bool = False, groups: bool = False,
                   initial: str | None = None) -> Counter:
    movies = dataset == "movies"
    table, order = ("movie_records", MOVIE_NEWEST_ORDER_SQL) if movies else ("series_records", SERIES_NEWEST_ORDER_SQL)
    cols_sql = CURATED_MOVIE_COLUMNS_SQL if movies else CURATED_SERIES_COLUMNS_SQL
    schema, updated = (MOVIES_CURATED, MOVIES_UPDATED) if movies else (SERIES_CURATED, SERIES_UPDATED)
    key = schema.fieldNames()[0]
    con = duckdb_connection(folder)
    refreshes = _steps(con, table, groups, gated)
    if initial:
        con.execute(f"CREATE TEMP TABLE target AS SELECT * FROM {initial}")
    else:
        con.execute(f"CREATE TEMP TABLE target AS SELECT {cols_sql} FROM {table} WHERE false")
    sets = ", ".join(f"{c} = s.{c}" for c in updated)
    for t in refreshes:
        con.execute(f"CREATE OR REPLACE TEMP TABLE src AS SELECT {cols_sql} FROM ({_newest_sql(table, dataset, order, groups)})",
                    {"t": t})
        con.execute(f"UPDATE target SET {sets} FROM src WHERE target.{key} = src.{key} AND src.as_of > target.as_of"
                    .replace("s.", "src."))
        con.execute(f"INSERT INTO target SELECT * FROM src WHERE {key} IS NULL OR {key} NOT IN "
                    f"(SELECT {key} FROM target WHERE {key} IS NOT NULL)")
    rows = con.execute(f"SELECT {', '.join(schema.fieldNames())} FROM target").fetchall()
    con.close()
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def replay_genres(folder: str, groups: bool = False, initial: str | None = None) -> Counter:
    con = duckdb_connection(folder)
    refreshes = _steps(con, "movie_records", groups, False)
    con.execute("CREATE TEMP TABLE target (movie_id BIGINT, genre_id BIGINT, genre_name VARCHAR)")
    if initial:
        con.execute(f"INSERT INTO target SELECT movie_id, genre_id, genre_name FROM {initial}")
    for t in refreshes:
        con.execute(f"""
            INSERT INTO target
            SELECT * FROM (SELECT DISTINCT n.id, g.id, g.name
                           FROM ({_newest_sql('movie_records', 'movies', MOVIE_NEWEST_ORDER_SQL, groups)}) n,
                                UNNEST(n.genres) AS u(g)) c(movie_id, genre_id, genre_name)
            WHERE NOT EXISTS (SELECT 1 FROM target x WHERE x.movie_id = c.movie_id AND x.genre_id = c.genre_id)""",
                    {"t": t})
    rows = con.execute("SELECT * FROM target").fetchall()
    con.close()
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def replay_seasons(folder: str, groups: bool = False) -> Counter:
    con = duckdb_connection(folder)
    refreshes = _steps(con, "series_records", groups, False)
    con.execute("""CREATE TEMP TABLE target (series_id BIGINT, season_id BIGINT, season_number BIGINT,
                   season_name VARCHAR, season_air_date DATE, season_overview VARCHAR, season_episode_count BIGINT)""")
    for t in refreshes:
        con.execute(f"""
            INSERT INTO target
            SELECT series_id, season_id, season_number, season_name, season_air_date, season_overview,
                   season_episode_count FROM (
              SELECT n.id AS series_id, s.e.id AS season_id, s.e.season_number AS season_number,
                     s.e.name AS season_name, CAST(NULLIF(s.e.air_date, '') AS DATE) AS season_air_date,
                     s.e.overview AS season_overview, s.e.episode_count AS season_episode_count,
                     row_number() OVER (PARTITION BY n.id, s.e.id ORDER BY s.pos) AS rn
              FROM ({_newest_sql('series_records', 'series', SERIES_NEWEST_ORDER_SQL, groups)}) n,
                   UNNEST(list_transform(n.seasons, lambda x, i: {{'e': x, 'pos': i}})) AS u(s)
            ) c WHERE rn = 1 AND NOT EXISTS (
              SELECT 1 FROM target x WHERE x.series_id = c.series_id AND x.season_id = c.season_id)""",
                    {"t": t})
    rows = con.execute("SELECT * FROM target").fetchall()
    con.close()
    return Counter(tuple(_norm(x) for x in r) for r in rows)
