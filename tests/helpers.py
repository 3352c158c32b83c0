"""Builders for small hand-made bronze rows (all made up for the tests)."""

from reelhouse import schemas as S

STAMP_A = 1753228800123456  # 2025-07-23 00:00:00.123456 UTC
STAMP_B = 1753315200123456  # one day later


def _rows(spark, schema, records):
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in records], schema)


def movies(spark, *records):
    return _rows(spark, S.MOVIE_BRONZE, records)


def series(spark, *records):
    return _rows(spark, S.SERIES_BRONZE, records)


def genres(*pairs):
    return [None if p is None else {"id": p[0], "name": p[1]} for p in pairs]


def seasons(*items):
    return [{"id": i, "name": n, "season_number": k, "episode_count": e, "air_date": d}
            for i, n, k, e, d in items]
