"""Looking after bronze: an audit against the archive, retention, and column profiles."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse import schemas as S
from reelhouse.functions.json_lines import json_documents
from reelhouse.session import new_run_dir, read_input, run_prefix
from reelhouse.sources.archive import select_members
from reelhouse.sources.landing import READ_ALL
from reelhouse.sources.tables import BRONZE, Lakehouse

log = logging.getLogger(__name__)

BRONZE_INPUTS = {"movies": "movie_records", "series": "series_records"}


# -- archive against bronze -------------------------------------------------------------

def _holds_double(dt: T.DataType) -> bool:
    if isinstance(dt, T.StructType):
        return any(_holds_double(f.dataType) for f in dt.fields)
    return _holds_double(dt.elementType) if isinstance(dt, T.ArrayType) else isinstance(dt, T.DoubleType)


def _one_zero(value: Column, dt: T.DataType) -> Column:
    """The value with 0.0 for each -0.0, at any depth."""
    if not _holds_double(dt):
        return value
    if isinstance(dt, T.ArrayType):
        return F.transform(value, lambda x: _one_zero(x, dt.elementType))
    if isinstance(dt, T.StructType):
        return F.when(value.isNotNull(), F.struct(*[_one_zero(value[f.name], f.dataType).alias(f.name) for f in dt.fields]))
    return value + F.lit(0.0)


def value_digest(column: str | Column, dt: T.DataType) -> Column:
    """128 bits that are equal exactly for equal values of one type: NULL equals NULL, nested values compare whole."""
    value = F.col(column) if isinstance(column, str) else column
    written = F.to_json(F.struct(_one_zero(value, dt).alias("v")), {"ignoreNullFields": "false"})
    return F.unhex(F.md5(written))


def _column_digests(schema: T.StructType, value: callable) -> Column:
    """One (column_name, digest) row per column."""
    return F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), value_digest(value(f.name), f.dataType).alias("digest")) for f in schema.fields]))


def audit_archive(members: DataFrame, bronze: DataFrame, dataset: str, schema: T.StructType) -> DataFrame:
    """What the archive holds and bronze lacks: member, seq, id, problem, column_name.

    A document is 'missing' if no bronze row has its id (or it has none), and 'differs' once per column whose
    value is on no bronze row of its id. A member that isn't one or more fitting JSON objects is 'unreadable'.

    Bronze is reduced to its distinct (id, column, digest of the value), so a document meets each of its own
    values at most once, not every row that its id has gathered.
    """
    found = select_members(members, dataset).select("member", json_documents(schema)(F.col("content")).alias("docs"))
    documents = found.select("member", F.posexplode("docs").alias("seq", "text")).select(
        "member", (F.col("seq") + 1).cast("long").alias("seq"), F.from_json("text", schema, READ_ALL).alias("doc"))
    values = documents.select("member", "seq", F.col("doc.id").alias("id"), _column_digests(schema, lambda c: F.col("doc")[c]).alias("v"))
    seen = bronze.where("id is not null").select("id", _column_digests(schema, F.col).alias("v")).select("id", "v.*").distinct()
    lost = values.select("member", "seq", "id", "v.*").join(seen, ["id", "column_name", "digest"], "left_anti")
    # An id whose own value was never seen has no row in bronze; nothing else needs to be said of that document.
    lost = lost.groupBy("member", "seq", "id").agg(F.collect_set("column_name").alias("columns"))
    absent = F.array_contains("columns", "id")
    problems = lost.select(
        "member", "seq", "id", F.when(absent, "missing").otherwise("differs").alias("problem"),
        F.explode(F.when(absent, F.array(F.lit(None).cast("string"))).otherwise(F.col("columns"))).alias("column_name"))
    unreadable = found.where("docs is null").selectExpr(
        "member", "cast(null as bigint) seq", "cast(null as bigint) id", "'unreadable' problem", "cast(null as string) column_name")
    return problems.unionByName(unreadable)


def archive_bronze_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Archived documents that are lost or unreadable, and fields whose value never arrived in bronze."""
    members = read_input(spark, folder, "archive_members")
    return reduce(DataFrame.unionByName, [
        audit_archive(members, read_input(spark, folder, table), dataset, S.DOC_SCHEMAS[dataset]) for dataset, table in BRONZE_INPUTS.items()])


# -- retention --------------------------------------------------------------------------

@dataclass
class Pruned:
    """Rows that a pruning kept and dropped."""

    kept: int
    dropped: int


def rows_to_keep(bronze: DataFrame, days: int) -> DataFrame:
    """Rows of the last ``days`` days before the newest stamp, and all rows with the newest stamp of their id.

    Only ids without a recent row need a join: their newest stamps, as (id, stamp), meet the old rows. A
    hot id's old rows spread over its stamps. NULL ids form one group.
    """
    newest = bronze.agg(F.max(S.INGEST_TS)).first()[0]
    if newest is None:
        return bronze
    recent = F.col(S.INGEST_TS) >= newest - days * 24 * 3600 * 1_000_000
    last = bronze.groupBy("id").agg(F.max(S.INGEST_TS).alias("_last")).where(~(F.col("_last") >= newest - days * 24 * 3600 * 1_000_000))
    last = last.select(F.col("id").alias("_id"), "_last")
    old = bronze.where(~recent).join(last, F.col("id").eqNullSafe(F.col("_id")) & (F.col(S.INGEST_TS) == F.col("_last")), "left_semi")
    return bronze.where(recent).unionByName(old)


def prune_bronze(lake: Lakehouse, table: str, days: int = 30) -> Pruned:
    """Drop superseded rows older than ``days`` days from a bronze table.

    The next refresh gives the same silver tables, and pruning again changes nothing. Readers see the old table
    until the new one is complete; its definition stays.
    """
    bronze = lake.read(BRONZE, table)
    before, seen = bronze.count(), Observation(f"prune_{table}")
    lake.replace(BRONZE, table, rows_to_keep(bronze, days).observe(seen, F.count(F.lit(1)).alias("rows")))
    result = Pruned(int(seen.get["rows"]), before - int(seen.get["rows"]))
    log.info("pruned %s: %d rows kept, %d dropped", table, result.kept, result.dropped)
    return result


def prune_bronze_history(spark: SparkSession, folder: str) -> DataFrame:
    """The bronze movies after dropping superseded rows older than 30 days."""
    run = new_run_dir(spark, "prune")
    lake = Lakehouse(spark, run, run_prefix(run))
    lake.adopt(BRONZE, "movies", f"{folder.rstrip('/')}/movie_records.parquet", S.MOVIE_BRONZE)
    prune_bronze(lake, "movies")
    return lake.read(BRONZE, "movies")


PRUNE_BRONZE_HISTORY_SQL = """
SELECT * EXCLUDE (newest, last) FROM (
  SELECT *, max(_ingest_ts) OVER () AS newest, max(_ingest_ts) OVER (PARTITION BY id) AS last FROM movie_records)
WHERE _ingest_ts >= newest - 2592000000000 OR _ingest_ts = last
"""


# -- column profiles --------------------------------------------------------------------

def _blank(f: T.StructField) -> Column:
    if isinstance(f.dataType, T.StringType):
        return ~F.col(f.name).rlike(r"(?U)[^\s\x1c-\x1f]")
    return F.size(f.name) == 0 if isinstance(f.dataType, T.ArrayType) else F.lit(False)


def column_profile(bronze: DataFrame, name: str) -> DataFrame:
    """Per load and column: rows, NULLs, blank values, and the share of NULLs in the load before.

    All counts of a table come from one scan and one aggregation per load; only their result, a row per
    load, is turned into rows per column.
    """
    fields = [f for f in bronze.schema.fields if f.name != S.INGEST_TS]
    counts = bronze.groupBy(S.INGEST_TS).agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col(f.name).isNull()).alias(f"null_{i}") for i, f in enumerate(fields)],
        *[F.count_if(F.coalesce(_blank(f), F.lit(False))).alias(f"blank_{i}") for i, f in enumerate(fields)])
    per_column = counts.select(S.INGEST_TS, "total", F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"null_{i}").alias("nulls"), F.col(f"blank_{i}").alias("blanks"))
        for i, f in enumerate(fields)])).alias("c"))
    loads = Window.partitionBy("c.column_name").orderBy(S.INGEST_TS)
    return per_column.select(
        F.lit(name).alias("table_name"), S.INGEST_TS, "c.column_name", F.col("total").alias("total_rows"),
        F.col("c.nulls").alias("null_rows"), F.col("c.blanks").alias("blank_rows"),
        F.lag(F.col("c.nulls") / F.col("total")).over(loads).alias("previous_null_rate"))


def bronze_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How well each load fills each column of both bronze tables, beside the load before."""
    return reduce(DataFrame.unionByName, [column_profile(read_input(spark, folder, t), t) for t in BRONZE_INPUTS.values()])


def _profile_sql(table: str, schema: T.StructType) -> str:
    def blank(f: T.StructField) -> str:
        if isinstance(f.dataType, T.StringType):
            return f"{f.name} IS NOT NULL AND trim({f.name}, E' \\t\\n\\r\\v\\f') = ''"
        return f"len({f.name}) = 0" if isinstance(f.dataType, T.ArrayType) else "false"

    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, _ingest_ts, '{f.name}' AS column_name, count(*) AS total_rows, "
        f"count(*) FILTER ({f.name} IS NULL) AS null_rows, count(*) FILTER ({blank(f)}) AS blank_rows FROM {table} GROUP BY _ingest_ts"
        for f in schema.fields)


BRONZE_COLUMN_PROFILE_SQL = f"""
SELECT *, lag(null_rows / total_rows) OVER (PARTITION BY table_name, column_name ORDER BY _ingest_ts) AS previous_null_rate
FROM ({_profile_sql("movie_records", S.MOVIE_DOC)} UNION ALL {_profile_sql("series_records", S.SERIES_DOC)})
"""
