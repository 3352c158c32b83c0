"""Ingest jobs: archive to landing, landing checks, and landing to bronze.

All jobs read the landing lines as (path, line_no, value) and the archive as
(archive, member, content) rows, and write into a lakehouse folder of their own.
"""

from __future__ import annotations

import logging
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse import schemas as S
from reelhouse.sources import archive, landing
from reelhouse.functions.json_lines import line_problem
from reelhouse.sources.bronze import WRITE_MODES, LoadRejected, LoadResult, load_bronze
from reelhouse.sources.tables import BRONZE, Lakehouse, SchemaMismatch, widens
from reelhouse.session import new_run_dir, read_input, run_prefix

log = logging.getLogger(__name__)

INFER_ROWS = 10_000
BRONZE_TABLES = {"movies": "movies", "series": "series"}


def _lake(spark: SparkSession, label: str) -> Lakehouse:
    d = new_run_dir(spark, label)
    return Lakehouse(spark, d, run_prefix(d))


def _landing(spark: SparkSession, sf_dir: str, dataset: str) -> DataFrame:
    return read_input(spark, sf_dir, "landing_lines").where(F.col("path") == F.lit(landing.LANDING_PATHS[dataset]))


# -- checks -----------------------------------------------------------------------

def validate_landing_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines a load would not accept, with the first reason; also written to a quarantine table."""
    lake = _lake(spark, "validate-landing")
    bad = landing.rejected_lines(read_input(spark, sf_dir, "landing_lines"))
    lake.ensure_namespace(BRONZE)
    lake.rebuild(BRONZE, "landing_rejects", bad)
    return lake.read(BRONZE, "landing_rejects").select("path", "line_no", "reason")


def landing_unknown_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Top-level landing fields the bronze schemas don't know."""
    return landing.unknown_fields(read_input(spark, sf_dir, "landing_lines"))


def infer_landing_schema(spark: SparkSession, sf_dir: str, infer_rows: int = INFER_ROWS) -> DataFrame:
    """The schema inferred from each dataset's first ``infer_rows`` lines, one row per top-level field."""
    run = new_run_dir(spark, "infer-schema")
    rows = []
    for dataset, path in landing.LANDING_PATHS.items():
        lines = _landing(spark, sf_dir, dataset)
        schema = landing.infer_schema(spark, lines, infer_rows, f"{run}/{dataset}-prefix")
        used = landing.first_lines(lines, infer_rows).count()
        rows += landing.schema_rows(path, schema, used)
    return spark.createDataFrame(
        rows, "path string, position int, field string, data_type string, lines_used bigint"
    )


# -- loads --------------------------------------------------------------------------

def _load(spark: SparkSession, sf_dir: str, dataset: str, label: str, **kw) -> DataFrame:
    lake = _lake(spark, label)
    load_bronze(lake, _landing(spark, sf_dir, dataset), BRONZE_TABLES[dataset], S.DOC_SCHEMAS[dataset], **kw)
    return lake.read(BRONZE, BRONZE_TABLES[dataset])


def load_bronze_movies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Movies landing to bronze, quarantining bad lines, one stamp per load."""
    return _load(spark, sf_dir, "movies", "load-movies")


def load_bronze_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Series landing to bronze, quarantining bad lines, one stamp per load."""
    return _load(spark, sf_dir, "series", "load-series")


def load_all_or_valid(lake: Lakehouse, lines: DataFrame, table: str, schema: T.StructType) -> LoadResult:
    """Load all lines, or else only the valid ones. The first load then fails as a whole, which is logged."""
    try:
        return load_bronze(lake, lines, table, schema, strict=True)
    except LoadRejected as failure:
        log.warning("load of %s failed, nothing was written: %s", table, failure)
    valid = lines.where(line_problem(schema)(F.col("value")).isNull())
    return load_bronze(lake, valid, table, schema, strict=True)


def load_bronze_strict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Movies landing to bronze where any bad line fails the whole load; it is then loaded again without those lines."""
    lake, lines = _lake(spark, "load-strict"), _landing(spark, sf_dir, "movies")
    load_all_or_valid(lake, lines, "movies", S.MOVIE_DOC)
    return lake.read(BRONZE, "movies")


def reload_bronze_overwrite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reload bronze movies in overwrite mode over the existing bronze rows."""
    lake = _lake(spark, "reload-overwrite")
    lake.declare(BRONZE, "movies", S.MOVIE_BRONZE)
    lake.append(BRONZE, "movies", read_input(spark, sf_dir, "movie_records"))
    load_bronze(lake, _landing(spark, sf_dir, "movies"), "movies", S.MOVIE_DOC, write_mode="overwrite")
    return lake.read(BRONZE, "movies")


def load_inferred(lake: Lakehouse, lines: DataFrame, table: str, infer_rows: int = INFER_ROWS,
                  stamp: int | None = None, write_mode: str = "append") -> DataFrame:
    """Load lines with a schema inferred from their first ``infer_rows`` lines.

    Later lines with other fields, or with values of another type, go to the
    table's quarantine. Prefer the declared schemas for the catalogue datasets.
    """
    schema = landing.infer_schema(lake.spark, lines, infer_rows, f"{lake.root}/_prefix-{table}-{uuid.uuid4().hex[:12]}")
    load_bronze(lake, lines, table, schema, write_mode=write_mode, stamp=stamp, closed=True)
    return lake.read(BRONZE, table)


def load_undeclared(lake: Lakehouse, filepath: str, table: str, write_mode: str = "append", stamp: int | None = None) -> LoadResult:
    """Load an NDJSON file or folder into ``bronze.<table>`` without a declared schema.

    The first load creates the table with the schema of the whole file. Later ones keep the stored definition:
    a file whose values don't fit it, or that fills fields the table lacks, raises SchemaMismatch and writes
    nothing. Lines that mix types within a field go to the table's quarantine.
    """
    if write_mode not in WRITE_MODES:
        raise ValueError(f"write_mode must be one of {WRITE_MODES}, not {write_mode!r}")
    if lake.attach(BRONZE, table):
        schema = T.StructType([f for f in lake.schema(BRONZE, table).fields if f.name != S.INGEST_TS])
        found = landing.infer_whole_schema(lake.spark, filepath, filled_only=True)
        if not widens(found, schema):
            raise SchemaMismatch(f"{filepath} holds {found.simpleString()}, {table} {schema.simpleString()}")
    else:
        schema = landing.infer_whole_schema(lake.spark, filepath)
    result = load_bronze(lake, landing.landing_lines(lake.spark, filepath), table, schema, write_mode, stamp)
    log.info("loaded %d lines of %s into %s (%s)", result.rows, filepath, result.table, write_mode)
    return result


def load_widened(lake: Lakehouse, lines: DataFrame, table: str, schema: T.StructType, stamp: int | None = None) -> LoadResult:
    """Append lines after the source gained fields: the stored table first takes the wider ``schema``, older rows have NULL there."""
    lake.widen(BRONZE, table, T.StructType([*schema.fields, T.StructField(S.INGEST_TS, T.LongType())]))
    return load_bronze(lake, lines, table, schema, stamp=stamp)


def load_bronze_inferred(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Movies landing to bronze with a schema inferred from the first 10,000 lines."""
    lake = _lake(spark, "load-inferred")
    return load_inferred(lake, _landing(spark, sf_dir, "movies"), "movies")


# -- archive --------------------------------------------------------------------------

def compact_archive(members: DataFrame, root: str | None) -> DataFrame:
    """Compact both datasets' documents; when ``root`` is given, publish the landing files.

    The compacted rows are materialised first (memory and local disk), so an
    unparsable member fails the job before either landing file is written.
    """
    rows = archive.compact_members(members, "movies").unionByName(archive.compact_members(members, "series"))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    rows.count()
    if root is not None:
        for dataset in archive.DATASETS:
            archive.write_landing(rows.where(F.col("dataset") == F.lit(dataset)), root, dataset)
    return rows


def compact_archive_to_landing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The archive's JSON documents as one compact landing line per JSON value."""
    return compact_archive(read_input(spark, sf_dir, "archive_members"), new_run_dir(spark, "compact"))


def scan_archive_movies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Movie documents directly in the archive's movie folder, read as typed rows."""
    values = archive.compact_members(read_input(spark, sf_dir, "archive_members"), "movies")
    problem = line_problem(S.MOVIE_DOC)(F.col("value"))
    checked = values.withColumn("_problem", problem)
    guarded = checked.withColumn(
        "value",
        F.when(F.col("_problem").isNull(), F.col("value")).otherwise(
            F.raise_error(F.concat(F.lit("document does not fit the movie schema: "), F.col("member")))
        ),
    )
    doc = F.from_json(F.col("value"), S.MOVIE_DOC, landing.READ_ALL)
    return guarded.select("member", "seq", doc.alias("d")).select(
        "member", "seq", F.col("d.id").alias("id"), F.col("d.title").alias("title"),
        F.col("d.release_date").alias("release_date"), F.size(F.col("d.genres")).alias("genre_count"),
    ).withColumn("genre_count", F.when(F.col("genre_count") < 0, None).otherwise(F.col("genre_count")))


def ingest(lake: Lakehouse, members: DataFrame) -> list[tuple[str, int, int]]:
    """Archive to landing to bronze, movies first; the first failure stops the job."""
    out = []
    for dataset in archive.DATASETS:
        rows = archive.compact_members(members, dataset).persist(StorageLevel.MEMORY_AND_DISK)
        rows.count()
        archive.write_landing(rows, lake.root, dataset)
        rows.unpersist()
        lines = archive.read_landing(lake.spark, lake.root, dataset)
        result = load_bronze(lake, lines, BRONZE_TABLES[dataset], S.DOC_SCHEMAS[dataset], strict=True)
        out.append((dataset, result.rows, result.stamp))
    return out


def ingest_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run archive to landing to bronze for both datasets and report rows loaded."""
    lake = _lake(spark, "ingest-archive")
    counts = ingest(lake, read_input(spark, sf_dir, "archive_members"))
    return spark.createDataFrame(counts, "dataset string, rows_loaded bigint, ingest_ts bigint")
