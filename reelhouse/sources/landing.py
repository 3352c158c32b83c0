"""Landing NDJSON: validation, schema drift checks and schema inference.

Landing lines arrive as (path, line_no, value). A line is accepted when,
trimmed, it is exactly one JSON object whose fields named like bronze columns
hold values of the column's type (NULL fits anything, a bigint needs a whole
number literal); unknown fields are ignored and missing fields read as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse import schemas as S
from reelhouse.functions.json_lines import BLANK, line_problem, trimmed

LANDING_PATHS = {"movies": "landing/movies.ndjson", "series": "landing/series.ndjson"}
PATH_DATASET = {v: k for k, v in LANDING_PATHS.items()}
#: Read every checked line: unknown fields may be nested more deeply, and numbers be longer, than Spark allows by default.
READ_ALL = {"mode": "FAILFAST", "maxNestingDepth": "1000000", "maxNumLen": "1000000"}


def with_problems(lines: DataFrame) -> DataFrame:
    """Add ``reason`` (NULL when accepted), checking each line against its dataset's schema.

    Lines of other paths belong to no dataset and are left out.
    """
    parts = [
        lines.where(F.col("path") == F.lit(path)).withColumn(
            "reason", line_problem(S.DOC_SCHEMAS[dataset])(F.col("value"))
        )
        for dataset, path in LANDING_PATHS.items()
    ]
    return parts[0].unionByName(parts[1])


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines a load would not accept: path, line_no, reason and the text itself."""
    return with_problems(lines).where(F.col("reason").isNotNull()).select("path", "line_no", "reason", "value")


def unknown_fields(lines: DataFrame) -> DataFrame:
    """Top-level fields of single-object lines that the dataset's bronze schema lacks."""
    checked = with_problems(lines).where(
        F.col("reason").isNull() | (F.col("reason") == F.lit("type_mismatch"))
    )
    keys = checked.select(
        "path", "line_no", F.explode(F.array_distinct(F.json_object_keys(trimmed("value")))).alias("field")
    )
    known = F.when(
        F.col("path") == F.lit(LANDING_PATHS["movies"]), F.lit(S.MOVIE_DOC.fieldNames())
    ).otherwise(F.lit(S.SERIES_DOC.fieldNames()))
    return (
        keys.where(~F.array_contains(known, F.col("field")))
        .groupBy("path", "field")
        .agg(F.count(F.lit(1)).alias("lines"), F.min("line_no").alias("first_line"))
    )


def stamp_ingest(df: DataFrame, stamp: int) -> DataFrame:
    """Add ``_ingest_ts`` as the last column: one constant stamp for the whole load."""
    return df.withColumn(S.INGEST_TS, F.lit(int(stamp)).cast("bigint"))


def scan_ndjson(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """NDJSON files read into ``schema`` by field name; a malformed line fails the read."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def parse_accepted(lines: DataFrame, schema: T.StructType, stamp: int) -> DataFrame:
    """Accepted lines read by field name into ``schema`` plus ``_ingest_ts``."""
    doc = F.from_json(trimmed("value"), schema, READ_ALL)
    parsed = lines.select(doc.alias("_doc")).select(*[F.col("_doc").getField(f.name).alias(f.name) for f in schema.fields])
    return stamp_ingest(parsed, stamp)


def first_lines(lines: DataFrame, n: int) -> DataFrame:
    """The first ``n`` non-blank lines in line order (a top-n, not a sort of everything)."""
    return lines.where(trimmed("value") != F.lit("")).orderBy("line_no").limit(n)


def storable(dt: T.DataType) -> T.DataType:
    """An inferred type as bronze tables hold it: whole numbers beyond 64 bits, which Spark infers as decimals, become double."""
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, storable(f.dataType)) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(storable(dt.elementType))
    return T.DoubleType() if isinstance(dt, T.DecimalType) else dt


def infer_schema(spark: SparkSession, lines: DataFrame, n: int, scratch: str) -> T.StructType:
    """Infer a nested schema from the first ``n`` lines, as a prefix-based loader would.

    Only that prefix is written to ``scratch`` and read back by Spark's JSON
    inference, so fields first seen later are absent from the result.
    """
    first_lines(lines, n).select("value").write.text(scratch)
    return storable(spark.read.option("mode", "DROPMALFORMED").json(scratch).schema)


def landing_lines(spark: SparkSession, filepath: str) -> DataFrame:
    """An NDJSON file or folder as (path, line_no, value) rows; line numbers follow file order, with gaps."""
    return spark.read.text(filepath).select(
        F.lit(filepath).alias("path"), F.monotonically_increasing_id().alias("line_no"), "value"
    )


def infer_whole_schema(spark: SparkSession, filepath: str, filled_only: bool = False) -> T.StructType:
    """The schema of all lines of an NDJSON file or folder, inferred in parallel.

    Whole numbers are bigint and text is string. A field without any value is string too, or left out with ``filled_only``.
    """
    reader = spark.read.option("mode", "DROPMALFORMED").option("dropFieldIfAllNull", str(filled_only).lower())
    return storable(reader.json(filepath).schema)


def schema_rows(path: str, schema: T.StructType, lines_used: int) -> list[tuple]:
    return [(path, i + 1, f.name, f.dataType.simpleString(), lines_used) for i, f in enumerate(schema.fields)]


__all__ = [
    "BLANK", "LANDING_PATHS", "PATH_DATASET", "first_lines", "infer_schema", "infer_whole_schema", "landing_lines", "parse_accepted",
    "READ_ALL", "rejected_lines", "scan_ndjson", "schema_rows", "stamp_ingest", "storable", "unknown_fields", "with_problems",
]
