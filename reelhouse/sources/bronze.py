"""Loading landing NDJSON into stamped bronze tables.

One load reads the landing lines of one dataset, checks every line against
the declared document schema, and appends the accepted rows under a single
stamp read once from the clock. Rejected lines go to a quarantine table with
their path, line number and reason (or, in strict mode, stop the load). The
checked lines are kept (memory and local disk) and counted before anything is
written, so the Python check runs once per line and validation cannot fail
half-way through a write; the reported count is observed during the write
itself instead of by a second scan.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse import schemas as S
from reelhouse.functions.json_lines import line_problem, trimmed
from reelhouse.sources.landing import parse_accepted
from reelhouse.sources.tables import BRONZE, Lakehouse, conform

WRITE_MODES = ("append", "overwrite")


class LoadRejected(ValueError):
    """A strict load met a line it cannot accept; nothing was written."""


@dataclass
class LoadResult:
    table: str
    rows: int
    rejected: int
    stamp: int


def clock_stamp() -> int:
    """The current time as epoch microseconds, read once per load."""
    return time.time_ns() // 1000


def load_bronze(
    lake: Lakehouse,
    lines: DataFrame,
    table_name: str,
    schema: T.StructType,
    write_mode: str = "append",
    stamp: int | None = None,
    strict: bool = False,
    closed: bool = False,
) -> LoadResult:
    """Load landing lines (path, line_no, value) into ``bronze.<table_name>``.

    Blank lines are skipped. With ``strict`` any rejected line fails the load
    before anything is written; otherwise rejected lines are appended to
    ``bronze.<table_name>_quarantine``. ``write_mode`` is ``append`` or
    ``overwrite`` (all rows replaced, the table definition kept). ``closed``
    rejects lines with fields that ``schema`` lacks instead of ignoring those.
    """
    if write_mode not in WRITE_MODES:
        raise ValueError(f"write_mode must be one of {WRITE_MODES}, not {write_mode!r}")
    stamp = clock_stamp() if stamp is None else int(stamp)
    extra = F.array_except(F.json_object_keys(trimmed("value")), F.array(*[F.lit(f) for f in schema.fieldNames()]))
    unknown = F.when(F.lit(closed) & (F.size(extra) > 0), "unknown_field")
    checked = (
        lines.where(trimmed("value") != F.lit(""))
        .withColumn("reason", F.coalesce(line_problem(schema)(F.col("value")), unknown))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    bad = checked.where(F.col("reason").isNotNull())
    rejected = bad.count()
    if strict and rejected:
        first = bad.orderBy("path", "line_no").first()
        checked.unpersist()
        raise LoadRejected(f"{rejected} lines rejected; first: {first['path']}:{first['line_no']} ({first['reason']})")
    bronze_schema = T.StructType([*schema.fields, T.StructField(S.INGEST_TS, T.LongType())])
    lake.declare(BRONZE, table_name, bronze_schema)
    # Check the batch against the stored definition before writing anything.
    rows = conform(parse_accepted(checked.where(F.col("reason").isNull()), schema, stamp),
                   lake.schema(BRONZE, table_name))
    if not strict:
        lake.declare(BRONZE, f"{table_name}_quarantine", S.QUARANTINE)
        if rejected:
            lake.append(BRONZE, f"{table_name}_quarantine", bad.select(
                "path", "line_no", "reason", "value", F.lit(stamp).cast("bigint").alias(S.INGEST_TS)))
    seen = Observation(f"load_{table_name}_{stamp}")
    rows = rows.observe(seen, F.count(F.lit(1)).alias("rows"))
    if write_mode == "append":
        lake.append(BRONZE, table_name, rows)
    else:
        lake.replace(BRONZE, table_name, rows)
    checked.unpersist()
    return LoadResult(lake.name(BRONZE, table_name), int(seen.get["rows"]), rejected, stamp)
