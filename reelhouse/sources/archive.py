"""The export archive: ZIP expansion, member selection and landing compaction.

Documents sit in the archive at ``<dataset>/<dataset>/<name>.json``. Only
members exactly at that depth with a lower-case ``.json`` extension belong to
a dataset; subfolders, other extensions, notes and directories are ignored.
Each selected member may hold several concatenated JSON values; each value
becomes one compact landing line, keeping every field and every NULL.
"""

from __future__ import annotations

import time
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions.json_lines import json_documents, json_values
from reelhouse.session import path_exists

DATASETS = ("movies", "series")
MEMBER_PATTERN = r"^{d}/{d}/[^/]+\.json$"

ENTRY_SCHEMA = "zip_path string, member string, size_bytes bigint"
FILE_SCHEMA = "archive string, member string, content string, size_bytes bigint"


def member_filter(dataset: str):
    return F.col("member").rlike(MEMBER_PATTERN.format(d=dataset)) & F.col("content").isNotNull()


def select_members(members: DataFrame, dataset: str) -> DataFrame:
    """Members of one dataset: exactly ``dataset/dataset/NAME.json``."""
    return members.where(member_filter(dataset))


def compact_members(members: DataFrame, dataset: str) -> DataFrame:
    """(dataset, member, seq, value): every JSON value of every selected member, in order."""
    split = json_values("member")
    chosen = select_members(members, dataset).select("member", split(F.col("content")).alias("_values"))
    return chosen.select(
        F.lit(dataset).alias("dataset"), "member", F.posexplode("_values").alias("_pos", "value")
    ).select("dataset", "member", (F.col("_pos") + 1).cast("bigint").alias("seq"), "value")


def checked_members(members: DataFrame, dataset: str, schema: T.StructType) -> DataFrame:
    """What compact_members gives, but a member that isn't one or more documents fitting ``schema`` stops the query."""
    documents = json_documents(schema)(F.col("content"))
    failure = F.raise_error(F.concat(F.lit("not documents of the declared schema: "), "member")).cast("array<string>")
    chosen = select_members(members, dataset).select("member", documents.alias("docs")).select(
        "member", F.posexplode(F.coalesce("docs", failure)).alias("at", "value"))
    return chosen.select(F.lit(dataset).alias("dataset"), "member", (F.col("at") + 1).cast("bigint").alias("seq"), "value")


# -- landing files ------------------------------------------------------------------

def landing_path(root: str, dataset: str) -> str:
    return f"{root.rstrip('/')}/landing/{dataset}.ndjson"


def write_landing(lines: DataFrame, root: str, dataset: str) -> str:
    """Publish NDJSON lines as ``landing/<dataset>.ndjson``, a folder that any text reader takes.

    Lines are written in (member, seq) order beside the target and moved there
    once complete, so a failed write replaces nothing. What was there is kept
    under a hidden name.
    """
    spark, target = lines.sparkSession, landing_path(root, dataset)
    folder, name = target.rsplit("/", 1)
    version = f"{time.time_ns() // 1000:020d}-{uuid.uuid4().hex[:8]}"
    lines.repartitionByRange("member", "seq").sortWithinPartitions("member", "seq").select("value").write.text(f"{folder}/.new-{version}")
    to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = to_path(target).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(to_path(target)):
        fs.rename(to_path(target), to_path(f"{folder}/.{name}-until-{version}"))
    if not fs.rename(to_path(f"{folder}/.new-{version}"), to_path(target)):
        raise OSError(f"could not publish {target}")
    return target


def read_landing(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    """The landing lines as (path, line_no, value); line numbers keep file order, with gaps."""
    if not path_exists(spark, landing_path(root, dataset)):
        return spark.createDataFrame([], "path string, line_no bigint, value string")
    return spark.read.text(landing_path(root, dataset)).select(
        F.lit(f"landing/{dataset}.ndjson").alias("path"),
        F.monotonically_increasing_id().alias("line_no"),
        "value",
    )


# -- ZIP archives ---------------------------------------------------------------------

def _make_lister():
    import zipfile

    from pyarrow import fs as pafs

    def entries(batches):
        for pdf in batches:
            rows = []
            for raw in pdf["path"]:
                filesystem, inner = pafs.FileSystem.from_uri(raw)
                with filesystem.open_input_file(inner) as f, zipfile.ZipFile(f) as z:
                    for info in z.infolist():
                        if not info.is_dir():
                            rows.append((raw, info.filename, info.file_size))
            yield pd.DataFrame(rows, columns=["zip_path", "member", "size_bytes"])

    return entries


def _make_reader():
    import posixpath
    import zipfile

    from pyarrow import fs as pafs

    def read(batches):
        for pdf in batches:
            rows = []
            for zip_path, group in pdf.groupby("zip_path", sort=False):
                filesystem, inner = pafs.FileSystem.from_uri(zip_path)
                with filesystem.open_input_file(inner) as f, zipfile.ZipFile(f) as z:
                    for member, size in zip(group["member"], group["size_bytes"]):
                        data = z.read(member)
                        rows.append((posixpath.basename(zip_path), member, data.decode("utf-8"), int(size)))
            yield pd.DataFrame(rows, columns=["archive", "member", "content", "size_bytes"])

    return read


def expand_archives(spark: SparkSession, location: str, partitions: int | None = None) -> DataFrame:
    """One row per file entry of every ``*.zip`` under ``location``.

    Two passes keep any one archive from landing in a single task: the first
    lists each archive's central directory (only metadata), the entries are
    spread over tasks, and each task opens the archives it needs and reads
    just its own entries. Directory entries are skipped.
    """
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(location)
        # pyarrow wants file:///x where Hadoop writes file:/x.
        .select(F.regexp_replace("path", "^file:/(?!/)", "file:///").alias("path"))
    )
    entries = files.mapInPandas(_make_lister(), ENTRY_SCHEMA)
    return entries.repartition(n, "zip_path", "member").mapInPandas(_make_reader(), FILE_SCHEMA)


def _make_folder_lister(glob: str):
    from fnmatch import fnmatchcase

    from pyarrow import fs as pafs

    def files(batches):
        for pdf in batches:
            for folder in pdf["folder"]:
                filesystem, inner = pafs.FileSystem.from_uri(folder)
                found = filesystem.get_file_info(pafs.FileSelector(inner))
                yield pd.DataFrame({
                    "folder": folder,
                    "member": [f.path for f in found if f.is_file and fnmatchcase(f.base_name, glob)],
                })

    return files


def _read_files(batches):
    from pyarrow import fs as pafs

    for pdf in batches:
        for folder, member in zip(pdf["folder"], pdf["member"]):
            filesystem, _ = pafs.FileSystem.from_uri(folder)
            with filesystem.open_input_stream(member, compression=None) as f:
                yield pd.DataFrame({"member": [member], "content": [f.read().decode("utf-8")]})


def scan_json_files(spark: SparkSession, folder: str, glob: str = "*.json") -> DataFrame:
    """(member, content) of the files matching ``glob`` directly in ``folder`` (subfolders are not read).

    Each file is one row of whole text, ready for compact_members-style
    splitting with reelhouse.functions.json_lines.json_values. Names with a
    leading underscore count too, which Spark's own readers hide: one task
    lists the names, then the files are read in parallel.
    """
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = spark.createDataFrame([(folder,)], "folder string").mapInPandas(_make_folder_lister(glob), "folder string, member string")
    return names.repartition(n, "member").mapInPandas(_read_files, "member string, content string")
