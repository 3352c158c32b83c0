"""Session, input and scratch-folder helpers."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


#: Spark's setting that deletes the shuffle files of a query at its end.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(app: str = "reelhouse", master: str | None = None, partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on and the UI off."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    b = (
        b.config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
    )
    if partitions:
        b = b.config("spark.sql.shuffle.partitions", str(partitions))
    return b.getOrCreate()


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep checkpoints, table snapshots and stream progress there, so that an
    executor lost mid-run can be replaced without losing work. On a local master
    with no setting, a fresh temporary folder is configured; on a cluster the
    setting is required, because a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if d:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(d)
        return d.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    d = tempfile.mkdtemp(prefix="reelhouse-")
    sc.setCheckpointDir(d)
    return d


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder of its own for one run of a job, under the shared folder."""
    base = shared_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    d = f"{base}/reelhouse-runs/{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in d:
        os.makedirs(d, exist_ok=True)
    return d


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the storage that ``path`` names."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file on the storage that ``path`` names."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    out = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(p)
    out.write(bytearray(text.encode()))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """A small text file on the storage that ``path`` names, hidden ones included."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    stream = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def run_prefix(run_dir: str) -> str:
    """A catalog-name prefix unique to one run folder."""
    return "r" + run_dir.rstrip("/").rsplit("-", 1)[-1] + "_"


class IterationStore:
    """Materialise the state of an iterative job as Parquet in the shared folder.

    Reading the state back cuts the lineage (a lost executor recomputes one
    step, not the whole history) and resets the plan's size estimates, which
    would otherwise compound from step to step.
    Nothing needs a step's shuffle files once its table is written, so Spark
    deletes them then.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = new_run_dir(spark, label)
        self.step = 0

    def keep(self, df: DataFrame, **options: str) -> DataFrame:
        """Write ``df`` with the given options of the Parquet writer and read it back."""
        self.step += 1
        path = f"{self.root}/step-{self.step:05d}"
        before = self.spark.conf.get(SHUFFLE_CLEANUP)
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df.write.options(**options).parquet(path)
        finally:
            self.spark.conf.set(SHUFFLE_CLEANUP, before)
        return self.spark.read.parquet(path)


class FinishedSteps:
    """Named steps of a job in a folder: a step that an earlier run has finished is read, not computed again."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def keep(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        # Each attempt writes a folder of its own; only finished ones hold the marker.
        pattern = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}-*/_SUCCESS")
        done = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
        path = done[0].getPath().getParent().toString() if done else f"{self.folder}/{name}-{uuid.uuid4().hex[:12]}"
        if not done:
            compute().write.parquet(path)
        return self.spark.read.parquet(path)
