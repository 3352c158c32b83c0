"""Parquet tables split by the hash of a key, where a change reads and writes only the parts it touches.

Each change writes one folder with new versions of its parts. It counts once
Spark has marked it complete, for all its parts at once, and the newest
complete version of each part is the table. A failed change leaves no trace
for readers, and earlier versions stay.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PART = "_part"


class KeyedParts:
    """A table under ``path`` in ``parts`` parts by the hash of ``key``; rows may be added and changed, but no part emptied.

    One writer at a time. Tables with the same number of parts and keys of one type split alike.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str, parts: int = 32):
        self.spark, self.path, self.schema, self.key, self.parts = spark, path.rstrip("/"), schema, key, parts

    def part(self) -> Column:
        """The part that a row belongs to."""
        return F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int")

    def _found(self, pattern: str) -> list[str]:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{pattern}")
        found = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
        return sorted(f.getPath().toString() for f in found or [])

    def versions(self) -> dict[int, list[str]]:
        """Folders of each part, oldest first."""
        complete = {f.rsplit("/", 1)[0] for f in self._found("change-*/_SUCCESS")}
        out: dict[int, list[str]] = {}
        for folder in self._found(f"change-*/{PART}=*"):
            change, part = folder.rsplit("/", 1)
            if change in complete:
                out.setdefault(int(part.split("=")[1]), []).append(folder)
        return out

    def read(self, parts: Collection[int] | None = None, first: bool = False) -> DataFrame:
        """All rows, or those of some parts; with ``first``, as the table's first change left them."""
        start = next(iter(self._found("change-*/_SUCCESS")), "").rsplit("/", 1)[0]
        folders = [v[0] if first else v[-1] for part, v in self.versions().items()
                   if (parts is None or part in parts) and (not first or v[0].startswith(start))]
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def touched(self, rows: DataFrame) -> list[int]:
        """Parts that the keys of ``rows`` belong to."""
        return sorted(r[0] for r in rows.select(self.part()).distinct().collect())

    def replace(self, rows: DataFrame) -> list[int]:
        """Write new versions of the parts that ``rows`` belong to; ``rows`` must hold those parts whole."""
        earlier = [int(re.search(r"change-(\d+)-[^/]*/_SUCCESS$", f)[1]) for f in self._found("change-*/_SUCCESS")]
        change = f"change-{max(earlier, default=0) + 1:010d}-{uuid.uuid4().hex[:8]}"
        (rows.select(*self.schema.fieldNames(), self.part().alias(PART)).hint("rebalance", PART)
         .write.partitionBy(PART).parquet(f"{self.path}/{change}"))
        return sorted(int(f.rsplit("=", 1)[1]) for f in self._found(f"{change}/{PART}=*"))

    def fold(self, rows: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> list[int]:
        """Let ``combine`` merge stored rows and ``rows`` in the parts these touch; returns those parts.

        If combining rows once more changes nothing, a fold may safely be repeated.
        """
        rows = rows.select(*self.schema.fieldNames())
        if self.versions():
            rows = self.read(self.touched(rows)).unionByName(rows)
        return self.replace(combine(rows))
