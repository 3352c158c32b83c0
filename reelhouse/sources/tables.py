"""Catalogue tables on Parquet with atomic replacement.

A table lives in ``<root>/<layer>/<table>/`` as a series of snapshot folders
``v<epoch micros>-<suffix>``. Appends add files to the current snapshot; a
replacement writes a complete new snapshot and only then points the catalog
at it (``ALTER TABLE ... SET LOCATION``), so a failed or stopped write leaves
the previous version readable. A snapshot counts as complete once Spark has
written its ``_SUCCESS`` marker; ``attach`` uses that to re-register tables in
a fresh session, whose catalog may be in memory.

Layers are catalog namespaces (``bronze``, ``silver``, ``gold``), optionally
prefixed so that several independent lakehouses can share one session.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelhouse.session import path_exists, read_text, write_text

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"
#: Holds the columns of a widened table, in the folder of its files.
WIDENED = "_widened.json"


class SchemaMismatch(ValueError):
    """A batch does not fit the declared columns of the table it is written to."""


def widens(src: T.DataType, dst: T.DataType) -> bool:
    """Whether every value of type ``src`` has its like in ``dst``; a struct may lack fields."""
    if src == dst or isinstance(src, T.NullType):
        return True
    ints = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    if isinstance(dst, T.LongType) and isinstance(src, ints):
        return True
    if isinstance(dst, T.DoubleType) and isinstance(src, (*ints, T.FloatType)):
        return True
    if isinstance(dst, T.StructType) and isinstance(src, T.StructType):
        names = {f.name: f.dataType for f in src.fields}
        if set(names) - {f.name for f in dst.fields}:
            return False
        return all(f.name not in names or widens(names[f.name], f.dataType) for f in dst.fields)
    if isinstance(dst, T.ArrayType) and isinstance(src, T.ArrayType):
        return widens(src.elementType, dst.elementType)
    return False


def extends(old: T.DataType, new: T.DataType) -> bool:
    """Whether ``new`` is ``old`` with further fields at most, at any depth."""
    if isinstance(old, T.StructType) and isinstance(new, T.StructType):
        types = {f.name: f.dataType for f in new.fields}
        return all(f.name in types and extends(f.dataType, types[f.name]) for f in old.fields)
    if isinstance(old, T.ArrayType) and isinstance(new, T.ArrayType):
        return extends(old.elementType, new.elementType)
    return old == new


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``df`` in the declared column order, checking every type first.

    Columns match by name. Extra columns, missing columns and narrowing casts
    (a double into a bigint, a string into a number) are rejected instead of
    being silently converted.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    extra = sorted(set(have) - {f.name for f in schema.fields})
    if extra:
        raise SchemaMismatch(f"columns not in the table: {extra}")
    missing = [f.name for f in schema.fields if f.name not in have]
    if missing:
        raise SchemaMismatch(f"columns missing from the batch: {missing}")
    bad = [
        f"{f.name}: {have[f.name].simpleString()} -> {f.dataType.simpleString()}"
        for f in schema.fields
        if not widens(have[f.name], f.dataType)
    ]
    if bad:
        raise SchemaMismatch("incompatible column types: " + "; ".join(bad))
    return df.select(*[df[f"`{f.name}`"].cast(f.dataType).alias(f.name) for f in schema.fields])


def _same_columns(a: T.StructType, b: T.StructType) -> bool:
    """Same column names and types, in order (nullability aside)."""
    return [(f.name, f.dataType.simpleString()) for f in a.fields] == [(f.name, f.dataType.simpleString()) for f in b.fields]


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class Lakehouse:
    """Bronze, silver and gold tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix

    # names and places -------------------------------------------------
    def namespace(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def name(self, layer: str, table: str) -> str:
        return f"`{self.namespace(layer)}`.`{table}`"

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def _new_snapshot(self, layer: str, table: str, tag: str = "") -> str:
        suffix = f"-{tag}" if tag else ""
        return f"{self.path(layer, table)}/v{time.time_ns() // 1000:020d}-{uuid.uuid4().hex[:8]}{suffix}"

    def snapshot_tag(self, layer: str, table: str) -> str:
        """The tag of the current snapshot ('' when untagged)."""
        name = self.location(layer, table).rstrip("/").rsplit("/", 1)[-1]
        parts = name.split("-", 2)
        return parts[2] if len(parts) == 3 else ""

    # Hadoop file system access through Spark's JVM, so the same code works on
    # any Hadoop-compatible store.
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(conf), p

    def complete_snapshots(self, layer: str, table: str) -> list[str]:
        """Snapshot folders holding a _SUCCESS marker, oldest first."""
        fs, p = self._fs(self.path(layer, table))
        if not fs.exists(p):
            return []
        jvm = self.spark.sparkContext._jvm
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith("v"):
                if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                    out.append(st.getPath().toString())
        return sorted(out, key=lambda s: s.rsplit("/", 1)[-1])

    def stored_tables(self, layer: str) -> list[str]:
        """Names of the tables that have a folder in the layer, whichever session made them."""
        fs, p = self._fs(f"{self.root}/{layer}")
        return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()) if fs.exists(p) else []

    # catalog -----------------------------------------------------------
    def ensure_namespace(self, layer: str) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.namespace(layer)}` LOCATION '{self.root}/{layer}'"
        )

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.namespace(layer)}.{table}")

    def location(self, layer: str, table: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(layer, table)}").collect()
        for r in rows:
            if r[0] == "Location":
                return r[1]
        raise KeyError(f"no location for {layer}.{table}")

    def attach(self, layer: str, table: str) -> bool:
        """Register a table left by an earlier session at its newest complete snapshot."""
        if self.exists(layer, table):
            return True
        snaps = self.complete_snapshots(layer, table)
        if not snaps:
            return False
        self.ensure_namespace(layer)
        widened = f"{snaps[-1]}/{WIDENED}"
        columns = f"({_ddl(T.StructType.fromJson(json.loads(read_text(self.spark, widened))))}) " if path_exists(self.spark, widened) else ""
        self.spark.sql(f"CREATE TABLE {self.name(layer, table)} {columns}USING parquet LOCATION '{snaps[-1]}'")
        return True

    def attach_all(self) -> None:
        """Register every stored table of every layer, as a later session needs them."""
        for layer in (BRONZE, SILVER, GOLD):
            for table in self.stored_tables(layer):
                self.attach(layer, table)

    def declare(self, layer: str, table: str, schema: T.StructType) -> None:
        """Create the table with its declared columns unless it already exists."""
        if self.attach(layer, table):
            return
        self.ensure_namespace(layer)
        snap = self._new_snapshot(layer, table)
        fs, p = self._fs(snap)
        fs.mkdirs(p)
        self.spark.sql(f"CREATE TABLE {self.name(layer, table)} ({_ddl(schema)}) USING parquet LOCATION '{snap}'")

    def adopt(self, layer: str, table: str, path: str, schema: T.StructType) -> bool:
        """Use existing Parquet data at ``path`` as the table's current version, without copying.

        Only for tables that are replaced as a whole (never appended to), since
        the data at ``path`` is never written. Falls back to a copy when the
        stored columns differ from ``schema``; returns True when adopted.
        """
        found = self.spark.read.parquet(path).schema
        if [(f.name, f.dataType) for f in found.fields] != [(f.name, f.dataType) for f in schema.fields]:
            self.declare(layer, table, schema)
            self.replace(layer, table, self.spark.read.parquet(path))
            return False
        self.ensure_namespace(layer)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(layer, table)}")
        self.spark.sql(f"CREATE TABLE {self.name(layer, table)} ({_ddl(schema)}) USING parquet LOCATION '{path}'")
        return True

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.name(layer, table))

    def schema(self, layer: str, table: str) -> T.StructType:
        return self.read(layer, table).schema

    def widen(self, layer: str, table: str, schema: T.StructType) -> None:
        """Give a stored table the further columns and nested fields of ``schema``, NULL in all rows so far.

        No data is rewritten: files without a field read as NULL. The new columns are noted beside them for later
        sessions. A schema that drops a column or changes its type raises SchemaMismatch and changes nothing.
        """
        stored = self.schema(layer, table)
        if not extends(stored, schema):
            raise SchemaMismatch(f"{schema.simpleString()} is no wider form of {stored.simpleString()}")
        location = self.location(layer, table)
        write_text(self.spark, f"{location}/{WIDENED}", schema.json())
        self.spark.sql(f"DROP TABLE {self.name(layer, table)}")
        self.spark.sql(f"CREATE TABLE {self.name(layer, table)} ({_ddl(schema)}) USING parquet LOCATION '{location}'")

    # writes ------------------------------------------------------------
    def append(self, layer: str, table: str, df: DataFrame) -> None:
        """Add rows; the table's columns and types never change."""
        batch = conform(df, self.schema(layer, table))
        batch.write.insertInto(self.name(layer, table), overwrite=False)

    def replace(self, layer: str, table: str, df: DataFrame, tag: str = "") -> str:
        """Replace all rows, keeping the table definition; atomic at the catalog switch.

        ``tag`` is kept in the snapshot's folder name, so a writer can record
        which input the snapshot includes (a stream's batch id, for example).
        """
        batch = conform(df, self.schema(layer, table))
        snap = self._new_snapshot(layer, table, tag)
        batch.write.parquet(snap)
        self.spark.sql(f"ALTER TABLE {self.name(layer, table)} SET LOCATION '{snap}'")
        self.spark.sql(f"REFRESH TABLE {self.name(layer, table)}")
        return snap

    def rebuild(self, layer: str, table: str, df: DataFrame) -> str:
        """Replace a table whose schema follows the query (gold tables).

        The new rows are written first. With an unchanged schema the catalog
        switches location atomically; a changed schema re-creates the entry.
        """
        self.ensure_namespace(layer)
        snap = self._new_snapshot(layer, table)
        df.write.parquet(snap)
        if self.exists(layer, table) and _same_columns(self.read(layer, table).schema, df.schema):
            self.spark.sql(f"ALTER TABLE {self.name(layer, table)} SET LOCATION '{snap}'")
            self.spark.sql(f"REFRESH TABLE {self.name(layer, table)}")
            return snap
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(layer, table)}")
        self.spark.sql(f"CREATE TABLE {self.name(layer, table)} USING parquet LOCATION '{snap}'")
        return snap
