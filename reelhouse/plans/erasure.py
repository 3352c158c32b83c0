"""Erasing people on request from every layer that a later load could bring them back from."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.json_people import people_in, without_people
from reelhouse.session import IterationStore, new_run_dir, read_input, run_prefix
from reelhouse.sources.tables import BRONZE, Lakehouse

ARCHIVE, LANDING, QUARANTINE = "archive", "landing", "quarantine"
#: Per layer: its table and, where it holds JSON text, the column with it.
LAYERS = {ARCHIVE: ("members", "content"), LANDING: ("lines", "value"), BRONZE: ("series", None)}


def _people(rows: DataFrame, text: str | None) -> Column:
    """All people of a row, repeats included; NULL for text that isn't JSON."""
    if text:
        return people_in()(F.col(text))
    return F.filter(F.transform("created_by", lambda p: p["id"]), lambda i: i.isNotNull())


def _count(people: DataFrame, name: str, condition: Column) -> DataFrame:
    return people.select(F.explode("_people").alias("person_id")).groupBy("person_id").agg(F.count_if(condition).alias(name))


def erase_from_layer(lake: Lakehouse, layer: str, erased: Callable[[Column], Column]) -> DataFrame:
    """Rewrite one layer without the people for whose id ``erased`` holds.

    Returns a row per person found before: layer, person_id, removed, remaining. The remaining ones are counted in
    the rewritten table. Text that isn't JSON throughout moves to the quarantine, which is written first, so a
    stopped run loses nothing; its repeat may quarantine a row twice. Rows without text stay.
    """
    table, text = LAYERS[layer]
    store = IterationStore(lake.spark, f"erase-{layer}")
    rows = lake.read(layer, table)
    marked = rows.withColumn("_people", _people(rows, text))
    before = store.keep(_count(marked, "removed", F.coalesce(erased(F.col("person_id")), F.lit(False))))
    if text:
        unreadable = F.col(text).isNotNull() & F.col("_people").isNull()
        lake.declare(QUARANTINE, f"{layer}_{table}", rows.schema)
        lake.append(QUARANTINE, f"{layer}_{table}", marked.where(unreadable).drop("_people"))
        # Only texts that name one of the people are cut; all others pass as they are.
        gone = F.filter("_people", erased)
        hit = marked.where(~unreadable).withColumn("_gone", F.coalesce(gone, F.array().cast("array<bigint>")))
        cut = without_people()(F.when(F.size("_gone") > 0, F.col(text)).otherwise("0"), F.col("_gone"))
        kept = hit.withColumn(text, F.when(F.size("_gone") > 0, cut).otherwise(F.col(text))).select(rows.columns)
    else:
        kept = rows.withColumn("created_by", F.filter("created_by", lambda p: ~F.coalesce(erased(p["id"]), F.lit(False))))
    lake.replace(layer, table, kept)
    new = lake.read(layer, table)
    after = _count(new.select(_people(new, text).alias("_people")), "remaining", F.lit(True))
    return before.join(after, "person_id", "left").select(
        F.lit(layer).alias("layer"), "person_id", "removed", F.coalesce("remaining", F.lit(0)).alias("remaining"))


def erase_people(lake: Lakehouse, erased: Callable[[Column], Column]) -> DataFrame:
    """Erase people from archive, landing and bronze, in this order, so that no load in between brings them back.

    ``erased`` is a condition on an id, such as ``lambda i: i.isin(requested)``. Each table is replaced only once its
    new version is complete. A second run removes nothing, and finishes what a stopped one has left.
    """
    return reduce(DataFrame.unionByName, [erase_from_layer(lake, layer, erased) for layer in LAYERS])


def erase_every_tenth_person(spark: SparkSession, folder: str) -> DataFrame:
    """Per layer and person: elements erased and left, after erasing all people whose id is divisible by 10."""
    run = new_run_dir(spark, "erase")
    lake = Lakehouse(spark, run, run_prefix(run))
    for layer, source in ((ARCHIVE, "archive_members"), (LANDING, "landing_lines"), (BRONZE, "series_records")):
        lake.adopt(layer, LAYERS[layer][0], f"{folder.rstrip('/')}/{source}.parquet", read_input(spark, folder, source).schema)
    return erase_people(lake, lambda i: i % 10 == 0)
