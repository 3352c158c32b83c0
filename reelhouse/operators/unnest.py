"""Flatten arrays of structs into child rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unnest_structs(
    df: DataFrame,
    keep: Mapping[str, Column | str],
    array: str,
    fields: Mapping[str, str],
    position: str | None = None,
) -> DataFrame:
    """One row per array element, with the element's fields as columns.

    NULL and empty arrays give no row; a NULL element gives a row of NULL
    fields. ``keep`` columns are aliased before flattening, so an element field
    named like a parent column (``id``) cannot collide with it. When
    ``position`` is given, the 0-based element index is kept under that name.
    """
    kept = [(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in keep.items()]
    if position:
        exploded = df.select(*kept, F.posexplode(F.col(array)).alias(position, "_elem"))
        head = [*keep.keys(), position]
    else:
        exploded = df.select(*kept, F.explode(F.col(array)).alias("_elem"))
        head = list(keep.keys())
    return exploded.select(
        *[F.col(c) for c in head],
        *[F.col("_elem").getField(src).alias(out) for out, src in fields.items()],
    )
