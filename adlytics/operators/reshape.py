"""Reshaping operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mixed_value(scalar: Column, values: Column) -> Column:
    """A VARIANT holding ``scalar`` when it is set, else the list ``values``."""
    return F.when(scalar.isNotNull(), scalar.cast("variant")).otherwise(F.to_variant_object(values))


def flatten_mixed(df: DataFrame, col: str, element_type: str = "string", out: str = "item",
                  keep: list[str] | None = None) -> DataFrame:
    """Flattens a VARIANT column of scalars or lists by one level.

    A list gives one row per element, a scalar passes through as one row, and
    NULL gives no row.
    """
    v = F.col(col)
    as_list = F.try_variant_get(v, "$", f"array<{element_type}>")
    as_scalar = F.try_variant_get(v, "$", element_type)
    items = F.when(v.isNotNull(), F.coalesce(as_list, F.array(as_scalar)))
    return df.select(*(keep or []), F.explode(items).alias(out))


def union_padded(*frames: DataFrame, fill: int = 0) -> DataFrame:
    """Concatenates frames of different shapes by column name, keeping duplicates;
    numeric columns missing from a frame are filled with ``fill``."""
    if not frames:
        raise ValueError("need at least one frame")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    numeric = [f.name for f in out.schema.fields if f.dataType.typeName() in ("integer", "long", "short", "byte", "double", "float", "decimal")]
    return out.fillna(fill, subset=numeric)
