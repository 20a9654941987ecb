"""Display names for skaters, with optional per-ID overrides for namesakes."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def override_names(name: Column, skater_id: Column, overrides: dict) -> Column:
    """Replace the display name for the listed IDs, to tell namesakes apart."""
    if not overrides:
        return name
    mapping = F.create_map(*chain.from_iterable((F.lit(int(k)), F.lit(v)) for k, v in overrides.items()))
    return F.coalesce(F.element_at(mapping, skater_id), name)


def with_names(df: DataFrame, bio: DataFrame, overrides: dict | None = None) -> DataFrame:
    """Left-join the skater name from the directory and apply overrides."""
    names = bio.select("skater_id", F.col("skater").alias("__name"))
    out = df.join(names, "skater_id", "left")
    return out.withColumn("skater", override_names(F.col("__name"), F.col("skater_id"), overrides or {})).drop(
        "__name"
    )


def fill_numeric_zero(df: DataFrame, columns) -> DataFrame:
    """Set missing numeric cells of ``columns`` to 0 (NaN included)."""
    return df.fillna(0, subset=list(columns))
