"""Which landed row counts.

The vendor re-sends documents: a day is fetched again with changed values, a
file lands twice, rows repeat exactly. The rule everywhere is that, per
document key, the row with the greatest ``landed_at`` is the current version.

The choice is an aggregation (``max_by``) rather than a window, so Spark
combines map-side and only one row per key and map task crosses the shuffle,
however many copies a key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def newest_by(df: DataFrame, keys: Sequence[str], order: Column | Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` (ties: any one of them)."""
    if not isinstance(order, Column):
        order = F.struct(*order)
    rest = [c for c in df.columns if c not in keys]
    picked = F.max_by(F.struct(*rest), order).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, "_row.*")


def current_version(df: DataFrame, keys: Sequence[str] = ("athlete_id", "file_name")) -> DataFrame:
    """Per document key, the row with the greatest ``landed_at``; exact repeats collapse.

    Differing rows landed at the same instant are resolved by comparing the
    rows themselves, so repeated runs always keep the same version.
    """
    rest = [c for c in df.columns if c not in keys and c != "landed_at"]
    return newest_by(df, keys, [F.col("landed_at"), F.struct(*rest)])
