"""Joins against per-athlete tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def checked_broadcast(df: DataFrame, max_rows: int) -> DataFrame | None:
    """``df`` marked for broadcast when a count proves at most ``max_rows`` rows, else None.

    Callers join without the hint when None comes
    back and leave the strategy (and skew splitting) to adaptive execution.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return None
