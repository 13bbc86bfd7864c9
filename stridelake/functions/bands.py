"""Named bands over ordered cuts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def band(value: Column, cuts: Sequence[float], labels: Sequence[str]) -> Column:
    """Label ``value`` by ``cuts`` (ascending); ``labels`` has one more entry than ``cuts``.

    A value on a cut goes to the higher band, except on the last cut, which
    must be exceeded. NULL gives NULL.
    """
    if len(labels) != len(cuts) + 1:
        raise ValueError("need exactly one more label than cuts")
    expr = F.when(value.isNull(), F.lit(None).cast("string"))
    for cut, label in zip(cuts[:-1], labels):
        expr = expr.when(value < cut, F.lit(label))
    return expr.when(value <= cuts[-1], F.lit(labels[-2])).otherwise(F.lit(labels[-1]))
