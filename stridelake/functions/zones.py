"""Heart-rate zone edges.

With a lactate-threshold heart rate (LTHR) above zero the four edges are 85%,
90%, 95% and 100% of it, rounded half to even (LTHR 165 gives 140, 148, 157,
165). Without one, fixed default edges apply. Zone 1 is HR below the first
edge, zone k (2..4) is edge k-1 <= HR < edge k, zone 5 is HR at or above the
last edge.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shares of LTHR that give the four edges.
LTHR_SHARES = (0.85, 0.90, 0.95, 1.00)
# Edges in bpm when no threshold is set.
DEFAULT_EDGES = (125, 145, 160, 175)


def zone_edges(lthr: Column) -> list[Column]:
    """The four edges e1..e4 (bigint) for an LTHR column; defaults when LTHR is NULL or <= 0."""
    has = lthr.isNotNull() & (lthr > 0)
    return [
        F.when(has, F.rint(lthr * F.lit(share))).otherwise(F.lit(float(default))).cast("long")
        for share, default in zip(LTHR_SHARES, DEFAULT_EDGES)
    ]


def zone_of(hr: Column, edges: list[Column]) -> Column:
    """Zone number 1..5 of a heart rate; NULL for a NULL heart rate."""
    e1, e2, e3, e4 = edges
    return (
        F.when(hr.isNull(), F.lit(None).cast("int"))
        .when(hr < e1, F.lit(1))
        .when(hr < e2, F.lit(2))
        .when(hr < e3, F.lit(3))
        .when(hr < e4, F.lit(4))
        .otherwise(F.lit(5))
    )
