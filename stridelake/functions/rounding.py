"""Rounding helpers.

Two tie rules are in use. Figures that a SQL engine rounds (zone shares,
km, sleep hours in the health trend) round half away from zero; figures that a
dataframe library rounds (loads, pace, weights) round half to even. Both scale,
round to an integer and scale back, so a double that sits just under a tie
(``100.49999999999999``) rounds down exactly as the scaled value does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up(col: Column, places: int = 0) -> Column:
    """Round half away from zero to ``places`` decimals."""
    if places == 0:
        return F.round(col).cast("double")
    scale = F.lit(10.0**places)
    return F.round(col * scale) / scale


def half_even(col: Column, places: int = 0) -> Column:
    """Round half to even (banker's rounding) to ``places`` decimals."""
    if places == 0:
        return F.rint(col)
    scale = F.lit(10.0**places)
    return F.rint(col * scale) / scale
