"""Inputs read from silver tables instead of landed ones.

After ``full_rebuild`` (or the incremental sync) has written the silver
tables, queries can start from them: the clean samples and flattened documents
are read rather than recomputed. Samples and daily tables are partitioned by
month, and a date-bounded read adds the month predicate, so Spark lists and
scans only the months a query needs.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.operators.samples import SAMPLE_COLUMNS
from stridelake.plans.inputs import Inputs
from stridelake.sources.silver import newest_set


def month_key(day: dt.date) -> str:
    return f"{day.year:04d}-{day.month:02d}"


class SilverInputs(Inputs):
    """Silver tables under ``silver`` plus the landed folder for profiles and catalog tables."""

    def __init__(self, spark: SparkSession, silver: str, landed: str):
        super().__init__(spark, landed)
        self.silver = newest_set(spark, silver)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.silver}/{name}")

    def samples_between(self, start: dt.date | None, end: dt.date) -> DataFrame:
        """Samples dated from ``start`` (None: no lower bound) to ``end``, reading only those months."""
        df = self.table("samples")
        months = F.col("month") <= month_key(end)
        days = F.to_date("timestamp") <= F.lit(end)
        if start is not None:
            months = months & (F.col("month") >= month_key(start))
            days = days & (F.to_date("timestamp") >= F.lit(start))
        return df.filter(months & days).select(*SAMPLE_COLUMNS)

    @cached_property
    def samples(self) -> DataFrame:
        return self.table("samples").select(*SAMPLE_COLUMNS)

    def _daily(self, name: str) -> DataFrame:
        return self.table(name).drop("month")

    @cached_property
    def sleep(self) -> DataFrame:
        return self._daily("sleep")

    @cached_property
    def health(self) -> DataFrame:
        return self._daily("health")

    @cached_property
    def hydration(self) -> DataFrame:
        return self._daily("hydration")

    @cached_property
    def weight(self) -> DataFrame:
        return self._daily("weight")

    @cached_property
    def device_zones(self) -> DataFrame:
        return self.table("hr_zones")

    @cached_property
    def strength_sessions(self) -> DataFrame:
        return self.table("strength_sessions")

    @cached_property
    def strength_sets(self) -> DataFrame:
        return self.table("strength_sets")

    @cached_property
    def predictions(self) -> DataFrame:
        return self.table("race_predictions")

    def workouts(self, as_of) -> DataFrame:
        return self.table("planned_workouts")
