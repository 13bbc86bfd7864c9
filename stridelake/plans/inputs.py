"""Derived inputs shared by the published queries.

``Inputs`` reads the landed tables under one folder and builds the frames most
queries start from (clean samples, merged profiles, flattened documents).
Everything stays lazy: nothing is computed until a query's result is used, and
Catalyst prunes whatever a query does not need.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stridelake.operators import documents as D
from stridelake.operators import profiles as P
from stridelake.operators.samples import load_samples
from stridelake.sources.landed import Landed
from stridelake.sources.store import materialize


@dataclass(frozen=True)
class Params:
    """Parameters of the published report."""

    as_of: dt.date = dt.date(2026, 1, 4)
    readiness_date: dt.date = dt.date(2026, 1, 3)
    km_since_start: dt.date = dt.date(2025, 10, 1)
    activity_type: str = "running"
    activities_from: dt.date = dt.date(2025, 12, 1)
    activities_to: dt.date = dt.date(2025, 12, 31)
    load_days: int = 42
    trend_days: int = 30
    snapshot_days: int = 8
    strength_days: int = 14
    weight_days: int = 30
    intensity_weeks: int = 2
    efficiency_weeks: int = 16
    recent_runs: int = 4
    form_runs: int = 3


REPORT = Params()


class Inputs:
    """Landed tables under ``root`` and the frames derived from them."""

    def __init__(self, spark: SparkSession, root: str, shared_samples: bool = False):
        """``shared_samples``: compute the clean samples once (checkpointed) for jobs with many outputs."""
        self.spark = spark
        self.root = root
        self.landed = Landed(spark, root)
        self.shared_samples = shared_samples

    @cached_property
    def samples(self) -> DataFrame:
        samples = load_samples(self.landed.run_records)
        return materialize(samples) if self.shared_samples else samples

    @cached_property
    def profiles(self) -> DataFrame:
        profiles = P.merge_profiles(self.landed.profile_updates)
        return materialize(profiles) if self.shared_samples else profiles

    @cached_property
    def soreness(self) -> DataFrame:
        return P.upsert_daily_inputs(self.landed.soreness_entries)

    @cached_property
    def sleep(self) -> DataFrame:
        return D.flatten_sleep(self.landed.sleep_docs)

    @cached_property
    def health(self) -> DataFrame:
        return D.flatten_health(self.landed.health_docs)

    @cached_property
    def hydration(self) -> DataFrame:
        return D.flatten_hydration(self.landed.hydration_docs)

    @cached_property
    def weight(self) -> DataFrame:
        return D.flatten_weight(self.landed.weight_docs)

    @cached_property
    def device_zones(self) -> DataFrame:
        return D.flatten_hr_zones(self.landed.hr_zone_docs)

    @cached_property
    def strength_sessions(self) -> DataFrame:
        return D.flatten_strength_sessions(self.landed.strength_docs)

    @cached_property
    def strength_sets(self) -> DataFrame:
        return D.flatten_strength_sets(self.landed.strength_docs)

    @cached_property
    def predictions(self) -> DataFrame:
        return D.race_predictions(self.landed.race_prediction_docs)

    def workouts(self, as_of) -> DataFrame:
        return D.planned_workouts(self.landed.plan_docs, as_of)
