"""One wide row per athlete and day, for correlating whatever was measured."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridelake.operators.runs import RUN, ms_between
from stridelake.sources.versions import newest_by

DAY = ["athlete_id", "date"]
MEASURES = (
    "sleep_score", "sleep_time_seconds", "hrv_last_night_avg", "resting_heart_rate", "avg_stress_level",
    "body_battery_end", "intake_ml", "soreness",
)
TOTALS = ("runs", "run_km", "run_min", "strength_sessions", "strength_min")


def _newest_file_of_day(rows: DataFrame, *measures: str) -> DataFrame:
    dated = rows.filter(F.col("date").isNotNull()).select(*DAY, "file_name", *measures)
    return newest_by(dated, DAY, F.col("file_name")).select(*DAY, *measures)


def run_days(samples: DataFrame) -> DataFrame:
    """Per run: the day it started, its kilometres and its minutes."""
    runs = samples.groupBy(*RUN).agg(F.min("timestamp").alias("_start"), F.max("timestamp").alias("_end"), F.max("distance").alias("_m"))
    return runs.select(
        "athlete_id",
        F.to_date("_start").alias("date"),
        F.lit(1).cast("long").alias("runs"),
        (F.col("_m") / 1000.0).alias("run_km"),
        (ms_between(F.col("_start"), F.col("_end")) / 60000.0).alias("run_min"),
    )


def athlete_days(
    samples: DataFrame, sleep: DataFrame, health: DataFrame, hydration: DataFrame, soreness: DataFrame, strength_sessions: DataFrame
) -> DataFrame:
    """Sleep, recovery, fluids, soreness, running and strength of every day with any of them.

    A measure without a source row is NULL; run and strength totals are 0 then. Of
    several documents for one day the greatest file name counts. ``next_hrv`` is the
    HRV of the following calendar day. The sources are stacked and grouped once, so
    an athlete's many runs of a day combine before the shuffle.
    """
    sources = [
        _newest_file_of_day(sleep, "sleep_score", "sleep_time_seconds"),
        _newest_file_of_day(health, "hrv_last_night_avg", "resting_heart_rate", "avg_stress_level", "body_battery_end"),
        _newest_file_of_day(hydration, "intake_ml"),
        soreness.filter(F.col("date").isNotNull()).select(*DAY, "soreness"),
        run_days(samples),
        strength_sessions.filter(F.col("date").isNotNull()).select(
            *DAY, F.lit(1).cast("long").alias("strength_sessions"), F.col("duration_min").alias("strength_min")
        ),
    ]
    days = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sources).groupBy(*DAY).agg(
        *[F.max(c).alias(c) for c in MEASURES], *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in TOTALS]
    )
    in_order = Window.partitionBy("athlete_id").orderBy("date")
    tomorrow = F.lead("date").over(in_order) == F.date_add("date", 1)
    return days.withColumn("next_hrv", F.when(tomorrow, F.lead("hrv_last_night_avg").over(in_order)))
