"""Coaching flags and the per-athlete coaching context."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Soreness at or above these levels is high / moderate.
SORENESS_HIGH = 7
SORENESS_MODERATE = 5


def _flag(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def training_flags(
    athletes: DataFrame,
    readiness: DataFrame,
    soreness: DataFrame,
    form: DataFrame,
    workouts: DataFrame,
    status: DataFrame,
    as_of,
) -> DataFrame:
    """Rest, cancel-intensity, drills, carbohydrate and recovery-nutrition flags for ``as_of``.

    Inputs are the results of ``readiness_snapshot``, ``upsert_daily_inputs``,
    ``run_form_snapshot`` (the newest run of each athlete; when several rows
    are given, the latest date and then the greatest id is taken),
    ``planned_workouts`` and ``load_status``; ``athletes`` lists who gets a
    row. A NULL or missing input never raises a flag.
    """
    today = F.lit(as_of).cast("date")
    sore = soreness.filter(F.col("date") == today).select("athlete_id", F.col("soreness").alias("_soreness"))
    newest_first = Window.partitionBy("athlete_id").orderBy(F.desc("run_date"), F.desc("activity_id"))
    latest_run = (
        form.withColumn("_rank", F.row_number().over(newest_first))
        .filter(F.col("_rank") == 1)
        .select("athlete_id", "gct_drift_ms", "cadence_drift_spm")
    )
    long_session = (
        workouts.filter((F.col("date") == today) & (F.col("duration_min") > 60))
        .select("athlete_id")
        .distinct()
        .withColumn("_long", F.lit(True))
    )
    rows = (
        athletes.select("athlete_id").distinct()
        .join(readiness.select("athlete_id", "hrv_delta_ms", "rhr_delta_bpm", "body_battery", "hrv_ms", "hrv_7d_avg_ms"), "athlete_id", "left")
        .join(sore, "athlete_id", "left")
        .join(latest_run, "athlete_id", "left")
        .join(long_session, "athlete_id", "left")
        .join(status.select("athlete_id", "acr_ratio"), "athlete_id", "left")
    )
    low_battery = F.col("body_battery") < 40
    return rows.select(
        "athlete_id",
        _flag((F.col("hrv_delta_ms") < -10) | (F.col("rhr_delta_bpm") > 5) | low_battery).alias("rest"),
        _flag((F.col("hrv_ms") < F.col("hrv_7d_avg_ms")) | low_battery | (F.col("_soreness") > 5)).alias("cancel_intensity"),
        _flag((F.col("gct_drift_ms") > 15) | (F.col("cadence_drift_spm") < -5)).alias("drills"),
        _flag(F.col("_long")).alias("carbs"),
        _flag(F.col("acr_ratio") > 1.5).alias("recovery_nutrition"),
    )


def assemble(athletes: DataFrame, panels: list[DataFrame]) -> DataFrame:
    """One row per athlete of ``athletes`` with one column per panel.

    Each panel is ``athlete_id`` plus one column holding at most one value per
    athlete. Panels are stacked and grouped once by athlete, so assembling any
    number of panels costs one shuffle instead of one join each.
    """
    names = [p.columns[1] for p in panels]
    types = {n: p.schema[n].dataType for p, n in zip(panels, names)}
    stacked = athletes.select("athlete_id", *[F.lit(None).cast(types[n]).alias(n) for n in names])
    for panel, name in zip(panels, names):
        stacked = stacked.unionByName(
            panel.select("athlete_id", *[F.col(n) if n == name else F.lit(None).cast(types[n]).alias(n) for n in names])
        )
    return stacked.groupBy("athlete_id").agg(*[F.first(n, ignorenulls=True).alias(n) for n in names])


def soreness_flag(level: Column) -> Column:
    return F.when(level >= SORENESS_HIGH, "high").when(level >= SORENESS_MODERATE, "moderate").when(level.isNotNull(), "low")


def athlete_context(
    athletes: DataFrame,
    readiness: DataFrame,
    soreness: DataFrame,
    profiles: DataFrame,
    shoes: DataFrame,
    weight: DataFrame,
    workouts: DataFrame,
    predictions: DataFrame,
    as_of,
) -> DataFrame:
    """One nested coaching-context record per athlete, plus its JSON text.

    Every nested list is bounded per athlete (a few shoes, two days of
    workouts, four race predictions), so it is collected per athlete.
    """
    today = F.lit(as_of).cast("date")
    key = "athlete_id"
    recovery = readiness.select(key, F.struct(*[c for c in readiness.columns if c != key]).alias("recovery"))
    sore = soreness.filter(F.col("date") == today).select(
        key, F.struct(F.col("soreness").alias("level"), soreness_flag(F.col("soreness")).alias("flag")).alias("soreness")
    )
    profile = profiles.select(
        key,
        F.struct("lthr", "race_name", "target_race_date", "target_pace_min_per_km").alias("profile"),
    )
    gear = shoes.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("shoe_position", "name", "km_used", "max_km", "pct_life_used", "status"))).alias("shoes")
    )
    body = weight.select(key, F.struct("latest_kg", "latest_date", "delta_kg").alias("weight"))
    upcoming = workouts.filter(F.col("is_today_or_tomorrow")).groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("date", "task_position", "name", "type", "duration_min", "description"))).alias("workouts")
    )
    races = predictions.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("race", "seconds", "formatted"))).alias("race_predictions")
    )
    ctx = assemble(athletes.select(key), [recovery, sore, profile, gear, body, upcoming, races])
    payload = F.struct("recovery", "soreness", "profile", "shoes", "weight", "workouts", "race_predictions")
    return ctx.select(key, "recovery", "soreness", "profile", "shoes", "weight", "workouts", "race_predictions", F.to_json(payload).alias("context_json"))
