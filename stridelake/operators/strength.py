"""Strength sessions with their exercises."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXERCISE_TYPE = "array<struct<category:string,name:string,sets:bigint,total_reps:bigint,max_weight_kg:double>>"


def strength_summary(sessions: DataFrame, sets: DataFrame, as_of, days: int = 14) -> DataFrame:
    """Sessions of the last ``days`` days, each with its exercises, most sets first.

    ``sessions`` and ``sets`` are ``flatten_strength_sessions`` and
    ``flatten_strength_sets`` results. Per (category, name): set count, total
    reps (NULL when 0) and top weight. The exercise list of a session is
    bounded by the session itself, so it is collected per session.
    """
    window = F.col("date").between(F.date_sub(F.lit(as_of), days), F.lit(as_of))
    keys = ["athlete_id", "activity_id"]
    per_exercise = (
        sets.filter(window & F.col("exercise_category").isNotNull())
        .groupBy(*keys, "exercise_category", "exercise_name")
        .agg(
            F.count(F.lit(1)).alias("sets"),
            F.sum("reps").alias("_reps"),
            F.max("weight_kg").alias("max_weight_kg"),
        )
    )
    ordered = F.struct(
        (-F.col("sets")).alias("_order"),
        F.col("exercise_category").alias("category"),
        F.col("exercise_name").alias("name"),
        F.col("sets"),
        F.when(F.col("_reps") != 0, F.col("_reps")).alias("total_reps"),
        F.col("max_weight_kg"),
    )
    lists = per_exercise.groupBy(*keys).agg(F.sort_array(F.collect_list(ordered)).alias("_ex"))
    exercises = F.transform(
        F.col("_ex"),
        lambda e: F.struct(
            e["category"].alias("category"),
            e["name"].alias("name"),
            e["sets"].alias("sets"),
            e["total_reps"].alias("total_reps"),
            e["max_weight_kg"].alias("max_weight_kg"),
        ),
    )
    return sessions.filter(window).join(lists, keys, "left").select(
        "athlete_id",
        "activity_id",
        "date",
        "name",
        "duration_min",
        "active_min",
        "calories",
        "avg_hr",
        "max_hr",
        "total_sets",
        "total_reps",
        "training_load",
        "body_battery_drain",
        "aerobic_te",
        "training_effect_label",
        F.coalesce(exercises, F.array().cast(EXERCISE_TYPE)).alias("exercises"),
    )
