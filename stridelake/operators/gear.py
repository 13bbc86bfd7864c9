"""Shoe wear and race outlook."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridelake.functions.rounding import half_even
from stridelake.functions.text import signed_minutes_text
from stridelake.operators.runs import RUN

# Half-marathon distance in km.
HALF_MARATHON_KM = 21.0975


def metres_by_day(samples: DataFrame, as_of) -> DataFrame:
    """``athlete_id, date, metres`` such that the metres of all days from any date on are the distance run since then.

    A run counts with the greatest distance it shows on or after the date. That is more than the part run since only if it
    began the day before, and then the difference lies on its first day.
    """
    day = F.to_date("timestamp")
    run_days = samples.filter(day <= F.lit(as_of)).groupBy(*RUN, day.alias("date")).agg(F.max("distance").alias("_d"))
    later = Window.partitionBy(*RUN).orderBy(F.desc("date"))
    from_here = F.coalesce(F.max("_d").over(later), F.lit(0.0))
    steps = run_days.withColumn("_from_here", from_here).withColumn("_after", F.lag("_from_here", 1, 0.0).over(later))
    return steps.groupBy("athlete_id", "date").agg(F.sum(F.col("_from_here") - F.col("_after")).alias("metres"))


def shoe_wear(samples: DataFrame, profiles: DataFrame, as_of) -> DataFrame:
    """Km on each shoe since its start date, share of its life used, status and gauge.

    Shoes have no end date, so a run counts for every shoe started on or before it. Each athlete's
    days and shoes are put in one order, newest first, and a running total of the days' metres
    gives every shoe its distance. An athlete has one row per day there, however many runs.
    """
    shoes = profiles.select("athlete_id", F.posexplode("shoes").alias("_pos", "s")).select(
        "athlete_id",
        (F.col("_pos") + 1).cast("int").alias("shoe_position"),
        F.col("s")["name"].alias("name"),
        F.col("s")["start_date"].alias("start_date"),
        F.col("s")["max_km"].alias("max_km"),
    )
    newest_first = Window.partitionBy("athlete_id").orderBy(F.desc("date"))  # days equal to the shoe's start are included
    timeline = shoes.withColumn("date", F.col("start_date")).unionByName(metres_by_day(samples, as_of), allowMissingColumns=True)
    out = timeline.withColumn("_m", F.sum("metres").over(newest_first)).filter(F.col("shoe_position").isNotNull()).withColumn(
        "km_used", F.coalesce(half_even(F.col("_m") / 1000.0, 1), F.lit(0.0))
    )
    has_life = F.col("max_km").isNotNull() & (F.col("max_km") != 0)
    share = F.try_divide(F.col("km_used"), F.col("max_km").cast("double"))
    out = out.withColumn("pct_life_used", F.when(has_life, half_even(share * 100.0, 1)).otherwise(F.lit(0.0)))
    out = out.withColumn("gauge_pct", F.when(has_life, F.least(share, F.lit(1.0)) * 100.0).otherwise(F.lit(0.0)))
    status = F.when(F.col("pct_life_used") >= 90, "replace soon").when(F.col("pct_life_used") >= 75, "monitor").otherwise("ok")
    color = F.when(F.col("gauge_pct") < 70, "green").when(F.col("gauge_pct") < 90, "orange").otherwise("red")
    return out.select(
        "athlete_id", "shoe_position", "name", "start_date", "max_km", "km_used", "pct_life_used",
        status.alias("status"), "gauge_pct", color.alias("gauge_color"),
    )


def race_outlook(profiles: DataFrame, predictions: DataFrame, as_of) -> DataFrame:
    """Days to the target race, target pace, and predicted minus target half-marathon time."""
    half = predictions.filter(F.col("race") == "half_marathon").select(
        "athlete_id", F.col("seconds").alias("predicted_half_sec")
    )
    rows = profiles.join(half, "athlete_id", "left")
    pace = F.col("target_pace_min_per_km")
    has_pace = pace.isNotNull() & (pace != 0)
    pace_sec = F.rint(pace * 60.0).cast("long")
    target = F.when(has_pace, F.rint(pace * 60.0 * HALF_MARATHON_KM).cast("long"))
    rows = rows.select(
        "athlete_id",
        "target_race_date",
        F.datediff(F.col("target_race_date"), F.lit(as_of).cast("date")).cast("long").alias("days_to_race"),
        F.when(has_pace, F.format_string("%d:%02d min/km", F.floor(pace_sec / 60), pace_sec % 60)).alias("target_pace_text"),
        target.alias("target_half_sec"),
        "predicted_half_sec",
    )
    pred = F.col("predicted_half_sec")
    gap = F.when(pred.isNotNull() & (pred != 0) & F.col("target_half_sec").isNotNull(), pred - F.col("target_half_sec"))
    rows = rows.withColumn("gap_sec", gap)
    return rows.select(
        "athlete_id",
        "target_race_date",
        "days_to_race",
        (F.col("days_to_race") < 0).alias("race_passed"),
        "target_pace_text",
        "target_half_sec",
        "predicted_half_sec",
        "gap_sec",
        signed_minutes_text(F.col("gap_sec")).alias("gap_text"),
    )
