"""Fastest race distances inside any run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridelake.operators.runs import RUN, ms_between

RACE_METRES = {"5k": 5000.0, "10k": 10000.0, "half_marathon": 21097.5, "marathon": 42195.0}


def best_efforts(samples: DataFrame, predictions: DataFrame) -> DataFrame:
    """Each athlete's shortest time over every race distance, next to the predicted time.

    A sample's distance is the greatest so far in its run, so it never falls, and the
    best start for a finish is the last sample at least the race distance behind it:
    a range frame over the distance, in centimetres. Stops count as time. Ties go to
    the earlier run, then to the smaller activity id. Races that no run of the athlete
    is long enough for have no row.
    """
    so_far = Window.partitionBy(*RUN).orderBy("timestamp").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = samples.filter(F.col("distance").isNotNull()).select(
        *RUN, "timestamp", F.round(F.max("distance").over(so_far) * 100).cast("long").alias("_cm")
    )
    by_distance = Window.partitionBy(*RUN).orderBy("_cm")
    starts = {race: F.max("timestamp").over(by_distance.rangeBetween(Window.unboundedPreceding, -round(metres * 100))) for race, metres in RACE_METRES.items()}
    timed = reached.select(*RUN, "timestamp", *[(ms_between(start, F.col("timestamp")) / 1000.0).alias(race) for race, start in starts.items()])
    runs = timed.groupBy(*RUN).agg(F.min("timestamp").alias("start"), *[F.min(race).alias(race) for race in RACE_METRES])
    efforts = runs.select(*RUN, "start", F.inline(F.array(*[F.struct(F.lit(race).alias("race"), F.col(race).alias("sec")) for race in RACE_METRES])))
    best = efforts.filter(F.col("sec").isNotNull()).groupBy("athlete_id", "race").agg(
        F.min(F.struct("sec", "start", "activity_id")).alias("b"), F.count(F.lit(1)).alias("runs")
    )
    predicted = predictions.select("athlete_id", "race", F.nullif("seconds", F.lit(0)).alias("predicted_sec"))
    return best.join(predicted, ["athlete_id", "race"], "left").select(
        "athlete_id",
        "race",
        F.col("b")["sec"].alias("best_sec"),
        F.col("b")["activity_id"].alias("activity_id"),
        F.to_date(F.col("b")["start"]).alias("run_date"),
        "runs",
        "predicted_sec",
    )
