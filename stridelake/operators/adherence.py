"""What a coaching plan asked for against what the athlete did."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridelake.functions.dates import file_date, iso_date
from stridelake.operators.catalog import catalog_activities
from stridelake.operators.documents import workout_minutes, workout_tasks
from stridelake.sources.versions import newest_by


def plan_adherence(plan_docs: DataFrame, catalog: DataFrame, as_of) -> DataFrame:
    """Planned and done workouts per athlete, day and sport, for days with a planned one up to ``as_of``.

    A plan document holds from the date in its file name until the athlete's next one;
    of several with one date the last landed counts. Rest days and workouts without a
    sport are left out. Done are the catalog's activities of the same day and type,
    each listed activity once.
    """
    dated = plan_docs.select("athlete_id", file_date(F.col("file_name")).alias("_from"), "landed_at", "taskList")
    plans = newest_by(dated.filter(F.col("_from").isNotNull()), ["athlete_id", "_from"], F.col("landed_at"))
    plans = plans.withColumn("_next", F.lead("_from").over(Window.partitionBy("athlete_id").orderBy("_from")))
    in_force = (F.col("date") >= F.col("_from")) & (F.col("_next").isNull() | (F.col("date") < F.col("_next")))
    workout = F.col("t")["taskWorkout"]
    planned = (
        workout_tasks(plans)
        .filter(in_force & (F.col("date") <= F.lit(as_of)))
        .select("athlete_id", "date", workout["sportType"]["sportTypeKey"].alias("sport"), workout_minutes(workout).alias("_min"))
        .filter(F.col("sport").isNotNull())
        .groupBy("athlete_id", "date", "sport")
        .agg(F.count(F.lit(1)).alias("planned"), F.sum("_min").alias("planned_min"))
    )
    done = (
        catalog_activities(catalog)
        .groupBy("athlete_id", iso_date(F.substring("startTimeLocal", 1, 10)).alias("date"), F.col("activityType")["typeKey"].alias("sport"))
        .agg(F.count(F.lit(1)).alias("done"), (F.sum(F.coalesce("duration", F.lit(0.0))) / 60.0).alias("done_min"))
    )
    return planned.join(done, ["athlete_id", "date", "sport"], "left").select(
        "athlete_id", "date", "sport", "planned", "planned_min",
        F.coalesce("done", F.lit(0)).alias("done"),
        F.coalesce("done_min", F.lit(0.0)).alias("done_min"),
        F.col("done").isNull().alias("missed"),
    )
