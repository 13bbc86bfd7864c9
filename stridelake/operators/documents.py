"""Landed vendor documents -> typed silver rows.

Each flattener first keeps the current version of every document (the row
with the greatest ``landed_at`` per document key, see ``sources.versions``),
then projects nested fields with NULL-safe paths: a missing branch or a NULL
struct anywhere on a path yields NULL, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.functions.dates import file_date, iso_date, local_timestamp
from stridelake.functions.rounding import half_even
from stridelake.functions.text import clock_text
from stridelake.sources.versions import current_version, newest_by

ZONES = (1, 2, 3, 4, 5)


def flatten_sleep(sleep_docs: DataFrame) -> DataFrame:
    """Thirteen nightly sleep metrics per current sleep document (NULL date rows stay)."""
    d = F.col("dailySleepDTO")
    return current_version(sleep_docs).select(
        "athlete_id",
        "file_name",
        iso_date(d["calendarDate"]).alias("date"),
        d["sleepTimeSeconds"].alias("sleep_time_seconds"),
        d["deepSleepSeconds"].alias("deep_sleep_seconds"),
        d["lightSleepSeconds"].alias("light_sleep_seconds"),
        d["remSleepSeconds"].alias("rem_sleep_seconds"),
        d["awakeSleepSeconds"].alias("awake_sleep_seconds"),
        d["sleepScores"]["overall"]["value"].alias("sleep_score"),
        d["sleepScores"]["overall"]["qualifierKey"].alias("sleep_score_qualifier"),
        d["avgHeartRate"].alias("avg_heart_rate"),
        d["averageRespirationValue"].alias("avg_respiration"),
        d["averageSpO2Value"].alias("avg_spo2"),
        d["avgSleepStress"].alias("avg_stress"),
        d["sleepScoreFeedback"].alias("sleep_score_feedback"),
    )


def flatten_health(health_docs: DataFrame) -> DataFrame:
    """Summary, HRV, end-of-day body battery, training status and VO2 max per current health document."""
    s, h, t = F.col("summary"), F.col("hrv")["hrvSummary"], F.col("training_status")
    first_series = F.try_element_at(F.col("body_battery"), F.lit(1))["bodyBatteryValuesArray"]
    last_pair = F.try_element_at(first_series, F.lit(-1))
    return current_version(health_docs).select(
        "athlete_id",
        "file_name",
        iso_date(F.col("date")).alias("date"),
        s["restingHeartRate"].alias("resting_heart_rate"),
        s["averageStressLevel"].alias("avg_stress_level"),
        s["totalSteps"].alias("steps"),
        s["activeKilocalories"].alias("active_calories"),
        s["totalDistanceMeters"].alias("total_distance_meters"),
        h["weeklyAvg"].alias("hrv_weekly_avg"),
        h["lastNightAvg"].alias("hrv_last_night_avg"),
        h["status"].alias("hrv_status"),
        F.try_element_at(last_pair, F.lit(2)).alias("body_battery_end"),
        t["trainingStatusPhrase"].alias("training_status_phrase"),
        t["mostRecentVO2Max"]["generic"]["vo2MaxPreciseValue"].alias("vo2_max"),
    )


def flatten_hydration(hydration_docs: DataFrame) -> DataFrame:
    """One daily intake row per current hydration document with a date."""
    docs = current_version(hydration_docs)
    dated = docs.filter(F.col("calendarDate").isNotNull() & (F.col("calendarDate") != ""))
    return dated.select(
        "athlete_id",
        "file_name",
        iso_date(F.col("calendarDate")).alias("date"),
        F.col("valueInML").alias("intake_ml"),
        F.col("goalInML").alias("goal_ml"),
        F.col("sweatLossInML").alias("sweat_loss_ml"),
        F.col("activityIntakeInML").alias("activity_intake_ml"),
        F.col("lastEntryTimestampLocal").cast("string").alias("last_entry_local"),
    )


def newest_file(docs: DataFrame, keys=("athlete_id",)) -> DataFrame:
    """Per ``keys``, the row of the file with the greatest file-name date, then greatest ``landed_at``."""
    dated = docs.withColumn("file_date", file_date(F.col("file_name")))
    return newest_by(dated, list(keys), [F.col("file_date"), F.col("landed_at")])


def flatten_weight(weight_docs: DataFrame) -> DataFrame:
    """One row per daily weigh-in of each athlete's newest weight snapshot, grams to kg."""
    snap = newest_file(weight_docs)
    rows = snap.select("athlete_id", F.col("file_name").alias("snapshot_file"), F.explode("dailyWeightSummaries").alias("e"))
    w = F.col("e")["latestWeight"]

    def kg(grams):
        return F.when(grams.isNotNull() & (grams != 0), half_even(grams / 1000.0, 2))

    return rows.select(
        "athlete_id",
        "snapshot_file",
        iso_date(F.col("e")["summaryDate"]).alias("date"),
        kg(w["weight"]).alias("weight_kg"),
        w["bmi"].alias("bmi"),
        w["bodyFat"].alias("body_fat_pct"),
        kg(w["muscleMass"]).alias("muscle_mass_kg"),
        w["sourceType"].alias("source_type"),
    )


def flatten_hr_zones(hr_zone_docs: DataFrame) -> DataFrame:
    """Five device zone shares and lower bounds per run.

    Entries without a zone number are dropped; a repeated zone number keeps
    its last entry. Documents with no entry left or zero seconds in total give
    no row.
    """
    docs = current_version(hr_zone_docs, ["athlete_id", "activity_id"])
    kept = F.filter(F.col("zones"), lambda z: z["zoneNumber"].isNotNull())
    docs = docs.withColumn("_kept", kept)
    # An entry survives unless a later entry carries the same zone number.
    last_wins = F.expr(
        "filter(_kept, (z, i) -> NOT exists(slice(_kept, i + 2, greatest(size(_kept), 1)), "
        "y -> y.zoneNumber = z.zoneNumber))"
    )
    docs = docs.withColumn("_zones", last_wins)
    total = F.aggregate(F.col("_zones"), F.lit(0.0), lambda acc, z: acc + F.coalesce(z["secsInZone"], F.lit(0.0)))
    docs = docs.withColumn("total_seconds_in_zones", total).filter(
        (F.size("_zones") > 0) & (F.col("total_seconds_in_zones") != 0)
    )

    def zone(k: int):
        return F.try_element_at(F.filter(F.col("_zones"), lambda z: z["zoneNumber"] == k), F.lit(1))

    return docs.select(
        "athlete_id",
        "activity_id",
        iso_date(F.col("date")).alias("date"),
        *[
            half_even(
                F.lit(100.0) * F.coalesce(zone(k)["secsInZone"], F.lit(0.0)) / F.col("total_seconds_in_zones"), 1
            ).alias(f"pct_z{k}")
            for k in ZONES
        ],
        *[zone(k)["zoneLowBoundary"].alias(f"z{k}_low_bpm") for k in ZONES],
        "total_seconds_in_zones",
    )


def flatten_strength_sessions(strength_docs: DataFrame) -> DataFrame:
    """One row per strength session with minutes and heart-rate zone shares."""
    docs = current_version(strength_docs, ["athlete_id", "activity_id"])
    zone_secs = [F.coalesce(F.col(f"hr_time_in_zone_{k}"), F.lit(0.0)) for k in ZONES]
    total = zone_secs[0] + zone_secs[1] + zone_secs[2] + zone_secs[3] + zone_secs[4]
    docs = docs.withColumn("_t", total)
    return docs.select(
        "athlete_id",
        "activity_id",
        iso_date(F.col("date")).alias("date"),
        "name",
        half_even(F.coalesce(F.col("duration_sec"), F.lit(0.0)) / 60.0, 1).alias("duration_min"),
        half_even(F.coalesce(F.col("moving_duration_sec"), F.lit(0.0)) / 60.0, 1).alias("active_min"),
        "calories",
        "avg_hr",
        "max_hr",
        "total_sets",
        "active_sets",
        "total_reps",
        "training_load",
        "body_battery_drain",
        "aerobic_te",
        "anaerobic_te",
        "training_effect_label",
        *[
            F.when(F.col("_t") != 0, half_even(F.lit(100.0) * zone_secs[k - 1] / F.col("_t"), 1)).alias(f"pct_z{k}")
            for k in ZONES
        ],
    )


def flatten_strength_sets(strength_docs: DataFrame) -> DataFrame:
    """One row per active set and distinct (category, name) exercise of each session."""
    docs = current_version(strength_docs, ["athlete_id", "activity_id"])
    sets = docs.select("athlete_id", "activity_id", "date", F.posexplode("exercise_sets").alias("_pos", "s"))
    active = sets.filter(F.col("s")["setType"] == "ACTIVE")
    pairs = F.array_distinct(
        F.transform(F.col("s")["exercises"], lambda e: F.struct(e["category"].alias("category"), e["name"].alias("name")))
    )
    rows = active.select("*", F.explode(pairs).alias("e"))
    return rows.select(
        "athlete_id",
        "activity_id",
        (F.col("_pos") + 1).cast("int").alias("set_position"),
        F.col("e")["category"].alias("exercise_category"),
        F.col("e")["name"].alias("exercise_name"),
        iso_date(F.col("date")).alias("date"),
        local_timestamp(F.col("s")["startTime"], separators="T").alias("set_start_time"),
        F.col("s")["repetitionCount"].alias("reps"),
        F.col("s")["weight"].alias("weight_kg"),
        F.col("s")["duration"].alias("duration_sec"),
    )


SNAPSHOT_KINDS = ("weight", "plan", "predictions")


def latest_snapshot(weight_docs: DataFrame, plan_docs: DataFrame, prediction_docs: DataFrame) -> DataFrame:
    """Each athlete's newest file of every snapshot kind."""
    listing = None
    for kind, docs in zip(SNAPSHOT_KINDS, (weight_docs, plan_docs, prediction_docs)):
        part = docs.select("athlete_id", F.lit(kind).alias("kind"), "file_name", "landed_at")
        listing = part if listing is None else listing.unionByName(part)
    newest_rows = newest_file(listing, keys=("athlete_id", "kind"))
    return newest_rows.select("athlete_id", "kind", "file_name", "file_date", "landed_at")


def active_plan(plan_docs: DataFrame) -> DataFrame:
    """The most recently created plan whose current status is ``Scheduled``, per athlete."""
    plans = newest_by(
        plan_docs.select("athlete_id", "trainingPlanId", "landed_at", "statusKey", "createDate", "name", "endDate"),
        ["athlete_id", "trainingPlanId"],
        F.col("landed_at"),
    )
    scheduled = plans.filter(F.col("statusKey") == "Scheduled")
    chosen = newest_by(scheduled, ["athlete_id"], [F.col("createDate"), F.col("trainingPlanId")])
    return chosen.select(
        "athlete_id",
        F.col("trainingPlanId").alias("training_plan_id"),
        F.col("name").alias("plan_name"),
        F.col("createDate").alias("create_date"),
        iso_date(F.substring("endDate", 1, 10)).alias("end_date"),
    )


def workout_minutes(workout: Column) -> Column:
    return half_even(F.coalesce(workout["estimatedDurationInSecs"], F.lit(0.0)) / 60.0, 0).cast("long")


def workout_tasks(plans: DataFrame) -> DataFrame:
    """``plans`` with a row per dated, non-rest task: its position ``_pos``, ``date`` and task ``t``."""
    tasks = plans.select("*", F.posexplode("taskList").alias("_pos", "t")).drop("taskList")
    w = F.col("t")["taskWorkout"]
    # The text is chosen first: an unreadable calendar date leaves the task undated.
    day = iso_date(F.coalesce(F.nullif(F.col("t")["calendarDate"], F.lit("")), F.substring(w["scheduledDate"], 1, 10)))
    return tasks.withColumn("date", day).filter(F.col("date").isNotNull() & ~F.coalesce(w["restDay"], F.lit(False)))


def planned_workouts(plan_docs: DataFrame, as_of) -> DataFrame:
    """Dated, non-rest tasks of each athlete's newest plan document."""
    tasks, w = workout_tasks(newest_file(plan_docs)), F.col("t")["taskWorkout"]
    return tasks.select(
        "athlete_id",
        (F.col("_pos") + 1).cast("int").alias("task_position"),
        "date",
        w["workoutName"].alias("name"),
        w["workoutDescription"].alias("description"),
        workout_minutes(w).alias("duration_min"),
        w["trainingEffectLabel"].alias("type"),
        w["sportType"]["sportTypeKey"].alias("sport"),
        w["adaptiveCoachingWorkoutStatus"].alias("status"),
        w["priorityType"].alias("priority"),
        F.col("name").alias("plan_name"),
        iso_date(F.substring("endDate", 1, 10)).alias("plan_end_date"),
        F.col("date").between(F.lit(as_of), F.date_add(F.lit(as_of), 1)).alias("is_today_or_tomorrow"),
    )


# Race keys and the prediction fields that hold their times.
RACES = (("5k", "time5K"), ("10k", "time10K"), ("half_marathon", "timeHalfMarathon"), ("marathon", "timeMarathon"))


def race_predictions(prediction_docs: DataFrame) -> DataFrame:
    """Four rows per athlete: newest predicted 5K, 10K, half and full marathon times."""
    snap = newest_file(prediction_docs)
    races = F.array(*[F.struct(F.lit(r).alias("race"), F.col(c).alias("seconds")) for r, c in RACES])
    rows = snap.select("athlete_id", "calendarDate", F.inline(races))
    return rows.select(
        "athlete_id",
        "race",
        "seconds",
        clock_text(F.col("seconds")).alias("formatted"),
        iso_date(F.col("calendarDate")).alias("as_of_date"),
    )
