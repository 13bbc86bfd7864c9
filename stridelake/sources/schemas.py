"""Declared schemas of the landed tables and of the silver tables.

Landed tables are read with these schemas rather than inferred ones, so a
file whose writer dropped or added a column still reads with the same types,
and a kind with no files yields a typed empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

RUN_RECORD_MEASURES = (
    "heart_rate BIGINT, cadence BIGINT, distance DOUBLE, enhanced_speed DOUBLE, power DOUBLE, "
    "step_length DOUBLE, vertical_oscillation DOUBLE, vertical_ratio DOUBLE, stance_time DOUBLE, "
    "temperature DOUBLE, enhanced_altitude DOUBLE"
)

LANDED = {
    "run_records": (
        "athlete_id BIGINT, activity_id STRING, source_file STRING, landed_at TIMESTAMP_NTZ, "
        f"timestamp TIMESTAMP_NTZ, {RUN_RECORD_MEASURES}, unknown_107 BIGINT"
    ),
    "sleep_docs": (
        "athlete_id BIGINT, file_name STRING, landed_at TIMESTAMP_NTZ, dailySleepDTO STRUCT<"
        "calendarDate: STRING, sleepTimeSeconds: BIGINT, deepSleepSeconds: BIGINT, "
        "lightSleepSeconds: BIGINT, remSleepSeconds: BIGINT, awakeSleepSeconds: BIGINT, "
        "sleepScores: STRUCT<overall: STRUCT<value: BIGINT, qualifierKey: STRING>>, "
        "avgHeartRate: DOUBLE, averageRespirationValue: DOUBLE, averageSpO2Value: DOUBLE, "
        "avgSleepStress: DOUBLE, sleepScoreFeedback: STRING>"
    ),
    "health_docs": (
        "athlete_id BIGINT, file_name STRING, landed_at TIMESTAMP_NTZ, date STRING, "
        "summary STRUCT<restingHeartRate: BIGINT, averageStressLevel: BIGINT, totalSteps: BIGINT, "
        "activeKilocalories: DOUBLE, totalDistanceMeters: DOUBLE>, "
        "hrv STRUCT<hrvSummary: STRUCT<weeklyAvg: BIGINT, lastNightAvg: BIGINT, status: STRING>>, "
        "body_battery ARRAY<STRUCT<bodyBatteryValuesArray: ARRAY<ARRAY<BIGINT>>>>, "
        "training_status STRUCT<trainingStatusPhrase: STRING, "
        "mostRecentVO2Max: STRUCT<generic: STRUCT<vo2MaxPreciseValue: DOUBLE>>>"
    ),
    "hydration_docs": (
        "athlete_id BIGINT, file_name STRING, landed_at TIMESTAMP_NTZ, calendarDate STRING, "
        "valueInML DOUBLE, goalInML DOUBLE, sweatLossInML DOUBLE, activityIntakeInML DOUBLE, "
        "lastEntryTimestampLocal STRING"
    ),
    "weight_docs": (
        "athlete_id BIGINT, file_name STRING, landed_at TIMESTAMP_NTZ, dailyWeightSummaries ARRAY<"
        "STRUCT<summaryDate: STRING, latestWeight: STRUCT<weight: DOUBLE, bmi: DOUBLE, "
        "bodyFat: DOUBLE, muscleMass: DOUBLE, sourceType: STRING>>>"
    ),
    "hr_zone_docs": (
        "athlete_id BIGINT, file_name STRING, landed_at TIMESTAMP_NTZ, activity_id STRING, "
        "date STRING, zones ARRAY<STRUCT<zoneNumber: BIGINT, secsInZone: DOUBLE, zoneLowBoundary: BIGINT>>"
    ),
    "strength_docs": (
        "athlete_id BIGINT, file_name STRING, landed_at TIMESTAMP_NTZ, activity_id STRING, "
        "date STRING, name STRING, duration_sec DOUBLE, moving_duration_sec DOUBLE, calories DOUBLE, "
        "avg_hr DOUBLE, max_hr DOUBLE, total_sets BIGINT, active_sets BIGINT, total_reps BIGINT, "
        "training_load DOUBLE, body_battery_drain BIGINT, aerobic_te DOUBLE, anaerobic_te DOUBLE, "
        "training_effect_label STRING, hr_time_in_zone_1 DOUBLE, hr_time_in_zone_2 DOUBLE, "
        "hr_time_in_zone_3 DOUBLE, hr_time_in_zone_4 DOUBLE, hr_time_in_zone_5 DOUBLE, "
        "exercise_sets ARRAY<STRUCT<setType: STRING, startTime: STRING, repetitionCount: BIGINT, "
        "weight: DOUBLE, duration: DOUBLE, exercises: ARRAY<STRUCT<category: STRING, name: STRING>>>>"
    ),
    "plan_docs": (
        "athlete_id BIGINT, file_name STRING, landed_at TIMESTAMP_NTZ, trainingPlanId BIGINT, "
        "createDate STRING, statusKey STRING, name STRING, endDate STRING, taskList ARRAY<STRUCT<"
        "calendarDate: STRING, taskWorkout: STRUCT<restDay: BOOLEAN, scheduledDate: STRING, "
        "workoutName: STRING, workoutDescription: STRING, estimatedDurationInSecs: DOUBLE, "
        "trainingEffectLabel: STRING, sportType: STRUCT<sportTypeKey: STRING>, "
        "adaptiveCoachingWorkoutStatus: STRING, priorityType: STRING>>>"
    ),
    "race_prediction_docs": (
        "athlete_id BIGINT, file_name STRING, landed_at TIMESTAMP_NTZ, calendarDate STRING, "
        "time5K BIGINT, time10K BIGINT, timeHalfMarathon BIGINT, timeMarathon BIGINT"
    ),
    "profile_updates": (
        "athlete_id BIGINT, updated_at TIMESTAMP_NTZ, source STRING, lthr_bpm DOUBLE, "
        "target_race_date STRING, target_pace_min_per_km DOUBLE, race_name STRING, "
        "shoes ARRAY<STRUCT<name: STRING, start_date: STRING, max_km: BIGINT>>"
    ),
    "soreness_entries": "athlete_id BIGINT, entry_date DATE, soreness BIGINT, written_at TIMESTAMP_NTZ",
    "activity_catalog": (
        "athlete_id BIGINT, activityId BIGINT, activityName STRING, activityType STRUCT<typeKey: STRING>, "
        "startTimeLocal STRING, duration DOUBLE, listed_at TIMESTAMP_NTZ"
    ),
    # Files as they arrived, not yet decoded.
    "run_archives": "athlete_id BIGINT, file_name STRING, landed_at TIMESTAMP_NTZ, content BINARY",
    "json_documents": "athlete_id BIGINT, path STRING, landed_at TIMESTAMP_NTZ, body STRING",
}

# Columns of the clean samples table, in order.
SAMPLES = (
    "athlete_id BIGINT, activity_id STRING, timestamp TIMESTAMP_NTZ, "
    f"{RUN_RECORD_MEASURES}, source_file STRING"
)

# Columns that are always there in the table of all run files. Some devices count whole beats and steps, others fractions.
RUN_FILE = (
    SAMPLES.replace("heart_rate BIGINT, cadence BIGINT", "heart_rate DOUBLE, cadence DOUBLE") + ", fractional_cadence DOUBLE"
)


def schema(ddl: str) -> StructType:
    """A ``StructType`` from a DDL column list."""
    return StructType.fromDDL(ddl)
