"""Flattening landed documents: current versions, NULL branches and list rules."""

import datetime as dt

from stridelake.operators import documents as D
from stridelake.sources.schemas import LANDED

T0 = dt.datetime(2026, 1, 2, 8, 0)
T1 = dt.datetime(2026, 1, 3, 8, 0)


def test_body_battery_is_last_level_of_first_series(spark):
    rows = [
        (1, "health_telemetry_2026-01-01.json", T0, "2026-01-01", None, None, [([[0, 70], [1, 85]],), ([[0, 5]],)], None),
        (1, "health_telemetry_2026-01-02.json", T0, "2026-01-02", None, None, [], None),
        (1, "health_telemetry_2026-01-03.json", T0, "2026-01-03", None, None, None, ("PRODUCTIVE", (None,))),
    ]
    got = {r.file_name: r for r in D.flatten_health(spark.createDataFrame(rows, LANDED["health_docs"])).collect()}
    assert got["health_telemetry_2026-01-01.json"].body_battery_end == 85
    assert got["health_telemetry_2026-01-02.json"].body_battery_end is None
    assert got["health_telemetry_2026-01-03.json"].vo2_max is None
    assert got["health_telemetry_2026-01-03.json"].training_status_phrase == "PRODUCTIVE"


def test_later_landing_replaces_a_document(spark):
    rows = [
        (1, "sleep_data_2026-01-01.json", T0, ("2026-01-01", 100, None, None, None, None, None, None, None, None, None, None)),
        (1, "sleep_data_2026-01-01.json", T1, ("2026-01-01", 200, None, None, None, None, None, None, None, None, None, None)),
        (1, "sleep_data_2026-01-01.json", T1, ("2026-01-01", 200, None, None, None, None, None, None, None, None, None, None)),
        (2, "sleep_data_2026-01-01.json", T0, None),
    ]
    got = {r.athlete_id: r for r in D.flatten_sleep(spark.createDataFrame(rows, LANDED["sleep_docs"])).collect()}
    assert got[1].sleep_time_seconds == 200
    assert got[2].date is None and got[2].sleep_time_seconds is None


def test_hydration_drops_undated_documents(spark):
    rows = [
        (1, "hydration_2026-01-01.json", T0, "2026-01-01", 2000.0, 0.0, None, None, None),
        (1, "hydration_2026-01-02.json", T0, None, None, None, None, None, None),
        (1, "hydration_2026-01-03.json", T0, "", 5.0, None, None, None, None),
    ]
    got = D.flatten_hydration(spark.createDataFrame(rows, LANDED["hydration_docs"])).collect()
    assert [(r.date, r.intake_ml, r.goal_ml) for r in got] == [(dt.date(2026, 1, 1), 2000.0, 0.0)]


def test_hr_zones_last_repeat_wins_and_zero_total_dropped(spark):
    zones = [(1, 60.0, 100), (2, 60.0, 120), (2, 180.0, 121), (None, 999.0, 1), (7, 60.0, 200)]
    rows = [
        (1, "hr_zones_2026-01-01_9.json", T0, "9", "2026-01-01", zones),
        (1, "hr_zones_2026-01-01_8.json", T0, "8", "2026-01-01", [(1, 0.0, 100), (2, None, 120)]),
        (1, "hr_zones_2026-01-01_7.json", T0, "7", "2026-01-01", []),
    ]
    got = D.flatten_hr_zones(spark.createDataFrame(rows, LANDED["hr_zone_docs"])).collect()
    assert len(got) == 1
    r = got[0]
    assert r.total_seconds_in_zones == 300.0
    assert (r.pct_z1, r.pct_z2, r.pct_z3) == (20.0, 60.0, 0.0)
    assert (r.z1_low_bpm, r.z2_low_bpm, r.z3_low_bpm) == (100, 121, None)


def test_strength_sets_keep_active_distinct_exercises(spark):
    squat = ("SQUAT", "BARBELL_SQUAT")
    sets = [
        ("ACTIVE", "2026-01-01T10:00:00.0", 10, 60000.0, 30.0, [squat, squat, squat]),
        ("REST", "2026-01-01T10:01:00.0", None, None, 60.0, [squat]),
        ("ACTIVE", "garbage", 8, 50000.0, 25.0, [squat, (None, None), (None, None)]),
        ("ACTIVE", None, 5, None, None, []),
    ]
    row = (1, "strength_training_2026-01-01_5.json", T0, "5", "2026-01-01", "Gym", 1800.0, None, None, None, None, None, None, None, None, None, None, None, None, 600.0, None, None, None, 0.0, sets)
    got = D.flatten_strength_sets(spark.createDataFrame([row], LANDED["strength_docs"])).orderBy("set_position", "exercise_name").collect()
    assert [(r.set_position, r.exercise_name, r.reps) for r in got] == [(1, "BARBELL_SQUAT", 10), (3, None, 8), (3, "BARBELL_SQUAT", 8)]
    assert got[0].set_start_time == dt.datetime(2026, 1, 1, 10, 0)
    assert got[1].set_start_time is None
    session = D.flatten_strength_sessions(spark.createDataFrame([row], LANDED["strength_docs"])).first()
    assert (session.duration_min, session.active_min, session.pct_z1, session.pct_z5) == (30.0, 0.0, 100.0, 0.0)


def test_newest_snapshot_wins_even_when_empty(spark):
    rows = [
        (1, "weight_history_2026-01-01.json", T1, [("2025-12-30", (80500.0, 24.0, 18.0, 0.0, "SCALE"))]),
        (1, "weight_history_2026-01-08.json", T0, []),
        (2, "weight_history_2026-01-01.json", T0, [("2025-12-30", (0.0, None, None, 35000.0, "MANUAL")), ("2025-12-31", None)]),
    ]
    got = D.flatten_weight(spark.createDataFrame(rows, LANDED["weight_docs"])).orderBy("athlete_id", "date").collect()
    assert [(r.athlete_id, r.weight_kg, r.muscle_mass_kg) for r in got] == [(2, None, 35.0), (2, None, None)]
