"""Flags, bands and comparisons at their cuts and without values, on hand-worked rows."""

import datetime as dt

from stridelake.operators.biomechanics import grade_biomechanics
from stridelake.operators.coaching import training_flags
from stridelake.operators.intensity import efficiency_shift, intensity_balance, weekly_intensity

TODAY = dt.date(2026, 1, 4)


def test_flags_need_values_beyond_their_limits(spark):
    athletes = spark.createDataFrame([(k,) for k in (1, 2, 3, 4, 4)], "athlete_id long")
    readiness = spark.createDataFrame(
        [(1, -10.0, 5.0, 40, 50.0, 50.0), (2, -10.5, None, None, 49.9, 50.0), (3, None, None, 39, None, 50.0)],
        "athlete_id long, hrv_delta_ms double, rhr_delta_bpm double, body_battery long, hrv_ms double, hrv_7d_avg_ms double",
    )
    yesterday = TODAY - dt.timedelta(days=1)
    soreness = spark.createDataFrame([(1, TODAY, 5), (4, TODAY, 6), (1, yesterday, 9)], "athlete_id long, date date, soreness long")
    form = spark.createDataFrame(
        [(1, "a", yesterday, 15.0, -5.0), (2, "a", yesterday, 99.0, -9.0), (2, "b", TODAY, None, None), (3, "a", TODAY, 15.1, None), (4, "a", TODAY, None, -5.1)],
        "athlete_id long, activity_id string, run_date date, gct_drift_ms double, cadence_drift_spm double",
    )
    workouts = spark.createDataFrame([(1, TODAY, 60.0), (2, TODAY, 60.5), (2, TODAY, 90.0), (3, yesterday, 90.0), (4, TODAY, None)], "athlete_id long, date date, duration_min double")
    status = spark.createDataFrame([(1, 1.5), (2, 1.51), (3, None)], "athlete_id long, acr_ratio double")
    got = {r[0]: tuple(r)[1:] for r in training_flags(athletes, readiness, soreness, form, workouts, status, TODAY).collect()}
    assert got == {
        1: (False, False, False, False, False),
        2: (True, True, False, True, True),
        3: (True, True, True, False, False),
        4: (False, True, True, False, False),
    }


def test_bands_start_at_their_cuts_and_the_last_must_be_exceeded(spark):
    columns = ["avg_cadence_spm", "avg_vo_mm", "avg_vr_pct", "avg_gct_ms", "std_gct_ms", "hr_drift_bpm", "gct_drift_ms", "cadence_drift_spm"]
    rows = [
        ("low", 159.9, 59.9, 6.9, 229.9, 0.0, -3.0, 4.9, -0.1),
        ("first cut", 160.0, 60.0, 7.0, 230.0, 20.0, 5.0, 5.0, 0.0),
        ("last cut", 180.0, 90.0, 10.0, 280.0, 20.0, 15.0, 15.0, 1.0),
        ("beyond", 180.1, 90.1, 10.1, 280.1, 20.1, 15.1, 15.1, 1.0),
        ("none", *[None] * 8),
    ]
    frame = spark.createDataFrame([(1, *row) for row in rows], "athlete_id long, activity_id string, " + ", ".join(f"{c} double" for c in columns))
    got = {r["activity_id"]: tuple(r)[2:] for r in grade_biomechanics(frame).collect()}
    assert got == {
        "low": ("overstriding", "elite", "excellent", "elite", "consistent", "excellent", "stable", "fatigued"),
        "first cut": ("below optimal", "excellent", "good", "good", "consistent", "normal", "moderate", "stable"),
        "last cut": ("optimal", "excessive", "inefficient", "acceptable", "consistent", "moderate", "moderate", "stable"),
        "beyond": ("tempo", "significant loss", "wasteful", "heavy", "inconsistent", "significant", "fatigued", "stable"),
        "none": (None,) * 8,
    }


def test_efficiency_compares_as_many_weeks_at_both_ends(spark):
    week = lambda k: dt.date(2025, 9, 1) + dt.timedelta(weeks=k)
    # Athlete 1 has five weeks: the two oldest against the two newest, the middle one left out.
    rows = [(1, week(k), pace, hr) for k, (pace, hr) in enumerate([(360.04, 150.0), (362.0, 151.0), (999.0, 99.0), (359.0, 150.0), (360.0, 151.0)])]
    rows += [(2, week(k), 300.0, 140.0) for k in range(3)]
    rows += [(3, week(k), 300.0 + 10 * k, 150.0 - k) for k in range(10)]
    trend = spark.createDataFrame(rows, "athlete_id long, week_start date, avg_pace_sec_km double, avg_hr double")
    got = {r.athlete_id: r for r in efficiency_shift(trend).collect()}
    assert set(got) == {1, 3}
    assert (got[1].weeks_compared, got[1].pace_delta_sec_km, got[1].pace_change_sec, got[1].pace_direction) == (2, -1.5, 1, "faster")
    assert (got[1].hr_delta_bpm, got[1].hr_direction) == (0.0, "higher")
    assert (got[3].weeks_compared, got[3].pace_delta_sec_km, got[3].pace_direction, got[3].hr_delta_bpm, got[3].hr_direction) == (4, 60.0, "slower", -6.0, "lower")


def test_balance_lights_change_at_their_shares(spark):
    rows = [(1, 50.0, 25.0, 5.0, 10.0, 10.0), (2, 60.0, 0.0, 20.0, 20.0, 0.0), (3, 59.0, 0.0, 41.0, 0.0, 0.0), (4, 0.0, 0.0, 0.0, 0.0, 0.0)]
    frame = spark.createDataFrame([(a, TODAY, *z, sum(z), "device") for a, *z in rows], "athlete_id long, week_start date, z1_min double, z2_min double, z3_min double, z4_min double, z5_min double, total_min double, source string")
    got = {r.athlete_id: (r.easy_pct, r.tempo_min, r.hard_pct, r.status) for r in intensity_balance(frame).collect()}
    assert got == {1: (75.0, 5.0, 20.0, "green"), 2: (60.0, 20.0, 20.0, "orange"), 3: (59.0, 41.0, 0.0, "red"), 4: (None, 0.0, None, None)}


def test_weekly_minutes_come_from_the_device_where_an_athlete_has_any(spark):
    """A run of one hour by each athlete, all at a heart rate of the first zone."""
    start = dt.datetime(2025, 12, 30, 8)
    rows = [(a, run, start + dt.timedelta(days=day, minutes=m), 90) for a, run, day in ((1, "a", 0), (1, "b", 1), (2, "a", 0)) for m in (0, 30, 60)]
    samples = spark.createDataFrame(rows, "athlete_id long, activity_id string, timestamp timestamp_ntz, heart_rate long")
    profiles = spark.createDataFrame([(1, 170), (2, 170)], "athlete_id long, lthr long")
    zones = spark.createDataFrame([(1, "a", 50.0, 25.0, 25.0, 0.0, None)], "athlete_id long, activity_id string, pct_z1 double, pct_z2 double, pct_z3 double, pct_z4 double, pct_z5 double")
    got = {r.athlete_id: r for r in weekly_intensity(samples, profiles, zones, TODAY).collect()}
    assert (got[1].source, got[1].z1_min, got[1].z2_min, got[1].z3_min, got[1].z5_min) == ("device", 30.0, 15.0, 15.0, 0.0)
    assert (got[2].source, got[2].z1_min, got[2].z2_min, got[2].total_min, got[2].week_start) == ("samples", 60.0, 0.0, 60.0, dt.date(2025, 12, 29))
