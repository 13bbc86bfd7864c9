"""Wide days, best efforts and plan adherence on small hand-worked rows."""

import datetime as dt
import random

from stridelake.operators.adherence import plan_adherence
from stridelake.operators.days import athlete_days
from stridelake.operators.efforts import RACE_METRES, best_efforts
from stridelake.sources.schemas import LANDED

SAMPLES = "athlete_id long, activity_id string, timestamp timestamp_ntz, distance double"
PREDICTIONS = "athlete_id long, race string, seconds long"
T0 = dt.datetime(2026, 1, 1, 23, 50)


def test_best_efforts_match_trying_every_pair(spark):
    rng, rows = random.Random(5), []
    for run in ("10", "9", "short"):
        at, metres = 0, 0.0
        for _ in range(6 if run == "short" else 130):
            at, metres = at + rng.randint(20, 90), metres + rng.choice([0.0, 90.5, 180.25, -3.0, 260.0])
            rows.append((1, run, T0 + dt.timedelta(seconds=at), None if rng.random() < 0.1 else metres))
    expected = {}
    for run in ("10", "9", "short"):
        mine, most = [], 0.0
        for _, name, at, metres in rows:
            if name == run and metres is not None:
                most = max(most, metres)
                mine.append((at, most))
        for race, length in RACE_METRES.items():
            times = [(b - a).total_seconds() for k, (b, far) in enumerate(mine) for a, near in mine[:k] if round(far - near, 2) >= length]
            if times:
                expected.setdefault(race, []).append((min(times), mine[0][0], run))
    predictions = spark.createDataFrame([(1, "5k", 1500), (1, "10k", 0)], PREDICTIONS)
    got = {r.race: r for r in best_efforts(spark.createDataFrame(rows, SAMPLES), predictions).collect()}
    assert {r: (v.best_sec, v.activity_id, v.runs) for r, v in got.items()} == {r: (min(v)[0], min(v)[2], len(v)) for r, v in expected.items()}
    assert (got["5k"].predicted_sec, got["10k"].predicted_sec) == (1500, None)
    assert "5k" in expected and "marathon" not in expected


def test_equal_efforts_go_to_the_earlier_run_then_the_smaller_id(spark):
    rows = [(1, run, start + dt.timedelta(seconds=s), 5.0 * s) for run, start in (("9", T0), ("10", T0), ("1", T0 + dt.timedelta(days=1))) for s in (0, 1000)]
    got, = best_efforts(spark.createDataFrame(rows, SAMPLES), spark.createDataFrame([], PREDICTIONS)).collect()
    assert (got.race, got.best_sec, got.activity_id, got.run_date, got.runs, got.predicted_sec) == ("5k", 1000.0, "10", T0.date(), 3, None)


def test_days_join_every_source_and_the_next_morning(spark):
    d1, d2, d4 = dt.date(2026, 1, 1), dt.date(2026, 1, 2), dt.date(2026, 1, 4)
    samples = spark.createDataFrame([(1, "a", T0, 0.0), (1, "a", T0 + dt.timedelta(minutes=30), 5000.0), (1, "b", T0, None)], SAMPLES)
    sleep = spark.createDataFrame([(1, "s1", d1, 70, 100), (1, "s2", d1, 80, None), (1, "s3", None, 9, 9)], "athlete_id long, file_name string, date date, sleep_score long, sleep_time_seconds long")
    health = spark.createDataFrame([(1, "h1", d1, 50, 45, 20, 30), (1, "h2", d2, 60, 46, None, 31), (1, "h4", d4, 70, 47, 22, 32)], "athlete_id long, file_name string, date date, hrv_last_night_avg long, resting_heart_rate long, avg_stress_level long, body_battery_end long")
    hydration = spark.createDataFrame([(2, "w", d1, 1500.0)], "athlete_id long, file_name string, date date, intake_ml double")
    soreness = spark.createDataFrame([(1, d4, 6)], "athlete_id long, date date, soreness long")
    strength = spark.createDataFrame([(1, d2, 20.5), (1, d2, None)], "athlete_id long, date date, duration_min double")
    got = {(r.athlete_id, r.date): r for r in athlete_days(samples, sleep, health, hydration, soreness, strength).collect()}
    assert set(got) == {(1, d1), (1, d2), (1, d4), (2, d1)}
    first = got[1, d1]
    assert (first.sleep_score, first.sleep_time_seconds, first.runs, first.run_km, first.run_min, first.next_hrv) == (80, None, 2, 5.0, 30.0, 60)
    second = got[1, d2]
    assert (second.runs, second.run_km, second.strength_sessions, second.strength_min, second.next_hrv) == (0, 0.0, 2, 20.5, None)
    assert (got[1, d4].soreness, got[2, d1].intake_ml, got[2, d1].hrv_last_night_avg) == (6, 1500.0, None)


def task(day, sport, secs=1800.0, rest=False):
    return {"calendarDate": day, "taskWorkout": {"restDay": rest, "estimatedDurationInSecs": secs, "sportType": {"sportTypeKey": sport}}}


def test_each_day_is_held_against_the_plan_in_force(spark):
    def plan(day, hour, *tasks):
        return {"athlete_id": 1, "file_name": f"plan_{day}.json", "landed_at": dt.datetime(2026, 1, 9, hour), "trainingPlanId": 1, "taskList": list(tasks)}

    plans = spark.createDataFrame([
        plan("2026-01-01", 1, task("2026-01-01", "swimming")),
        plan("2026-01-01", 2, task("2025-12-31", "running"), task("2026-01-01", "running"), task("2026-01-01", "running", None), task("2026-01-02", "running"), task("2026-01-03", "running")),
        plan("2026-01-03", 1, task("2026-01-03", "cycling", rest=True), task("2026-01-04", None), task("2026-01-04", "cycling"), task("2026-01-05", "running")),
    ], LANDED["plan_docs"])

    def activity(number, kind, start, seconds, listed=1):
        return {"athlete_id": 1, "activityId": number, "activityType": {"typeKey": kind}, "startTimeLocal": start, "duration": seconds, "listed_at": dt.datetime(2026, 1, 9, listed)}

    catalog = spark.createDataFrame([
        activity(1, "running", "2026-01-01 07:00:00", 600.0), activity(1, "running", "2026-01-01 07:00:00", 1200.0, 2),
        activity(2, "running", "2026-01-01 19:00:00", None), activity(3, "cycling", "2026-01-02 07:00:00", 60.0),
    ], LANDED["activity_catalog"])
    got = sorted(tuple(r) for r in plan_adherence(plans, catalog, dt.date(2026, 1, 4)).collect())
    assert got == [
        (1, dt.date(2026, 1, 1), "running", 2, 30, 2, 20.0, False),
        (1, dt.date(2026, 1, 2), "running", 1, 30, 0, 0.0, True),
        (1, dt.date(2026, 1, 4), "cycling", 1, 30, 0, 0.0, True),
    ]
