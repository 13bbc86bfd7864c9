"""Daily-table edge cases: stale days, a zero goal, one weigh-in, zero sleep, sleep without health."""

import datetime as dt

from stridelake.operators import documents as D
from stridelake.operators import recovery as R
from stridelake.sources.schemas import LANDED

AS_OF = dt.date(2026, 1, 4)
T = dt.datetime(2026, 1, 5, 8, 0)


def day(n):
    return AS_OF - dt.timedelta(days=n)


def health_doc(d, rhr, hrv, battery):
    return (1, f"health_telemetry_{d}.json", T, str(d), (rhr, None, None, None, None), ((None, hrv, "BALANCED"),), [([[0, battery]],)], None)


def sleep_doc(d, seconds, score):
    return (1, f"sleep_data_{d}.json", T, (str(d), seconds, None, None, None, None, ((score, "GOOD"),), None, None, None, None, None))


def test_stale_snapshot_uses_latest_day_and_earlier_baseline(spark):
    health = D.flatten_health(spark.createDataFrame([health_doc(day(n), 50 + n, 60 + n, 40 + n) for n in (2, 3, 4, 5)], LANDED["health_docs"]))
    sleep = D.flatten_sleep(spark.createDataFrame([sleep_doc(day(2), 28800, 80)], LANDED["sleep_docs"]))
    snap = R.readiness_snapshot(R.health_trend(health, sleep, AS_OF, 8), AS_OF).first()
    assert (snap.data_date, snap.data_freshness) == (day(2), "latest_available")
    assert (snap.rhr_bpm, snap.rhr_7d_avg_bpm, snap.rhr_delta_bpm) == (52.0, 54.0, -2.0)
    assert (snap.sleep_score, snap.sleep_score_7d_avg, snap.sleep_delta) == (80.0, None, None)
    assert snap.body_battery_7d_avg == 44.0


def test_sleep_without_health_and_zero_sleep(spark):
    sleep = D.flatten_sleep(spark.createDataFrame([sleep_doc(day(1), 0, 70)], LANDED["sleep_docs"]))
    health = D.flatten_health(spark.createDataFrame([health_doc(day(2), 50, 60, 40)], LANDED["health_docs"]))
    soreness = spark.createDataFrame([(1, day(1), 6, T)], "athlete_id long, date date, soreness long, written_at timestamp_ntz")
    r = R.daily_readiness(health, sleep, soreness, day(1)).first()
    assert (r.sleep_time_hours, r.sleep_score, r.hrv_last_night_avg, r.soreness_level) == (None, 70, None, 6)
    assert R.daily_readiness(health, sleep, soreness, day(2)).count() == 0
    trend = R.health_trend(health, sleep, AS_OF).collect()
    assert [(t.date, t.sleep_score) for t in trend] == [(day(2), None)]


def test_zero_goal_is_red_without_share(spark):
    rows = [
        (1, f"hydration_{day(1)}.json", T, str(day(1)), 1500.4, 0.0, 300.0, None, None),
        (1, f"hydration_{day(2)}.json", T, str(day(2)), 2000.5, 2500.0, None, None, None),
        (1, f"hydration_{day(3)}.json", T, str(day(3)), None, 2500.0, None, None, None),
    ]
    got = {r.date: r for r in R.hydration_trend(D.flatten_hydration(spark.createDataFrame(rows, LANDED["hydration_docs"])), AS_OF).collect()}
    assert (got[day(1)].pct_of_goal, got[day(1)].status, got[day(1)].intake_ml) == (None, "red", 1500.0)
    assert (got[day(2)].pct_of_goal, got[day(2)].status, got[day(2)].intake_ml) == (80.0, "green", 2001.0)
    assert day(3) not in got


def test_one_weigh_in_has_no_change_and_no_trend(spark):
    weight = spark.createDataFrame(
        [(1, f"weight_history_{AS_OF}.json", T, [(str(day(3)), (80250.0, None, None, None, "SCALE")), (str(day(2)), (0.0, None, None, None, "SCALE"))])],
        LANDED["weight_docs"],
    )
    flat = D.flatten_weight(weight)
    snap = R.weight_snapshot(flat, AS_OF).first()
    assert (snap.latest_kg, snap.delta_kg, len(snap.entries)) == (80.25, None, 1)
    assert R.weight_trendline(flat, AS_OF).count() == 0
