"""An easy and a hard run, one sample per minute, with figures worked out by hand.

Easy run 2026-03-21: 60 samples, distance 167 m per minute, HR 135, cadence 80,
speed 2.8 m/s, power 220. Hard run 2026-03-28: 48 samples, 175 m per minute,
HR 165, cadence 88, speed 3.5 m/s, power 310. Default zones; load uses LTHR 165.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stridelake.operators import biomechanics as B
from stridelake.operators import intensity as I
from stridelake.operators import load as L
from stridelake.operators import runs as U
from stridelake.sources.schemas import SAMPLES

AS_OF = dt.date(2026, 3, 28)


def _run(activity, day, rows, step, hr, cad, speed, power, step_len, vo, vr, gct, temp, alt, athlete=1):
    start = dt.datetime.combine(day, dt.time(7, 0))
    return [
        (athlete, activity, start + dt.timedelta(minutes=i), hr, cad, float(step * i), speed, power, step_len, vo, vr, gct, temp, alt, "f")
        for i in range(rows)
    ]


@pytest.fixture(scope="module")
def samples(spark):
    rows = _run("easy", dt.date(2026, 3, 21), 60, 167, 135, 80, 2.8, 220.0, 1100.0, 85.0, 8.5, 250.0, 18.0, 100.0)
    rows += _run("hard", dt.date(2026, 3, 28), 48, 175, 165, 88, 3.5, 310.0, 1250.0, 90.0, 7.8, 230.0, 20.0, 105.0)
    return spark.createDataFrame(rows, SAMPLES)


def profiles(spark, lthr):
    return spark.createDataFrame([(1, lthr)], "athlete_id long, lthr long")


def by_run(df):
    return {r["activity_id"]: r for r in df.collect()}


def test_recent_runs_minutes_metres_cadence(spark, samples):
    got = by_run(U.recent_runs(samples, profiles(spark, None)))
    assert (got["easy"].duration_minutes, got["easy"].total_distance_meters, got["easy"].avg_cadence_spm) == (59.0, 9853.0, 160.0)
    assert (got["hard"].duration_minutes, got["hard"].total_distance_meters, got["hard"].avg_cadence_spm) == (47.0, 8225.0, 176.0)


def test_zone_distribution_default_zones(spark, samples):
    got = by_run(U.zone_distribution(samples, profiles(spark, None)))
    assert (got["easy"].pct_z2, got["hard"].pct_z4) == (100.0, 100.0)


def test_weekly_minutes_from_samples(spark, samples):
    got = {r.week_start: r for r in I.weekly_intensity_samples(samples, profiles(spark, None), AS_OF).collect()}
    assert got[dt.date(2026, 3, 16)].z2_min == pytest.approx(59.0)
    assert got[dt.date(2026, 3, 23)].z4_min == pytest.approx(47.0)


def test_efficiency_keeps_only_easy_run(spark, samples):
    rows = I.efficiency_trend(samples, profiles(spark, None), AS_OF).collect()
    assert len(rows) == 1
    assert rows[0].avg_pace_sec_km == pytest.approx(357.142857, abs=1e-5)
    assert (rows[0].avg_hr, rows[0].total_km) == (135.0, 9.853)


def test_load_inputs_and_tss(spark, samples):
    inputs = by_run(L.run_load_inputs(samples, AS_OF))
    assert (inputs["easy"].duration_sec, inputs["easy"].hr_tss_numerator) == (3540.0, 64516500.0)
    assert (inputs["hard"].duration_sec, inputs["hard"].hr_tss_numerator) == (2820.0, 76774500.0)
    tss = by_run(L.run_tss(L.run_load_inputs(samples, AS_OF), profiles(spark, 165)))
    assert (tss["easy"].tss, tss["easy"].method, tss["hard"].tss) == (98.3, "power", 78.3)
    no_power = samples.withColumn("power", F.lit(None).cast("double"))
    tss = by_run(L.run_tss(L.run_load_inputs(no_power, AS_OF), profiles(spark, 165)))
    assert (tss["easy"].tss, tss["easy"].method, tss["hard"].tss) == (65.8, "hr", 78.3)


def test_no_threshold_means_no_load(spark, samples):
    assert L.run_tss(L.run_load_inputs(samples, AS_OF), profiles(spark, None)).count() == 0


def test_load_status_worked_example(spark, samples):
    daily = L.daily_load(L.run_tss(L.run_load_inputs(samples, AS_OF), profiles(spark, 165)), AS_OF)
    assert daily.count() == 8
    status = L.load_status(L.load_curve(daily), AS_OF).first()
    assert (status.atl_fatigue, status.ctl_fitness, status.tsb_form) == (32.7, 22.1, -10.6)
    assert (status.form_label, status.acr_ratio, status.acr_status) == ("High Fatigue", 1.48, "amber — monitor closely")


def test_km_since(spark, samples):
    p = profiles(spark, None)
    assert U.km_since(samples, p, dt.date(2026, 1, 1), AS_OF).first().total_km == 18.1
    assert U.km_since(samples, p, dt.date(2026, 3, 22), AS_OF).first().total_km == 8.2
    assert U.km_since(samples, p, dt.date(2099, 1, 1), AS_OF).first().total_km == 0.0


def test_form_has_no_spread_and_no_drift(spark, samples):
    bio = B.run_biomechanics(samples, profiles(spark, None))
    got = by_run(B.run_form_snapshot(bio, spark.createDataFrame([], "athlete_id long, activity_id string, pct_z1 double, pct_z2 double, pct_z3 double, pct_z4 double, pct_z5 double")))
    for run in ("easy", "hard"):
        assert (got[run].std_gct_ms, got[run].cadence_drift_spm, got[run].hr_drift_bpm, got[run].gct_drift_ms) == (0.0, 0.0, 0.0, 0.0)
    assert (got["easy"].avg_pace, got["hard"].avg_pace) == ("5:57 min/km", "4:45 min/km")
    assert got["easy"].zone_source == "computed"


def test_thirds_split_uneven_runs(spark):
    # Ten moving samples: the first third is rows 1-3 and the last third rows 7-10.
    rows = [(1, "t", dt.datetime(2026, 1, 1, 7, 0, i), 100 + i, 80, float(i), 3.0, None, None, None, None, 200.0 + i, None, None, "f") for i in range(10)]
    samples = spark.createDataFrame(rows, SAMPLES)
    got = B.run_biomechanics(samples, profiles(spark, None)).first()
    assert (got.hr_first_third, got.hr_last_third) == (101.0, 107.5)


def test_activity_ids_compare_as_text(spark):
    rows = [(1, "123", dt.datetime(2026, 1, 1, 7, 0, i), 140, 80, 10.0 * i, 3.0, None, None, None, None, None, None, None, "f") for i in range(3)]
    rows += [(1, "12345", dt.datetime(2026, 1, 2, 7, 0, i), 150, 80, 20.0 * i, 3.0, None, None, None, None, None, None, None, "f") for i in range(5)]
    rows += [(2, "123", dt.datetime(2026, 1, 3, 7, 0, i), 160, 80, 30.0 * i, 3.0, None, None, None, None, None, None, None, "f") for i in range(4)]
    got = {(r.athlete_id, r.activity_id): r for r in U.run_summary(spark.createDataFrame(rows, SAMPLES)).collect()}
    assert set(got) == {(1, "123"), (1, "12345"), (2, "123")}
    assert (got[(1, "123")].total_distance_km, got[(1, "12345")].total_distance_km, got[(2, "123")].total_distance_km) == (0.02, 0.08, 0.09)


def test_run_landed_many_times_keeps_first_landing(spark):
    from stridelake.operators import samples as S

    base = dt.datetime(2026, 1, 1, 7, 0)
    rows = []
    for copy in range(6):
        landed = dt.datetime(2026, 1, 2, 8, copy)
        for i in range(5):
            hr = 140 + copy
            rows.append((1, "9", "run_2026-01-01_9.zip", landed, base + dt.timedelta(seconds=i), hr, 80, float(i), 3.0, None, None, None, None, None, None, None, None))
    rows.append((1, "8", "run_2026-01-01_8.zip", base, base, 150, 80, 0.0, 3.0, None, None, None, None, None, None, None, None))
    from stridelake.sources.schemas import LANDED

    records = spark.createDataFrame(rows, LANDED["run_records"])
    got = S.load_samples(records).collect()
    assert sorted((r.activity_id, r.heart_rate) for r in got) == [("8", 150)] + [("9", 140)] * 5
