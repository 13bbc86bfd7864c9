"""Shoe wear and race outlook with user edits built by the test (the landed tables hold none)."""

import datetime as dt
import random

from stridelake.operators import gear as G
from stridelake.operators import profiles as P
from stridelake.sources.schemas import LANDED, SAMPLES

AS_OF = dt.date(2026, 1, 20)


def run(activity, start, distances):
    return [(1, activity, start + dt.timedelta(minutes=i), 150, 80, d, 3.0, None, None, None, None, None, None, None, "f") for i, d in enumerate(distances)]


def test_shoe_wear_counts_runs_from_each_start_date(spark):
    samples = spark.createDataFrame(
        run("a", dt.datetime(2026, 1, 1, 7, 0), [0.0, 2500.0, 5000.0])
        + run("b", dt.datetime(2026, 1, 9, 23, 58), [0.0, 1000.0, 3000.0, 4000.0, 6000.0])
        + run("late", dt.datetime(2026, 1, 25, 7, 0), [0.0, 9000.0]),
        SAMPLES,
    )
    updates = spark.createDataFrame(
        [(1, dt.datetime(2026, 1, 5), "user", None, None, None, None,
          [("Old", None, None), ("New", "2026-01-10", 10), ("Spare", "2026-01-01", 0)])],
        LANDED["profile_updates"],
    )
    got = {r.name: r for r in G.shoe_wear(samples, P.merge_profiles(updates), AS_OF).collect()}
    assert (got["Old"].km_used, got["Old"].pct_life_used, got["Old"].status, got["Old"].gauge_color) == (11.0, 1.8, "ok", "green")
    assert (got["New"].km_used, got["New"].pct_life_used, got["New"].status, got["New"].gauge_pct) == (6.0, 60.0, "ok", 60.0)
    assert (got["Spare"].km_used, got["Spare"].pct_life_used, got["Spare"].gauge_pct) == (11.0, 0.0, 0.0)
    assert [got[n].shoe_position for n in ("Old", "New", "Spare")] == [1, 2, 3]


def test_worn_shoe_is_flagged(spark):
    samples = spark.createDataFrame(run("a", dt.datetime(2026, 1, 1, 7, 0), [0.0, 9500.0]), SAMPLES)
    updates = spark.createDataFrame([(1, dt.datetime(2026, 1, 5), "user", None, None, None, None, [("Racer", "2025-12-01", 10)])], LANDED["profile_updates"])
    r = G.shoe_wear(samples, P.merge_profiles(updates), AS_OF).first()
    assert (r.km_used, r.pct_life_used, r.status, r.gauge_pct, r.gauge_color) == (9.5, 95.0, "replace soon", 95.0, "red")


def test_race_outlook(spark):
    updates = spark.createDataFrame(
        [
            (1, dt.datetime(2026, 1, 5), "user", None, "2026-03-01", 5.0, "Spring half", []),
            (2, dt.datetime(2026, 1, 5), "user", None, "2025-12-01", None, "Past race", []),
        ],
        LANDED["profile_updates"],
    )
    predictions = spark.createDataFrame([(1, "half_marathon", 6300, "1:45:00", AS_OF)], "athlete_id long, race string, seconds long, formatted string, as_of_date date")
    got = {r.athlete_id: r for r in G.race_outlook(P.merge_profiles(updates), predictions, AS_OF).collect()}
    one = got[1]
    assert (one.days_to_race, one.race_passed, one.target_pace_text, one.target_half_sec) == (40, False, "5:00 min/km", 6329)
    assert (one.predicted_half_sec, one.gap_sec, one.gap_text) == (6300, -29, "-0:29")
    two = got[2]
    assert (two.days_to_race, two.race_passed, two.target_pace_text, two.gap_sec, two.gap_text) == (-50, True, None, None, None)


def test_shoe_distances_equal_a_plain_sum_over_runs(spark):
    """Random runs, some over midnight with gaps in their distance, and shoes started on any day."""
    draw, first = random.Random(4), dt.date(2026, 1, 1)
    runs, rows = {}, []
    for k in range(60):
        start = dt.datetime(2026, 1, draw.randrange(1, 20), draw.choice([7, 23]), 58)
        metres = [None if draw.random() < 0.2 else 100.0 * i + draw.randrange(100) for i in range(5)]
        runs[k] = [(start + dt.timedelta(minutes=i), m) for i, m in enumerate(metres)]
        rows += run(f"r{k}", start, metres)
    shoes = [(f"s{d}", str(first + dt.timedelta(days=d)), 700) for d in range(-1, 24)]
    updates = spark.createDataFrame([(a, dt.datetime(2026, 1, 5), "user", None, None, None, None, shoes) for a in (1, 2)], LANDED["profile_updates"])
    got = G.shoe_wear(spark.createDataFrame(rows, SAMPLES), P.merge_profiles(updates), AS_OF).collect()
    assert len(got) == 50 and all(r.km_used == 0 for r in got if r.athlete_id == 2)
    for r in got:
        if r.athlete_id == 1:
            want = sum(max((m or 0.0 for t, m in run if r.start_date <= t.date() <= AS_OF), default=0.0) for run in runs.values())
            assert abs(r.km_used - want / 1000) <= 0.05 + 1e-9
