"""Athlete-entered records: validation, the soreness upsert and profile merging."""

import datetime as dt
import random

from stridelake.operators import profiles as P
from stridelake.sources.schemas import LANDED

D1 = dt.date(2026, 3, 21)


def ts(h):
    return dt.datetime(2026, 3, 21, h, 0)


def test_last_valid_write_wins_in_any_order(spark):
    writes = [(1, D1, 3, ts(8)), (1, D1, 8, ts(9)), (1, D1, 11, ts(10)), (1, D1, None, ts(11)), (1, D1, 8, ts(9)),
              (1, dt.date(2026, 3, 22), 2, ts(7)), (2, D1, 4, ts(9)), (2, D1, 6, ts(9))]
    expected = None
    for seed in range(3):
        shuffled = writes[:]
        random.Random(seed).shuffle(shuffled)
        got = sorted((r.athlete_id, r.date, r.soreness) for r in P.upsert_daily_inputs(spark.createDataFrame(shuffled, LANDED["soreness_entries"])).collect())
        expected = expected or got
        assert got == expected
    assert expected == [(1, D1, 8), (1, dt.date(2026, 3, 22), 2), (2, D1, 6)]


def test_upsert_merges_with_existing_table(spark):
    first = P.upsert_daily_inputs(spark.createDataFrame([(1, D1, 3, ts(8))], LANDED["soreness_entries"]))
    later = P.upsert_daily_inputs(spark.createDataFrame([(1, D1, 8, ts(9)), (1, D1, 0, ts(12))], LANDED["soreness_entries"]), first)
    assert [(r.soreness, r.written_at) for r in later.collect()] == [(8, ts(9))]


def test_quarantine_lists_sorted_violations(spark):
    sore = spark.createDataFrame([(1, D1, 0, ts(8)), (1, D1, 0, ts(8)), (1, D1, None, ts(9)), (1, D1, 5, ts(10))], LANDED["soreness_entries"])
    prof = spark.createDataFrame(
        [
            (1, ts(1), "device", 0.0, None, None, None, None),
            (1, ts(2), "user", None, "2026-13-01", 5.0, "Race", [(" ", None, None)]),
            (1, ts(3), "user", None, "2026-10-01", 5.0, "Race", [("Shoe", None, None)]),
        ],
        LANDED["profile_updates"],
    )
    valid_sore, valid_prof, quarantine = P.validate_records(sore, prof)
    got = sorted((r.source_table, r.record_time.hour, tuple(r.violations)) for r in quarantine.collect())
    assert got == [
        ("profile_updates", 1, ("lthr_invalid",)),
        ("profile_updates", 2, ("race_date_invalid", "shoe_name_missing")),
        ("soreness_entries", 8, ("soreness_out_of_range",)),
        ("soreness_entries", 9, ("soreness_missing",)),
    ]
    assert valid_sore.count() == 1 and valid_prof.count() == 1


def test_merge_profiles(spark):
    rows = [
        (1, ts(1), "device", 182.0, None, None, None, None),
        (1, ts(2), "device", 180.4, None, None, None, None),
        (1, ts(3), "user", None, "2026-10-01", 5.25, "Autumn half", [("A", None, None), ("B", "2026-01-01", 0)]),
        (1, ts(4), "device", -1.0, None, None, None, None),
        (2, ts(1), "device", 170.9, None, None, None, None),
        (3, ts(1), "user", None, None, None, None, None),
    ]
    got = {r.athlete_id: r for r in P.merge_profiles(spark.createDataFrame(rows, LANDED["profile_updates"])).collect()}
    assert (got[1].lthr, got[1].lthr_changed, got[1].target_race_date) == (180, True, dt.date(2026, 10, 1))
    assert [(s.name, s.start_date, s.max_km) for s in got[1].shoes] == [("A", dt.date(2000, 1, 1), 600), ("B", dt.date(2026, 1, 1), 0)]
    assert (got[2].lthr, got[2].lthr_changed, got[2].shoes) == (170, False, [])
    assert (got[3].lthr, got[3].race_name, got[3].shoes) == (None, None, [])
