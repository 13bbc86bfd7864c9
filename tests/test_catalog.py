"""What a sync must fetch, and catalog activities still missing files."""

import datetime as dt

from stridelake.operators import catalog as C
from stridelake.sources.schemas import LANDED

AS_OF = dt.date(2026, 1, 4)
T = dt.datetime(2026, 1, 4, 9, 0)


def empty(spark, name):
    return spark.createDataFrame([], LANDED[name])


def test_athlete_without_sleep_starts_the_day_before(spark):
    health = spark.createDataFrame([(5, "health_telemetry_2026-01-04.json", T, "2026-01-04", None, None, None, None)], LANDED["health_docs"])
    got = {(r.kind, r.date): r.reason for r in C.days_to_refresh(empty(spark, "sleep_docs"), health, empty(spark, "hydration_docs"), AS_OF).collect()}
    assert got[("sleep", dt.date(2026, 1, 3))] == "missing" and got[("sleep", AS_OF)] == "missing"
    assert got[("health", dt.date(2026, 1, 3))] == "missing" and got[("health", AS_OF)] == "refresh"
    assert sorted(d for k, d in got if k == "hydration") == [AS_OF - dt.timedelta(days=i) for i in range(7, -1, -1)]
    assert len(got) == 4 + 8


def test_old_documents_are_not_refetched(spark):
    sleep = spark.createDataFrame(
        [(5, f"sleep_data_2026-01-0{d}.json", T, None) for d in (1, 2, 3, 4)], LANDED["sleep_docs"]
    )
    got = {(r.kind, r.date): r.reason for r in C.days_to_refresh(sleep, empty(spark, "health_docs"), empty(spark, "hydration_docs"), AS_OF).collect()}
    # Candidates start at the latest sleep date, here as_of itself.
    assert got[("sleep", AS_OF)] == "refresh" and ("sleep", dt.date(2026, 1, 3)) not in got
    assert got[("health", AS_OF)] == "missing" and ("health", dt.date(2026, 1, 3)) not in got
    assert sorted(d for k, d in got if k == "hydration") == [AS_OF - dt.timedelta(days=i) for i in range(7, -1, -1)]


def test_pending_activities_match_by_athlete_and_exact_id(spark):
    catalog = spark.createDataFrame(
        [
            (1, 123, "Run", ("running",), "2026-01-01 07:00:00", 1800.0, T),
            (1, 123, "Run", ("running",), "2026-01-01 07:00:00", 1800.0, T),
            (1, 77, "Lift", ("strength_training",), "2026-01-02T18:00:00", 2400.0, T),
            (1, 78, "Swim", ("lap_swimming",), "2026-01-02T18:00:00", 2400.0, T),
            (1, 79, "Treadmill", ("treadmill_running",), "2026-01-02T18:00:00", 2400.0, T),
        ],
        LANDED["activity_catalog"],
    )
    runs = spark.createDataFrame(
        [(2, "123", "run_2026-01-01_123.zip", T, T, None, None, None, None, None, None, None, None, None, None, None, None),
         (1, "12345", "run_2026-01-01_12345.zip", T, T, None, None, None, None, None, None, None, None, None, None, None, None)],
        LANDED["run_records"],
    )
    got = sorted(tuple(r) for r in C.pending_activities(catalog, runs, empty(spark, "hr_zone_docs"), empty(spark, "strength_docs")).collect())
    assert got == [(1, "123", "samples"), (1, "123", "zones"), (1, "77", "strength")]


def test_the_newest_listing_decides_about_type_and_date(spark):
    later = T + dt.timedelta(hours=1)
    rows = [
        (1, 1, "Run", ("running",), "2025-12-31 07:00:00", 1800.0, T), (1, 1, "Moved", ("running",), "2026-01-01 07:00:00", 1800.0, later),
        (1, 2, "Run", ("running",), "2025-12-01T07:00:00", 1800.0, T), (1, 2, "Ride", ("cycling",), "2025-12-01 07:00:00", 1800.0, later),
        (1, 3, "Hike", ("hiking",), "2025-12-31 23:59:59", None, T), (1, 3, "Run after all", ("running",), "2025-12-31 23:59:59", None, later),
        (2, 1, "Run", ("running",), "2025-12-01 00:00:00", 60.0, T), (2, 4, None, None, "2025-12-05 00:00:00", 60.0, T),
    ]
    catalog = spark.createDataFrame(rows, LANDED["activity_catalog"])
    got = C.select_activities(catalog, "running", dt.date(2025, 12, 1), dt.date(2025, 12, 31)).collect()
    assert sorted((r.athlete_id, r.activity_id, r.activity_name) for r in got) == [(1, "3", "Run after all"), (2, "1", "Run")]
