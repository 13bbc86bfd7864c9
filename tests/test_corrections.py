"""Late, repeated and corrected rows, with results worked out by hand."""

import datetime as dt
import os

import pyarrow.parquet as pq

from stridelake.operators import catalog, documents, profiles
from stridelake.plans import jobs
from stridelake.plans.silver_inputs import SilverInputs
from stridelake.sources.schemas import LANDED
from stridelake.streaming.runs import publish_rest, start_run_ingest
from stridelake.streaming.sync import SilverSync


def at(day, hour=8, month=1):
    return dt.datetime(2026, month, day, hour)


def landed(spark, kind, rows):
    """Rows of a landed table from dicts; fields left out are NULL."""
    names = spark.createDataFrame([], LANDED[kind]).columns
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], LANDED[kind])


def record(run, second, landed_at, file="run_2026-01-02_7.zip", rate=140):
    return {"athlete_id": 1, "activity_id": run, "source_file": file, "landed_at": landed_at, "timestamp": at(2) + dt.timedelta(seconds=second), "heart_rate": rate}


def test_a_file_older_than_those_already_read_is_loaded(spark, tmp_path):
    landing, samples = tmp_path / "landing", str(tmp_path / "samples")
    landing.mkdir()

    def land(name, run, age_days):
        pq.write_table(landed(spark, "run_records", [record(run, 0, at(3))]).toArrow(), landing / name)
        then = dt.datetime.now().timestamp() - 86400 * age_days
        os.utime(landing / name, (then, then))

    land("run_records_new.parquet", "7", 0)
    start_run_ingest(spark, str(landing), samples, str(tmp_path / "c")).awaitTermination()
    land("run_records_old.parquet", "8", 10)
    start_run_ingest(spark, str(landing), samples, str(tmp_path / "c")).awaitTermination()
    publish_rest(spark, samples)
    assert {r.activity_id for r in spark.read.parquet(samples).collect()} == {"7", "8"}


def test_a_later_landing_under_another_months_file_name_adds_nothing(spark, tmp_path):
    samples = str(tmp_path / "samples")
    jobs.load_new_runs(landed(spark, "run_records", [record("7", 0, at(3)), record("7", 1, at(3))]), samples)
    again = [record("7", k, at(9), "run_2026-02-02_7.zip", 99) for k in range(3)]
    jobs.load_new_runs(landed(spark, "run_records", again), samples)
    assert sorted(r.heart_rate for r in spark.read.parquet(samples).collect()) == [140, 140]


def test_a_day_refetched_empty_disappears_from_silver(spark, tmp_path):
    sync = SilverSync(spark, str(tmp_path))
    day = {"athlete_id": 1, "file_name": "hydration_2026-01-05.json", "landed_at": at(5), "calendarDate": "2026-01-05", "valueInML": 900.0}
    sync.merge_monthly("hydration_docs", landed(spark, "hydration_docs", [day]), 0)
    assert sync.current("hydration").count() == 1
    sync.merge_monthly("hydration_docs", landed(spark, "hydration_docs", [{k: day[k] for k in ("athlete_id", "file_name")} | {"landed_at": at(6)}]), 1)
    assert sync.current("hydration").count() == 0


def test_zones_refetched_under_another_months_file_replace_the_old_ones(spark, tmp_path):
    sync = SilverSync(spark, str(tmp_path))

    def zones(activity, month, seconds, landed_at):
        return {"athlete_id": 1, "file_name": f"hr_zones_2026-{month:02d}-03_{activity}.json", "landed_at": landed_at, "activity_id": activity,
                "date": f"2026-{month:02d}-03", "zones": [(1, seconds, 90), (2, 60.0, 120)]}

    batches = [[zones("7", 1, 60.0, at(3)), zones("8", 1, 60.0, at(3))], [zones("7", 2, 180.0, at(9))], [zones("8", 1, 540.0, at(11))]]
    for number, rows in enumerate(batches):
        sync.merge_monthly("hr_zone_docs", landed(spark, "hr_zone_docs", rows), number)
    whole = documents.flatten_hr_zones(landed(spark, "hr_zone_docs", [r for rows in batches for r in rows]))
    got = sync.current("hr_zones")
    assert sorted(map(str, got.select(*whole.columns).collect())) == sorted(map(str, whole.collect())) and got.count() == 2


def test_every_daily_upsert_keeps_the_dates_of_those_before(spark, tmp_path):
    for day in (1, 2, 3):
        folder = tmp_path / f"landed{day}"
        rows = [{"athlete_id": 1, "entry_date": dt.date(2026, 1, day), "soreness": day, "written_at": at(day)}]
        landed(spark, "soreness_entries", rows).write.parquet(f"{folder}/soreness_entries.parquet")
        merged = jobs.upsert_daily_inputs(spark, str(folder), str(tmp_path / "out"))
    assert sorted((r.date.day, r.soreness) for r in merged.collect()) == [(1, 1), (2, 2), (3, 3)]


def test_a_second_rebuild_replaces_the_tables_as_a_set(spark, tmp_path):
    out = str(tmp_path / "silver")
    for number in (1, 2):
        folder = tmp_path / f"landed{number}"
        landed(spark, "run_records", [record("7", k, at(3)) for k in range(number)]).write.parquet(f"{folder}/run_records.parquet")
        jobs.full_rebuild(spark, str(folder), out)
        jobs.merge_profiles(spark, str(folder), str(tmp_path / "profiles"))
        assert SilverInputs(spark, out, str(folder)).table("samples").count() == number


def test_a_repeated_newest_reading_does_not_hide_the_change(spark):
    reading = lambda day, bpm: {"athlete_id": 1, "updated_at": at(day), "source": "device", "lthr_bpm": bpm}
    rows = [reading(1, 160.0), reading(5, 171.9), reading(5, 171.9)]
    got = profiles.merge_profiles(landed(spark, "profile_updates", rows)).first()
    assert (got.lthr, got.lthr_changed) == (171, True)
    got = profiles.merge_profiles(landed(spark, "profile_updates", [reading(1, 171.2), *rows[1:]])).first()
    assert (got.lthr, got.lthr_changed) == (171, False)


def test_an_activity_without_listing_time_keeps_its_fields(spark):
    rows = [{"athlete_id": 1, "activityId": 7, "activityName": "Morning", "activityType": ("running",), "startTimeLocal": "2026-01-02 07:00:00", "duration": 60.0}]
    got = catalog.select_activities(landed(spark, "activity_catalog", rows), "running", dt.date(2026, 1, 2), dt.date(2026, 1, 2)).collect()
    assert [(r.activity_name, r.duration, r.start_time_local) for r in got] == [("Morning", 60.0, at(2, 7))]
