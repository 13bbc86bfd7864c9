"""Jobs that write: the full rebuild, samples, quarantine, profiles, ad-hoc SQL and the dashboard."""

import pytest

from compare import diff, rows_of_spark
from stridelake.plans import jobs, queries
from stridelake.plans.jobs import SILVER_ORDER
from stridelake.sources.silver import newest_set


def test_full_rebuild_twice_gives_identical_tables(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    first = {r.table_name: r.rows for r in jobs.full_rebuild(spark, folder, str(tmp_path / "a")).collect()}
    second = {r.table_name: r.rows for r in jobs.full_rebuild(spark, folder, str(tmp_path / "b")).collect()}
    assert list(first) == list(SILVER_ORDER) and first == second
    for table in SILVER_ORDER:
        a = spark.read.parquet(f"{newest_set(spark, str(tmp_path / 'a'))}/{table}")
        b = spark.read.parquet(f"{newest_set(spark, str(tmp_path / 'b'))}/{table}")
        assert not diff(rows_of_spark(a), rows_of_spark(b), a.columns), table
    quarantined = spark.read.parquet(f"{newest_set(spark, str(tmp_path / 'a'))}/quarantine/sleep")
    assert quarantined.filter("date IS NOT NULL").count() == 0


def test_full_rebuild_writes_month_partitions(spark, data_root, tmp_path):
    jobs.full_rebuild(spark, f"{data_root}/sf0.001", str(tmp_path))
    samples = next(tmp_path.glob("set=*/samples"))
    months = {p.name for p in samples.iterdir() if p.name.startswith("month=")}
    assert months and all(len(m) == len("month=2025-07") for m in months)


def test_load_samples_job_skips_loaded_runs(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    written = jobs.load_samples(spark, folder, str(tmp_path))
    computed = queries.load_samples(spark, folder)
    assert not diff(rows_of_spark(written), rows_of_spark(computed), computed.columns)
    again = jobs.load_samples(spark, folder, str(tmp_path))
    assert again.count() == written.count()


def test_validate_and_profile_jobs_write_tables(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    quarantine = jobs.validate_records(spark, folder, str(tmp_path / "v"))
    assert quarantine.count() == queries.validate_records(spark, folder).count()
    assert (tmp_path / "v" / "soreness_entries").exists() and (tmp_path / "v" / "profile_updates").exists()
    athletes = jobs.merge_profiles(spark, folder, str(tmp_path / "p"))
    assert athletes.count() == queries.merge_profiles(spark, folder).count()
    assert (tmp_path / "p" / "shoes").exists()


def test_daily_inputs_upsert_is_idempotent(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    first = jobs.upsert_daily_inputs(spark, folder, str(tmp_path))
    second = jobs.upsert_daily_inputs(spark, folder, str(tmp_path))
    assert not diff(rows_of_spark(first), rows_of_spark(second), first.columns)


def test_adhoc_sql_is_read_only_and_capped(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = jobs.gold_sql(spark, folder, "SELECT athlete_id, timestamp FROM samples").collect()
    assert len(rows) == jobs.MAX_ADHOC_ROWS
    for statement in ("DROP VIEW samples", "INSERT INTO samples SELECT * FROM samples", "SELECT 1; DROP VIEW samples", "-- note\nDELETE FROM x"):
        with pytest.raises(ValueError):
            jobs.gold_sql(spark, folder, statement)
    assert jobs.is_select("-- comment\n  select 1")


def test_dashboard_one_row_per_athlete(spark, data_root):
    df = jobs.athlete_dashboard(spark, f"{data_root}/sf0.001")
    rows = df.collect()
    assert len(rows) == len({r.athlete_id for r in rows}) > 0
    assert {"load_curve", "weekly_intensity", "readiness", "hydration", "weight", "shoes", "race_outlook"} <= set(df.columns)


def test_context_has_one_record_per_athlete(spark, data_root):
    rows = queries.athlete_context(spark, f"{data_root}/odd").collect()
    assert len(rows) == len({r.athlete_id for r in rows})
    assert all(r.context_json.startswith("{") for r in rows)


def test_rebuild_writes_empty_tables_with_their_schema(spark, data_root, tmp_path):
    import shutil

    landed = tmp_path / "landed"
    landed.mkdir()
    for name in ("run_records", "sleep_docs"):
        shutil.copy(f"{data_root}/sf0.001/{name}.parquet", landed / f"{name}.parquet")
    counts = {r.table_name: r.rows for r in jobs.full_rebuild(spark, str(landed), str(tmp_path / "silver")).collect()}
    assert counts["health"] == 0 and counts["sleep"] > 0 and counts["samples"] > 0
    health = spark.read.parquet(f"{newest_set(spark, str(tmp_path / 'silver'))}/health")
    assert "resting_heart_rate" in health.columns and health.count() == 0
