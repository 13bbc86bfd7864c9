"""Plan shape and scale invariants: one shuffle of samples, no Python, no cartesian products."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from compare import diff, duckdb_over, rows_of_spark, run_sql
from stridelake.operators import runs as U
from stridelake.plans import jobs, queries
from stridelake import catalog
from stridelake.plans.reference_sql import REFERENCE_SQL
from stridelake.sources.schemas import LANDED

SAMPLE_QUERIES = [
    "zone_distribution", "recent_runs", "run_biomechanics", "weekly_intensity_samples", "weekly_intensity",
    "intensity_balance", "run_load_inputs", "run_summary", "daily_load", "load_curve", "load_curve_full_history",
    "load_status", "km_since", "best_efforts", "athlete_days",
]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(catalog.QUERIES))
def test_no_python_and_no_cartesian_product(spark, data_root, name):
    plan = physical(getattr(queries, name)(spark, f"{data_root}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "SinglePartition"):
        assert bad not in plan, f"{name} plans {bad}"


@pytest.mark.parametrize("name", [*SAMPLE_QUERIES, "run_form_snapshot", "grade_biomechanics"])
@pytest.mark.parametrize("broadcast", ["-1", "10m"])
def test_samples_shuffle_once(spark, data_root, name, broadcast):
    """One exchange carries samples, whether or not the first landings are small enough to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        df = getattr(queries, name)(spark, f"{data_root}/sf0.001")
        plan = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    exchanges = re.findall(r"\(\d+\) Exchange\nInput[^\n]*", plan)
    assert len([e for e in exchanges if " timestamp#" in e or "[timestamp#" in e]) == 1, "\n".join(exchanges)
    scans = [line for line in physical(df).splitlines() if "run_records.parquet" in line]
    # Finding the first landings reads three narrow columns and no sample.
    of_samples = [line for line in scans if "timestamp#" in line]
    assert (len(of_samples), len(scans)) == (1, 2), f"{name} scans run records {len(scans)} times"


@pytest.mark.parametrize("broadcast", ["-1", "10m"])
def test_appended_samples_shuffle_once(spark, tmp_path, broadcast):
    """The same holds for samples on their way into the table, which are sorted once, by month."""
    run, landed = "athlete_id BIGINT, activity_id STRING", dt.datetime(2026, 1, 3)
    row = {"athlete_id": 1, "activity_id": "7", "source_file": "run_2026-01-02_7.zip", "landed_at": landed, "timestamp": dt.datetime(2026, 1, 2)}
    names = spark.createDataFrame([], LANDED["run_records"]).columns
    spark.createDataFrame([tuple(row.get(n) for n in names)], LANDED["run_records"]).write.parquet(str(tmp_path / "records"))
    spark.createDataFrame([(1, "7", landed)], f"{run}, first_landed_at TIMESTAMP_NTZ").write.parquet(str(tmp_path / "landings"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        samples = jobs.new_samples(spark.read.parquet(str(tmp_path / "records")), spark.read.parquet(str(tmp_path / "landings")))
        samples = samples.sortWithinPartitions("month", "athlete_id", "activity_id", "timestamp")
        plan = spark._jvm.PythonSQLUtils.explainString(samples._jdf.queryExecution(), "formatted")
        assert samples.count() == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    exchanges = re.findall(r"\(\d+\) Exchange\nInput[^\n]*", plan)
    assert len([e for e in exchanges if " timestamp#" in e or "[timestamp#" in e]) == 1, "\n".join(exchanges)
    assert len(re.findall(r"\(\d+\) Sort\nInput[^\n]*month#", plan)) == 1, plan


@pytest.mark.parametrize("name", ["run_load_inputs", "run_tss", "daily_load", "load_curve", "load_status"])
def test_dates_reach_the_scan_of_samples(spark, data_root, name):
    plan = physical(getattr(queries, name)(spark, f"{data_root}/sf0.001"))
    scan, = [line for line in plan.splitlines() if "run_records.parquet" in line and "timestamp#" in line]
    assert "GreaterThanOrEqual(timestamp" in scan, scan


def test_newest_runs_are_limited_before_the_shuffle(spark, data_root):
    plan = physical(queries.recent_runs(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("name", ["zone_distribution", "recent_runs", "run_biomechanics", "weekly_intensity_samples", "efficiency_trend"])
def test_histogram_path_when_thresholds_are_too_many_to_broadcast(spark, data_root, monkeypatch, name):
    monkeypatch.setattr(U, "BROADCAST_MAX_ROWS", 0)
    folder = f"{data_root}/odd"
    df = getattr(queries, name)(spark, folder)
    expected = run_sql(duckdb_over(folder), REFERENCE_SQL[name])
    assert not diff(rows_of_spark(df), expected, df.columns)


def test_adding_an_athlete_changes_no_other_rows(spark, data_root):
    folder = f"{data_root}/sf0.001"
    base = queries.Inputs(spark, folder)
    samples = base.samples
    copy = samples.withColumn("athlete_id", F.col("athlete_id") + 10**12)
    both = samples.unionByName(copy)
    alone = rows_of_spark(U.zone_distribution(samples, base.profiles))
    together = rows_of_spark(U.zone_distribution(both, base.profiles).filter(F.col("athlete_id") < 10**12))
    assert not diff(together, alone, ["athlete_id", "activity_id", "pct_z1", "pct_z2", "pct_z3", "pct_z4", "pct_z5"])


def test_repartitioning_changes_nothing(spark, data_root):
    base = queries.Inputs(spark, f"{data_root}/sf0.001")
    cols = ["athlete_id", "activity_id", "run_date", "total_distance_km", "avg_heart_rate", "avg_pace"]
    a = rows_of_spark(U.run_summary(base.samples).select(*cols))
    b = rows_of_spark(U.run_summary(base.samples.repartition(13, "timestamp")).select(*cols))
    assert not diff(a, b, cols)


def test_zone_shares_add_up_to_the_share_of_samples_with_heart_rate(spark, data_root):
    base = queries.Inputs(spark, f"{data_root}/sf0.001")
    shares = U.zone_distribution(base.samples, base.profiles)
    with_hr = base.samples.groupBy("athlete_id", "activity_id").agg(
        (F.count("heart_rate") / F.count(F.lit(1)) * 100).alias("hr_pct")
    )
    for r in shares.join(with_hr, ["athlete_id", "activity_id"]).collect():
        total = r.pct_z1 + r.pct_z2 + r.pct_z3 + r.pct_z4 + r.pct_z5
        assert abs(total - r.hr_pct) <= 0.25 + 1e-9


def test_weekly_zone_minutes_add_up(spark, data_root):
    for r in queries.weekly_intensity(spark, f"{data_root}/sf0.01").collect():
        parts = r.z1_min + r.z2_min + r.z3_min + r.z4_min + r.z5_min
        assert abs(parts - r.total_min) <= (0.25 if r.source == "device" else 1e-6)
