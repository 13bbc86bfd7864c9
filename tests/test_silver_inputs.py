"""Queries over silver tables give the same answers as over landed ones, reading only needed months."""

import datetime as dt

from compare import diff, rows_of_spark
from stridelake.operators import load as L
from stridelake.operators import recovery as R
from stridelake.operators import runs as U
from stridelake.plans import jobs
from stridelake.plans.inputs import REPORT, Inputs
from stridelake.plans.silver_inputs import SilverInputs


def test_silver_inputs_match_landed_inputs(spark, data_root, tmp_path):
    landed = f"{data_root}/sf0.001"
    jobs.full_rebuild(spark, landed, str(tmp_path))
    silver, raw = SilverInputs(spark, str(tmp_path), landed), Inputs(spark, landed)
    as_of = REPORT.as_of

    recent = silver.samples_between(as_of - dt.timedelta(days=42), as_of)
    plan = recent._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan and "2025-11" in plan

    a = L.run_load_inputs(recent, as_of)
    b = L.run_load_inputs(raw.samples, as_of)
    assert not diff(rows_of_spark(a), rows_of_spark(b), b.columns)

    a = U.run_summary(silver.samples)
    b = U.run_summary(raw.samples)
    assert not diff(rows_of_spark(a), rows_of_spark(b), b.columns)

    a = R.health_trend(silver.health, silver.sleep, as_of)
    b = R.health_trend(raw.health, raw.sleep, as_of)
    assert not diff(rows_of_spark(a), rows_of_spark(b), b.columns)
