"""Every published query and job by name, for the command line and ad-hoc use."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stridelake.plans import jobs, landing, queries
from stridelake.streaming import runs, sync

QUERIES = (
    "read_bronze", "days_to_refresh", "pending_activities", "select_activities",
    "flatten_sleep", "flatten_health", "flatten_hydration", "flatten_weight", "flatten_hr_zones",
    "flatten_strength_sessions", "flatten_strength_sets", "latest_snapshot", "active_plan",
    "planned_workouts", "race_predictions", "run_summary", "recent_runs", "zone_distribution",
    "hr_profile", "km_since", "time_of_day_performance", "run_biomechanics", "run_form_snapshot",
    "grade_biomechanics", "run_load_inputs", "run_tss", "run_tss_approx", "daily_load", "load_curve",
    "load_curve_full_history", "load_status", "weekly_intensity_samples", "weekly_intensity_device",
    "weekly_intensity", "intensity_balance", "efficiency_trend", "efficiency_shift", "health_trend",
    "daily_readiness", "readiness_snapshot", "readiness_deltas", "hydration_trend", "weight_snapshot",
    "weight_trendline", "recovery_correlations", "strength_summary", "shoe_wear", "race_outlook",
    "training_flags", "athlete_context", "athlete_days", "best_efforts", "plan_adherence",
)
JOBS = (
    "load_samples", "validate_records", "upsert_daily_inputs", "merge_profiles", "full_rebuild",
    "gold_sql", "athlete_dashboard",
)
RAW_JOBS = ("ingest_archives", "read_json_documents", "nightly_refresh")


def get(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """The function computing ``name`` from ``(spark, landed folder)``."""
    if name in JOBS:
        return getattr(jobs, name)
    if name in RAW_JOBS:
        return getattr(landing, name)
    if name in QUERIES:
        return getattr(queries, name)
    if name == "stream_run_ingest":
        return runs.stream_run_ingest
    if name == "incremental_sync":
        return sync.incremental_sync
    raise KeyError(f"unknown query {name!r}")


def names() -> list[str]:
    return [*QUERIES, *JOBS, *RAW_JOBS, "stream_run_ingest", "incremental_sync"]
