"""The published queries: each reads the landed tables under ``root`` and returns a DataFrame.

Every function takes ``(spark, root)`` and optional report parameters, reads
only the landed tables it needs, and composes operators into one lazy plan.
Jobs that write (silver tables, quarantine, streams) live in ``plans.jobs``
and ``streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stridelake.operators import biomechanics as B
from stridelake.operators import catalog as C
from stridelake.operators import coaching as K
from stridelake.operators import documents as D
from stridelake.operators import gear as G
from stridelake.operators import intensity as I
from stridelake.operators import load as L
from stridelake.operators import profiles as P
from stridelake.operators import recovery as R
from stridelake.operators import runs as U
from stridelake.operators import strength as S
from stridelake.operators.adherence import plan_adherence as adherence
from stridelake.operators.days import athlete_days as wide_days
from stridelake.operators.efforts import best_efforts as efforts
from stridelake.plans.inputs import REPORT, Inputs, Params

# ---------------------------------------------------------------- bronze and catalog


def read_bronze(spark: SparkSession, root: str, params: Params = REPORT) -> DataFrame:
    """Inventory of landed files, landings and date coverage per kind and athlete."""
    t = Inputs(spark, root).landed
    return C.read_bronze(
        {
            "run": (t.run_records, "source_file"),
            "sleep": (t.sleep_docs, "file_name"),
            "health": (t.health_docs, "file_name"),
            "hydration": (t.hydration_docs, "file_name"),
            "weight": (t.weight_docs, "file_name"),
            "hr_zones": (t.hr_zone_docs, "file_name"),
            "strength": (t.strength_docs, "file_name"),
            "plan": (t.plan_docs, "file_name"),
            "race_predictions": (t.race_prediction_docs, "file_name"),
        }
    )


def select_activities(spark: SparkSession, root: str, params: Params = REPORT) -> DataFrame:
    """Catalog activities of one type started within a date range."""
    t = Inputs(spark, root).landed
    return C.select_activities(t.activity_catalog, params.activity_type, params.activities_from, params.activities_to)


def pending_activities(spark: SparkSession, root: str, params: Params = REPORT) -> DataFrame:
    """Catalog activities whose files have not landed yet."""
    t = Inputs(spark, root).landed
    return C.pending_activities(t.activity_catalog, t.run_records, t.hr_zone_docs, t.strength_docs)


def days_to_refresh(spark: SparkSession, root: str, params: Params = REPORT) -> DataFrame:
    """Athlete days and kinds the next sync must fetch."""
    t = Inputs(spark, root).landed
    return C.days_to_refresh(t.sleep_docs, t.health_docs, t.hydration_docs, params.as_of)


# ---------------------------------------------------------------- documents


def flatten_sleep(spark: SparkSession, root: str, params: Params = REPORT) -> DataFrame:
    return Inputs(spark, root).sleep


def flatten_health(spark: SparkSession, root: str, params: Params = REPORT) -> DataFrame:
    return Inputs(spark, root).health


def flatten_hydration(spark: SparkSession, root: str, params: Params = REPORT) -> DataFrame:
    return Inputs(spark, root).hydration


def flatten_weight(spark: SparkSession, root: str, params: Params = REPORT) -> DataFrame:
    return Inputs(spark, root).weight


def flatten_hr_zones(spark: SparkSession, root: str, params: Params = REPORT) -> DataFrame:
    return Inputs(spark, root).device_zones


def flatten_strength_sessions(spark: SparkSession, root: str, params: Params = REPORT) -> DataFrame:
    return Inputs(spark, root).strength_sessions


def flatten_strength_sets(spark: SparkSession, root: str, params: Params = REPORT) -> DataFrame:
    return Inputs(spark, root).strength_sets


def latest_snapshot(spark: SparkSession, root: str, params: Params = REPORT) -> DataFrame:
    t = Inputs(spark, root).landed
    return D.latest_snapshot(t.weight_docs, t.plan_docs, t.race_prediction_docs)


def active_plan(spark: SparkSession, root: str, params: Params = REPORT) -> DataFrame:
    return D.active_plan(Inputs(spark, root).landed.plan_docs)


def planned_workouts(spark: SparkSession, root: str, params: Params = REPORT) -> DataFrame:
    return Inputs(spark, root).workouts(params.as_of)


def race_predictions(spark: SparkSession, root: str, params: Params = REPORT) -> DataFrame:
    return Inputs(spark, root).predictions


# ---------------------------------------------------------------- athlete records


def validate_records(spark: SparkSession, root: str, params: Params = REPORT) -> DataFrame:
    """Failing athlete-entered rows with their violations (the quarantine)."""
    t = Inputs(spark, root).landed
    return P.validate_records(t.soreness_entries, t.profile_updates)[2]


def upsert_daily_inputs(spark: SparkSession, root: str, params: Params = REPORT) -> DataFrame:
    return Inputs(spark, root).soreness


def merge_profiles(spark: SparkSession, root: str, params: Params = REPORT) -> DataFrame:
    return Inputs(spark, root).profiles


# ---------------------------------------------------------------- runs


def run_summary(spark: SparkSession, root: str, params: Params = REPORT) -> DataFrame:
    return U.run_summary(Inputs(spark, root).samples)


def recent_runs(spark: SparkSession, root: str, params: Params = REPORT) -> DataFrame:
    i = Inputs(spark, root)
    return U.recent_runs(i.samples, i.profiles, params.recent_runs)


def zone_distribution(spark: SparkSession, root: str, params: Params = REPORT) -> DataFrame:
    i = Inputs(spark, root)
    return U.zone_distribution(i.samples, i.profiles)


def hr_profile(spark: SparkSession, root: str, params: Params = REPORT) -> DataFrame:
    i = Inputs(spark, root)
    return U.hr_profile(i.samples, i.profiles)


def km_since(spark: SparkSession, root: str, params: Params = REPORT) -> DataFrame:
    i = Inputs(spark, root)
    return U.km_since(i.samples, i.profiles, params.km_since_start, params.as_of)


def best_efforts(spark: SparkSession, root: str, params: Params = REPORT) -> DataFrame:
    """Fastest 5K, 10K, half marathon and marathon inside any run, next to the predicted times."""
    i = Inputs(spark, root)
    return efforts(i.samples, i.predictions)


def time_of_day_performance(spark: SparkSession, root: str, params: Params = REPORT) -> DataFrame:
    return U.time_of_day_performance(Inputs(spark, root).samples)


def run_biomechanics(spark: SparkSession, root: str, params: Params = REPORT) -> DataFrame:
    i = Inputs(spark, root)
    return B.run_biomechanics(i.samples, i.profiles, params.form_runs)


def run_form_snapshot(spark: SparkSession, root: str, params: Params = REPORT) -> DataFrame:
    i = Inputs(spark, root)
    return B.run_form_snapshot(B.run_biomechanics(i.samples, i.profiles, params.form_runs), i.device_zones)


def grade_biomechanics(spark: SparkSession, root: str, params: Params = REPORT) -> DataFrame:
    i = Inputs(spark, root)
    every_run = B.run_biomechanics(i.samples, i.profiles, limit=None)
    return B.grade_biomechanics(B.run_form_snapshot(every_run, i.device_zones))


# ---------------------------------------------------------------- load


def _load_inputs(i: Inputs, params: Params, days) -> DataFrame:
    return L.run_load_inputs(i.samples, params.as_of, days)


def run_load_inputs(spark: SparkSession, root: str, params: Params = REPORT) -> DataFrame:
    return _load_inputs(Inputs(spark, root), params, params.load_days)


def run_tss(spark: SparkSession, root: str, params: Params = REPORT) -> DataFrame:
    i = Inputs(spark, root)
    return L.run_tss(_load_inputs(i, params, params.load_days), i.profiles)


def run_tss_approx(spark: SparkSession, root: str, params: Params = REPORT) -> DataFrame:
    i = Inputs(spark, root)
    return L.run_tss(_load_inputs(i, params, params.load_days), i.profiles)


def _daily(i: Inputs, params: Params, days) -> DataFrame:
    return L.daily_load(L.run_tss(_load_inputs(i, params, days), i.profiles), params.as_of)


def daily_load(spark: SparkSession, root: str, params: Params = REPORT) -> DataFrame:
    return _daily(Inputs(spark, root), params, params.load_days)


def load_curve(spark: SparkSession, root: str, params: Params = REPORT) -> DataFrame:
    return L.load_curve(_daily(Inputs(spark, root), params, params.load_days))


def load_curve_full_history(spark: SparkSession, root: str, params: Params = REPORT) -> DataFrame:
    return L.load_curve(_daily(Inputs(spark, root), params, None))


def load_status(spark: SparkSession, root: str, params: Params = REPORT) -> DataFrame:
    return L.load_status(L.load_curve(_daily(Inputs(spark, root), params, params.load_days)), params.as_of)


# ---------------------------------------------------------------- intensity and efficiency


def weekly_intensity_samples(spark: SparkSession, root: str, params: Params = REPORT) -> DataFrame:
    i = Inputs(spark, root)
    return I.weekly_intensity_samples(i.samples, i.profiles, params.as_of, params.intensity_weeks)


def weekly_intensity_device(spark: SparkSession, root: str, params: Params = REPORT) -> DataFrame:
    i = Inputs(spark, root)
    return I.weekly_intensity_device(i.samples, i.device_zones, params.as_of, params.intensity_weeks)


def weekly_intensity(spark: SparkSession, root: str, params: Params = REPORT) -> DataFrame:
    i = Inputs(spark, root)
    return I.weekly_intensity(i.samples, i.profiles, i.device_zones, params.as_of, params.intensity_weeks)


def intensity_balance(spark: SparkSession, root: str, params: Params = REPORT) -> DataFrame:
    return I.intensity_balance(weekly_intensity(spark, root, params))


def efficiency_trend(spark: SparkSession, root: str, params: Params = REPORT) -> DataFrame:
    i = Inputs(spark, root)
    return I.efficiency_trend(i.samples, i.profiles, params.as_of, params.efficiency_weeks)


def efficiency_shift(spark: SparkSession, root: str, params: Params = REPORT) -> DataFrame:
    return I.efficiency_shift(efficiency_trend(spark, root, params))


# ---------------------------------------------------------------- recovery


def health_trend(spark: SparkSession, root: str, params: Params = REPORT) -> DataFrame:
    i = Inputs(spark, root)
    return R.health_trend(i.health, i.sleep, params.as_of, params.trend_days)


def daily_readiness(spark: SparkSession, root: str, params: Params = REPORT) -> DataFrame:
    i = Inputs(spark, root)
    return R.daily_readiness(i.health, i.sleep, i.soreness, params.readiness_date)


def _snapshot(i: Inputs, params: Params) -> DataFrame:
    return R.readiness_snapshot(R.health_trend(i.health, i.sleep, params.as_of, params.snapshot_days), params.as_of)


def readiness_snapshot(spark: SparkSession, root: str, params: Params = REPORT) -> DataFrame:
    return _snapshot(Inputs(spark, root), params)


def readiness_deltas(spark: SparkSession, root: str, params: Params = REPORT) -> DataFrame:
    i = Inputs(spark, root)
    return R.readiness_deltas(R.health_trend(i.health, i.sleep, params.as_of, params.trend_days))


def hydration_trend(spark: SparkSession, root: str, params: Params = REPORT) -> DataFrame:
    return R.hydration_trend(Inputs(spark, root).hydration, params.as_of, params.trend_days)


def weight_snapshot(spark: SparkSession, root: str, params: Params = REPORT) -> DataFrame:
    return R.weight_snapshot(Inputs(spark, root).weight, params.as_of, params.weight_days)


def weight_trendline(spark: SparkSession, root: str, params: Params = REPORT) -> DataFrame:
    return R.weight_trendline(Inputs(spark, root).weight, params.as_of, params.weight_days)


def recovery_correlations(spark: SparkSession, root: str, params: Params = REPORT) -> DataFrame:
    i = Inputs(spark, root)
    return R.recovery_correlations(i.health, i.sleep)


def athlete_days(spark: SparkSession, root: str, params: Params = REPORT) -> DataFrame:
    """Everything measured on each athlete's days, with the next morning's HRV."""
    i = Inputs(spark, root)
    return wide_days(i.samples, i.sleep, i.health, i.hydration, i.soreness, i.strength_sessions)


# ---------------------------------------------------------------- strength, gear, coaching


def plan_adherence(spark: SparkSession, root: str, params: Params = REPORT) -> DataFrame:
    """Planned against done workouts on every past day with a plan."""
    t = Inputs(spark, root).landed
    return adherence(t.plan_docs, t.activity_catalog, params.as_of)


def strength_summary(spark: SparkSession, root: str, params: Params = REPORT) -> DataFrame:
    i = Inputs(spark, root)
    return S.strength_summary(i.strength_sessions, i.strength_sets, params.as_of, params.strength_days)


def shoe_wear(spark: SparkSession, root: str, params: Params = REPORT) -> DataFrame:
    i = Inputs(spark, root)
    return G.shoe_wear(i.samples, i.profiles, params.as_of)


def race_outlook(spark: SparkSession, root: str, params: Params = REPORT) -> DataFrame:
    i = Inputs(spark, root)
    return G.race_outlook(i.profiles, i.predictions, params.as_of)


def training_flags(spark: SparkSession, root: str, params: Params = REPORT) -> DataFrame:
    i = Inputs(spark, root)
    t = i.landed
    athletes = (
        t.health_docs.select("athlete_id")
        .unionByName(t.run_records.select("athlete_id"))
        .unionByName(t.plan_docs.select("athlete_id"))
        .unionByName(t.soreness_entries.select("athlete_id"))
        .distinct()
    )
    bio = B.run_biomechanics(i.samples, i.profiles, params.form_runs)
    # The newest run by its start time (the snapshot keeps only the date).
    latest = U.newest(bio.select("athlete_id", "activity_id", "run_date"), 1, start="run_date")
    form = B.run_form_snapshot(bio, i.device_zones).join(latest.select("athlete_id", "activity_id"), ["athlete_id", "activity_id"], "left_semi")
    status = L.load_status(L.load_curve(_daily(i, params, params.load_days)), params.as_of)
    return K.training_flags(athletes, _snapshot(i, params), i.soreness, form, i.workouts(params.as_of), status, params.as_of)


def athlete_context(spark: SparkSession, root: str, params: Params = REPORT) -> DataFrame:
    """One nested coaching-context record per athlete."""
    i = Inputs(spark, root)
    t = i.landed
    athletes = (
        t.health_docs.select("athlete_id")
        .unionByName(t.sleep_docs.select("athlete_id"))
        .unionByName(t.run_records.select("athlete_id"))
        .unionByName(t.profile_updates.select("athlete_id"))
        .unionByName(t.soreness_entries.select("athlete_id"))
        .unionByName(t.weight_docs.select("athlete_id"))
        .unionByName(t.plan_docs.select("athlete_id"))
        .unionByName(t.race_prediction_docs.select("athlete_id"))
        .distinct()
    )
    return K.athlete_context(
        athletes,
        _snapshot(i, params),
        i.soreness,
        i.profiles,
        G.shoe_wear(i.samples, i.profiles, params.as_of),
        R.weight_snapshot(i.weight, params.as_of, params.weight_days),
        i.workouts(params.as_of),
        i.predictions,
        params.as_of,
    )


def load_samples(spark: SparkSession, root: str, params: Params = REPORT) -> DataFrame:
    """The clean samples table (computed; ``plans.jobs.load_new_runs`` writes it)."""
    return Inputs(spark, root).samples
