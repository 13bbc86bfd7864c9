"""Jobs that write: samples, quarantine, daily inputs, profiles, the full rebuild.

Each job takes the landed folder and, optionally, the folder to write into.
Without one it writes into a fresh folder under the cluster's shared folder
(``spark.checkpoint.dir``), so concurrent and repeated runs never overwrite
each other and nothing is ever deleted. Each returns what it wrote, read back
from storage.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.operators.coaching import assemble
from stridelake.operators import gear as G
from stridelake.operators import intensity as I
from stridelake.operators import load as L
from stridelake.operators import profiles as P
from stridelake.operators import recovery as R
from stridelake.operators.samples import RUN, SAMPLE_COLUMNS, one_per_timestamp, records_of
from stridelake.plans.inputs import REPORT, Inputs, Params
from stridelake.plans.silver_inputs import SilverInputs
from stridelake.functions.dates import file_date
from stridelake.sources.silver import DAILY_TABLES, PUBLISHED, month_of, new_set_folder, read_table, write_table
from stridelake.sources.store import new_run_folder
from stridelake.sources.versioned import complete_versions, read_current, version_name, write_version

# ---------------------------------------------------------------- samples


LEDGER = "athlete_id BIGINT, activity_id STRING, first_landed_at TIMESTAMP_NTZ, run_month STRING"


def _loaded_runs(runs: DataFrame, ledger_path: str) -> DataFrame:
    """Those of ``runs`` that are in the ledger now, each with the time of its first landing."""
    ledger = read_table(runs.sparkSession, ledger_path, LEDGER)
    if ledger is None:
        ledger = runs.sparkSession.createDataFrame([], LEDGER)
    return ledger.join(runs, RUN, "left_semi").groupBy(*RUN).agg(F.min("first_landed_at").alias("first_landed_at"))


def new_samples(run_records: DataFrame, landings: DataFrame) -> DataFrame:
    """Clean samples, with their month, of the given landing of each run; one exchange carries them."""
    return one_per_timestamp(records_of(landings, run_records).repartition(*RUN), month_of(F.col("timestamp")).alias("month"))


def load_new_runs(run_records: DataFrame, samples_path: str) -> None:
    """Append the clean samples of each run's first landing to ``samples_path``.

    A ledger beside the table (``<samples_path>_runs``) records each loaded
    run with the time of its first landing. For a run already in the ledger,
    only rows of that same landing are appended, and only timestamps not yet
    in samples, so the rest of a landing split across batches still arrives
    while later landings, replayed batches and reruns append nothing. The
    ledger is written before the samples: a failure between the two writes is
    repaired by the replay.

    The ledger has one narrow row per run and is searched by run alone, as a later
    landing may come under any file name. Samples lie by the month of each record.
    They are read only if the batch goes on with a landing that was loaded before, and
    then only the months its own rows name.
    """
    spark = run_records.sparkSession
    ledger_path = f"{samples_path}_runs"
    landings = run_records.select(*RUN, "landed_at", "source_file").distinct()
    known = _loaded_runs(landings, ledger_path)
    continued = known.join(landings.withColumnRenamed("landed_at", "first_landed_at"), [*RUN, "first_landed_at"], "left_semi")
    seen = None
    if not continued.isEmpty() and (existing := read_table(spark, samples_path)) is not None:
        months = [r[0] for r in run_records.select(month_of(F.col("timestamp"))).distinct().collect()]
        seen = existing.filter(F.col("month").isin(months)).join(continued, RUN, "left_semi").select(*RUN, "timestamp")
    run_month = F.coalesce(month_of(file_date(F.col("source_file"))), F.lit("unknown"))
    fresh_runs = (
        landings.join(known, RUN, "left_anti")
        .groupBy(*RUN).agg(F.min("landed_at").alias("first_landed_at"), F.min_by(run_month, "landed_at").alias("run_month"))
    )
    fresh_runs.write.mode("append").partitionBy("run_month").parquet(ledger_path)
    samples = new_samples(run_records, _loaded_runs(landings, ledger_path))
    if seen is not None:
        samples = samples.join(seen, [*RUN, "timestamp"], "left_anti")
    write_table(samples, samples_path, "samples", mode="append")


def load_samples(spark: SparkSession, root: str, out: str | None = None, params: Params = REPORT) -> DataFrame:
    """Write the clean samples table (month partitions) and return it."""
    out = out or new_run_folder(spark, "samples")
    path = f"{out}/samples"
    load_new_runs(Inputs(spark, root).landed.run_records, path)
    return spark.read.parquet(path).select(*SAMPLE_COLUMNS)


# ---------------------------------------------------------------- athlete records


def validate_records(spark: SparkSession, root: str, out: str | None = None, params: Params = REPORT) -> DataFrame:
    """Quarantine failing athlete-entered rows; write the valid rows for later jobs."""
    out = out or new_run_folder(spark, "validate")
    t = Inputs(spark, root).landed
    valid_soreness, valid_profiles, quarantine = P.validate_records(t.soreness_entries, t.profile_updates)
    write_table(quarantine, f"{out}/quarantine")
    write_table(valid_soreness, f"{out}/soreness_entries")
    write_table(valid_profiles, f"{out}/profile_updates")
    return spark.read.parquet(f"{out}/quarantine")


def upsert_daily_inputs(spark: SparkSession, root: str, out: str | None = None, params: Params = REPORT) -> DataFrame:
    """Keyed upsert of soreness writes into ``daily_inputs``; invalid writes go to quarantine.

    When ``out`` already holds a ``daily_inputs`` table, its newest version is merged
    with the new writes and the result is published as the next version.
    """
    out = out or new_run_folder(spark, "daily-inputs")
    writes = Inputs(spark, root).landed.soreness_entries
    valid, quarantine = P.check_soreness(writes)
    table = f"{out}/daily_inputs"
    versions = complete_versions(spark, table)
    merged = P.upsert_daily_inputs(valid, spark.read.parquet(versions[-1]) if versions else None)
    write_table(quarantine, f"{out}/quarantine/v={version_name(len(versions))}")
    write_version(merged, table, len(versions))
    return read_current(spark, table, merged.schema)


def merge_profiles(spark: SparkSession, root: str, out: str | None = None, params: Params = REPORT) -> DataFrame:
    """Write the merged ``athletes`` and ``shoes`` tables and return the athletes."""
    out = out or new_run_folder(spark, "profiles")
    version = len(complete_versions(spark, f"{out}/athletes"))
    profiles = Inputs(spark, root).profiles
    write_version(profiles, f"{out}/athletes", version)
    athletes = read_current(spark, f"{out}/athletes", profiles.schema)
    shoes = athletes.select("athlete_id", F.posexplode("shoes").alias("shoe_position", "s")).select(
        "athlete_id", (F.col("shoe_position") + 1).alias("shoe_position"), "s.*"
    )
    write_version(shoes, f"{out}/shoes", version)
    return athletes


# ---------------------------------------------------------------- full rebuild

SILVER_ORDER = (
    "samples",
    "sleep",
    "health",
    "hydration",
    "weight",
    "hr_zones",
    "strength_sessions",
    "strength_sets",
    "planned_workouts",
    "race_predictions",
)


def silver_frames(inputs: Inputs, as_of) -> dict[str, DataFrame]:
    """Every silver table as a lazy frame over the landed tables."""
    return {
        "samples": inputs.samples,
        "sleep": inputs.sleep,
        "health": inputs.health,
        "hydration": inputs.hydration,
        "weight": inputs.weight,
        "hr_zones": inputs.device_zones,
        "strength_sessions": inputs.strength_sessions,
        "strength_sets": inputs.strength_sets,
        "planned_workouts": inputs.workouts(as_of),
        "race_predictions": inputs.predictions,
    }


def write_silver(frames: dict[str, DataFrame], out: str) -> dict[str, int]:
    """Write each silver table under ``out``; daily rows without a date go to ``out/quarantine``.

    Returns the rows written per table, counted from the written files.
    """
    spark = next(iter(frames.values())).sparkSession
    written = {}
    for name in SILVER_ORDER:
        df = frames[name]
        if name in DAILY_TABLES:
            write_table(df.filter(F.col("date").isNull()), f"{out}/quarantine/{name}")
            df = df.filter(F.col("date").isNotNull())
        write_table(df, f"{out}/{name}", name)
        written[name] = spark.read.parquet(f"{out}/{name}").count()
    return written


def publish_silver(inputs: Inputs, out: str, as_of, others: dict[str, DataFrame] | None = None) -> DataFrame:
    """Write all silver tables, and ``others`` beside them, as a new set under ``out``; report rows written per table.

    The set is published by writing its row counts last, so readers switch to it as a whole.
    """
    spark = inputs.spark
    target = new_set_folder(spark, out)
    counts = write_silver(silver_frames(inputs, as_of), target)
    for name, df in (others or {}).items():
        write_table(df, f"{target}/{name}")
    report = spark.createDataFrame([(k, counts[k]) for k in SILVER_ORDER], "table_name string, rows bigint")
    report.coalesce(1).write.parquet(f"{target}/{PUBLISHED}")
    return report


def full_rebuild(spark: SparkSession, root: str, out: str | None = None, params: Params = REPORT) -> DataFrame:
    """Rebuild all ten silver tables from everything landed; report rows written per table.

    Each rebuild writes a complete new set of tables into a folder of its own under
    ``out``. ``SilverInputs`` reads the newest published set.
    """
    return publish_silver(Inputs(spark, root), out or new_run_folder(spark, "silver"), params.as_of)


# ---------------------------------------------------------------- ad-hoc SQL

# The default ad-hoc question: how each athlete's runs differ by hour of day.
DEFAULT_ADHOC_SQL = """
SELECT athlete_id, hour(timestamp) AS hour_of_day, count(*) AS samples,
       avg(heart_rate) AS avg_hr, avg(enhanced_speed) AS avg_speed
FROM samples
WHERE heart_rate IS NOT NULL
GROUP BY athlete_id, hour(timestamp)
ORDER BY athlete_id, hour_of_day
"""

MAX_ADHOC_ROWS = 100


def is_select(sql: str) -> bool:
    """True for a statement that starts with SELECT (after whitespace and comments)."""
    text = sql.strip()
    while text.startswith("--") or text.startswith("/*"):
        if text.startswith("--"):
            text = text.split("\n", 1)[1] if "\n" in text else ""
        else:
            text = text.split("*/", 1)[1] if "*/" in text else ""
        text = text.strip()
    outside_quotes = re.sub(r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`""", "", text, flags=re.DOTALL)
    return text[:6].upper() == "SELECT" and ";" not in outside_quotes.rstrip("; \n")


def register_silver_views(spark: SparkSession, frames: dict[str, DataFrame]) -> None:
    for name, df in frames.items():
        df.createOrReplaceTempView(name)


def gold_sql(spark: SparkSession, root: str, sql: str = DEFAULT_ADHOC_SQL, params: Params = REPORT, silver: str | None = None) -> DataFrame:
    """Expose the silver tables as views and run one read-only SELECT, at most 100 rows.

    With ``silver``, a folder that ``full_rebuild`` wrote, the views read its newest
    tables; without it they are computed from the landed ones for every question.

    The SELECT check refuses statements that would write or change the
    catalog; it is a guard against mistakes, not a security boundary.
    """
    if not is_select(sql):
        raise ValueError("only a single SELECT statement is allowed")
    inputs = SilverInputs(spark, silver, root) if silver else Inputs(spark, root)
    register_silver_views(spark, silver_frames(inputs, params.as_of))
    return spark.sql(sql).limit(MAX_ADHOC_ROWS)


# ---------------------------------------------------------------- dashboard


def _panel(df: DataFrame, name: str, order: list[str]) -> DataFrame:
    """One row per athlete holding ``df``'s rows for that athlete as a sorted array.

    Every panel is bounded per athlete by the calendar (days or weeks of one
    window) or by the profile (shoes), so collecting it per athlete is safe.
    """
    cols = [c for c in df.columns if c != "athlete_id"]
    keyed = F.struct(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(order)], F.struct(*cols).alias("v"))
    return df.groupBy("athlete_id").agg(F.sort_array(F.collect_list(keyed)).alias("_rows")).select(
        "athlete_id", F.transform("_rows", lambda r: r["v"]).alias(name)
    )


def athlete_dashboard(spark: SparkSession, root: str, params: Params = REPORT) -> DataFrame:
    """Every dashboard panel for all athletes at once, one row per athlete."""
    i = Inputs(spark, root, shared_samples=True)
    daily = L.daily_load(L.run_tss(L.run_load_inputs(i.samples, params.as_of, params.load_days), i.profiles), params.as_of)
    curve = L.load_curve(daily)
    status = L.load_status(curve, params.as_of)
    weekly = I.intensity_balance(I.weekly_intensity(i.samples, i.profiles, i.device_zones, params.as_of, params.intensity_weeks))
    trend = I.efficiency_trend(i.samples, i.profiles, params.as_of, params.efficiency_weeks)
    shift = I.efficiency_shift(trend)
    readiness = R.readiness_deltas(R.health_trend(i.health, i.sleep, params.as_of, params.trend_days))
    hydration = R.hydration_trend(i.hydration, params.as_of, params.trend_days)
    weight = R.weight_snapshot(i.weight, params.as_of, params.weight_days)
    shoes = G.shoe_wear(i.samples, i.profiles, params.as_of)
    race = G.race_outlook(i.profiles, i.predictions, params.as_of)
    panels = [
        _panel(curve, "load_curve", ["date"]),
        status.select("athlete_id", F.struct(*[c for c in status.columns if c != "athlete_id"]).alias("load_status")),
        _panel(weekly, "weekly_intensity", ["week_start"]),
        _panel(trend, "efficiency_trend", ["week_start"]),
        shift.select("athlete_id", F.struct(*[c for c in shift.columns if c != "athlete_id"]).alias("efficiency_shift")),
        readiness.select("athlete_id", F.struct(*[c for c in readiness.columns if c != "athlete_id"]).alias("readiness")),
        _panel(hydration, "hydration", ["date"]),
        weight.select("athlete_id", F.struct("latest_date", "latest_kg", "delta_kg", "entries").alias("weight")),
        _panel(shoes, "shoes", ["shoe_position"]),
        race.select("athlete_id", F.struct(*[c for c in race.columns if c != "athlete_id"]).alias("race_outlook")),
    ]
    athletes = spark.createDataFrame([], "athlete_id bigint")
    return assemble(athletes, panels)
