"""Athlete-entered records: validation, the daily soreness upsert and profile merging."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridelake.functions.dates import iso_date
from stridelake.sources.versions import newest_by

SHOE_TYPE = "array<struct<name:string,start_date:date,max_km:bigint>>"
# Defaults for a shoe entry without a start date or a life in km.
DEFAULT_SHOE_START = "2000-01-01"
DEFAULT_SHOE_MAX_KM = 600


def _violations(*checks: tuple[Column, str]) -> Column:
    flagged = F.array(*[F.when(cond, F.lit(name)) for cond, name in checks])
    return F.array_sort(F.array_distinct(F.array_compact(flagged)))


def soreness_violations() -> Column:
    s = F.col("soreness")
    return _violations((s.isNull(), "soreness_missing"), (~s.between(1, 10), "soreness_out_of_range"))


def profile_violations() -> Column:
    src = F.col("source")
    bad_shoe = F.exists(F.col("shoes"), lambda x: x["name"].isNull() | (F.trim(x["name"]) == ""))
    race = F.col("target_race_date")
    lthr = F.col("lthr_bpm")
    return _violations(
        ((src == "user") & bad_shoe, "shoe_name_missing"),
        ((src == "user") & race.isNotNull() & iso_date(race).isNull(), "race_date_invalid"),
        ((src == "device") & (lthr.isNull() | (lthr <= 0)), "lthr_invalid"),
    )


def check_soreness(soreness_entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantine)`` of soreness writes; exact repeats give one quarantine row."""
    rows = soreness_entries.distinct().withColumn("violations", soreness_violations())
    bad = F.size("violations") > 0
    quarantine = rows.filter(bad).select(
        F.lit("soreness_entries").alias("source_table"),
        "athlete_id",
        F.col("written_at").alias("record_time"),
        "violations",
    )
    return rows.filter(~bad).drop("violations"), quarantine


def check_profiles(profile_updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantine)`` of profile updates; exact repeats give one quarantine row."""
    rows = profile_updates.distinct().withColumn("violations", profile_violations())
    bad = F.size("violations") > 0
    quarantine = rows.filter(bad).select(
        F.lit("profile_updates").alias("source_table"),
        "athlete_id",
        F.col("updated_at").alias("record_time"),
        "violations",
    )
    return rows.filter(~bad).drop("violations"), quarantine


def validate_records(soreness_entries: DataFrame, profile_updates: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split athlete-entered rows into valid ones and a quarantine.

    Returns ``(valid_soreness, valid_profiles, quarantine)``. The quarantine
    holds one row per distinct failing input row: ``source_table``,
    ``athlete_id``, ``record_time`` and the sorted distinct ``violations``.
    """
    valid_sore, sore_q = check_soreness(soreness_entries)
    valid_prof, prof_q = check_profiles(profile_updates)
    return valid_sore, valid_prof, sore_q.unionByName(prof_q)


def valid_profile_rows(profile_updates: DataFrame) -> DataFrame:
    """Profile updates that break no rule."""
    return profile_updates.filter(F.size(profile_violations()) == 0)


def upsert_daily_inputs(writes: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Daily soreness per (athlete_id, date): the last valid write wins.

    ``writes`` has soreness_entries columns; ``existing`` (optional) is a
    previous result of this function and merges as earlier writes. Invalid
    writes never replace a value; ties on ``written_at`` go to the greater
    soreness, so the result does not depend on arrival order.
    """
    valid = writes.filter(F.col("soreness").between(1, 10)).select(
        "athlete_id", F.col("entry_date").alias("date"), "soreness", "written_at"
    )
    if existing is not None:
        valid = valid.unionByName(existing.select("athlete_id", "date", "soreness", "written_at"))
    return newest_by(valid, ["athlete_id", "date"], [F.col("written_at"), F.col("soreness")])


def merge_profiles(profile_updates: DataFrame) -> DataFrame:
    """Each athlete's current profile from device threshold readings and user edits.

    Invalid rows are ignored. ``lthr`` is the truncated newest device reading
    (ties: the greater value); ``lthr_changed`` tells whether it differs from
    the reading at the time before it, so a repeated row changes nothing. Race, pace and shoes come together from the newest
    user edit; device rows change nothing else and user rows never change LTHR.
    """
    valid = valid_profile_rows(profile_updates)
    device = valid.filter(F.col("source") == "device").select(
        "athlete_id", "updated_at", "lthr_bpm", F.col("lthr_bpm").cast("long").alias("lthr")
    )
    # The greatest reading of the two newest times per athlete; repeats combine before the shuffle.
    per_time = device.groupBy("athlete_id", "updated_at").agg(F.max("lthr").alias("lthr"))
    newest_first = Window.partitionBy("athlete_id").orderBy(F.desc("updated_at"))
    two = per_time.withColumn("_rank", F.row_number().over(newest_first)).filter(F.col("_rank") <= 2)
    readings = two.groupBy("athlete_id").agg(
        F.max(F.when(F.col("_rank") == 1, F.col("lthr"))).alias("lthr"),
        F.max(F.when(F.col("_rank") == 2, F.col("lthr"))).alias("_previous"),
    ).select("athlete_id", "lthr", F.coalesce(F.col("_previous") != F.col("lthr"), F.lit(False)).alias("lthr_changed"))
    user = newest_by(
        valid.filter(F.col("source") == "user").select(
            "athlete_id", "updated_at", "target_race_date", "target_pace_min_per_km", "race_name", "shoes"
        ),
        ["athlete_id"],
        F.col("updated_at"),
    )
    shoes = F.transform(
        F.col("shoes"),
        lambda s: F.struct(
            s["name"].alias("name"),
            F.coalesce(iso_date(s["start_date"]), F.lit(DEFAULT_SHOE_START).cast("date")).alias("start_date"),
            F.coalesce(s["max_km"], F.lit(DEFAULT_SHOE_MAX_KM).cast("long")).alias("max_km"),
        ),
    )
    user = user.select(
        "athlete_id",
        iso_date(F.col("target_race_date")).alias("target_race_date"),
        "target_pace_min_per_km",
        "race_name",
        shoes.alias("shoes"),
    )
    athletes = valid.select("athlete_id").distinct()
    return athletes.join(readings, "athlete_id", "left").join(user, "athlete_id", "left").select(
        "athlete_id",
        "lthr",
        F.coalesce("lthr_changed", F.lit(False)).alias("lthr_changed"),
        "target_race_date",
        "target_pace_min_per_km",
        "race_name",
        F.coalesce(F.col("shoes"), F.array().cast(SHOE_TYPE)).alias("shoes"),
    )
