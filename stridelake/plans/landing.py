"""Jobs over the raw landing zone: run archives, JSON documents and the nightly refresh."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.operators import gear as G
from stridelake.operators import load as L
from stridelake.operators import recovery as R
from stridelake.operators.samples import MEASURES, RUN
from stridelake.plans.inputs import REPORT, Inputs, Params
from stridelake.plans.jobs import publish_silver
from stridelake.plans.silver_inputs import SilverInputs
from stridelake.sources import json_landing as J
from stridelake.sources.archives import decode_archives, with_activity
from stridelake.sources.landed import Landed, table_path
from stridelake.sources.schemas import LANDED
from stridelake.sources.silver import has_published, newest_set, write_table
from stridelake.sources.store import new_run_folder

#: Archives that landed up to here are in the run records already.
LAST_SYNC = dt.datetime(2026, 1, 14)
NIGHTLY = replace(REPORT, as_of=dt.date(2026, 2, 1))

ARCHIVE_RECORDS = [*RUN, "source_file", "landed_at", "timestamp", *MEASURES]


# ---------------------------------------------------------------- run archives


def ingest_archives(spark: SparkSession, root: str, out: str | None = None, last_sync: dt.datetime = LAST_SYNC) -> DataFrame:
    """Decode archives landed after ``last_sync`` into run records, and quarantine those that can't be read.

    Runs that the run records hold are skipped before their archives are decoded. Of a run's readable archives with
    records only the first landed counts. Every archive is decoded once, into ``decoded``; ``quarantine``
    names the unreadable ones with the reason.
    """
    out = out or new_run_folder(spark, "archives")
    landed = Landed(spark, root)
    known = landed.run_records.select(*RUN).distinct()
    fresh = with_activity(landed.run_archives.where(F.col("landed_at") > F.lit(last_sync).cast("timestamp_ntz"))).join(known, RUN, "left_anti")
    decode_archives(fresh.drop("activity_id")).write.parquet(f"{out}/decoded")
    decoded = spark.read.parquet(f"{out}/decoded")
    write_table(decoded.where("problem is not null").select("athlete_id", "source_file", "landed_at", "problem"), f"{out}/quarantine")
    records = decoded.where("problem is null")
    first = records.groupBy(*RUN).agg(F.min(F.struct("landed_at", "archive")).alias("first")).select(*RUN, "first.archive")
    return records.join(first, [*RUN, "archive"], "left_semi").select(*ARCHIVE_RECORDS)


# ---------------------------------------------------------------- JSON documents


def read_json_documents(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Read every landed JSON document into the table of its kind; quarantine files without a document.

    Writes one table per kind and ``quarantine``. Returns a row per landed file: its ``kind``, where it came from, its
    ``document`` as typed JSON and, where there is none, the ``problem``.
    """
    out = out or new_run_folder(spark, "documents")
    files = Landed(spark, root).json_documents
    report = []
    for kind, table in J.KINDS.items():
        write_table(J.parse_documents(J.of_kind(files, kind), table), f"{out}/{table}")
        rows = spark.read.parquet(f"{out}/{table}")
        name = F.col("file_name") if "file_name" in rows.columns else F.lit(None).cast("string")
        when = "landed_at" if "landed_at" in rows.columns else "updated_at"
        fields = F.to_json(F.struct(*J.document_schema(table).names))
        report.append(rows.select(F.lit(kind).alias("kind"), "athlete_id", name.alias("file_name"), F.col(when).alias("landed_at"), fields.alias("document"), F.lit(None).cast("string").alias("problem")))
    write_table(J.without_document(files), f"{out}/quarantine")
    report.append(spark.read.parquet(f"{out}/quarantine").select(
        F.substring_index("path", "/", 1).alias("kind"), "athlete_id", F.substring_index("path", "/", -1).alias("file_name"), "landed_at", F.lit(None).cast("string").alias("document"), "problem"
    ))
    return reduce(DataFrame.unionByName, report)


# ---------------------------------------------------------------- nightly refresh


class WithRaw(Landed):
    """The landed tables, each with what the raw files of its kind add."""

    def __init__(self, spark: SparkSession, root: str, records: DataFrame):
        super().__init__(spark, root)
        self._records = records

    def __getattr__(self, name: str) -> DataFrame:
        rows = super().__getattr__(name)
        if name == "run_records":
            return rows.unionByName(self._records, allowMissingColumns=True)
        for kind, table in J.KINDS.items():
            if table == name:
                return rows.unionByName(J.parse_documents(J.of_kind(super().__getattr__("json_documents"), kind), table))
        return rows


class NightlySilver(SilverInputs):
    """Written silver tables with the written profiles; nothing is read from the landing."""

    @cached_property
    def profiles(self) -> DataFrame:
        return self.table("athletes")


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    """The files of all landed tables under ``root`` by path, size and time; their content is not read."""
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").load(root)
    wanted = reduce(lambda a, b: a | b, (F.col("path").contains(table_path("", name)) for name in LANDED))
    return listing.where(wanted).select("path", "length", "modificationTime")


def refresh_silver(spark: SparkSession, root: str, silver: str, as_of: dt.date, last_sync: dt.datetime) -> bool:
    """Write a new set of silver tables under ``silver`` if any landed file is new; tells whether it did.

    The set holds a manifest of the files it was made from. It is written with the set, before
    the set is published, so a run that stopped half-way is simply done again.
    """
    files = landed_files(spark, root).withColumn("as_of", F.lit(as_of))
    if has_published(spark, silver):
        read = spark.read.parquet(f"{newest_set(spark, silver)}/manifest")
        changes = files.join(read, files.columns, "left_anti").unionByName(read.join(files, files.columns, "left_anti"))
        if changes.isEmpty():
            return False
    inputs = Inputs(spark, root)
    inputs.landed = WithRaw(spark, root, ingest_archives(spark, root, new_run_folder(spark, "archives"), last_sync))
    publish_silver(inputs, silver, as_of, {"athletes": inputs.profiles, "manifest": files})
    return True


def daily_answers(inputs: Inputs, params: Params) -> DataFrame:
    """One row per athlete: latest recovery, training load, weight, race and shoes."""
    as_of = params.as_of
    recovery = R.readiness_snapshot(R.health_trend(inputs.health, inputs.sleep, as_of, params.snapshot_days), as_of)
    recent = inputs.samples_between(as_of - dt.timedelta(days=params.load_days), as_of) if isinstance(inputs, SilverInputs) else inputs.samples
    daily = L.daily_load(L.run_tss(L.run_load_inputs(recent, as_of, params.load_days), inputs.profiles), as_of)
    load = L.load_status(L.load_curve(daily), as_of)
    weight = R.weight_snapshot(inputs.weight, as_of, params.weight_days)
    race = G.race_outlook(inputs.profiles, inputs.predictions, as_of)
    shoes = G.shoe_wear(inputs.samples, inputs.profiles, as_of).groupBy("athlete_id").agg(
        F.count("*").alias("shoes"), F.count_if(F.col("status") == "replace soon").alias("shoes_to_replace")
    )
    return (
        inputs.profiles.select("athlete_id")
        .join(recovery.select("athlete_id", "data_date", "hrv_ms", "hrv_delta_ms"), "athlete_id", "left")
        .join(load.select("athlete_id", "ctl_fitness", "atl_fatigue", "acr_status"), "athlete_id", "left")
        .join(weight.select("athlete_id", "latest_kg"), "athlete_id", "left")
        .join(race.select("athlete_id", "days_to_race", "gap_sec"), "athlete_id", "left")
        .join(shoes, "athlete_id", "left")
        .fillna(0, ["shoes", "shoes_to_replace"])
    )


def nightly_refresh(spark: SparkSession, root: str, out: str | None = None, params: Params = NIGHTLY, last_sync: dt.datetime = LAST_SYNC) -> DataFrame:
    """Bring the silver tables up to date with all landed files, then answer each athlete's daily questions from them.

    Nothing is written when no file is new since the last run into ``out``, and the answers stay the same.
    """
    silver = out or new_run_folder(spark, "nightly")
    refresh_silver(spark, root, silver, params.as_of, last_sync)
    return daily_answers(NightlySilver(spark, silver, root), params)
