"""The landed inventory, the vendor activity catalog and what a sync must fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.functions.dates import file_date, iso_date, local_timestamp
from stridelake.sources.versions import newest_by


def read_bronze(landed: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Files, landings and date coverage per (kind, athlete).

    ``landed`` maps a kind to ``(table, file column)``. Rows are reduced to
    distinct (kind, athlete, file, landed_at) first, with map-side combining,
    so a run file of thousands of records counts once.
    """
    listing = None
    for kind, (df, file_col) in landed.items():
        part = df.select(
            F.lit(kind).alias("kind"), "athlete_id", F.col(file_col).alias("file"), "landed_at"
        )
        listing = part if listing is None else listing.unionByName(part)
    landings = listing.distinct().withColumn("_date", file_date(F.col("file")))
    return landings.groupBy("kind", "athlete_id").agg(
        F.count_distinct("file").alias("files"),
        F.count(F.lit(1)).alias("landings"),
        F.min("_date").alias("first_file_date"),
        F.max("_date").alias("last_file_date"),
        F.max("landed_at").alias("last_landed_at"),
    )


def catalog_activities(catalog: DataFrame) -> DataFrame:
    """The catalog with its id as text, one row per listed activity (newest listing wins)."""
    rows = catalog.withColumn("activity_id", F.col("activityId").cast("string"))
    return newest_by(rows.drop("activityId"), ["athlete_id", "activity_id"], [F.col("listed_at")])


def select_activities(catalog: DataFrame, activity_type: str, start, end) -> DataFrame:
    """Catalog activities of ``activity_type`` whose local start date lies in [start, end].

    The newest listing of an activity decides, also about its type and date, so a corrected one is
    judged by its correction."""
    day = iso_date(F.substring("startTimeLocal", 1, 10))
    picked = catalog_activities(catalog).filter(
        (F.col("activityType")["typeKey"] == activity_type) & day.between(F.lit(start), F.lit(end))
    )
    return picked.select(
        "athlete_id",
        "activity_id",
        F.col("activityName").alias("activity_name"),
        local_timestamp(F.col("startTimeLocal")).alias("start_time_local"),
        "duration",
    )


# Activity types and the file kinds each needs.
NEEDED_KINDS = {"running": ("samples", "zones"), "strength_training": ("strength",)}


def pending_activities(catalog: DataFrame, run_records: DataFrame, zone_docs: DataFrame, strength_docs: DataFrame) -> DataFrame:
    """Catalog activities whose run recording, device zones or strength session has not landed."""
    kind_of = F.lit(None).cast("array<string>")
    for type_key, kinds in NEEDED_KINDS.items():
        kind_of = F.when(F.col("activityType")["typeKey"] == type_key, F.array(*[F.lit(k) for k in kinds])).otherwise(kind_of)
    needed = catalog.select(
        "athlete_id", F.col("activityId").cast("string").alias("activity_id"), F.explode(kind_of).alias("kind")
    ).distinct()
    loaded = (
        run_records.select("athlete_id", "activity_id", F.lit("samples").alias("kind"))
        .unionByName(zone_docs.select("athlete_id", "activity_id", F.lit("zones").alias("kind")))
        .unionByName(strength_docs.select("athlete_id", "activity_id", F.lit("strength").alias("kind")))
        .distinct()
    )
    return needed.join(loaded, ["athlete_id", "activity_id", "kind"], "left_anti")


# Kinds a daily sync refreshes and how many days back a landed document is re-fetched.
REFRESH_DAYS = {"sleep": 1, "health": 1, "hydration": 7}


def days_to_refresh(sleep_docs: DataFrame, health_docs: DataFrame, hydration_docs: DataFrame, as_of) -> DataFrame:
    """(athlete, kind, date) a sync must fetch: missing days since the last sleep date, and due refreshes."""
    today = F.lit(as_of).cast("date")
    present = (
        sleep_docs.select("athlete_id", F.lit("sleep").alias("kind"), "file_name")
        .unionByName(health_docs.select("athlete_id", F.lit("health").alias("kind"), "file_name"))
        .unionByName(hydration_docs.select("athlete_id", F.lit("hydration").alias("kind"), "file_name"))
        .select("athlete_id", "kind", file_date(F.col("file_name")).alias("date"))
        .distinct()
    )
    athletes = present.select("athlete_id").distinct()
    last_sleep = (
        present.filter((F.col("kind") == "sleep") & (F.col("date") <= today))
        .groupBy("athlete_id")
        .agg(F.max("date").alias("_last"))
    )
    start = athletes.join(last_sleep, "athlete_id", "left").select(
        "athlete_id", F.coalesce(F.col("_last"), F.date_sub(today, 1)).alias("_last")
    )
    hydration_start = F.least(F.col("_last"), F.date_sub(today, REFRESH_DAYS["hydration"]))
    candidates = start.select(
        "athlete_id",
        F.explode(
            F.array(
                F.struct(F.lit("sleep").alias("kind"), F.col("_last").alias("_from")),
                F.struct(F.lit("health").alias("kind"), F.col("_last").alias("_from")),
                F.struct(F.lit("hydration").alias("kind"), hydration_start.alias("_from")),
            )
        ).alias("c"),
    ).select("athlete_id", F.col("c")["kind"].alias("kind"), F.explode(F.sequence(F.col("c")["_from"], today)).alias("date"))
    have = present.withColumn("_have", F.lit(True))
    joined = candidates.join(have, ["athlete_id", "kind", "date"], "left")
    refresh_from = F.date_sub(today, 1)
    for kind, back in REFRESH_DAYS.items():
        if back != 1:
            refresh_from = F.when(F.col("kind") == kind, F.date_sub(today, back)).otherwise(refresh_from)
    reason = F.when(F.col("_have").isNull(), "missing").when(F.col("date") >= refresh_from, "refresh")
    return joined.select("athlete_id", "kind", "date", reason.alias("reason")).filter(F.col("reason").isNotNull())
