"""Weekly time in heart-rate zones, intensity balance and aerobic efficiency.

Two sources of weekly zone minutes exist. From samples, each sample with a
heart rate weighs its run's duration divided by the run's sample count and
counts in the week of its own date. From the device, each run adds its
duration times the device's zone shares to the week it started. An athlete
with any device zone row is reported from the device, every other athlete
from samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridelake.functions.dates import week_start
from stridelake.functions.rounding import half_even, half_up
from stridelake.operators.runs import (
    RUN,
    ZONES,
    broadcast_thresholds,
    ms_between,
    with_edges,
    with_zone,
    zone_counts_by_histogram,
)

WEEKLY_COLUMNS = ["athlete_id", "week_start", *[f"z{k}_min" for k in ZONES], "total_min", "source"]


def newest_weeks(df: DataFrame, weeks: int, col: str = "week_start") -> DataFrame:
    """The ``weeks`` newest rows per athlete by ``col``."""
    order = Window.partitionBy("athlete_id").orderBy(F.desc(col))
    return df.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= weeks).drop("_rank")


def _run_weeks(samples: DataFrame, profiles: DataFrame, as_of) -> DataFrame:
    """One row per run and week of sample date, for both weekly-minute sources.

    Columns: ``n`` and ``n_z1..n_z5`` (samples with a heart rate dated up to
    ``as_of``), their first and last time (``_hr_first``, ``_hr_last``), and
    the first and last time of all samples (``_first``, ``_last``). One
    aggregation on the samples' run partitioning serves both sources.
    """
    day = F.to_date("timestamp")
    counted = F.col("heart_rate").isNotNull() & (day <= F.lit(as_of))
    rows = samples.withColumn("week_start", week_start(day)).withColumn("_counted", counted)
    keys = [*RUN, "week_start"]
    spans = [
        F.min("timestamp").alias("_first"),
        F.max("timestamp").alias("_last"),
        F.min(F.when(F.col("_counted"), F.col("timestamp"))).alias("_hr_first"),
        F.max(F.when(F.col("_counted"), F.col("timestamp"))).alias("_hr_last"),
    ]
    thresholds = broadcast_thresholds(profiles)
    if thresholds is not None:
        zoned = with_zone(rows, thresholds).withColumn("_zone", F.when(F.col("_counted"), F.col("_zone")))
        counts = [F.count_if(F.col("_counted")).alias("n"), *[F.count_if(F.col("_zone") == k).alias(f"n_z{k}") for k in ZONES]]
        return zoned.groupBy(*keys).agg(*spans, *counts)
    counts = zone_counts_by_histogram(rows.filter(F.col("_counted")), profiles, keys)
    return rows.groupBy(*keys).agg(*spans).join(counts, keys, "left").fillna(0, ["n", *[f"n_z{k}" for k in ZONES]])


def _weekly_minutes(
    samples: DataFrame, profiles: DataFrame, device_zones: DataFrame | None, as_of, weeks: int, source: str
) -> DataFrame:
    """Weekly zone minutes from ``source``: "samples", "device", or "auto" (device when the athlete has any).

    One chain over one aggregation: each (run, week) row carries the minutes
    its samples weigh and, on the run's start week, the run's device minutes;
    a window over the run's few rows supplies run totals; one grouping per
    (athlete, week) sums both; each athlete keeps one source and its newest
    ``weeks`` weeks.
    """
    run = Window.partitionBy(*RUN)
    rows = _run_weeks(samples, profiles, as_of)
    rows = rows.select(
        "*",
        (ms_between(F.min("_hr_first").over(run), F.max("_hr_last").over(run)) / 60000.0 / F.sum("n").over(run)).alias("_w"),
        F.min("_first").over(run).alias("_start"),
        F.max("_last").over(run).alias("_end"),
    )
    if source == "samples":
        rows = rows.select("*", *[F.lit(None).cast("double").alias(f"_pct{k}") for k in ZONES], F.lit(None).cast("boolean").alias("_matched"))
    else:
        device = device_zones.select(*RUN, *[F.col(f"pct_z{k}").alias(f"_pct{k}") for k in ZONES], F.lit(True).alias("_matched"))
        rows = rows.join(device, RUN, "left")
    start_week = (F.col("week_start") == week_start(F.to_date("_start"))) & (F.to_date("_start") <= F.lit(as_of))
    device_run = start_week & F.col("_matched").isNotNull()
    minutes = ms_between(F.col("_start"), F.col("_end")) / 60000.0
    weekly = rows.groupBy("athlete_id", "week_start").agg(
        *[F.sum(F.when(F.col("n") > 0, F.col(f"n_z{k}") * F.col("_w"))).alias(f"_s{k}") for k in ZONES],
        *[F.sum(F.when(device_run, minutes * F.col(f"_pct{k}") / 100.0)).alias(f"_d{k}") for k in ZONES],
        F.max(F.col("n") > 0).alias("_has_samples"),
        F.max(device_run).alias("_has_device"),
    )
    if source == "auto":
        has_device = device_zones.select("athlete_id").distinct().withColumn("_device_athlete", F.lit(True))
        weekly = weekly.join(has_device, "athlete_id", "left")
        use_device = F.col("_device_athlete").isNotNull()
    else:
        use_device = F.lit(source == "device")
    weekly = weekly.withColumn("_use_device", use_device).filter(
        F.when(F.col("_use_device"), F.col("_has_device")).otherwise(F.col("_has_samples"))
    )
    device_total = half_up(sum((F.col(f"_d{k}") for k in ZONES[1:]), F.col("_d1")), 1)
    samples_total = sum((F.coalesce(F.col(f"_s{k}"), F.lit(0.0)) for k in ZONES[1:]), F.coalesce(F.col("_s1"), F.lit(0.0)))
    out = newest_weeks(weekly, weeks).select(
        "athlete_id",
        "week_start",
        *[
            F.when(F.col("_use_device"), half_up(F.coalesce(F.col(f"_d{k}"), F.lit(0.0)), 1))
            .otherwise(F.coalesce(F.col(f"_s{k}"), F.lit(0.0)))
            .alias(f"z{k}_min")
            for k in ZONES
        ],
        F.when(F.col("_use_device"), device_total).otherwise(samples_total).alias("total_min"),
        F.when(F.col("_use_device"), F.lit("device")).otherwise(F.lit("samples")).alias("source"),
    )
    return out.select(*WEEKLY_COLUMNS)


def weekly_intensity_samples(samples: DataFrame, profiles: DataFrame, as_of, weeks: int = 2) -> DataFrame:
    """Minutes per zone and week from the samples themselves, newest ``weeks`` weeks.

    Each sample with a heart rate weighs its run's duration (first to last
    such sample) divided by their count and counts in the week of its own
    date, so a run across Sunday midnight splits.
    """
    return _weekly_minutes(samples, profiles, None, as_of, weeks, "samples")


def weekly_intensity_device(
    samples: DataFrame, device_zones: DataFrame, as_of, weeks: int = 2, profiles: DataFrame | None = None
) -> DataFrame:
    """Minutes per zone and week from run durations and device zone shares, newest ``weeks`` weeks.

    Each run adds its duration times the device's zone shares to the week it
    started; runs without device zones, or starting after ``as_of``, drop out.
    """
    if profiles is None:
        profiles = samples.sparkSession.createDataFrame([], "athlete_id bigint, lthr bigint")
    return _weekly_minutes(samples, profiles, device_zones, as_of, weeks, "device")


def weekly_intensity(
    samples: DataFrame, profiles: DataFrame, device_zones: DataFrame, as_of, weeks: int = 2
) -> DataFrame:
    """Weekly zone minutes: device figures for athletes with any device zones, else sample figures.

    Both sources derive from one per-(run, week) aggregation, so the samples
    are read and shuffled once.
    """
    return _weekly_minutes(samples, profiles, device_zones, as_of, weeks, "auto")


def intensity_balance(weekly: DataFrame) -> DataFrame:
    """Easy share (Z1+Z2), tempo minutes (Z3), hard share (Z4+Z5) and a traffic light per week."""
    total = F.col("total_min")
    some = total != 0
    easy = F.when(some, (F.col("z1_min") + F.col("z2_min")) / total * 100.0)
    hard = F.when(some, (F.col("z4_min") + F.col("z5_min")) / total * 100.0)
    out = weekly.select(
        "athlete_id", "week_start", easy.alias("easy_pct"), F.col("z3_min").alias("tempo_min"),
        hard.alias("hard_pct"), "total_min", "source",
    )
    status = (
        F.when(F.col("easy_pct").isNull(), F.lit(None).cast("string"))
        .when(F.col("easy_pct") >= 75, "green")
        .when(F.col("easy_pct") >= 60, "orange")
        .otherwise("red")
    )
    return out.select("athlete_id", "week_start", "easy_pct", "tempo_min", "hard_pct", "total_min", status.alias("status"), "source")


def efficiency_trend(samples: DataFrame, profiles: DataFrame, as_of, weeks: int = 16) -> DataFrame:
    """Pace, mean HR, run count and km of easy runs by week, newest ``weeks`` weeks.

    A run is easy when its mean HR over moving samples is below the second
    zone edge. Weekly pace is 1000 / the unweighted mean of run mean speeds.
    """
    day = F.to_date("timestamp")
    moving = samples.filter(
        (F.col("enhanced_speed") > 0.5) & F.col("heart_rate").isNotNull() & (day <= F.lit(as_of))
    )
    runs = moving.groupBy(*RUN).agg(
        F.min("timestamp").alias("_start"),
        F.avg("enhanced_speed").alias("_speed"),
        F.avg("heart_rate").alias("_hr"),
        F.max("distance").alias("_dist"),
    )
    easy = with_edges(runs, profiles).filter(F.col("_hr") < F.col("e2"))
    weekly = easy.groupBy("athlete_id", week_start(F.to_date("_start")).alias("week_start")).agg(
        (F.lit(1000.0) / F.avg("_speed")).alias("avg_pace_sec_km"),
        F.avg("_hr").alias("avg_hr"),
        F.count(F.lit(1)).alias("run_count"),
        (F.sum("_dist") / 1000.0).alias("total_km"),
    )
    return newest_weeks(weekly, weeks)


def efficiency_shift(trend: DataFrame, max_weeks: int = 4, min_weeks: int = 4) -> DataFrame:
    """Recent minus earliest weeks of an efficiency trend: pace and HR change per athlete.

    With n weeks (n >= ``min_weeks``) it compares the k oldest with the k
    newest, k = min(``max_weeks``, n div 2), on values rounded to 1 place.
    """
    athlete = Window.partitionBy("athlete_id")
    oldest_first = athlete.orderBy("week_start")
    newest_first = athlete.orderBy(F.desc("week_start"))
    rows = trend.select(
        "athlete_id",
        half_even(F.col("avg_pace_sec_km"), 1).alias("pace"),
        half_even(F.col("avg_hr"), 1).alias("hr"),
        F.row_number().over(oldest_first).alias("_old"),
        F.row_number().over(newest_first).alias("_new"),
        F.count(F.lit(1)).over(athlete).alias("_n"),
    ).filter(F.col("_n") >= min_weeks)
    k = F.least(F.lit(max_weeks), F.floor(F.col("_n") / 2))
    rows = rows.withColumn("_k", k)
    early, recent = F.col("_old") <= F.col("_k"), F.col("_new") <= F.col("_k")
    shift = rows.groupBy("athlete_id").agg(
        F.first("_k").alias("weeks_compared"),
        (F.avg(F.when(recent, F.col("pace"))) - F.avg(F.when(early, F.col("pace")))).alias("pace_delta_sec_km"),
        (F.avg(F.when(recent, F.col("hr"))) - F.avg(F.when(early, F.col("hr")))).alias("hr_delta_bpm"),
    )
    return shift.select(
        "athlete_id",
        F.col("weeks_compared").cast("long").alias("weeks_compared"),
        "pace_delta_sec_km",
        F.abs(F.col("pace_delta_sec_km").cast("long")).alias("pace_change_sec"),
        F.when(F.col("pace_delta_sec_km") < 0, "faster").otherwise("slower").alias("pace_direction"),
        "hr_delta_bpm",
        F.when(F.col("hr_delta_bpm") < 0, "lower").otherwise("higher").alias("hr_direction"),
    )
