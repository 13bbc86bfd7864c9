"""Per-run figures over the samples table.

Every aggregation here groups by run first. Samples arrive partitioned by run
(see ``samples``), so those aggregations add no shuffle. Work per athlete is
done only on per-run rows, never on raw samples, so an account holding a large
share of all runs does not land its samples in one task.

Heart-rate zones need the athlete's threshold. The per-athlete threshold
table is broadcast to the tasks when a bounded count proves it small (one row
per athlete, ``BROADCAST_MAX_ROWS`` at most); a broadcast join keeps the
samples' run partitioning, so zone counts fold into the same per-run
aggregation as every other figure and the samples shuffle once. Beyond that
bound, each run is first reduced to a histogram of its heart rates (a few
hundred rows per run) and only the histogram meets the athletes table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridelake.functions.rounding import half_even, half_up
from stridelake.functions.text import pace_text
from stridelake.functions.zones import zone_edges, zone_of
from stridelake.operators.joins import checked_broadcast

RUN = ["athlete_id", "activity_id"]
ZONES = (1, 2, 3, 4, 5)


def ms_between(start: Column, end: Column) -> Column:
    """Milliseconds from ``start`` to ``end`` as a double."""
    return F.timestamp_diff("MILLISECOND", start, end).cast("double")


# Largest threshold table (rows, one per athlete) that is broadcast to every task.
BROADCAST_MAX_ROWS = 2_000_000


def athlete_thresholds(profiles: DataFrame) -> DataFrame:
    """``athlete_id, lthr`` from merged profiles."""
    return profiles.select("athlete_id", "lthr")


def broadcast_thresholds(profiles: DataFrame, max_rows: int | None = None) -> DataFrame | None:
    """The threshold table marked for broadcast when it has at most ``max_rows`` rows, else None.

    ``max_rows`` defaults to ``BROADCAST_MAX_ROWS``.
    """
    max_rows = BROADCAST_MAX_ROWS if max_rows is None else max_rows
    return checked_broadcast(athlete_thresholds(profiles), max_rows)


def with_zone(df: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add ``_zone`` (1..5, NULL without HR) from a broadcast threshold table."""
    joined = df.join(thresholds, "athlete_id", "left")
    edges = zone_edges(F.col("lthr"))
    return joined.withColumn("_zone", zone_of(F.col("heart_rate"), edges)).drop("lthr")


def zone_count_columns(zone: str = "_zone") -> list[Column]:
    """Aggregates ``n`` (all rows) and ``n_z1..n_z5`` over rows carrying a zone column."""
    return [F.count(F.lit(1)).alias("n"), *[F.count_if(F.col(zone) == k).alias(f"n_z{k}") for k in ZONES]]


def with_edges(df: DataFrame, profiles: DataFrame, keep_lthr: bool = False) -> DataFrame:
    """Attach zone edges ``e1..e4`` for each row's athlete (defaults without a threshold).

    The threshold table is broadcast when small enough, so rows keep their
    partitioning and an athlete with many rows never lands in one task.
    """
    thresholds = broadcast_thresholds(profiles)
    joined = df.join(thresholds if thresholds is not None else athlete_thresholds(profiles), "athlete_id", "left")
    extra = ["lthr"] if keep_lthr else []
    return joined.select(
        *df.columns, *extra, *[e.alias(f"e{i}") for i, e in zip(ZONES, zone_edges(F.col("lthr")))]
    )


def zone_counts(samples: DataFrame, profiles: DataFrame, keys: Sequence[str] = RUN) -> DataFrame:
    """Per group of ``keys``: ``n`` samples (NULL heart rates included) and ``n_z1..n_z5``."""
    thresholds = broadcast_thresholds(profiles)
    if thresholds is not None:
        return with_zone(samples, thresholds).groupBy(*keys).agg(*zone_count_columns())
    return zone_counts_by_histogram(samples, profiles, keys)


def zone_counts_by_histogram(samples: DataFrame, profiles: DataFrame, keys: Sequence[str] = RUN) -> DataFrame:
    """``zone_counts`` for athlete tables too large to broadcast: histogram first, then join."""
    hist = samples.groupBy(*keys, "heart_rate").agg(F.count(F.lit(1)).alias("_n"))
    edged = with_edges(hist, profiles)
    zone = zone_of(F.col("heart_rate"), [F.col(f"e{i}") for i in (1, 2, 3, 4)])
    return edged.groupBy(*keys).agg(
        F.sum("_n").alias("n"),
        *[F.sum(F.when(zone == k, F.col("_n")).otherwise(F.lit(0))).alias(f"n_z{k}") for k in ZONES],
    )


def zone_shares(counts: DataFrame, keys: Sequence[str] = RUN) -> DataFrame:
    """``pct_z1..pct_z5`` = 100 x zone count / all samples, half away from zero to 1 place."""
    return counts.select(*keys, *zone_pct_columns())


def zone_distribution(samples: DataFrame, profiles: DataFrame) -> DataFrame:
    """Share of each run's samples in each of the athlete's five zones."""
    return zone_shares(zone_counts(samples, profiles))


def newest(df: DataFrame, n: int, start: str = "start", keys: Sequence[str] = RUN) -> DataFrame:
    """The ``n`` rows per athlete with the latest ``start`` (ties: greater activity id).

    Written as ``row_number() <= n`` so Spark plans a per-partition group limit
    before the shuffle: at most ``n`` rows per athlete and map task move.
    """
    order = Window.partitionBy("athlete_id").orderBy(F.desc(start), *[F.desc(k) for k in keys if k != "athlete_id"])
    return df.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= n).drop("_rank")


def run_summary(samples: DataFrame) -> DataFrame:
    """Start, distance, mean and max HR, mean raw cadence, mean speed and pace of every run."""
    runs = samples.groupBy(*RUN).agg(
        F.min("timestamp").alias("run_date"),
        half_even(F.max("distance") / 1000.0, 3).alias("total_distance_km"),
        F.avg("heart_rate").alias("avg_heart_rate"),
        F.max("heart_rate").alias("max_heart_rate"),
        F.avg("cadence").alias("avg_cadence_raw"),
        F.avg("enhanced_speed").alias("avg_speed_m_s"),
    )
    return runs.withColumn("avg_pace", pace_text(F.col("avg_speed_m_s"), suffix="", missing="0:00"))


def recent_runs(samples: DataFrame, profiles: DataFrame, limit: int = 4) -> DataFrame:
    """Each athlete's ``limit`` newest runs with duration, distance, power, HR, zones and form means."""
    stats = [
        F.min("timestamp").alias("run_date"),
        F.max("timestamp").alias("_end"),
        F.max("distance").alias("total_distance_meters"),
        F.avg("power").alias("avg_power_w"),
        F.max("power").alias("max_power_w"),
        F.avg("heart_rate").alias("avg_heart_rate"),
        F.max("heart_rate").alias("max_heart_rate"),
        F.avg("enhanced_speed").alias("avg_speed_m_s"),
        F.avg(F.col("cadence") * 2).alias("avg_cadence_spm"),
        F.avg("step_length").alias("avg_step_length_mm"),
        F.avg("vertical_oscillation").alias("avg_vertical_oscillation_mm"),
        F.avg("vertical_ratio").alias("avg_vertical_ratio_pct"),
        F.avg("stance_time").alias("avg_stance_time_ms"),
        F.avg("temperature").alias("avg_temperature_c"),
        F.avg("enhanced_altitude").alias("avg_altitude_m"),
    ]
    thresholds = broadcast_thresholds(profiles)
    if thresholds is not None:
        runs = with_zone(samples, thresholds).groupBy(*RUN).agg(*stats, *zone_count_columns())
        chosen = newest(runs, limit, start="run_date")
        out = chosen.select("*", *zone_pct_columns())
    else:
        chosen = newest(samples.groupBy(*RUN).agg(*stats), limit, start="run_date")
        zones = zone_shares(zone_counts_by_histogram(samples.join(chosen.select(*RUN), RUN, "left_semi"), profiles))
        out = chosen.join(zones, RUN, "left")
    out = out.withColumn("duration_minutes", ms_between(F.col("run_date"), F.col("_end")) / 60000.0)
    return out.select(
        *RUN,
        "run_date",
        "duration_minutes",
        "total_distance_meters",
        "avg_power_w",
        "max_power_w",
        "avg_heart_rate",
        "max_heart_rate",
        *[f"pct_z{k}" for k in ZONES],
        "avg_speed_m_s",
        "avg_cadence_spm",
        "avg_step_length_mm",
        "avg_vertical_oscillation_mm",
        "avg_vertical_ratio_pct",
        "avg_stance_time_ms",
        "avg_temperature_c",
        "avg_altitude_m",
    )


def zone_pct_columns() -> list[Column]:
    """``pct_z1..pct_z5`` from ``n`` and ``n_z1..n_z5``: half away from zero to 1 place."""
    return [half_up(F.lit(100.0) * F.col(f"n_z{k}") / F.col("n"), 1).alias(f"pct_z{k}") for k in ZONES]


def hr_profile(samples: DataFrame, profiles: DataFrame) -> DataFrame:
    """Highest observed HR, an aerobic ceiling at 80% of it, and zone ranges when LTHR is set."""
    seen = samples.groupBy("athlete_id").agg(F.max("heart_rate").alias("max_hr_observed"))
    edged = with_edges(seen, profiles, keep_lthr=True)
    e1, e2, e3, e4 = (F.col(f"e{i}") for i in (1, 2, 3, 4))
    has = F.col("lthr").isNotNull() & (F.col("lthr") > 0)

    def rng(text: Column) -> Column:
        return F.when(has, text)

    dash = "–"
    return edged.select(
        "athlete_id",
        "max_hr_observed",
        F.rint(F.col("max_hr_observed") * 0.8).cast("long").alias("aerobic_ceiling_bpm"),
        F.when(has, F.col("lthr")).alias("lthr"),
        rng(F.format_string("< %d bpm", e1)).alias("z1_range"),
        rng(F.format_string(f"%d{dash}%d bpm", e1, e2 - 1)).alias("z2_range"),
        rng(F.format_string(f"%d{dash}%d bpm", e2, e3 - 1)).alias("z3_range"),
        rng(F.format_string(f"%d{dash}%d bpm", e3, e4 - 1)).alias("z4_range"),
        rng(F.format_string(">= %d bpm", e4)).alias("z5_range"),
    )


def km_since(samples: DataFrame, profiles: DataFrame, start_date, as_of) -> DataFrame:
    """Kilometres per athlete from ``start_date`` to ``as_of``; 0.0 for athletes without runs.

    A run crossing ``start_date`` counts only its samples on or after it. Samples
    outside the dates are read too, because their athletes get a row.
    """
    counts = F.to_date("timestamp").between(F.lit(start_date), F.lit(as_of))
    per_run = samples.groupBy(*RUN).agg(F.max(F.when(counts, F.col("distance"))).alias("_m"))
    everyone = per_run.select("athlete_id", "_m").unionByName(profiles.select("athlete_id", F.lit(None).cast("double").alias("_m")))
    return everyone.groupBy("athlete_id").agg(F.sum("_m").alias("_m")).select(
        "athlete_id", F.coalesce(half_even(F.col("_m") / 1000.0, 1), F.lit(0.0)).alias("total_km")
    )


def time_of_day_performance(samples: DataFrame) -> DataFrame:
    """Run count, mean pace and mean HR per athlete and local start hour."""
    moving_speed = F.when(F.col("enhanced_speed") > 0.5, F.col("enhanced_speed"))
    runs = samples.groupBy(*RUN).agg(
        F.min("timestamp").alias("start"),
        F.avg(moving_speed).alias("speed"),
        F.avg("heart_rate").alias("hr"),
    )
    hours = runs.groupBy("athlete_id", F.hour("start").alias("start_hour")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("speed").alias("avg_speed_m_s"),
        F.avg("hr").alias("avg_hr"),
    )
    return hours.select(
        "athlete_id",
        F.col("start_hour").cast("int").alias("start_hour"),
        "runs",
        "avg_speed_m_s",
        F.try_divide(F.lit(1000.0), F.col("avg_speed_m_s")).alias("avg_pace_sec_km"),
        "avg_hr",
    )
