"""Running form over the moving part of each run.

Moving samples have cadence > 0 and speed > 0.5 m/s. Within a run they are
numbered by time, ``rn = 1..n``; the first third is ``rn <= n/3`` and the last
third ``rn > 2n/3`` with true division, so ten samples give rows 1-3 and 7-10.
The numbering is a window over one run: bounded, and already partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridelake.functions.bands import band
from stridelake.functions.rounding import half_even, half_up
from stridelake.functions.text import pace_text
from stridelake.operators.runs import (
    RUN,
    ZONES,
    broadcast_thresholds,
    ms_between,
    newest,
    with_zone,
    zone_count_columns,
    zone_counts_by_histogram,
    zone_pct_columns,
    zone_shares,
)

def moving_samples(samples: DataFrame) -> DataFrame:
    """Samples taken while running: cadence above 0 and speed above 0.5 m/s."""
    return samples.filter((F.col("cadence") > 0) & (F.col("enhanced_speed") > 0.5))


def run_biomechanics(samples: DataFrame, profiles: DataFrame, limit: int | None = 3) -> DataFrame:
    """Means, spreads, extremes, zone shares and thirds of each athlete's newest runs.

    ``limit=None`` measures every run. Every run is measured in one pass over
    the samples (numbering reuses the samples' run partitioning and order) and
    the newest runs are picked from the per-run rows, so the samples are not
    scanned a second time to find them.
    """
    moving = moving_samples(samples)
    thresholds = broadcast_thresholds(profiles)

    by_time = Window.partitionBy(*RUN).orderBy("timestamp")
    whole = Window.partitionBy(*RUN)
    numbered = moving.withColumn("_rn", F.row_number().over(by_time)).withColumn(
        "_n", F.count(F.lit(1)).over(whole)
    )
    first = F.col("_rn") <= F.col("_n") / 3.0
    last = F.col("_rn") > F.col("_n") * 2.0 / 3.0
    cad = F.col("cadence") * 2

    def third(cond: Column, col: Column) -> Column:
        return F.avg(F.when(cond, col))

    zone_counts = []
    if thresholds is not None:
        numbered = with_zone(numbered, thresholds)
        zone_counts = zone_count_columns()
    runs = numbered.groupBy(*RUN).agg(
        *zone_counts,
        F.min("timestamp").alias("run_date"),
        F.max("timestamp").alias("_end"),
        F.max("distance").alias("total_distance_m"),
        half_up(F.avg("enhanced_speed"), 3).alias("avg_speed_m_s"),
        half_up(F.avg(cad), 1).alias("avg_cadence_spm"),
        half_up(F.stddev_samp(cad), 1).alias("std_cadence_spm"),
        half_up(F.min(cad), 0).alias("min_cadence_spm"),
        half_up(F.max(cad), 0).alias("max_cadence_spm"),
        half_up(F.avg("vertical_oscillation"), 1).alias("avg_vo_mm"),
        half_up(F.stddev_samp("vertical_oscillation"), 1).alias("std_vo_mm"),
        half_up(F.avg("vertical_ratio"), 2).alias("avg_vr_pct"),
        half_up(F.avg("stance_time"), 0).alias("avg_gct_ms"),
        half_up(F.stddev_samp("stance_time"), 0).alias("std_gct_ms"),
        half_up(F.min("stance_time"), 0).alias("min_gct_ms"),
        half_up(F.max("stance_time"), 0).alias("max_gct_ms"),
        half_up(F.avg("step_length"), 0).alias("avg_step_length_mm"),
        half_up(F.stddev_samp("step_length"), 0).alias("std_step_length_mm"),
        half_up(F.avg("power"), 1).alias("avg_power_w"),
        half_up(F.max("power"), 0).alias("max_power_w"),
        half_up(F.stddev_samp("power"), 1).alias("std_power_w"),
        half_up(F.avg("heart_rate"), 1).alias("avg_hr"),
        F.max("heart_rate").alias("max_hr"),
        half_up(third(first, F.col("enhanced_speed")), 3).alias("speed_first_third_m_s"),
        half_up(third(last, F.col("enhanced_speed")), 3).alias("speed_last_third_m_s"),
        half_up(third(first, F.col("heart_rate")), 1).alias("hr_first_third"),
        half_up(third(last, F.col("heart_rate")), 1).alias("hr_last_third"),
        half_up(third(first, cad), 1).alias("cadence_first_third_spm"),
        half_up(third(last, cad), 1).alias("cadence_last_third_spm"),
        half_up(third(first, F.col("stance_time")), 0).alias("gct_first_third_ms"),
        half_up(third(last, F.col("stance_time")), 0).alias("gct_last_third_ms"),
        half_up(F.max("enhanced_altitude") - F.min("enhanced_altitude"), 1).alias("elevation_range_m"),
    )
    if limit is not None:
        runs = newest(runs, limit, start="run_date")
    if thresholds is not None:
        out = runs.select("*", *zone_pct_columns())
    else:
        chosen = moving.join(runs.select(*RUN), RUN, "left_semi")
        out = runs.join(zone_shares(zone_counts_by_histogram(chosen, profiles)), RUN, "left")
    out = out.withColumn(
        "duration_min", ms_between(F.col("run_date"), F.col("_end")) / 60000.0
    )
    return out.select(
        *RUN,
        "run_date",
        "duration_min",
        "total_distance_m",
        "avg_speed_m_s",
        "avg_cadence_spm",
        "std_cadence_spm",
        "min_cadence_spm",
        "max_cadence_spm",
        "avg_vo_mm",
        "std_vo_mm",
        "avg_vr_pct",
        "avg_gct_ms",
        "std_gct_ms",
        "min_gct_ms",
        "max_gct_ms",
        "avg_step_length_mm",
        "std_step_length_mm",
        "avg_power_w",
        "max_power_w",
        "std_power_w",
        "avg_hr",
        "max_hr",
        *[f"pct_z{k}" for k in ZONES],
        "speed_first_third_m_s",
        "speed_last_third_m_s",
        "hr_first_third",
        "hr_last_third",
        "cadence_first_third_spm",
        "cadence_last_third_spm",
        "gct_first_third_ms",
        "gct_last_third_ms",
        "elevation_range_m",
    )


def _drift(first: Column, last: Column, places: int) -> Column:
    """Last - first of rounded thirds; NULL when either is NULL or 0."""
    usable = first.isNotNull() & last.isNotNull() & (first != 0) & (last != 0)
    return F.when(usable, half_even(last - first, places))


def run_form_snapshot(biomechanics: DataFrame, device_zones: DataFrame) -> DataFrame:
    """Form figures per run with pace text, fatigue drifts and device zone shares where present.

    ``biomechanics`` is a ``run_biomechanics`` result; ``device_zones`` a
    ``flatten_hr_zones`` result.
    """
    dev = device_zones.select(*RUN, *[F.col(f"pct_z{k}").alias(f"_dev_z{k}") for k in ZONES]).withColumn(
        "_device", F.lit(True)
    )
    joined = biomechanics.join(dev, RUN, "left")
    from_device = F.col("_device").isNotNull()
    return joined.select(
        *RUN,
        F.to_date("run_date").alias("run_date"),
        half_even(F.coalesce(F.col("total_distance_m"), F.lit(0.0)) / 1000.0, 2).alias("distance_km"),
        half_even(F.col("duration_min"), 1).alias("duration_min"),
        pace_text(F.col("avg_speed_m_s")).alias("avg_pace"),
        "avg_cadence_spm",
        "avg_vo_mm",
        "avg_vr_pct",
        "avg_gct_ms",
        "std_gct_ms",
        "avg_step_length_mm",
        "avg_power_w",
        "avg_hr",
        *[
            F.when(from_device, F.col(f"_dev_z{k}")).otherwise(F.col(f"pct_z{k}")).alias(f"pct_z{k}")
            for k in ZONES
        ],
        F.when(from_device, F.lit("device")).otherwise(F.lit("computed")).alias("zone_source"),
        _drift(F.col("cadence_first_third_spm"), F.col("cadence_last_third_spm"), 1).alias("cadence_drift_spm"),
        _drift(F.col("hr_first_third"), F.col("hr_last_third"), 1).alias("hr_drift_bpm"),
        _drift(F.col("gct_first_third_ms"), F.col("gct_last_third_ms"), 0).alias("gct_drift_ms"),
        pace_text(F.col("speed_first_third_m_s")).alias("pace_first_third"),
        pace_text(F.col("speed_last_third_m_s")).alias("pace_last_third"),
    )


# Band cuts and names for running-form grading, low to high.
CADENCE_BANDS = ((160, 166, 170, 180), ("overstriding", "below optimal", "acceptable", "optimal", "tempo"))
VO_BANDS = ((60, 70, 80, 90), ("elite", "excellent", "good", "excessive", "significant loss"))
VR_BANDS = ((7, 8, 9, 10), ("excellent", "good", "moderate", "inefficient", "wasteful"))
GCT_BANDS = ((230, 260, 280), ("elite", "good", "acceptable", "heavy"))
GCT_SPREAD_BANDS = ((20,), ("consistent", "inconsistent"))
HR_DRIFT_BANDS = ((5, 10, 15), ("excellent", "normal", "moderate", "significant"))
GCT_DRIFT_BANDS = ((5, 15), ("stable", "moderate", "fatigued"))


def grade_biomechanics(form: DataFrame) -> DataFrame:
    """Named bands for each run of a ``run_form_snapshot`` result."""
    cad_drift = F.col("cadence_drift_spm")
    return form.select(
        *RUN,
        band(F.col("avg_cadence_spm"), *CADENCE_BANDS).alias("cadence_band"),
        band(F.col("avg_vo_mm"), *VO_BANDS).alias("vo_band"),
        band(F.col("avg_vr_pct"), *VR_BANDS).alias("vr_band"),
        band(F.col("avg_gct_ms"), *GCT_BANDS).alias("gct_band"),
        band(F.col("std_gct_ms"), *GCT_SPREAD_BANDS).alias("gct_consistency"),
        band(F.col("hr_drift_bpm"), *HR_DRIFT_BANDS).alias("hr_drift_band"),
        band(F.col("gct_drift_ms"), *GCT_DRIFT_BANDS).alias("gct_drift_band"),
        F.when(cad_drift.isNull(), F.lit(None).cast("string"))
        .when(cad_drift < 0, F.lit("fatigued"))
        .otherwise(F.lit("stable"))
        .alias("cadence_drift_band"),
    )
