"""Training load: per-run stress (TSS), the daily series and the ATL/CTL/TSB curve.

Plan shape: samples are reduced to one row per run in the shuffle they already
have (by run); every later step moves per-run or per-day rows only. The daily
curve is a window per athlete over days, so its size is bounded by the
calendar, not by how many runs an athlete logs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridelake.functions.rounding import half_even, half_up
from stridelake.operators.runs import RUN, ms_between

# Acute load is an exponential mean with this weight on the new day.
# Days of the acute-load recurrence that are put together at a time.
BLOCK_DAYS = 64
ATL_WEIGHT = 0.25
# Chronic load is a plain mean over this many days (today included).
CTL_DAYS = 42


def run_load_inputs(samples: DataFrame, as_of, days: int | None = 42) -> DataFrame:
    """Per run: date, seconds, mean HR, mean power, 95th-percentile power and HR numerator.

    Uses samples with a heart rate dated from ``as_of - days`` to ``as_of``
    (``days=None``: no lower bound); a run crossing the cutoff keeps only its
    later samples.
    """
    day = F.to_date("timestamp")
    keep = F.col("heart_rate").isNotNull() & (day <= F.lit(as_of))
    if days is not None:
        keep = keep & (day >= F.date_sub(F.lit(as_of), days))
    rows = samples.filter(keep)
    runs = rows.groupBy(*RUN).agg(
        F.min("timestamp").alias("_start"),
        F.max("timestamp").alias("_end"),
        F.avg("heart_rate").alias("avg_hr"),
        F.avg("power").alias("avg_power_w"),
        F.percentile("power", F.lit(0.95)).alias("ftp_proxy_w"),
    )
    duration = ms_between(F.col("_start"), F.col("_end")) / 1000.0
    return runs.select(
        *RUN,
        F.to_date("_start").alias("run_date"),
        duration.alias("duration_sec"),
        "avg_hr",
        "avg_power_w",
        "ftp_proxy_w",
        half_up(duration * F.col("avg_hr") * F.col("avg_hr"), 0).alias("hr_tss_numerator"),
    )


def run_tss(load_inputs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Training stress of each run: from power when it has power, else from HR and LTHR.

    Athletes without an LTHR get no rows, even with power data. The threshold
    power is the run's own 95th percentile, so a steady run scores about 100
    per hour.
    """
    lthr = profiles.filter(F.col("lthr") > 0).select("athlete_id", "lthr")
    rows = load_inputs.join(lthr, "athlete_id", "inner")
    d, p, f = F.col("duration_sec"), F.col("avg_power_w"), F.col("ftp_proxy_w")
    zero = d.isNull() | (d <= 0)
    power = (p > 0) & (f > 0)
    from_power = d * p * (p / f) / (f * 3600.0) * 100.0
    lthr_sq = F.col("lthr").cast("double") * F.col("lthr").cast("double")
    from_hr = F.coalesce(F.col("hr_tss_numerator"), F.lit(0.0)) / (lthr_sq * 3600.0) * 100.0
    tss = F.when(zero, F.lit(0.0)).when(power, from_power).otherwise(from_hr)
    method = F.when(zero, F.lit("zero")).when(power, F.lit("power")).otherwise(F.lit("hr"))
    return rows.select(*RUN, "run_date", half_even(tss, 1).alias("tss"), method.alias("method"))


def daily_load(tss: DataFrame, as_of) -> DataFrame:
    """TSS per athlete and day from the athlete's first run to ``as_of``; rest days are 0."""
    per_day = tss.groupBy("athlete_id", F.col("run_date").alias("date")).agg(F.sum("tss").alias("_tss"))
    # Each day with a run also yields the rest days up to the next one.
    following = F.lead("date").over(Window.partitionBy("athlete_id").orderBy("date"))
    last = F.coalesce(F.date_sub(following, 1), F.lit(as_of).cast("date"))
    days = per_day.filter(F.col("date") <= F.lit(as_of)).select(
        "athlete_id", F.col("date").alias("_run_day"), "_tss", F.sequence("date", last).alias("_days")
    )
    load = F.when(F.col("date") == F.col("_run_day"), F.col("_tss"))
    return days.select("*", F.explode("_days").alias("date")).select(
        "athlete_id", "date", F.coalesce(load, F.lit(0.0)).alias("tss")
    )


def with_acute_load(daily: DataFrame) -> DataFrame:
    """Daily rows with the acute load, one pass over each athlete's days from the first on.

    The recurrence runs through blocks of days, each going on from the last value of the one before.
    An array that grows is copied with every step, so short blocks keep long histories cheap."""
    day_type = "struct<date:date,tss:double,_atl:double>"
    last = lambda rows: F.try_element_at(rows, F.lit(-1))

    def next_block(done: Column, block: Column) -> Column:
        def next_day(days: Column, day: Column) -> Column:
            before = F.coalesce(last(days)["_atl"], last(last(done))["_atl"])
            atl = F.coalesce(before * (1.0 - ATL_WEIGHT) + day["tss"] * ATL_WEIGHT, day["tss"])
            return F.concat(days, F.array(F.struct(day["date"].alias("date"), day["tss"].alias("tss"), atl.alias("_atl"))))

        return F.concat(done, F.array(F.aggregate(block, F.array().cast(f"array<{day_type}>"), next_day)))

    folded = daily.groupBy("athlete_id").agg(F.sort_array(F.collect_list(F.struct("date", "tss"))).alias("_days"))
    starts = F.sequence(F.lit(1), F.size("_days"), F.lit(BLOCK_DAYS))
    blocks = F.transform(starts, lambda start: F.slice("_days", start, BLOCK_DAYS))
    done = F.aggregate(blocks, F.array().cast(f"array<array<{day_type}>>"), next_block)
    return folded.select("athlete_id", F.inline(F.flatten(done)))


def load_curve(daily: DataFrame) -> DataFrame:
    """Daily acute load (ATL), chronic load (CTL) and form (TSB) per athlete.

    ATL(0) = TSS(0); ATL(t) = 0.75 ATL(t-1) + 0.25 TSS(t), unrounded inside the
    recurrence. CTL is the mean TSS over the day and up to 41 before it.
    Outputs are rounded half to even to 1 place; TSB = CTL - ATL of the
    rounded values.
    """
    chronic = Window.partitionBy("athlete_id").orderBy("date").rowsBetween(-(CTL_DAYS - 1), Window.currentRow)
    curve = with_acute_load(daily).select(
        "athlete_id",
        "date",
        "tss",
        "_atl",
        F.avg("tss").over(chronic).alias("_ctl"),
    )
    atl, ctl = half_even(F.col("_atl"), 1), half_even(F.col("_ctl"), 1)
    return curve.select(
        "athlete_id",
        "date",
        "tss",
        atl.alias("atl"),
        ctl.alias("ctl"),
        half_even(ctl - atl, 1).alias("tsb"),
    )


def form_label(tsb: Column) -> tuple[Column, Column]:
    """Form label and injury risk from TSB."""
    label = (
        F.when(tsb > 10, "Fresh / Race-ready")
        .when(tsb > 0, "Neutral / Maintaining")
        .when(tsb > -10, "Productive Overreach")
        .when(tsb > -25, "High Fatigue")
        .otherwise("Overtraining Risk")
    )
    risk = (
        F.when(tsb > 10, "low")
        .when(tsb > 0, "low")
        .when(tsb > -10, "moderate")
        .when(tsb > -25, "high")
        .otherwise("critical")
    )
    return label, risk


def load_status(curve: DataFrame, as_of) -> DataFrame:
    """Each athlete's load status on ``as_of``: fitness, fatigue, form, ACR and labels."""
    today = curve.filter(F.col("date") == F.lit(as_of).cast("date"))
    label, risk = form_label(F.col("tsb"))
    acr = F.when(F.col("ctl") != 0, half_even(F.try_divide(F.col("atl"), F.col("ctl")), 2))
    today = today.withColumn("acr_ratio", acr)
    status = (
        F.when(F.col("acr_ratio").isNull(), "unknown")
        .when(F.col("acr_ratio") > 1.5, "red — injury risk elevated")
        .when(F.col("acr_ratio") > 1.3, "amber — monitor closely")
        .otherwise("green — safe range")
    )
    return today.select(
        "athlete_id",
        F.col("ctl").alias("ctl_fitness"),
        F.col("atl").alias("atl_fatigue"),
        F.col("tsb").alias("tsb_form"),
        label.alias("form_label"),
        risk.alias("injury_risk"),
        "acr_ratio",
        status.alias("acr_status"),
        half_even(F.col("tss"), 1).alias("tss_today"),
    )
