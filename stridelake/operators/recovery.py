"""Recovery: daily health and sleep, readiness, hydration, weight and their correlations.

All windows here run per athlete over days (a handful to a few dozen rows), so
their size is bounded by the calendar whatever the athlete's activity volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridelake.functions.rounding import half_even, half_up
from stridelake.sources.versions import newest_by


def one_per_day(flat: DataFrame) -> DataFrame:
    """Dated rows of a flattened daily table, one per (athlete_id, date): the greatest file name wins."""
    return newest_by(flat.filter(F.col("date").isNotNull()), ["athlete_id", "date"], F.col("file_name"))


def health_trend(health: DataFrame, sleep: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Daily health rows of the last ``days`` days with that night's sleep score and hours.

    ``health`` and ``sleep`` are ``flatten_health`` / ``flatten_sleep`` results.
    """
    window = F.col("date").between(F.date_sub(F.lit(as_of), days), F.lit(as_of))
    h = one_per_day(health).filter(window)
    s = one_per_day(sleep).filter(window).select(
        "athlete_id", "date", "sleep_score", "sleep_score_qualifier", "sleep_time_seconds"
    )
    return h.join(s, ["athlete_id", "date"], "left").select(
        "athlete_id",
        "date",
        "resting_heart_rate",
        "hrv_last_night_avg",
        "hrv_status",
        "body_battery_end",
        "avg_stress_level",
        "vo2_max",
        "sleep_score",
        "sleep_score_qualifier",
        half_up(F.col("sleep_time_seconds") / 3600.0, 2).alias("sleep_hours"),
    )


def daily_readiness(health: DataFrame, sleep: DataFrame, soreness: DataFrame, target_date) -> DataFrame:
    """One date's readiness per athlete with a sleep row that day; health and soreness when present.

    ``soreness`` is an ``upsert_daily_inputs`` result.
    """
    on_day = F.col("date") == F.lit(target_date).cast("date")
    s = one_per_day(sleep).filter(on_day)
    h = one_per_day(health).filter(on_day).select(
        "athlete_id", "hrv_last_night_avg", "hrv_status", "body_battery_end", "vo2_max"
    )
    sore = soreness.filter(on_day).select("athlete_id", F.col("soreness").alias("soreness_level"))
    secs = F.col("sleep_time_seconds")
    return s.join(h, "athlete_id", "left").join(sore, "athlete_id", "left").select(
        "athlete_id",
        F.lit(target_date).cast("date").alias("readiness_date"),
        F.when(secs.isNotNull() & (secs != 0), half_even(secs / 3600.0, 2)).alias("sleep_time_hours"),
        "sleep_score",
        "sleep_score_qualifier",
        "hrv_last_night_avg",
        "hrv_status",
        "body_battery_end",
        "vo2_max",
        "soreness_level",
    )


# The four readiness metrics: (trend column, output stem).
READINESS_METRICS = (
    ("hrv_last_night_avg", "hrv"),
    ("resting_heart_rate", "rhr"),
    ("body_battery_end", "body_battery"),
    ("sleep_score", "sleep"),
)


def readiness_snapshot(trend: DataFrame, as_of) -> DataFrame:
    """Latest HRV, RHR, body battery and sleep score against the mean of up to 7 earlier days.

    ``trend`` is ``health_trend`` with ``days=8``. The data row is the
    ``as_of`` row when present (``current``), else the latest
    (``latest_available``).
    """
    by_day = Window.partitionBy("athlete_id").orderBy("date")
    earlier = by_day.rowsBetween(-7, -1)
    newest_first = Window.partitionBy("athlete_id").orderBy(F.desc("date"))
    rows = trend.select(
        "*",
        F.row_number().over(newest_first).alias("_rank"),
        *[F.avg(col).over(earlier).alias(f"_base_{stem}") for col, stem in READINESS_METRICS],
    ).filter(F.col("_rank") == 1)

    def value(col: str) -> Column:
        return half_even(F.col(col).cast("double"), 1)

    def base(stem: str) -> Column:
        return half_even(F.col(f"_base_{stem}"), 1)

    def delta(col: str, stem: str) -> Column:
        return half_even(value(col) - base(stem), 1)

    return rows.select(
        "athlete_id",
        F.col("date").alias("data_date"),
        F.when(F.col("date") == F.lit(as_of).cast("date"), "current").otherwise("latest_available").alias("data_freshness"),
        value("hrv_last_night_avg").alias("hrv_ms"),
        base("hrv").alias("hrv_7d_avg_ms"),
        delta("hrv_last_night_avg", "hrv").alias("hrv_delta_ms"),
        "hrv_status",
        value("resting_heart_rate").alias("rhr_bpm"),
        base("rhr").alias("rhr_7d_avg_bpm"),
        delta("resting_heart_rate", "rhr").alias("rhr_delta_bpm"),
        value("body_battery_end").alias("body_battery"),
        base("body_battery").alias("body_battery_7d_avg"),
        value("sleep_score").alias("sleep_score"),
        base("sleep").alias("sleep_score_7d_avg"),
        delta("sleep_score", "sleep").alias("sleep_delta"),
    )


def hrv_status_color(status: Column) -> Column:
    s = F.upper(status)
    return (
        F.when(status.isNull() | (status == ""), F.lit(None).cast("string"))
        .when(s == "BALANCED", "green")
        .when(s == "UNBALANCED", "orange")
        .when(s.isin("LOW", "POOR"), "red")
        .otherwise("gray")
    )


def readiness_deltas(trend: DataFrame) -> DataFrame:
    """Latest recovery metrics against the mean of the last 7 days including the latest.

    ``trend`` is ``health_trend`` (30 days).
    """
    newest_first = Window.partitionBy("athlete_id").orderBy(F.desc("date"))
    week = newest_first.rowsBetween(Window.currentRow, 6)
    rows = trend.select(
        "*",
        F.row_number().over(newest_first).alias("_rank"),
        *[F.avg(col).over(week).alias(f"_mean_{stem}") for col, stem in READINESS_METRICS],
    ).filter(F.col("_rank") == 1)

    def value(col: str) -> Column:
        return F.col(col).cast("long")

    def delta(col: str, stem: str) -> Column:
        return half_even(value(col) - F.col(f"_mean_{stem}"), 1)

    return rows.select(
        "athlete_id",
        F.col("date").alias("latest_date"),
        value("hrv_last_night_avg").alias("hrv_ms"),
        delta("hrv_last_night_avg", "hrv").alias("hrv_delta_ms"),
        value("resting_heart_rate").alias("rhr_bpm"),
        delta("resting_heart_rate", "rhr").alias("rhr_delta_bpm"),
        value("body_battery_end").alias("body_battery"),
        delta("body_battery_end", "body_battery").alias("body_battery_delta"),
        value("sleep_score").alias("sleep_score"),
        delta("sleep_score", "sleep").alias("sleep_delta"),
        "hrv_status",
        hrv_status_color(F.col("hrv_status")).alias("hrv_status_color"),
    )


def hydration_trend(hydration: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Daily intake against goal over the last ``days`` days, with a traffic light.

    ``hydration`` is a ``flatten_hydration`` result.
    """
    window = F.col("date").between(F.date_sub(F.lit(as_of), days), F.lit(as_of))
    rows = one_per_day(hydration).filter(window & F.col("intake_ml").isNotNull())
    goal = F.col("goal_ml")
    pct = F.when(goal.isNotNull() & (goal != 0), half_up(F.lit(100.0) * F.col("intake_ml") / goal, 1))
    rows = rows.withColumn("pct_of_goal", pct)
    status = F.when(F.col("pct_of_goal") >= 80, "green").when(F.col("pct_of_goal") >= 50, "orange").otherwise("red")
    return rows.select(
        "athlete_id",
        "date",
        half_up(F.col("intake_ml"), 0).alias("intake_ml"),
        half_up(goal, 0).alias("goal_ml"),
        "sweat_loss_ml",
        "pct_of_goal",
        status.alias("status"),
    )


def weight_entries(weight: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Weigh-ins with a weight from ``as_of - days`` to ``as_of`` (a ``flatten_weight`` result)."""
    window = F.col("date").between(F.date_sub(F.lit(as_of), days), F.lit(as_of))
    return weight.filter(window & F.col("weight_kg").isNotNull()).select("athlete_id", "date", "weight_kg")


def weight_snapshot(weight: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Weigh-ins of the last ``days`` days, the latest weight and the change over the period.

    The entry list is bounded by the snapshot (one month of days), so
    collecting it per athlete is safe.
    """
    entries = weight_entries(weight, as_of, days)
    per = entries.groupBy("athlete_id").agg(
        F.array_sort(F.collect_list(F.struct("date", "weight_kg"))).alias("entries")
    )
    first, last = F.element_at("entries", 1), F.element_at("entries", -1)
    return per.select(
        "athlete_id",
        last["date"].alias("latest_date"),
        last["weight_kg"].alias("latest_kg"),
        F.when(F.size("entries") > 1, half_even(last["weight_kg"] - first["weight_kg"], 2)).alias("delta_kg"),
        "entries",
    )


def weight_trendline(weight: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Least-squares weight trend per athlete and the fitted value of every weigh-in."""
    entries = weight_entries(weight, as_of, days)
    athlete = Window.partitionBy("athlete_id")
    x = F.datediff(F.col("date"), F.min("date").over(athlete)).cast("double")
    rows = entries.withColumn("_x", x).withColumn("_n", F.count(F.lit(1)).over(athlete)).filter(F.col("_n") >= 2)
    fit = rows.groupBy("athlete_id").agg(
        F.regr_slope(F.col("weight_kg"), F.col("_x")).alias("slope_kg_per_day"),
        F.regr_intercept(F.col("weight_kg"), F.col("_x")).alias("intercept_kg"),
    )
    return rows.join(fit, "athlete_id").select(
        "athlete_id",
        "date",
        "weight_kg",
        (F.col("intercept_kg") + F.col("slope_kg_per_day") * F.col("_x")).alias("fitted_kg"),
        "slope_kg_per_day",
        "intercept_kg",
    )


def _pearson(x: Column, y: Column) -> tuple[Column, Column]:
    """Pearson correlation over rows where both are non-NULL, and the pair count.

    NULL with fewer than two pairs or zero variance.
    """
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x.cast("double")), F.when(both, y.cast("double"))
    spread = F.stddev_samp(xs) * F.stddev_samp(ys)
    r = F.when(spread > 0, F.try_divide(F.covar_samp(xs, ys), spread))
    return r, F.count(F.when(both, F.lit(1)))


def recovery_correlations(health: DataFrame, sleep: DataFrame) -> DataFrame:
    """Per athlete: sleep score vs HRV and RHR, stress vs sleep, over all days with both rows."""
    h = one_per_day(health).select("athlete_id", "date", "hrv_last_night_avg", "resting_heart_rate", "avg_stress_level")
    s = one_per_day(sleep).select("athlete_id", "date", "sleep_score")
    both = h.join(s, ["athlete_id", "date"], "inner")
    pairs = {
        "sleep_hrv": (F.col("sleep_score"), F.col("hrv_last_night_avg")),
        "sleep_rhr": (F.col("sleep_score"), F.col("resting_heart_rate")),
        "stress_sleep": (F.col("avg_stress_level"), F.col("sleep_score")),
    }
    aggs = []
    for name, (x, y) in pairs.items():
        r, n = _pearson(x, y)
        aggs += [r.alias(f"corr_{name}"), n.alias(f"n_{name}")]
    return both.groupBy("athlete_id").agg(*aggs)
