"""Scalar helpers: rounding, clock and pace text, dates, zone edges and bands."""

import datetime as dt

from pyspark.sql import functions as F

from stridelake.functions import (
    band,
    clock_text,
    half_even,
    half_up,
    iso_date,
    local_timestamp,
    pace_text,
    signed_minutes_text,
    week_start,
    zone_edges,
)


def one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


def test_rounding_rules(spark):
    df = spark.createDataFrame([(2.5,), (-2.5,), (0.125,), (22.075,), (None,)], "x double")
    rows = df.select(half_up(F.col("x"), 0).alias("u0"), half_even(F.col("x"), 0).alias("e0"),
                     half_even(F.col("x"), 2).alias("e2"), half_even(F.col("x"), 1).alias("e1")).collect()
    assert [r.u0 for r in rows] == [3.0, -3.0, 0.0, 22.0, None]
    assert [r.e0 for r in rows] == [2.0, -2.0, 0.0, 22.0, None]
    assert rows[2].e2 == 0.12
    assert rows[3].e1 == 22.1


def test_pace_text(spark):
    assert one(spark, pace_text(F.col("s"), suffix=""), 2.78, "s double") == "5:59"
    assert one(spark, pace_text(F.col("s")), 2.8, "s double") == "5:57 min/km"
    assert one(spark, pace_text(F.col("s"), suffix="", missing="0:00"), 0.0, "s double") == "0:00"
    assert one(spark, pace_text(F.col("s")), None, "s double") == "N/A"


def test_clock_text(spark):
    assert one(spark, clock_text(F.col("s")), 1518, "s long") == "25:18"
    assert one(spark, clock_text(F.col("s")), 6984, "s long") == "1:56:24"
    assert one(spark, clock_text(F.col("s")), 0, "s long") is None
    assert one(spark, clock_text(F.col("s")), None, "s long") is None
    assert one(spark, signed_minutes_text(F.col("s")), 0, "s long") == "-0:00"
    assert one(spark, signed_minutes_text(F.col("s")), 75, "s long") == "+1:15"
    assert one(spark, signed_minutes_text(F.col("s")), -3725, "s long") == "-62:05"


def test_dates(spark):
    assert one(spark, iso_date(F.col("t")), "2025-02-30", "t string") is None
    assert one(spark, iso_date(F.col("t")), "2025-7-1", "t string") is None
    assert one(spark, iso_date(F.col("t")), "2025-07-01", "t string") == dt.date(2025, 7, 1)
    assert one(spark, local_timestamp(F.col("t")), "2025-12-01 07:30:00", "t string") == dt.datetime(2025, 12, 1, 7, 30)
    assert one(spark, local_timestamp(F.col("t"), "T"), "2025-12-01 07:30:00", "t string") is None
    assert one(spark, local_timestamp(F.col("t"), "T"), "2025-12-01T07:30:00.25", "t string") == dt.datetime(2025, 12, 1, 7, 30, 0, 250000)
    assert one(spark, local_timestamp(F.col("t"), "T"), "not a time", "t string") is None
    assert one(spark, week_start(F.col("d")), dt.date(2026, 1, 4), "d date") == dt.date(2025, 12, 29)


def test_zone_edges_round_half_to_even(spark):
    df = spark.createDataFrame([(165,), (170,), (None,), (0,)], "lthr long")
    rows = df.select(*[e.alias(f"e{i}") for i, e in enumerate(zone_edges(F.col("lthr")))]).collect()
    assert [tuple(r) for r in rows] == [(140, 148, 157, 165), (144, 153, 162, 170), (125, 145, 160, 175), (125, 145, 160, 175)]


def test_band_cut_goes_up_except_last(spark):
    cuts, labels = (160, 166, 170, 180), ("a", "b", "c", "d", "e")
    df = spark.createDataFrame([(159.9,), (160.0,), (170.0,), (180.0,), (180.1,), (None,)], "v double")
    got = [r[0] for r in df.select(band(F.col("v"), cuts, labels)).collect()]
    assert got == ["a", "b", "d", "d", "e", None]
    single = [r[0] for r in df.select(band(F.col("v"), (170,), ("low", "high"))).collect()]
    assert single == ["low", "low", "low", "high", "high", None]


def test_clock_and_pace_text_against_plain_python(spark):
    import math
    import random

    rng = random.Random(11)
    seconds = [rng.randint(1, 30000) for _ in range(400)] + [59, 60, 3599, 3600, 3661]
    speeds = [rng.uniform(0.05, 8.0) for _ in range(400)] + [2.78, 1.0, 1000 / 359.9999, 1000 / 360.0]

    def clock(s):
        return f"{s // 3600}:{s % 3600 // 60:02d}:{s % 60:02d}" if s >= 3600 else f"{s // 60}:{s % 60:02d}"

    def pace(v):
        secs = 1000.0 / v
        minutes = math.floor(secs / 60)
        return f"{minutes}:{math.floor(secs - minutes * 60):02d} min/km"

    got = spark.createDataFrame([(s,) for s in seconds], "s long").select(clock_text(F.col("s"))).collect()
    assert [r[0] for r in got] == [clock(s) for s in seconds]
    got = spark.createDataFrame([(v,) for v in speeds], "v double").select(pace_text(F.col("v"))).collect()
    assert [r[0] for r in got] == [pace(v) for v in speeds]
