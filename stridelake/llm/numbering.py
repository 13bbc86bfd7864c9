"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridelake.sources.store import materialize

#: Bins per shuffle partition; more even out the partitions.
BINS = 16


def number_within(df: DataFrame, key: str, row: list[str], name: str) -> DataFrame:
    """``df`` with a column ``name`` numbering the rows of each ``key`` from 0 without gaps.

    A key may hold most of the rows: rows are dealt over bins by a hash of the
    columns ``row``, numbered inside their bin, and moved up by what the earlier
    bins hold of the key. ``row`` should tell rows apart; full repeats are
    numbered too, in any order. ``df`` is read twice and must give the same rows.
    """
    bins = BINS * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.withColumn("_bin", F.pmod(F.xxhash64(*row), F.lit(bins)).cast("int"))
    before = Window.partitionBy("_key").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    held = dealt.groupBy(F.col(key).alias("_key"), F.col("_bin").alias("_at")).agg(F.count("*").alias("_held"))
    starts = held.select("_key", "_at", F.coalesce(F.sum("_held").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("_bin", key).orderBy(*row))
    return (
        dealt.withColumn("_inside", inside)
        .join(starts, (F.col(key) == F.col("_key")) & (F.col("_bin") == F.col("_at")))
        .withColumn(name, F.col("_before") + F.col("_inside") - 1)
        .drop("_bin", "_inside", "_before", "_key", "_at")
    )


def number_in_order(df: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """``df`` with a column ``name`` numbering the rows of each ``group`` from 0 in ascending ``order``, nulls first.

    Rows are sorted over all tasks by group and order, so that a group with most of the rows
    spreads over many. Each task numbers its own rows, and what earlier tasks hold of the group is
    added. Null is a group as any other. Rows equal in ``order`` come in any order.
    """
    ranges = df.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    # The number of a row's task is in the upper bits of this id, its place there in the lower ones.
    placed = materialize(ranges.withColumn("_at", F.monotonically_increasing_id()).withColumn("_task", F.shiftright("_at", 33)))
    held = placed.groupBy(F.col(group).alias("_group"), F.col("_task").alias("_of")).agg(F.count("*").alias("_rows"), F.min("_at").alias("_first"))
    before = Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    starts = held.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    return (
        placed.join(starts, placed[group].eqNullSafe(starts["_group"]) & (F.col("_task") == F.col("_of")))
        .withColumn(name, F.col("_before") + F.col("_at") - F.col("_first"))
        .drop("_at", "_task", "_group", "_of", "_rows", "_first", "_before")
    )
