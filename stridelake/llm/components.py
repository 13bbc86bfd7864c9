"""Connected components of a graph given as edges."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridelake.sources.store import materialize

#: Parts into which the rows of one group are dealt, so that a large group is no single task.
PARTS = 64


def with_total(df: DataFrame, group: str, row: str, name: str, partial: Column, total: Callable[[str], Column]) -> DataFrame:
    """``df`` with a column ``name``: an aggregate over each row's ``group``, which may hold most of the rows.

    Rows are dealt over parts of their group by the column ``row``. ``partial`` is computed
    per part, ``total`` puts the parts together, and every part takes the result back to its
    rows. ``group`` must not be null. ``df`` is read twice and must give the same rows.
    """
    dealt = df.withColumn("_part", F.pmod(F.xxhash64(row), F.lit(PARTS)))
    parts = dealt.groupBy(group, "_part").agg(partial.alias(name))
    parts = parts.withColumn(name, total(name).over(Window.partitionBy(group)))
    return dealt.join(parts, [group, "_part"]).drop("_part")


def _toward_least(edges: DataFrame, node: str, other: str) -> DataFrame:
    """Point every ``other`` of a node at the least node among them and itself."""
    return with_total(edges, node, other, "_least", F.min(other), F.min).withColumn("_least", F.least("_least", node))


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a``, ``b``); the component is its least node.

    Alternates two steps until nothing changes: neighbours above a node move to the
    least neighbour, then neighbours below it do. The graph shrinks to stars in a
    number of steps that grows with the logarithm of its size. The edges of a node with
    very many are dealt over several tasks.
    """
    links = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _toward_least(both, "a", "b").where("b > a").select(F.col("b").alias("a"), F.col("_least").alias("b")).distinct()
        small = _toward_least(large, "a", "b")
        moved = small.select(F.col("b").alias("a"), F.col("_least").alias("b")).unionByName(small.select("a", F.col("_least").alias("b")))
        links = materialize(moved.where("a <> b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
