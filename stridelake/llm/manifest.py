"""Merkle manifest of a dataset: one root hash, and a proof for every row.

The rows of a group, in order, are leaves. On every level, each run of ``fanout``
consecutive nodes becomes one parent, the hash of their hashes; a last run may be shorter.
What remains of each group is its subroot, and the subroots, in order, make the root
the same way.

All levels of a block of ``BLOCK`` consecutive leaves are computed by windows over the
block alone: a node stays in the row of its first leaf, so that the siblings of a level
lie at fixed distances before and after it. The tops of the blocks are the leaves of the
next, far smaller step. No task sees more than one block at a time, however large a group is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridelake.llm.numbering import number_in_order
from stridelake.sources.store import materialize

#: Levels of the tree that one window step computes.
LEVELS = 8

#: Siblings before and after a node on its way to the root, level by level.
STEP = "struct<before:string,after:string>"


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the parts, one after the other."""
    return F.sha2(F.concat(*parts), 256)


def encoded(column: Column) -> Column:
    """A value so that no two rows read alike: its length in bytes, a colon and the value; ``-`` for null."""
    text = column.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(*columns: Column) -> Column:
    """Hash of one row's values, in order."""
    return digest(*map(encoded, columns))


def folded(node: Column, path: Column) -> Column:
    """The root that a leaf's hash and its siblings lead to."""
    return F.aggregate(path, node, lambda now, step: digest(step["before"], now, step["after"]))


def block_levels(nodes: DataFrame, fanout: int) -> DataFrame:
    """``nodes`` (``tree, place, size, node``) with ``top``, the node above their whole block, and their ``path`` to it.

    ``top`` stands in the first row of a block only. ``size`` is the number of nodes of the tree."""
    block = F.expr(f"place div {fanout**LEVELS}")
    order = Window.partitionBy("tree", "block").orderBy("place")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = nodes.withColumn("block", block).withColumns({"top": F.col("node"), "path": F.array().cast(f"array<{STEP}>")})
    for level in range(LEVELS):
        apart = fanout**level
        first, slot = F.col("place") % apart == 0, F.expr(f"place div {apart}") % fanout
        above = F.col("size") > apart  # several nodes remain on this level
        before = [F.when(slot >= k, F.lag("top", k * apart).over(order)) for k in range(fanout - 1, 0, -1)]
        after = [F.when(slot + k < fanout, F.lead("top", k * apart).over(order)) for k in range(1, fanout)]
        beside = F.struct(F.concat_ws("", *before).alias("before"), F.concat_ws("", *after).alias("after"))
        out = out.withColumn("beside", F.when(first & above, beside))
        # Leaves below a node take its siblings from the row of its first leaf.
        out = out.withColumn("beside", F.last("beside", ignorenulls=True).over(so_far))
        parent = digest(F.col("beside.before"), F.col("top"), F.col("beside.after"))
        starts = F.col("place") % (apart * fanout) == 0
        out = out.withColumns({
            "path": F.when(above, F.concat("path", F.array("beside"))).otherwise(F.col("path")),
            "top": F.when(starts, F.when(above, parent).otherwise(F.col("top"))),
        })
    return out.drop("beside")


def ascend(leaves: DataFrame, fanout: int) -> list[DataFrame]:
    """The nodes of trees (``tree, place, size, node``) step by step, from the leaves to the roots.

    ``tree`` and ``place`` must not be null; places count from 0 without gaps."""
    steps, largest = [leaves], leaves.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        tops = block_levels(steps[-1], fanout).where("top is not null")
        size = F.expr(f"(size - 1) div {fanout**LEVELS} + 1")
        steps.append(materialize(tops.select("tree", F.col("block").alias("place"), size.alias("size"), F.col("top").alias("node"))))
        largest = -(-largest // fanout**LEVELS)
    return steps


def descend(steps: list[DataFrame], above: DataFrame, fanout: int) -> DataFrame:
    """The leaves of ``steps`` with their whole ``path``: up to their root, then that of ``above``.

    ``above`` has ``tree``, ``path`` and further columns to hand down, a row per tree."""
    kept = [F.col(c) for c in above.columns if c not in ("tree", "path")]
    upper = above.select("tree", F.lit(0).cast("long").alias("block"), F.col("path").alias("rest"), *kept)
    for nodes in reversed(steps[:-1]):
        placed = block_levels(nodes, fanout).join(upper, ["tree", "block"]).withColumn("path", F.concat("path", "rest"))
        upper = placed.select("tree", F.col("place").alias("block"), F.col("path").alias("rest"), *kept)
    if len(steps) == 1:  # every tree is a lone leaf
        return steps[0].join(upper, "tree").withColumnRenamed("rest", "path")
    return placed


def merkle_manifest(documents: DataFrame, columns: Sequence[str], group: str, order: str, tampered: dict[str, Column] | None = None, fanout: int = 2) -> DataFrame:
    """A row per document: ``leaf``, the ``subroot`` of its group, the ``root`` and its proof.

    ``columns`` are hashed into the leaf. Leaves of a ``group`` ascend by ``order``, nulls first;
    rows equal in it ascend by their hash, so repeated rows give the same root in any order. A null
    group comes first and is a group as any other. ``path`` holds the siblings up to the
    root, ``proof_sha256`` their hash. ``tampered`` replaces columns to show what a change does:
    ``folded_root`` is the root that the changed row leads to, ``verified`` whether it is still the same. A null
    replacement changes nothing, nor does one in a column that is null. An empty table gives no rows.
    """
    changed = {c: F.coalesce(F.when(F.col(c).isNotNull(), new), F.col(c)) for c, new in (tampered or {}).items()}
    differs = F.lit(False)
    for c, new in changed.items():
        differs = differs | ~new.eqNullSafe(F.col(c))
    hashed = materialize(documents.select(
        F.col(order).alias("id"),
        F.col(group).alias("group"),
        row_digest(*(F.col(c) for c in columns)).alias("node"),
        F.when(differs, row_digest(*(changed.get(c, F.col(c)) for c in columns))).alias("tampered"),
    ))
    # Groups get numbers in their order; a group's number is its place among the subroots.
    groups = number_in_order(hashed.groupBy("group").agg(F.count("*").alias("size")).withColumn("all", F.lit(0)), "all", ["group"], "tree").drop("all")
    numbered = number_in_order(hashed, "group", ["id", "node"], "place")
    leaves = numbered.join(groups, numbered["group"].eqNullSafe(groups["group"])).select("tree", "place", "size", "node", "id", "tampered")
    steps = ascend(materialize(leaves), fanout)
    subroots = materialize(steps[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("place"), F.lit(groups.count()).alias("size"), "node"))
    over = ascend(subroots, fanout)
    root = over[-1].select("tree", F.array().cast(f"array<{STEP}>").alias("path"), F.col("node").alias("root"))
    tops = descend(over, root, fanout).select(F.col("place").alias("tree"), "path", F.col("node").alias("subroot"), "root")
    whole = descend(steps, tops, fanout)
    again = folded(F.coalesce("tampered", "node"), F.col("path"))
    return whole.select(
        F.col("id").alias(order), F.col("node").alias("leaf"), "subroot", "root",
        digest(F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), "")).alias("proof_sha256"),
        again.alias("folded_root"), "path",
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
