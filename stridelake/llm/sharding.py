"""Shards of near-equal bytes that never part equal texts.

Equal texts form an atomic group, groups are ordered by a hash of their text, and
shards are contiguous runs of groups. The smallest capacity that still fits all
groups into the wanted number of shards is found by binary search with a greedy
check. The search sees a histogram over hash ranges, and only the few ranges that
can hold a cut are split further, down to single groups, so the cuts are exact
while what reaches the driver depends on the number of shards, not on the data.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.llm.numbering import number_within
from stridelake.sources.store import materialize

#: Bits of the hash that tell the first ranges apart, and those that split a range further.
FIRST_BITS, MORE_BITS = 12, 5
#: Bytes that every row takes besides its text.
ROW_BYTES = 16


class Range(NamedTuple):
    """Groups whose hash begins with ``prefix`` of ``bits`` bits: their bytes, number and least hash."""

    first: int
    bits: int
    prefix: int
    bytes: int
    groups: int


def fits(ends: np.ndarray, shards: int, capacity: int) -> list[int] | None:
    """Where greedy filling up to ``capacity`` cuts, as range numbers; None if shards run out.

    ``ends`` holds the running total of bytes after each range."""
    cuts, done = [], 0
    for _ in range(shards):
        at = int(np.searchsorted(ends, done + capacity, side="right"))
        if at == len(ends):
            return cuts
        cuts.append(at)
        done = int(ends[at - 1]) if at else 0
    return None


def least_capacity(sizes: list[int], shards: int) -> int:
    """The smallest capacity with which greedy filling needs at most ``shards`` shards."""
    ends = np.cumsum(np.array(sizes, dtype="int64"))
    low = max(max(sizes), -(-int(ends[-1]) // shards))
    high = int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        if fits(ends, shards, middle) is None:
            low = middle + 1
        else:
            high = middle
    return low


def open_ranges(ranges: list[Range], shards: int) -> list[int]:
    """Numbers of the ranges of several groups in which a cut of the best partition may fall."""
    sizes = np.array([r.bytes for r in ranges], dtype="int64")
    ends = np.cumsum(sizes)
    most = least_capacity(sizes.tolist(), shards)
    least = max(-(-int(ends[-1]) // shards), max((r.bytes for r in ranges if r.groups == 1), default=0))
    found, low, high = set(), 0, 0
    for _ in range(shards - 1):
        # The cut lies no earlier than with the least capacity and no later than with the most.
        low = int(np.searchsorted(ends, (ends[low - 1] if low else 0) + least, side="right"))
        high = min(len(ranges), int(np.searchsorted(ends, (ends[high - 1] if high else 0) + most, side="right")) + 1)
        found.update(k for k in range(low, high) if ranges[k].groups > 1)
    return sorted(found)


def minimax_cuts(groups: DataFrame, shards: int) -> list[int]:
    """First group hash of each shard but the first.

    ``groups`` has one row per atomic group: ``group`` (long) and ``bytes``. Groups
    are taken in the order of ``group``. The largest shard is as small as contiguous
    shards allow.
    """

    def measured(rows: DataFrame, bits: int) -> list[Range]:
        prefix = F.shiftright("group", 64 - bits)
        totals = rows.groupBy(prefix.alias("prefix")).agg(F.min("group").alias("first"), F.sum("bytes").alias("bytes"), F.count("*").alias("groups"))
        return sorted(Range(r["first"], bits, r["prefix"], int(r["bytes"]), r["groups"]) for r in totals.collect())

    ranges = measured(groups, FIRST_BITS)
    while ranges and (split := open_ranges(ranges, shards)):
        finer: list[Range] = []
        for bits in {ranges[k].bits for k in split}:
            prefixes = [ranges[k].prefix for k in split if ranges[k].bits == bits]
            finer += measured(groups.where(F.shiftright("group", 64 - bits).isin(prefixes)), min(64, bits + MORE_BITS))
        kept = set(split)
        ranges = sorted([r for k, r in enumerate(ranges) if k not in kept] + finer)
    if not ranges:
        return []
    sizes = [r.bytes for r in ranges]
    cuts = fits(np.cumsum(np.array(sizes, dtype="int64")), shards, least_capacity(sizes, shards)) or []
    return [ranges[k].first for k in cuts]


def shard_documents(documents: DataFrame, shards: int = 40) -> DataFrame:
    """``doc_id, size, text_crc32, law, shard, slot, grown_shard`` for every document.

    ``size`` is the text's UTF-8 bytes plus 16, ``slot`` numbers a shard's rows from 0.
    Equal texts share a shard; null and empty texts count as equal. The law is
    ``bytes``: no contiguous cut gives a smaller largest shard. With fewer groups
    than shards, the last shards stay empty. An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = materialize(
        documents.select(
            "doc_id",
            (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("_group"),
        )
    )
    groups = materialize(rows.groupBy(F.col("_group").alias("group")).agg(F.sum("size").alias("bytes")))
    shard = F.lit(0)
    for first in minimax_cuts(groups, shards):
        shard = shard + (F.col("_group") >= first).cast("int")
    placed = number_within(rows.withColumn("shard", shard), "shard", ["doc_id", "text_crc32"], "slot")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
