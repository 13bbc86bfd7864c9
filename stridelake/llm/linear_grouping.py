"""Packing documents into few fixed-length sequences by linear grouping.

Only the number of documents per length matters for the plan, and lengths are
bounded by the sequence length, so the plan is made from a small histogram:

1. Lengths above a fraction of the sequence are split into groups of equal
   cardinality and rounded up to the largest length of their group.
2. A linear program over configurations (sets of rounded lengths that fit one
   sequence) finds how often to use each, by column generation.
3. Documents of the group take the places of its rounded length, which leaves
   the difference free.
4. The remaining and the small documents go where they fit best.

Spark then numbers the documents of each length and looks up their places.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.llm.free_space import FreeSpace, Run
from stridelake.llm.numbering import number_within
from stridelake.llm.pieces import encoder
from stridelake.sources.store import materialize

PIECES = "array<struct<piece:int,start:long,length:long,ids_crc32:long>>"


def cut_into_pieces(documents: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """One row per piece of at most ``capacity`` tokens: ``doc_id, piece, start, length, ids_crc32``.

    A document is its token ids followed by ``end_id``; only longer ones are cut.
    """
    @F.pandas_udf(PIECES)
    def cut(texts: pd.Series) -> pd.Series:
        last, step, out = int(end_id).to_bytes(4, "little"), 4 * capacity, []
        for ids in encoder(tokenizer).ids(texts):
            ids += last
            parts = [(at, ids[at : at + step]) for at in range(0, len(ids), step)]
            out.append([{"piece": k, "start": at // 4, "length": len(part) // 4, "ids_crc32": zlib.crc32(part)} for k, (at, part) in enumerate(parts)])
        return pd.Series(out)

    return documents.select("doc_id", F.inline(cut(F.coalesce("text", F.lit("")))))


def group_lengths(counts: dict[int, int], groups: int) -> list[list[tuple[int, int]]]:
    """Lengths, longest first, in at most ``groups`` groups of equal cardinality, as (length, count)."""
    share, out, room = -(-sum(counts.values()) // groups) if counts else 1, [], 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if not room:
                out.append([])
                room = share
            take = min(left, room)
            out[-1].append((length, take))
            left, room = left - take, room - take
    return out


def best_configuration(sizes: list[int], values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The set of sizes that fits the capacity and is worth most, as counts per size."""
    worth, chosen = np.zeros(capacity + 1), []
    for _ in range(capacity // min(sizes)):
        step, pick = worth.copy(), np.full(capacity + 1, -1)
        for k, size in enumerate(sizes):
            offer = np.full(capacity + 1, -1.0)
            offer[size:] = worth[: capacity + 1 - size] + values[k]
            better = offer > step + 1e-12
            step[better], pick[better] = offer[better], k
        chosen.append(pick)
        worth = step
    used, room = np.zeros(len(sizes)), capacity
    for pick in reversed(chosen):
        if (k := pick[room]) >= 0:
            used[k] += 1
            room -= sizes[k]
    return worth[capacity], used


def configurations(sizes: list[int], demand: list[int], capacity: int, steps: int = 2000) -> list[tuple[np.ndarray, int]]:
    """How often to use which configuration: the linear program's optimum, rounded down.

    Starts from one configuration per size and brings in the one of best reduced
    cost until none improves. What rounding leaves over is packed by best fit.
    """
    basis = np.diag([float(capacity // size) for size in sizes])
    need = np.array(demand, dtype=float)
    for _ in range(steps):
        inverse = np.linalg.inv(basis)
        worth, column = best_configuration(sizes, inverse.sum(axis=0), capacity)
        if worth <= 1 + 1e-7:
            break
        uses, change = inverse @ need, inverse @ column
        ratio = np.where(change > 1e-9, uses / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, int(np.argmin(ratio))] = column
    uses = np.floor(np.linalg.solve(basis, need) + 1e-9).clip(0).astype(int)
    return [(basis[:, k].round().astype(int), int(n)) for k, n in enumerate(uses) if n]


def plan_sequences(counts: dict[int, int], capacity: int, groups: int = 24, small: float = 0.45) -> list[Run]:
    """Places for all items, given the number of items of each length up to ``capacity``."""
    space, runs, taken = FreeSpace(capacity), [], defaultdict(int)
    large = {n: c for n, c in counts.items() if n > small * capacity}
    grouped = group_lengths(large, groups)
    if grouped:
        sizes = [group[0][0] for group in grouped]
        merged = sorted(set(sizes), reverse=True)
        queues = {size: [list(x) for s, group in zip(sizes, grouped) if s == size for x in group] for size in merged}
        demand = [sum(c for _, c in queues[size]) for size in merged]
        for config, uses in configurations(merged, demand, capacity):
            slots = [size for size, n in zip(merged, config) for _ in range(n)]
            while uses and slots:
                # As many sequences at once as every slot can fill with one length.
                heads: dict[int, list[list[int]]] = {s: [] for s in slots}
                for size in heads:
                    while queues[size] and not queues[size][0][1]:
                        queues[size].pop(0)
                now = min(uses, *(queues[s][0][1] // slots.count(s) if queues[s] else 0 for s in heads))
                if not now:
                    if any(sum(c for _, c in queues[s]) < slots.count(s) for s in heads):
                        break
                    now = 1
                offset = 0
                for size in slots:
                    while not queues[size][0][1]:
                        queues[size].pop(0)
                    length = queues[size][0][0]
                    queues[size][0][1] -= now
                    runs.append(Run(length, taken[length], now, space.sequences, 1, offset))
                    taken[length] += now
                    offset += length
                space.add(capacity - offset, space.sequences, now)
                space.sequences, uses = space.sequences + now, uses - now
    for length in sorted(counts, reverse=True):
        runs += space.place(length, counts[length] - taken[length], taken[length])
    return runs


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1, groups: int = 24) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and ``offset``.

    A null text is an empty one and gives a piece holding ``end_id`` alone.
    Repeated rows are packed as often as they occur; an empty table gives no rows.
    Pieces never overlap, and a sequence's offsets have no gaps.
    """
    pieces = materialize(cut_into_pieces(documents, tokenizer, capacity, end_id))
    counts = {int(r["length"]): r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = sorted(plan_sequences(counts, capacity, groups), key=lambda run: (run.length, run.item))
    table = np.array(plan or [(0,) * 6], dtype="int64")
    keys = table[:, 0] << 48 | table[:, 1]

    @F.pandas_udf("struct<sequence_id:long,offset:long>")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        run = table[np.searchsorted(keys, length.to_numpy() << 48 | number.to_numpy(), side="right") - 1]
        nth = number.to_numpy() - run[:, 1]
        return pd.DataFrame({"sequence_id": run[:, 3] + nth // run[:, 4], "offset": run[:, 5] + nth % run[:, 4] * run[:, 0]})

    numbered = number_within(pieces, "length", ["doc_id", "piece"], "number")
    return numbered.withColumn("place", place("length", "number")).select("doc_id", "piece", "start", "length", "ids_crc32", "place.*")
