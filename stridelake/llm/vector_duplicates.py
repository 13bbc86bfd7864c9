"""Near-duplicate embeddings by cosine similarity, in passes over sorted random projections.

Equal vectors are joined first and go on as one. In every pass each vector gets a key of
concatenated hashes: each tells which of ``DIRECTIONS`` random directions the vector leans to
most. Vectors in the order of their keys have similar ones close by, and every vector is compared with the
``window`` before it. Pairs that reach the threshold in any pass are links, and connected links make a component.

Links within a component are then counted exactly. Vectors close to the component's centre, by
half the angle that the threshold allows, are all linked with each other, so a count is enough however many
they are. Only vectors further out are compared with the rest of their component, block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.llm.components import components, with_total
from stridelake.llm.near_duplicates import each_cell, spanning_links
from stridelake.sources.store import materialize

#: Random directions of one hash, and hashes in a key (7 bits each).
DIRECTIONS, HASHES = 64, 6
#: Vectors of one component in a part or block.
BLOCK = 2000


def unit_rows(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of length 1, in double precision."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # keeps very large and very small values from overflowing
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def sort_keys(rows: np.ndarray, passes: int) -> np.ndarray:
    """A key per vector and pass: for each hash, the direction it leans to most and on which side."""
    directions = np.random.default_rng(12).standard_normal((rows.shape[1], passes * HASHES * DIRECTIONS), dtype=np.float32)
    out = np.empty((len(rows), passes), dtype=np.int64)
    weights = np.int64(2 * DIRECTIONS) ** np.arange(HASHES - 1, -1, -1, dtype=np.int64)
    for at in range(0, len(rows), 500):
        leaning = (rows[at : at + 500].astype(np.float32) @ directions).reshape(-1, passes, HASHES, DIRECTIONS)
        most = np.abs(leaning).argmax(axis=3)
        side = np.take_along_axis(leaning, most[..., None], axis=3)[..., 0] > 0
        out[at : at + 500] = (2 * most + side) @ weights
    return out


def runs(column: pa.Array) -> Iterator[tuple[int, int]]:
    """Start and end of each run of equal values."""
    codes = column.dictionary_encode().indices.to_numpy()
    cuts = [0, *(np.flatnonzero(codes[1:] != codes[:-1]) + 1).tolist(), len(codes)]
    return zip(cuts, cuts[1:])


def window_links(ids: np.ndarray, rows: np.ndarray, new: int, threshold: float, window: int) -> list[tuple[int, int]]:
    """Links that connect each of the rows from ``new`` on with the linked ones among the ``window`` before it."""
    out: list[tuple[int, int]] = []
    for at in range(new, len(rows), window):
        low, high = max(0, at - window), min(len(rows), at + window)
        linked = np.tril(rows[low:high] @ rows[low:high].T >= threshold, -1)
        linked[: at - low] = False
        a, b = np.nonzero(linked)
        if len(a) > high - low:  # a dense group: as many links as connect it
            out += spanning_links(ids[low:high], linked | linked.T)
        else:
            out += zip(ids[low:high][a].tolist(), ids[low:high][b].tolist())
    return out


def pairs(links: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*links)
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def cosine(a: Column, b: Column) -> Column:
    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda i, k: i.cast("double") * k), F.lit(0.0), lambda total, i: total + i)
    return dot(a, b) / F.sqrt(dot(a, a) * dot(b, b))


def hand_down(members: DataFrame, facts: DataFrame) -> DataFrame:
    """``members`` with the ``facts`` of their component, which come with its number of ``parts``."""
    return members.join(facts.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts"), ["component", "part"])


def count_links(groups: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """``node, others, least_id``: linked vectors of the same component, copies counted, and its least id."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in each_cell(batches):
            cell = cell.combine_chunks()
            outer, ids = cell["outer"].to_numpy(), cell["node"].to_numpy()
            copies, core = cell["copies"].to_numpy(), cell["core"].to_numpy()
            rows = unit_rows(cell["vector"].chunk(0))
            linked = (rows[outer] @ rows[~outer].T >= threshold) & (ids[outer][:, None] != ids[~outer][None, :])
            # A core vector learns of its links with outer ones here; outer ones count from their own side.
            counts = [linked @ copies[~outer], np.where(core[~outer], copies[outer] @ linked, 0)]
            nodes = [ids[outer], ids[~outer]]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(nodes)), pa.array(np.concatenate(counts))], names=["node", "found"])

    size = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    sized = with_total(groups, "component", "node", "n", F.count("*"), F.sum)
    parts = F.ceil(F.col("n") / BLOCK).cast("int")
    members = materialize(sized.join(vectors, "node").withColumns({"parts": parts, "part": F.pmod(F.xxhash64("node"), parts).cast("int")}))
    centre = F.array(*(F.avg(F.get("vector", F.lit(k)).cast("double")) for k in range(size)))
    centres = members.groupBy("component").agg(F.max("parts").alias("parts"), centre.alias("centre"))
    near = math.cos(math.acos(threshold) / 2) + 1e-9
    inner = F.coalesce(cosine(F.col("vector"), F.slice("centre", F.lit(1), F.size("vector"))) >= near, F.lit(False))
    judged = materialize(hand_down(members.drop("parts"), centres).withColumn("core", inner).drop("centre"))
    totals = judged.groupBy("component").agg(
        F.max(parts).alias("parts"), F.min("first_id").alias("least_id"),
        F.coalesce(F.sum(F.when(F.col("core"), F.col("copies"))), F.lit(0)).alias("core_copies"), F.count_if(~F.col("core")).alias("outside"),
    )
    known = hand_down(judged, totals)

    rest = known.where("outside > 0")
    left, right = F.ceil(F.col("outside") / BLOCK).cast("int"), parts
    of = lambda blocks: F.pmod(F.xxhash64(F.lit(3), "node"), blocks).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), blocks - 1))
    sides = rest.where("not core").withColumns({"outer": F.lit(True), "i": of(left)}).withColumn("k", every(right)).unionByName(
        rest.withColumns({"outer": F.lit(False), "k": of(right)}).withColumn("i", every(left))
    )
    cells = sides.select(F.xxhash64("component", "i", "k").alias("cell"), "outer", "node", "core", "copies", "vector")
    found = cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "node long, found long").groupBy("node").agg(F.sum("found").alias("found"))
    inside = F.when(F.col("core"), F.col("core_copies") - F.col("copies")).otherwise(0)
    return known.join(found, "node", "left").select("node", (inside + F.coalesce("found", F.lit(0))).alias("others"), "least_id")


def near_vectors(embeddings: DataFrame, threshold: float = 0.93, passes: int = 12, window: int = 256) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``embeddings`` (``vec_id, embedding, label``).

    Vectors of the same label are linked if their cosine, in double precision, is at least
    ``threshold``. ``n_links`` counts the other vectors linked directly, equal ones included. ``component_id``
    is the least id reached over links, and the vector of that id is ``kept``. Vectors that are null, empty, zero or hold null
    or non-finite values, and those without a label, link with nothing; nor do vectors of different lengths. A row without
    an id takes part but is kept only if no row with an id is linked to it; rows sharing an id are vectors of their own.
    An empty table gives no rows.
    """

    def with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size in pa.compute.unique(batch["size"]).to_pylist():
                some = batch.filter(pa.compute.equal(batch["size"], size))
                keys = sort_keys(unit_rows(some["vector"]), passes)
                lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, passes, dtype=np.int32), keys.ravel())
                yield pa.RecordBatch.from_arrays([*some.columns, lists], names=[*some.schema.names, "keys"])

    def link_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        space, ids, rows = None, np.empty(0, np.int64), np.empty((0, 0))
        for batch in batches:
            links: list[tuple[int, int]] = []
            for start, end in runs(batch["space"]):
                here = batch.slice(start, end - start)
                more, found = here["node"].to_numpy(), unit_rows(here["vector"])
                if here["space"][0] == space:
                    old = len(ids)
                    ids, rows = np.concatenate([ids, more]), np.concatenate([rows, found])
                else:
                    space, old, ids, rows = here["space"][0], 0, more, found
                links += window_links(ids, rows, old, threshold, window)
                ids, rows = ids[-window:], rows[-window:]
            if links:
                yield pairs(links)

    whole = lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    sound = F.col("label").isNotNull() & F.forall("vector", whole) & F.exists("vector", lambda x: x != 0)
    given = embeddings.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), "label")
    distinct = given.where(sound).groupBy("label", "vector").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
    numbered = distinct.select(F.monotonically_increasing_id().alias("node"), "label", "vector", F.size("vector").alias("size"), "first_id", "copies")
    vectors = materialize(numbered.mapInArrow(with_keys, numbered.withColumn("keys", F.array(F.lit(0).cast("long"))).schema))

    passed = vectors.select("node", "vector", "label", "size", F.posexplode("keys").alias("pass", "key"))
    ordered = passed.select(F.concat_ws(" ", "pass", "size", "label").alias("space"), "key", "node", "vector")
    ordered = ordered.repartitionByRange("space", "key", "node").sortWithinPartitions("space", "key", "node")
    groups = components(ordered.mapInArrow(link_neighbours, "a long, b long"))

    linked = count_links(groups, vectors.select("node", "vector", "first_id", "copies"), threshold)
    facts = vectors.join(linked, "node", "left").select(
        "label", "vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("least_id", "first_id").alias("component_id")
    )
    least = F.coalesce("component_id", "id")
    return given.join(facts, ["label", "vector"], "left").select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), least.alias("component_id"), F.col("id").eqNullSafe(least).alias("kept")
    )
