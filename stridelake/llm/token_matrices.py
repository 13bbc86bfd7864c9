"""Token id matrices packed by best-fit decreasing.

Every partition of the input is packed by itself, in windows of a bounded number
of tokens: documents longer than a sequence are split without loss, the pieces are
placed longest first where they fit best, and each sequence is written as one row
of the id matrix with the cumulative lengths of its segments and positions that
restart at every segment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.llm.free_space import FreeSpace
from stridelake.llm.pieces import encoder

SCHEMA = "sequence_id long, doc_ids array<long>, starts array<long>, input_ids binary, cumulative_lengths array<int>, position_ids binary"
#: Tokens packed together; about 60 MB of ids.
WINDOW = 15_000_000


def pack_window(pieces: list[tuple[int | None, int, bytes]], capacity: int, pad_id: int) -> Iterator[dict]:
    """Rows of the matrix for pieces given as (doc_id, start in the document, ids)."""
    pieces.sort(key=lambda piece: -len(piece[2]))
    space, rows, at = FreeSpace(capacity), {}, 0
    ramp = np.arange(capacity, dtype="<u4").tobytes()
    while at < len(pieces):
        length, end = len(pieces[at][2]) // 4, at
        while end < len(pieces) and len(pieces[end][2]) == 4 * length:
            end += 1
        for run in space.place(length, end - at, at):
            for k in range(run.count):
                rows.setdefault(run.sequence + k // run.each, []).append((run.offset + k % run.each * length, run.item + k))
        at = end
    for row in rows.values():
        row.sort()
        parts = [pieces[k] for _, k in row]
        ends = np.cumsum([0] + [len(ids) // 4 for _, _, ids in parts])
        padding = capacity - int(ends[-1])
        yield {
            "doc_ids": [doc for doc, _, _ in parts],
            "starts": [start for _, start, _ in parts],
            "input_ids": b"".join(ids for _, _, ids in parts) + np.full(padding, pad_id, dtype="<u4").tobytes(),
            "cumulative_lengths": ends.tolist(),
            "position_ids": b"".join(ramp[: len(ids)] for _, _, ids in parts) + ramp[: 4 * padding],
        }


def token_matrices(documents: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1, pad_id: int = 0) -> DataFrame:
    """One row per packed sequence of exactly ``capacity`` ids.

    ``input_ids`` and ``position_ids`` are little-endian unsigned 32-bit integers.
    Segment ``k`` holds the tokens of ``doc_ids[k]`` from its token ``starts[k]`` and
    spans ``cumulative_lengths[k]`` to ``cumulative_lengths[k + 1]``; what follows the
    last segment is ``pad_id``. Each document ends with ``end_id``, so a null or empty
    text gives one token. Repeated rows are packed each; an empty table gives no rows.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, last, step = encoder(tokenizer), int(end_id).to_bytes(4, "little"), 4 * capacity
        waiting: list[tuple[int | None, int, bytes]] = []
        held = made = 0
        base = None

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal made
            rows: list[dict] = []
            for row in pack_window(waiting, capacity, pad_id):
                rows.append({"sequence_id": base + made} | row)
                made += 1
                if len(rows) == 256:
                    yield pa.RecordBatch.from_pylist(rows, schema=arrow)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=arrow)

        for batch in batches:
            docs, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
            base = batch.column("base")[0].as_py() if base is None and batch.num_rows else base
            encoded = (ids + last for ids in coder.ids(texts))
            for doc, ids in zip(docs, encoded):
                waiting += [(doc, k // 4, ids[k : k + step]) for k in range(0, len(ids), step)]
                held += len(ids) // 4
                if held >= WINDOW:
                    yield from packed()
                    waiting, held = [], 0
        if waiting:
            yield from packed()

    longs = pa.list_(pa.int64())
    arrow = pa.schema([("sequence_id", pa.int64()), ("doc_ids", longs), ("starts", longs), ("input_ids", pa.binary()), ("cumulative_lengths", pa.list_(pa.int32())), ("position_ids", pa.binary())])
    base = F.shiftleft(F.spark_partition_id().cast("long"), 33).alias("base")
    return documents.select(F.col("doc_id").cast("long"), "text", base).mapInArrow(pack, SCHEMA)
