"""Zipped run recordings -> run records.

A run lands as ``run_<date>_<activity id>.zip`` whose first member is the device's
activity file: a header, a stream of messages and a checksum. Messages of a local
type are laid out by its newest definition, so the layout may change within a file.
Spark spreads the archives over the cluster; each task decodes its files one by one
and turns every record message into a row. Archives that can't be read give a row with the
``problem`` instead, so one damaged file stops nothing.
"""

from __future__ import annotations

import io
import zipfile
import zlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.operators.samples import MEASURES
from stridelake.sources.schemas import RUN_RECORD_MEASURES

#: Number of the message that holds one record of a run.
RECORD = 20
#: Field number -> name, scale and offset; value = raw / scale - offset.
FIELDS = {
    253: ("timestamp", 1, 0),
    3: ("heart_rate", 1, 0),
    4: ("cadence", 1, 0),
    5: ("distance", 100, 0),
    73: ("enhanced_speed", 1000, 0),
    7: ("power", 1, 0),
    85: ("step_length", 10, 0),
    39: ("vertical_oscillation", 10, 0),
    83: ("vertical_ratio", 100, 0),
    41: ("stance_time", 10, 0),
    13: ("temperature", 1, 0),
    78: ("enhanced_altitude", 5, 500),
}
#: Base type -> numpy type and the value that stands for none.
BASE_TYPES = {0x00: ("u1", 255), 0x02: ("u1", 255), 0x01: ("i1", 127), 0x84: ("u2", 65535), 0x86: ("u4", 4294967295)}
#: Seconds from 1970-01-01 to 1989-12-31, where the device's clock starts.
CLOCK_START = 631_065_600

DECODED = (
    "archive BIGINT, athlete_id BIGINT, activity_id STRING, source_file STRING, landed_at TIMESTAMP_NTZ, "
    f"problem STRING, timestamp TIMESTAMP_NTZ, {RUN_RECORD_MEASURES}"
)


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint16)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ 0xA001, table >> 1).astype(np.uint16)
    return table


_TABLE = _crc_table()


def _next(state: np.ndarray, byte: np.ndarray | int = 0) -> np.ndarray:
    return _TABLE[(state ^ byte) & 255] ^ (state >> 8)


def checksum(data: bytes) -> int:
    """CRC-16 with the reflected polynomial 0xA001; 0 for data that ends with its own checksum.

    The data is cut into equal stretches, whose checksums are computed side by side. Each is then
    moved on by the length of the stretches after it, which is linear in its bits."""
    width = isqrt(len(data)) + 1
    rows = np.frombuffer(bytes(-len(data) % width) + data, dtype=np.uint8).reshape(-1, width)  # leading zeros change nothing
    state, moved = np.zeros(len(rows), np.uint16), np.uint16(1) << np.arange(16, dtype=np.uint16)
    for column in rows.T:
        state, moved = _next(state, column), _next(moved)
    total = 0
    for part in state.tolist():
        ahead = 0
        for bit in range(16):
            if total >> bit & 1:
                ahead ^= int(moved[bit])
        total = ahead ^ part
    return total


def decode_activity(data: bytes) -> np.ndarray:
    """A row per record message and a column per entry of ``FIELDS``; NaN where a value is absent or invalid.

    Raises ValueError or IndexError when the file's length, checksum or messages are wrong."""
    at, end = data[0], data[0] + int.from_bytes(data[4:8], "little")
    if data[8:12] != b".FIT" or end + 2 != len(data):
        raise ValueError("wrong length or no activity file")
    if checksum(data):
        raise ValueError("wrong checksum")
    layouts: dict[int, tuple[int, np.dtype, dict[int, int]]] = {}
    whole, found = np.frombuffer(data, dtype=np.uint8), []
    while at < end:
        header, local = data[at], data[at] & 15
        if header & 0xA0:
            raise ValueError("compressed timestamps and developer fields are not supported")
        if header & 0x40:
            order = ">" if data[at + 2] else "<"
            number = int.from_bytes(data[at + 3 : at + 5], "big" if data[at + 2] else "little")
            count, place, names, formats, offsets, none = data[at + 5], 1, [], [], [], {}
            for k in range(at + 6, at + 6 + 3 * count, 3):
                field, size, base = data[k], data[k + 1], data[k + 2]
                kind, invalid = BASE_TYPES.get(base, ("", 0))
                if field in FIELDS and kind and np.dtype(kind).itemsize == size:
                    names.append(str(field)), formats.append(order + kind), offsets.append(place)
                    none[field] = invalid
                place += size
            layouts[local] = number, np.dtype({"names": names, "formats": formats, "offsets": offsets, "itemsize": place}), none
            at += 6 + 3 * count
            continue
        if local not in layouts:
            raise ValueError("message without a definition")
        number, layout, none = layouts[local]
        # Messages of one type that follow each other are read together.
        heads = whole[at : end : layout.itemsize] == header
        run = len(heads) if heads.all() else int(heads.argmin())
        if at + run * layout.itemsize > end:
            raise ValueError("message cut off")
        if number == RECORD:
            raw = np.frombuffer(data, dtype=layout, count=run, offset=at)
            rows = np.full((run, len(FIELDS)), np.nan)
            for k, (field, (_, scale, offset)) in enumerate(FIELDS.items()):
                if field in none:
                    values = raw[str(field)]
                    rows[:, k] = np.where(values == none[field], np.nan, values / scale - offset)
            found.append(rows)
        at += run * layout.itemsize
    return np.concatenate(found) if found else np.empty((0, len(FIELDS)))


def first_member(content: bytes) -> bytes:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        members = archive.namelist()
        if not members:
            raise ValueError("empty archive")
        return archive.read(members[0])


def list_archives(spark: SparkSession, root: str, since=None, pattern: str = "run_*.zip") -> DataFrame:
    """Archive files under ``root/athlete_id=<id>/`` as landed rows, optionally only newer than ``since``."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", True)
    if since is not None:
        reader = reader.option("modifiedAfter", since.strftime("%Y-%m-%dT%H:%M:%S"))
    return reader.load(root).select(
        F.regexp_extract("path", r"athlete_id=(\d+)", 1).cast("long").alias("athlete_id"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
        "content",
    )


def with_activity(archives: DataFrame) -> DataFrame:
    """``archives`` with the ``activity_id`` that ends their file name."""
    return archives.withColumn("activity_id", F.substring_index(F.regexp_replace("file_name", r"\.zip$", ""), "_", -1))


def decode_archives(archives: DataFrame) -> DataFrame:
    """A row per record message of landed archives, and one with the ``problem`` of each unreadable archive.

    ``archive`` tells archives apart, also equal ones. An archive without records gives no rows."""
    names = [name for name, _, _ in FIELDS.values()]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, content in enumerate(batch["content"]):
                rows, problem = np.full((1, len(names)), np.nan), None
                try:
                    rows = decode_activity(first_member(content.as_py()))
                except (ValueError, IndexError, RuntimeError, EOFError, zipfile.BadZipFile, zlib.error) as err:
                    problem = f"{type(err).__name__}: {err}"
                one = batch.slice(k, 1)
                values = dict(zip(names, rows.T))
                seconds = values["timestamp"]
                clock = pa.array((np.nan_to_num(seconds).astype(np.int64) + CLOCK_START) * 1_000_000, pa.int64(), mask=np.isnan(seconds))
                whole = lambda v: pa.array(np.nan_to_num(v).astype(np.int64), mask=np.isnan(v))
                measures = [whole(values[m]) if m in ("heart_rate", "cadence") else pa.array(values[m], from_pandas=True) for m in MEASURES]
                landing = [pa.concat_arrays([one[c]] * len(rows)) if len(rows) else one[c].slice(0, 0) for c in ("archive", "athlete_id", "activity_id", "file_name", "landed_at")]
                columns = [*landing, pa.array([problem] * len(rows), pa.string()), clock.cast(pa.timestamp("us")), *measures]
                yield pa.RecordBatch.from_arrays(columns, names=["archive", "athlete_id", "activity_id", "source_file", "landed_at", "problem", "timestamp", *MEASURES])

    numbered = with_activity(archives).select(F.monotonically_increasing_id().alias("archive"), "athlete_id", "activity_id", "file_name", "landed_at", "content")
    return numbered.mapInArrow(decode, DECODED)
