"""Landed JSON documents and zipped run recordings read into the landed-table shape."""

import datetime as dt
import io
import json
import os
import struct
import zipfile
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from compare import diff, rows_of_spark
from stridelake.operators import documents as D
from stridelake.plans import landing
from stridelake.sources import archives
from stridelake.sources.json_landing import KINDS, parse_documents, read_json_documents, without_document
from stridelake.sources.landed import read_landed
from stridelake.sources.run_files import agreeing_groups, list_files, read_run_files
from stridelake.sources.schemas import LANDED, schema


def land_as_json(source: Path, target: Path, kind: str) -> Path:
    """Write one version of every landed document as its own JSON file.

    Returns a Parquet copy of exactly the rows written, as the expectation.
    """
    table = pq.read_table(source / f"{kind}.parquet")
    rows = table.to_pylist()
    newest = {}
    for r in sorted(rows, key=lambda r: r["landed_at"]):
        newest[(r["athlete_id"], r["file_name"])] = r
    for (athlete, name), r in newest.items():
        folder = target / kind / f"athlete_id={athlete}"
        folder.mkdir(parents=True, exist_ok=True)
        doc = {k: v for k, v in r.items() if k not in ("athlete_id", "file_name", "landed_at")}
        (folder / name).write_text(json.dumps(doc, indent=2))
    expected = target / "expected"
    expected.mkdir(exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(newest.values()), schema=table.schema), expected / f"{kind}.parquet")
    return expected


def test_json_documents_flatten_like_the_landed_tables(spark, data_root, tmp_path):
    source = Path(data_root) / "sf0.001"
    for kind, flatten in (("sleep_docs", D.flatten_sleep), ("health_docs", D.flatten_health), ("hr_zone_docs", D.flatten_hr_zones)):
        expected = land_as_json(source, tmp_path, kind)
        from_json = flatten(read_json_documents(spark, str(tmp_path), kind))
        from_parquet = flatten(read_landed(spark, str(expected), kind))
        assert not diff(rows_of_spark(from_json), rows_of_spark(from_parquet), from_parquet.columns), kind


def test_missing_json_kind_reads_empty(spark, tmp_path):
    df = read_json_documents(spark, str(tmp_path), "weight_docs")
    assert df.count() == 0 and df.columns[:3] == ["athlete_id", "file_name", "landed_at"]


def test_documents_written_differently_read_alike(spark):
    """Made-up documents: fields left out, unknown fields, whole numbers as fractions, ids as numbers, no documents."""
    when = dt.datetime(2026, 1, 5, 6)
    bodies = {
        "hr_zones/athlete_id=7/hr_zones_a.json": '{"activity_id": 20010000044, "date": "2026-01-05", "zones": [{"zoneNumber": 1.0, "secsInZone": 5, "x": 1}]}',
        "hr_zones/athlete_id=7/hr_zones_b.json": '{"activity_id": "20010000044", "extra": {"a": [1]}, "zones": []}',
        "hydration/athlete_id=7/hydration_a.json": '{"calendarDate": "2026-01-05", "valueInML": 55}',
        "profile/athlete_id=7/athlete_config_a.json": '{"race_name": "D\\u00fcsseldorf – 10", "shoes": [{"name": "a", "max_km": 600.0}]}',
        "hr_zones/athlete_id=7/cut.json": '{"activity_id": 2001, "date": "2026-',
        "hr_zones/athlete_id=7/null.json": "null",
        "hr_zones/athlete_id=7/list.json": "[]",
        "hr_zones/athlete_id=7/empty.json": " \n",
        "hr_zones/athlete_id=7/none.json": None,
    }
    files = spark.createDataFrame([(7, path, when, body) for path, body in bodies.items()], schema(LANDED["json_documents"]))
    read = lambda kind: {r["file_name"] if "file_name" in r else None: r for r in parse_documents(files.where(f"path like '{kind}/%'"), KINDS[kind]).collect()}
    zones = read("hr_zones")
    assert set(zones) == {"hr_zones_a.json", "hr_zones_b.json"}
    assert zones["hr_zones_a.json"]["activity_id"] == zones["hr_zones_b.json"]["activity_id"] == "20010000044"
    assert [tuple(z) for z in zones["hr_zones_a.json"]["zones"]] == [(1, 5.0, None)] and zones["hr_zones_b.json"]["date"] is None
    assert read("hydration")["hydration_a.json"]["valueInML"] == 55.0
    profile = read("profile")[None]
    assert (profile["source"], profile["updated_at"], profile["lthr_bpm"], profile["race_name"]) == ("user", when, None, "Düsseldorf – 10")
    assert [tuple(s) for s in profile["shoes"]] == [("a", None, 600)]
    problems = {r["path"].split("/")[-1]: r["problem"] for r in without_document(files).collect()}
    assert problems == {"cut.json": "not JSON, or cut off", "null.json": "no document", "list.json": "no document", "empty.json": "empty file", "none.json": "empty file"}


START = dt.datetime(1989, 12, 31)
#: Field numbers, base types and struct letters of two made-up layouts; field 200 is unknown.
PLAIN = [(253, 0x86, "I"), (3, 0x02, "B"), (5, 0x86, "I"), (200, 0x84, "H"), (78, 0x84, "H")]
OTHER = [(13, 0x01, "b"), (253, 0x86, "I"), (7, 0x84, "H")]


def activity_file(blocks) -> bytes:
    """An activity file: for each block its layout, byte order, message number and rows of raw values."""
    body = b""
    for layout, order, number, rows in blocks:
        body += bytes([0x43, 0, order == ">"]) + struct.pack(order + "HB", number, len(layout))
        body += b"".join(bytes([field, struct.calcsize(letter), base]) for field, base, letter in layout)
        body += b"".join(b"\x03" + struct.pack(order + "".join(letter for *_, letter in layout), *row) for row in rows)
    head = bytes([14, 0, 0, 0]) + struct.pack("<I", len(body)) + b".FIT" + bytes(2)
    crc = 0
    for byte in head + body:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0xA001 if crc & 1 else 0)
    return head + body + struct.pack("<H", crc)


def zipped(*members: bytes) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for k, data in enumerate(members):
            archive.writestr(f"{k}.fit", data)
    return buffer.getvalue()


def test_archives_decode_with_changing_layouts(spark, tmp_path):
    plain = [(1000 + k, 100 + k % 90, 300 * k, 9, 2500 + 5 * k) for k in range(300)]
    good = activity_file([(PLAIN, "<", 20, plain), (OTHER, ">", 20, [(-5, 2000, 250), (127, 2001, 65535)]), (PLAIN, "<", 21, plain[:2]), (PLAIN, "<", 20, [(3000, 255, 2**32 - 1, 1, 65535)])])
    rows = archives.decode_activity(good)
    column = [name for name, *_ in archives.FIELDS.values()].index
    assert len(rows) == 303
    assert rows[7, [column("timestamp"), column("heart_rate"), column("distance"), column("enhanced_altitude")]].tolist() == [1007, 107, 21.0, 7.0]
    assert rows[300, [column("temperature"), column("power")]].tolist() == [-5, 250]
    assert str(rows[302].tolist()) == str([3000.0] + [float("nan")] * 11) and str(rows[301, column("power")]) == "nan"

    day = lambda d: dt.datetime(2026, 1, d)
    landed = [
        (7, "run_2026-01-15_1.zip", day(20), zipped(good, b"notes")), (7, "run_2026-01-15_1.zip", day(20), zipped(good)), (7, "run_2026-01-15_1.zip", day(19), zipped(good[:-3])),
        (7, "run_2026-01-15_2.zip", day(20), zipped(good)[:200]), (7, "run_2026-01-15_3.zip", day(20), zipped()), (7, "run_2026-01-15_4.zip", day(20), zipped(good[:40] + b"x" + good[41:])),
        (7, "run_2026-01-15_5.zip", day(20), zipped(activity_file([]))), (7, "run_2026-01-15_5.zip", day(21), zipped(activity_file([(OTHER, "<", 20, [(1, 2, 3)])]))),
        (7, "run_2026-01-15_6.zip", day(20), zipped(good)), (8, "run_2026-01-15_6.zip", day(20), zipped(good)), (8, "run_2026-01-13_9.zip", day(13), zipped(good)),
    ]
    spark.createDataFrame(landed, LANDED["run_archives"]).write.parquet(str(tmp_path / "run_archives.parquet"))
    known = spark.createDataFrame([(7, "6")], "athlete_id long, activity_id string")
    known.write.parquet(str(tmp_path / "run_records.parquet"))
    records = landing.ingest_archives(spark, str(tmp_path), str(tmp_path / "out"))
    got = {tuple(r[:2]): r for r in records.groupBy("athlete_id", "activity_id").agg({"landed_at": "max", "timestamp": "max", "*": "count"}).collect()}
    assert {k: r["count(1)"] for k, r in got.items()} == {(7, "1"): 303, (7, "5"): 1, (8, "6"): 303}
    assert got[7, "1"]["max(landed_at)"] == day(20) and got[7, "5"]["max(timestamp)"] == START + dt.timedelta(seconds=2)
    quarantine = spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()
    assert sorted(r["source_file"] for r in quarantine) == [f"run_2026-01-15_{k}.zip" for k in (1, 2, 3, 4)]


def test_archive_files_are_listed_by_time(spark, tmp_path):
    path = tmp_path / "athlete_id=7" / "run_2026-01-01_555.zip"
    path.parent.mkdir()
    path.write_bytes(zipped(activity_file([(OTHER, "<", 20, [(1, 2, 3)])])))
    stamp = dt.datetime(2026, 1, 2, 9, 0).timestamp()
    os.utime(path, (stamp, stamp))
    assert [(r.athlete_id, r.activity_id, r.power) for r in archives.decode_archives(archives.list_archives(spark, str(tmp_path))).collect()] == [(7, "555", 3.0)]
    assert archives.list_archives(spark, str(tmp_path), since=dt.datetime(2026, 1, 3)).count() == 0


def test_run_files_of_differing_layouts_read_as_one_table(spark, tmp_path):
    """Layouts alternate along the paths; whole numbers and fractions of one column keep their values."""
    big = 2**40 + 1
    for k in range(8):
        whole = k % 3 == 0
        columns = {"activity_id": [f"r{k}"], "heart_rate": [big + k if whole else 100.5 + k]}
        columns |= {"power": [float(k)]} if k % 2 else {"new_field": [k]}
        pq.write_table(pa.table(dict(reversed(columns.items()))), tmp_path / f"run_{k}.parquet")
    table = read_run_files(spark, str(tmp_path))
    rows = {r["activity_id"]: r for r in table.collect()}
    assert {k: r["heart_rate"] for k, r in rows.items()} == {f"r{k}": float(big + k) if k % 3 == 0 else 100.5 + k for k in range(8)}
    assert [rows[f"r{k}"]["new_field"] for k in range(8)] == [None if k % 2 else k for k in range(8)]
    assert [rows[f"r{k}"]["power"] for k in range(8)] == [k if k % 2 else None for k in range(8)]
    assert dict(table.dtypes)["cadence"] == "double" and "fractional_cadence" in table.columns
    assert len(agreeing_groups(spark, list_files(spark, str(tmp_path)))) <= 5
    empty = tmp_path / "none"
    empty.mkdir()
    assert read_run_files(spark, str(empty)).count() == 0
