"""Streams with stops and restarts end where the batch jobs do; reruns and replays change nothing."""

import datetime as dt
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq

from compare import diff, rows_of_spark
from stridelake.operators.samples import SAMPLE_COLUMNS, load_samples
from stridelake.plans.inputs import REPORT, Inputs
from stridelake.plans.jobs import SILVER_ORDER, silver_frames
from stridelake.sources.silver import DAILY_TABLES
from stridelake.streaming.runs import publish_rest, start_run_ingest, take_in
from stridelake.streaming.sync import SilverSync, start_sync_streams
from stridelake.sources.landed import read_landed
from stridelake.sources.schemas import LANDED

SYNC_KINDS = (
    "run_records", "sleep_docs", "health_docs", "hydration_docs", "weight_docs", "hr_zone_docs",
    "strength_docs", "plan_docs", "race_prediction_docs",
)


def split_by_landing(source: Path, target: Path, name: str, parts: int, whole_landings: bool = False) -> list[Path]:
    """Write ``name`` as ``parts`` files in landing order; returns them oldest first.

    With ``whole_landings`` a cut never falls inside one landing (one landed file).
    """
    table = pq.read_table(source / f"{name}.parquet")
    keys = [("landed_at", "ascending"), ("athlete_id", "ascending")]
    if "source_file" in table.column_names:
        keys.append(("source_file", "ascending"))
    table = table.take(pc.sort_indices(table, sort_keys=keys))
    size = max(1, -(-table.num_rows // parts))
    cuts = [min(i * size, table.num_rows) for i in range(parts + 1)]
    if whole_landings and "source_file" in table.column_names:
        landing = [f"{a}|{f}|{t}" for a, f, t in zip(table["athlete_id"].to_pylist(), table["source_file"].to_pylist(), table["landed_at"].to_pylist())]
        for i in range(1, parts):
            while 0 < cuts[i] < table.num_rows and landing[cuts[i]] == landing[cuts[i] - 1]:
                cuts[i] += 1
    files = []
    for i in range(parts):
        chunk = table.slice(cuts[i], max(0, cuts[i + 1] - cuts[i]))
        path = target / f"{name}_{i:03d}.parquet"
        pq.write_table(chunk, path)
        files.append(path)
    return files


def run_sizes(samples) -> dict:
    return {(r["athlete_id"], r["activity_id"]): r["count"] for r in samples.groupBy("athlete_id", "activity_id").count().collect()}


def test_run_ingest_publishes_whole_runs_across_restarts(spark, data_root, tmp_path):
    source = Path(data_root) / "sf0.001"
    staged = tmp_path / "staged"
    landing = tmp_path / "landing"
    staged.mkdir()
    landing.mkdir()
    # Cutting by row count also splits some landings across two files.
    files = split_by_landing(source, staged, "run_records", 5)
    samples_path, checkpoint = str(tmp_path / "out" / "samples"), str(tmp_path / "out" / "_checkpoint")
    expected = load_samples(read_landed(spark, str(source), "run_records"))
    whole, seen = run_sizes(expected), []

    for f in files:  # every file comes in its own batch, after a restart
        (landing / f.name).write_bytes(f.read_bytes())
        start_run_ingest(spark, str(landing), samples_path, checkpoint).awaitTermination()
        now = run_sizes(spark.read.parquet(samples_path)) if Path(samples_path).exists() else {}
        assert all(whole[run] == size for run, size in now.items())
        seen.append(len(now))
    assert seen == sorted(seen) and seen[0] < seen[-1] < len(whole)  # the newest landing still waits
    publish_rest(spark, samples_path)
    got = spark.read.parquet(samples_path).select(*SAMPLE_COLUMNS)
    assert not diff(rows_of_spark(got), rows_of_spark(expected), SAMPLE_COLUMNS)

    before = got.count()
    start_run_ingest(spark, str(landing), samples_path, checkpoint).awaitTermination()
    take_in(spark.read.schema(LANDED["run_records"]).parquet(str(files[1])), 1, samples_path)  # a replayed batch
    publish_rest(spark, samples_path)
    assert spark.read.parquet(samples_path).count() == before


def test_a_landing_cut_by_a_batch_waits_for_its_rest(spark, tmp_path):
    """A made-up run in two batches, a stop before the first is published, and a run that comes late."""
    day = lambda d: dt.datetime(2026, 1, d)
    record = lambda run, d, k: (1, run, f"run_2026-01-0{d}_{run}.zip", day(d), day(1) + dt.timedelta(seconds=k))
    frame = lambda *rows: spark.createDataFrame(rows, "athlete_id long, activity_id string, source_file string, landed_at timestamp_ntz, timestamp timestamp_ntz").unionByName(
        spark.createDataFrame([], LANDED["run_records"]), allowMissingColumns=True
    )
    path = str(tmp_path / "samples")
    read = lambda: run_sizes(spark.read.parquet(path)) if Path(path).exists() else {}
    take_in(frame(record("a", 2, 0), record("a", 2, 1)), 0, path)
    assert read() == {}
    take_in(frame(record("a", 2, 2), record("b", 3, 0)), 1, path)
    assert read() == {(1, "a"): 3}
    take_in(frame(record("b", 3, 1), record("c", 1, 0), record("a", 3, 9)), 2, path)
    assert read() == {(1, "a"): 3, (1, "c"): 1}
    publish_rest(spark, path)
    assert read() == {(1, "a"): 3, (1, "c"): 1, (1, "b"): 2}


def test_only_the_newest_landing_waits(spark, tmp_path):
    """Of three made-up runs in one batch, two are published without being stored a second time."""
    day = lambda d: dt.datetime(2026, 1, d)
    rows = [(1, run, f"run_2026-01-0{d}_{run}.zip", day(d), day(1) + dt.timedelta(seconds=k)) for run, d in (("a", 2), ("b", 3), ("c", 4)) for k in range(3)]
    names = "athlete_id long, activity_id string, source_file string, landed_at timestamp_ntz, timestamp timestamp_ntz"
    batch = spark.createDataFrame(rows, names).unionByName(spark.createDataFrame([], LANDED["run_records"]), allowMissingColumns=True)
    path = str(tmp_path / "samples")
    take_in(batch, 0, path)
    assert run_sizes(spark.read.parquet(path)) == {(1, "a"): 3, (1, "b"): 3}
    assert run_sizes(spark.read.parquet(f"{path}_pending")) == {(1, "c"): 3}
    take_in(batch, 0, path)  # a replayed batch
    publish_rest(spark, path)
    assert run_sizes(spark.read.parquet(path)) == {(1, "a"): 3, (1, "b"): 3, (1, "c"): 3}


def test_sync_with_restarts_equals_full_rebuild(spark, data_root, tmp_path):
    source = Path(data_root) / "odd"
    staged, landing = tmp_path / "staged", tmp_path / "landing"
    staged.mkdir()
    landing.mkdir()
    chunks = {kind: split_by_landing(source, staged, kind, 3, whole_landings=True) for kind in SYNC_KINDS}
    sync = SilverSync(spark, str(tmp_path / "silver"))

    for step in range(3):
        for kind, files in chunks.items():
            f = files[step]
            (landing / f.name).write_bytes(f.read_bytes())
        start_sync_streams(sync, str(landing))
    counts_before = {r.table_name: r.rows for r in sync.row_counts().collect()}
    start_sync_streams(sync, str(landing))
    assert {r.table_name: r.rows for r in sync.row_counts().collect()} == counts_before

    frames = silver_frames(Inputs(spark, str(source)), REPORT.as_of)
    for table in SILVER_ORDER:
        expected = frames[table]
        if table in DAILY_TABLES:
            expected = expected.filter("date IS NOT NULL")
        got = sync.current(table)
        problems = diff(rows_of_spark(got), rows_of_spark(expected), expected.columns)
        assert not problems, (table, problems)
