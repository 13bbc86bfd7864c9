"""The nightly refresh against the same questions asked of the landed files directly."""

from pathlib import Path

from compare import diff, rows_of_spark
from stridelake.plans import landing
from stridelake.plans.inputs import Inputs
from stridelake.sources.silver import newest_set


def contents(folder: Path) -> dict[str, int]:
    return {str(p.relative_to(folder)): p.stat().st_mtime_ns for p in folder.rglob("*") if p.is_file()}


def test_answers_match_the_landed_files_and_a_second_run_writes_nothing(spark, data_root, tmp_path):
    source, out = Path(data_root) / "odd", tmp_path / "silver"
    landed = tmp_path / "landed"
    landed.mkdir()
    for f in source.glob("*.parquet"):
        if f.stem in landing.LANDED:
            (landed / f.name).write_bytes(f.read_bytes())
    answers = landing.nightly_refresh(spark, str(landed), str(out))
    first = rows_of_spark(answers)

    inputs = Inputs(spark, str(landed))
    inputs.landed = landing.WithRaw(spark, str(landed), landing.ingest_archives(spark, str(landed), str(tmp_path / "archives")))
    expected = rows_of_spark(landing.daily_answers(inputs, landing.NIGHTLY))
    assert len(first) >= 3 and any(r["shoes"] for r in first) and any(r["ctl_fitness"] for r in first)
    assert not diff(first, expected, answers.columns)

    before = contents(out)
    again = landing.nightly_refresh(spark, str(landed), str(out))
    assert not diff(rows_of_spark(again), first, answers.columns)
    assert contents(out) == before
    assert all(str(out) in f for f in again.inputFiles())  # nothing is read from the landing

    (landed / "soreness_entries.parquet").write_bytes((source / "soreness_entries.parquet").read_bytes())  # a file lands anew
    old = newest_set(spark, str(out))
    landing.nightly_refresh(spark, str(landed), str(out))
    assert newest_set(spark, str(out)) != old
