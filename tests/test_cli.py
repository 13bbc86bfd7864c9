"""The command-line runner and the query catalog."""

import sys

import pytest

from stridelake import catalog
from stridelake.__main__ import main
from stridelake.plans.reference_sql import REFERENCE_SQL


def test_catalog_knows_every_query_with_reference_sql():
    assert set(REFERENCE_SQL) <= set(catalog.names())
    assert len(set(catalog.names())) == len(catalog.names())
    with pytest.raises(KeyError):
        catalog.get("no_such_query")


def test_cli_writes_a_query_result(spark, data_root, tmp_path, monkeypatch):
    out = tmp_path / "run_summary"
    monkeypatch.setattr(sys, "argv", ["stridelake", "run_summary", f"{data_root}/sf0.001", "--out", str(out), "--show", "0"])
    main()
    written = spark.read.parquet(str(out))
    assert written.count() > 0 and "avg_pace" in written.columns
