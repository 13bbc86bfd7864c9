"""Every query with reference SQL returns exactly what DuckDB computes from the same landed tables."""

import pytest

from compare import diff, duckdb_over, rows_of_spark, run_sql
from stridelake import catalog
from stridelake.plans.reference_sql import REFERENCE_SQL

_connections = {}


def _duckdb(folder):
    if folder not in _connections:
        _connections[folder] = duckdb_over(folder)
    return _connections[folder]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, data_root, name, scale):
    folder = f"{data_root}/{scale}"
    df = catalog.get(name)(spark, folder)
    expected = run_sql(_duckdb(folder), REFERENCE_SQL[name])
    assert not diff(rows_of_spark(df), expected, df.columns), diff(rows_of_spark(df), expected, df.columns)
