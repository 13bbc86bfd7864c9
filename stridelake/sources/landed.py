"""Readers for landed tables.

A landed table is a Parquet dataset named ``<root>/<table>.parquet`` (a file or
a directory of files). Each is read with its declared schema; a table with no
files gives a typed empty DataFrame, never an error, so a kind that has not
landed yet simply contributes no rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from stridelake.sources.schemas import LANDED, schema


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read landed table ``name`` under ``root`` with its declared schema."""
    ddl = LANDED[name]
    try:
        return spark.read.schema(ddl).parquet(table_path(root, name))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schema(ddl))


class Landed:
    """Lazy access to the landed tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in LANDED:
            raise AttributeError(name)
        return read_landed(self.spark, self.root, name)
