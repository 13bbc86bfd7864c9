"""Run files of differing layouts read as one table.

Every run lands as its own Parquet file, and what a file holds depends on the device and on the
version that wrote it: columns are missing or new, stand in another order, or hold whole
numbers in one file and fractions in the next. Spark reads files together whose types
agree, so files are sorted into such groups first and the groups are united by name.
"""

from __future__ import annotations

from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stridelake.sources.schemas import RUN_FILE, schema


def list_files(spark: SparkSession, root: str) -> list[str]:
    """Paths of the Parquet files under ``root``; their content is not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").load(root)
    return sorted(r["path"] for r in files.select("path").collect())


def agreeing_groups(spark: SparkSession, files: list[str]) -> list[tuple[StructType, list[str]]]:
    """The files in groups whose column types agree, each with its merged schema.

    Spark merges the footers of many files in one distributed job. Only where types disagree are
    the files halved and tried again, so the number of jobs grows with the changes of layout
    along the sorted paths, not with the number of files."""
    if not files:
        return []
    try:
        return [(spark.read.option("mergeSchema", True).parquet(*files).schema, files)]
    except (PySparkException, Py4JJavaError) as err:
        if len(files) == 1 or "MERGE_SCHEMA" not in str(err):
            raise
    half = len(files) // 2
    found = agreeing_groups(spark, files[:half]) + agreeing_groups(spark, files[half:])
    same: dict[tuple, tuple[StructType, list[str]]] = {}
    for columns, some in found:  # files of one layout are read together wherever they lie
        key = tuple(sorted((f.name, f.dataType.simpleString()) for f in columns.fields))
        same.setdefault(key, (columns, []))[1].extend(some)
    return list(same.values())


def read_run_files(spark: SparkSession, root: str, expected: str = RUN_FILE) -> DataFrame:
    """All run files under ``root`` as one table, columns matched by name.

    A column that a file lacks is null in its rows. Types that differ between files are widened to one that
    holds all values: whole numbers and fractions become ``double``. The ``expected`` columns come first and
    exist even if no file has them; every other column of any file follows."""
    groups = [spark.read.schema(columns).parquet(*files) for columns, files in agreeing_groups(spark, list_files(spark, root))]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), groups, spark.createDataFrame([], schema(expected)))
