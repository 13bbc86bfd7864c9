"""Versioned tables: replace partitions by publishing new versions, never by deleting.

A versioned table lives at ``<path>/v=<version>/[<part>=<value>/]``. Every
write goes to a new version folder; Spark's ``_SUCCESS`` marker makes it
complete. A reader takes, for every partition value, the partition of the
newest complete version that contains it (or, for an unpartitioned table, the
newest complete version). Earlier versions stay readable, so a reader in the
middle of a scan is never disturbed, and a write that failed half-way is
ignored because it has no marker.

Versions are zero-padded batch numbers, so a replayed batch finds its version
complete and writes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def _glob(spark: SparkSession, pattern: str) -> list[str]:
    fs, jvm = _fs(spark, pattern)
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(pattern))
    return [] if found is None else [str(s.getPath().toString()) for s in found]


def _exists(spark: SparkSession, path: str) -> bool:
    fs, jvm = _fs(spark, path)
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(path)))


def version_name(batch: int) -> str:
    return f"{batch:010d}"


def complete_versions(spark: SparkSession, path: str) -> list[str]:
    """Complete version folders of the table at ``path``, oldest first."""
    folders = [p for p in _glob(spark, f"{path.rstrip('/')}/v=*") if _exists(spark, f"{p}/_SUCCESS")]
    return sorted(folders, key=lambda p: p.rsplit("v=", 1)[1])


def write_version(df: DataFrame, path: str, batch: int, partition: str | None = None, replaced: Sequence[str] | None = None) -> bool:
    """Write ``df`` as version ``batch`` of the table at ``path``.

    ``replaced`` names the partitions this version stands for; those without rows in
    ``df`` get an empty folder, so that readers see them empty.

    Returns False (writing nothing) when that version is already complete. A
    version left incomplete by a failed attempt is written again under a new
    attempt suffix.
    """
    spark = df.sparkSession
    target = f"{path.rstrip('/')}/v={version_name(batch)}"
    if done := [p for p in complete_versions(spark, path) if p.rsplit("v=", 1)[1].startswith(version_name(batch))]:
        _add_empty(spark, done[-1], partition, replaced)
        return False
    if _exists(spark, target):
        target = f"{target}_{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition:
        writer = writer.partitionBy(partition)
    writer.parquet(target)
    _add_empty(spark, target, partition, replaced)
    return True


def _add_empty(spark: SparkSession, version: str, partition: str | None, replaced: Sequence[str] | None) -> None:
    fs, jvm = _fs(spark, version)
    for value in replaced or ():
        fs.mkdirs(jvm.org.apache.hadoop.fs.Path(f"{version}/{partition}={value}"))


def read_current(spark: SparkSession, path: str, schema: StructType, partition: str | None = None) -> DataFrame:
    """The current content of a versioned table; an empty typed frame when nothing is written."""
    versions = complete_versions(spark, path)
    if not versions:
        return spark.createDataFrame([], schema)
    if partition is None:
        return spark.read.schema(schema).parquet(versions[-1])
    newest: dict[str, str] = {}
    for folder in versions:
        for part in _glob(spark, f"{folder}/{partition}=*"):
            newest[part.rsplit("=", 1)[1]] = part
    if not newest:
        return spark.createDataFrame([], schema)
    with_parts = StructType([*schema.fields, StructField("v", StringType()), StructField(partition, StringType())])
    frame = spark.read.schema(with_parts).option("basePath", path.rstrip("/")).parquet(*sorted(newest.values()))
    return frame.drop("v", partition)
