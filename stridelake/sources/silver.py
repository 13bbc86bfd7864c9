"""Silver table layout and writers.

Samples and the daily tables are partitioned by month (``yyyy-MM``), so a
query over a date range reads only the months it needs. Within each task,
rows are sorted by month, athlete and time before writing, which clusters each
file by athlete and keeps Parquet min/max statistics selective for athlete
filters. Writing never reshuffles: files are cut from the partitions the job
already has.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Silver tables and the column their month partition derives from (None: unpartitioned).
PARTITIONED_BY = {
    "samples": "timestamp",
    "sleep": "date",
    "health": "date",
    "hydration": "date",
    "weight": "date",
    "hr_zones": None,
    "strength_sessions": None,
    "strength_sets": None,
    "planned_workouts": None,
    "race_predictions": None,
}

DAILY_TABLES = ("sleep", "health", "hydration", "weight")


def month_of(col: Column) -> Column:
    return F.date_format(col, "yyyy-MM")


def _has_data_files(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{{,*/}}*.parquet")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return found is not None and len(found) > 0


def write_table(df: DataFrame, path: str, table: str | None = None, mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet at ``path``, by month when ``table`` is a partitioned silver table.

    A table written whole (not appended to) without rows still gets one
    schema-only file, so it reads back as an empty table with its columns.
    Appended tables skip this: later month folders beside a root file would
    not read as one partitioned table.
    """
    _write(df, path, table, mode)
    if mode != "append" and not _has_data_files(df.sparkSession, path):
        df.sparkSession.createDataFrame([], df.schema).write.mode("append").parquet(path)


def _write(df: DataFrame, path: str, table: str | None, mode: str) -> None:
    source = PARTITIONED_BY.get(table) if table else None
    if source is None:
        df.write.mode(mode).parquet(path)
        return
    order = ["month", *[c for c in ("athlete_id", "activity_id", "timestamp", "date") if c in df.columns]]
    (
        (df if "month" in df.columns else df.withColumn("month", month_of(F.col(source))))
        .sortWithinPartitions(*order)
        .write.mode(mode)
        .partitionBy("month")
        .parquet(path)
    )


def read_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """Read a written table; None when nothing has been written there yet."""
    try:
        reader = spark.read.schema(schema) if schema else spark.read
        return reader.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err) or "does not exist" in str(err):
            return None
        raise


# The row counts of a set of silver tables, written after all of its tables.
PUBLISHED = "row_counts"


def _published_sets(spark: SparkSession, folder: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/set=*/{PUBLISHED}/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(str(f.getPath().getParent().getParent().toString()) for f in found or [])


def new_set_folder(spark: SparkSession, folder: str) -> str:
    """Where the next set of silver tables under ``folder`` goes; it sorts after all published ones."""
    return f"{folder.rstrip('/')}/set={len(_published_sets(spark, folder)):06d}-{uuid.uuid4().hex[:8]}"


def has_published(spark: SparkSession, folder: str) -> bool:
    """Whether a set of silver tables has been published under ``folder``."""
    return bool(_published_sets(spark, folder))


def newest_set(spark: SparkSession, folder: str) -> str:
    """The newest published set under ``folder``, or ``folder`` itself if it holds the tables."""
    return (_published_sets(spark, folder) or [folder.rstrip("/")])[-1]
