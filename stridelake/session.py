"""Session settings the jobs are written for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: wall-clock timestamps are evaluated in UTC, AQE
# re-plans joins and partition counts from runtime sizes and splits skewed
# partitions, and the web UI stays off for batch runs.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Starting points for a large cluster (hundreds of executors, tens of TB per job):
# many initial shuffle partitions that AQE coalesces to ~256 MB each, 256 MB input
# splits, skew splitting for partitions over 5x the median and 512 MB, and a
# broadcast limit that fits the per-athlete tables this library broadcasts.
CLUSTER_SETTINGS = {
    **JOB_SETTINGS,
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.autoBroadcastJoinThreshold": "256m",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(master: str = "local[*]", app: str = "stridelake", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with the job settings; extra ``conf`` entries override them."""
    builder = SparkSession.builder.master(master).appName(app)
    settings = {**JOB_SETTINGS, "spark.sql.shuffle.partitions": str(shuffle_partitions), **conf}
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
