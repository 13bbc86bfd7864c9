"""Stream newly landed run records into the samples table, a run at a time.

The landing folder is read as a file stream in landing order. A batch may end in the middle of a
landing, so the rows of its newest landing wait in a ``pending`` table beside the samples. A landing is
complete once a later one has begun; then its runs move to samples, each with all of its rows in one
write, so readers see none or all of a run. Landings that a batch holds whole go there straight away.
The newest landing has no later one. ``publish_rest`` publishes it when the sender has finished.

Runs move through ``load_new_runs``: a run counts from its first landing, later landings and replayed
batches change nothing. Progress lives in the query's checkpoint folder, so a query that is
stopped goes on after its last batch. Nothing is lost in between: rows are pending or published before
their batch is committed, and what has been published is written down only afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stridelake.operators.samples import SAMPLE_COLUMNS
from stridelake.plans.jobs import load_new_runs
from stridelake.sources.schemas import LANDED
from stridelake.sources.silver import read_table
from stridelake.sources.store import new_run_folder

RUN_FILES = "run_records*.parquet"
# By default a file a week older than the newest one read is never read at all; backfills
# and copies that keep their times must be.
MAX_FILE_AGE = "36500d"


def pending_rows(spark: SparkSession, samples_path: str, since: dt.datetime | None) -> DataFrame:
    """Rows that wait for their landing to complete: those landed at ``since`` or later, read by day."""
    rows = spark.read.schema(f"{LANDED['run_records']}, landed_on DATE").parquet(f"{samples_path}_pending")
    if since is not None:
        rows = rows.where((F.col("landed_on") >= F.lit(since.date())) & (F.col("landed_at") >= F.lit(since).cast("timestamp_ntz")))
    return rows.drop("landed_on")


def published_to(spark: SparkSession, samples_path: str, before: int | None = None) -> dt.datetime | None:
    """Landings before this time are published; ``before`` asks how it was at the start of that batch."""
    progress = read_table(spark, f"{samples_path}_progress", "batch BIGINT, complete TIMESTAMP_NTZ")
    if progress is None:
        return None
    return (progress if before is None else progress.where(F.col("batch") < before)).agg(F.max("complete")).first()[0]


def take_in(batch: DataFrame, batch_id: int, samples_path: str) -> None:
    """Publish the runs of every landing that a batch completes; the rows of its newest landing wait for the next.

    Rows that come late, from before what is published, don't wait. A replayed batch adds its waiting rows again
    and publishes the same runs, of which ``load_new_runs`` keeps one."""
    spark = batch.sparkSession
    newest = batch.agg(F.max("landed_at")).first()[0]
    if newest is None:
        return
    since = published_to(spark, samples_path, before=batch_id)
    complete = max(newest, since or newest)
    whole = F.col("landed_at") < F.lit(complete).cast("timestamp_ntz")
    waiting = batch.where(~whole).withColumn("landed_on", F.to_date("landed_at"))
    waiting.write.mode("append").partitionBy("landed_on").parquet(f"{samples_path}_pending")
    ready = batch.where(whole)
    if since is not None:
        ready = ready.unionByName(pending_rows(spark, samples_path, since).where(whole))
    if not ready.isEmpty():
        load_new_runs(ready, samples_path)
    spark.createDataFrame([(batch_id, complete)], "batch BIGINT, complete TIMESTAMP_NTZ").coalesce(1).write.mode("append").parquet(f"{samples_path}_progress")


def publish_rest(spark: SparkSession, samples_path: str) -> None:
    """Publish the newest landing too: call it when everything sent has been read."""
    if read_table(spark, f"{samples_path}_pending") is not None:
        load_new_runs(pending_rows(spark, samples_path, published_to(spark, samples_path)), samples_path)


def start_run_ingest(
    spark: SparkSession,
    landing: str,
    samples_path: str,
    checkpoint: str,
    files: str = RUN_FILES,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream from ``landing`` into ``samples_path``."""
    reader = spark.readStream.schema(LANDED["run_records"]).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(f"{landing.rstrip('/')}/{files}")
    writer = stream.writeStream.foreachBatch(lambda batch, number: take_in(batch, number, samples_path)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_run_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ingest every landed run-record file under ``root`` as a stream; return the samples table."""
    out = out or new_run_folder(spark, "run-ingest")
    samples_path = f"{out}/samples"
    start_run_ingest(spark, root, samples_path, f"{out}/_checkpoints/runs").awaitTermination()
    publish_rest(spark, samples_path)
    return spark.read.parquet(samples_path).select(*SAMPLE_COLUMNS)
