"""Keep the silver tables current as documents and runs land.

Every landed table is read as a file stream, in landing order, with its own
checkpoint, and merged batch by batch:

* Run records go through ``load_new_runs``: a run is loaded once, from its
  first landing, and never reloaded.
* Daily and per-activity documents (sleep, health, hydration, device zones,
  strength) are appended to a landing log partitioned by the month of the
  file's date. The silver rows of every file month the batch touched are then
  recomputed from that log -- the current version of each document wins, so
  a refetched day replaces the earlier rows and rows the new version no longer
  yields disappear -- and published as a new version of those months.
* Snapshot documents (weight history, training plan, race predictions) keep
  only each athlete's newest file; the batch is merged into that state and
  the dependent silver table is published as a new version.

A replayed batch appends only exact repeats to the logs (which the current
version rule collapses) and finds its versions already complete, so it
changes nothing; a rerun with no new files runs no batch at all.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.functions.dates import file_date
from stridelake.operators import documents as D
from stridelake.operators.samples import SAMPLE_COLUMNS
from stridelake.plans.inputs import REPORT, Params
from stridelake.plans.jobs import SILVER_ORDER, load_new_runs
from stridelake.sources.schemas import LANDED, schema
from stridelake.sources.silver import read_table
from stridelake.sources.store import new_run_folder
from stridelake.streaming.runs import MAX_FILE_AGE
from stridelake.sources.versioned import read_current, write_version

FILE_MONTH = "file_month"
RUN_KEY = ["athlete_id", "activity_id"]

# Document kinds merged by file month: landed table -> {silver table: flattener}.
MONTHLY: dict[str, dict[str, Callable[[DataFrame], DataFrame]]] = {
    "sleep_docs": {"sleep": D.flatten_sleep},
    "health_docs": {"health": D.flatten_health},
    "hydration_docs": {"hydration": D.flatten_hydration},
    "hr_zone_docs": {"hr_zones": D.flatten_hr_zones},
    "strength_docs": {"strength_sessions": D.flatten_strength_sessions, "strength_sets": D.flatten_strength_sets},
}

# Snapshot kinds: landed table -> silver table built from each athlete's newest file.
SNAPSHOTS = {
    "weight_docs": "weight",
    "plan_docs": "planned_workouts",
    "race_prediction_docs": "race_predictions",
}

DAILY = ("sleep", "health", "hydration", "weight")


class SilverSync:
    """The silver folder kept current by the sync streams."""

    def __init__(self, spark: SparkSession, out: str, params: Params = REPORT):
        self.spark = spark
        self.out = out.rstrip("/")
        self.params = params
        self._schemas: dict[str, object] = {}

    # -------------------------------------------------------------- layout

    def log_path(self, kind: str) -> str:
        return f"{self.out}/landing_log/{kind}"

    def state_path(self, kind: str) -> str:
        return f"{self.out}/newest/{kind}"

    def silver_path(self, table: str) -> str:
        return f"{self.out}/silver/{table}"

    def quarantine_path(self, table: str) -> str:
        return f"{self.out}/quarantine/{table}"

    @property
    def samples_path(self) -> str:
        return f"{self.out}/silver/samples"

    def _flatten(self, kind: str, table: str, docs: DataFrame) -> DataFrame:
        if table == "weight":
            return D.flatten_weight(docs)
        if table == "planned_workouts":
            return D.planned_workouts(docs, self.params.as_of)
        if table == "race_predictions":
            return D.race_predictions(docs)
        return MONTHLY[kind][table](docs)

    def silver_schema(self, kind: str, table: str):
        """Schema of a silver table (from its flattener over an empty input)."""
        if table not in self._schemas:
            empty = self.spark.createDataFrame([], schema(LANDED[kind]))
            self._schemas[table] = self._flatten(kind, table, empty).schema
        return self._schemas[table]

    # -------------------------------------------------------------- merges

    def merge_monthly(self, kind: str, batch: DataFrame, batch_id: int) -> None:
        """Append a batch to the landing log and republish the file months it touched."""
        rows = batch.withColumn(FILE_MONTH, F.date_format(file_date(F.col("file_name")), "yyyy-MM"))
        rows = rows.withColumn(FILE_MONTH, F.coalesce(F.col(FILE_MONTH), F.lit("unknown")))
        rows.write.mode("append").partitionBy(FILE_MONTH).parquet(self.log_path(kind))
        months = [r[0] for r in rows.select(FILE_MONTH).distinct().collect()]
        if not months:
            return
        log = self.spark.read.schema(schema(LANDED[kind] + f", {FILE_MONTH} STRING")).parquet(self.log_path(kind))
        by_activity = all("file_name" not in self.silver_schema(kind, table).names for table in MONTHLY[kind])
        if by_activity:
            # A refetch may come under another month's file name: the months that held the activity go too.
            again = log.join(batch.select(*RUN_KEY).distinct(), RUN_KEY, "left_semi")
            months = [r[0] for r in again.select(FILE_MONTH).distinct().collect()]
            held = log.filter(F.col(FILE_MONTH).isin(months)).select(*RUN_KEY).distinct()
            touched = log.join(held, RUN_KEY, "left_semi")
            # One row per activity: its month is that of its newest landing.
            doc_months = touched.groupBy(*RUN_KEY).agg(F.max_by(FILE_MONTH, F.struct("landed_at", FILE_MONTH)).alias(FILE_MONTH))
            keys = RUN_KEY
        else:
            # One row per document: its month is the month of its file.
            touched = log.filter(F.col(FILE_MONTH).isin(months))
            doc_months = touched.select("athlete_id", "file_name", FILE_MONTH).distinct()
            keys = ["athlete_id", "file_name"]
        doc_months = doc_months.filter(F.col(FILE_MONTH).isin(months))
        for table in MONTHLY[kind]:
            flat = self._flatten(kind, table, touched.drop(FILE_MONTH)).join(doc_months, keys, "inner")
            self._publish(table, flat, batch_id, FILE_MONTH, months)

    def merge_snapshot(self, kind: str, batch: DataFrame, batch_id: int) -> None:
        """Merge a batch into each athlete's newest document and republish the snapshot table."""
        table = SNAPSHOTS[kind]
        state = read_current(self.spark, self.state_path(kind), schema(LANDED[kind]))
        newest = D.newest_file(state.unionByName(batch)).drop("file_date")
        write_version(newest, self.state_path(kind), batch_id)
        current = read_current(self.spark, self.state_path(kind), schema(LANDED[kind]))
        self._publish(table, self._flatten(kind, table, current), batch_id, None)

    def _publish(self, table: str, flat: DataFrame, batch_id: int, partition: str | None, replaced: list[str] | None = None) -> None:
        if table in DAILY:
            write_version(flat.filter(F.col("date").isNull()), self.quarantine_path(table), batch_id, partition, replaced)
            flat = flat.filter(F.col("date").isNotNull())
        write_version(flat, self.silver_path(table), batch_id, partition, replaced)

    # -------------------------------------------------------------- reads

    def current(self, table: str) -> DataFrame:
        """Current content of one silver table."""
        if table == "samples":
            return self._samples()
        for kind, tables in MONTHLY.items():
            if table in tables:
                return read_current(self.spark, self.silver_path(table), self.silver_schema(kind, table), FILE_MONTH)
        kind = next(k for k, t in SNAPSHOTS.items() if t == table)
        return read_current(self.spark, self.silver_path(table), self.silver_schema(kind, table))

    def _samples(self) -> DataFrame:
        found = read_table(self.spark, self.samples_path)
        if found is None:
            return self.spark.createDataFrame([], schema(LANDED["run_records"])).select(*SAMPLE_COLUMNS)
        return found.select(*SAMPLE_COLUMNS)

    def row_counts(self) -> DataFrame:
        counts = [(t, self.current(t).count()) for t in SILVER_ORDER]
        return self.spark.createDataFrame(counts, "table_name string, rows bigint")


def start_sync_streams(
    sync: SilverSync,
    landing: str,
    max_files_per_trigger: int | None = None,
) -> list:
    """Start one stream per landed table, each with its own checkpoint; returns the queries."""
    spark = sync.spark
    queries = []

    def stream(kind: str):
        reader = spark.readStream.schema(LANDED[kind]).option("maxFileAge", MAX_FILE_AGE)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(f"{landing.rstrip('/')}/{kind}*.parquet")

    def run(kind: str, merge: Callable[[DataFrame, int], None]) -> None:
        q = (
            stream(kind)
            .writeStream.foreachBatch(merge)
            .option("checkpointLocation", f"{sync.out}/_checkpoints/{kind}")
            .trigger(availableNow=True)
            .queryName(f"sync_{kind}_{uuid.uuid4().hex[:6]}")
            .start()
        )
        queries.append(q)

    # The streams write disjoint tables, so they run side by side.
    run("run_records", lambda b, i: load_new_runs(b, sync.samples_path))
    for kind in MONTHLY:
        run(kind, lambda b, i, k=kind: sync.merge_monthly(k, b, i))
    for kind in SNAPSHOTS:
        run(kind, lambda b, i, k=kind: sync.merge_snapshot(k, b, i))
    for q in queries:
        q.awaitTermination()
    return queries


def incremental_sync(spark: SparkSession, root: str, out: str | None = None, params: Params = REPORT) -> DataFrame:
    """Bring the silver folder ``out`` up to date with everything landed under ``root``.

    Returns one row per silver table with its current row count.
    """
    sync = SilverSync(spark, out or new_run_folder(spark, "sync"), params)
    start_sync_streams(sync, root)
    return sync.row_counts()
