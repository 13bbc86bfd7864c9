"""The clean ``samples`` table from decoded run records.

A run is one ``(athlete_id, activity_id)``: two athletes may share an activity
id and stay separate, and ids compare as exact text. A run counts from its
first landing only; rows of later landings are ignored even when they differ.
Exact repeats collapse to one row per ``(athlete_id, activity_id, timestamp)``,
NaN in a measure becomes NULL, and vendor-internal ``unknown_*`` fields are
dropped. Nothing else is filtered: stops, NULL heart rates and one-record runs
stay.

Partitioning: a scan of three narrow columns finds when each run first landed, and
only records of that landing are kept. A filter on ``timestamp`` reaches the scan of the
records. Samples then lie together by run, whose size is bounded (a few hours of
records), so everything computed per run needs no further shuffle and an account with a
large share of all runs stays balanced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

RUN = ["athlete_id", "activity_id"]

MEASURES = [
    "heart_rate",
    "cadence",
    "distance",
    "enhanced_speed",
    "power",
    "step_length",
    "vertical_oscillation",
    "vertical_ratio",
    "stance_time",
    "temperature",
    "enhanced_altitude",
]

SAMPLE_COLUMNS = ["athlete_id", "activity_id", "timestamp", *MEASURES, "source_file"]


def _clean(df: DataFrame, name: str) -> Column:
    col = F.col(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col).alias(name)
    return col


def first_landings(run_records: DataFrame) -> DataFrame:
    """The records of each run's first landing.

    The join is keyed by run alone, the landing time is compared within it: where both sides
    are shuffled, the records already lie as ``load_samples`` wants them.
    """
    first = run_records.groupBy(*RUN).agg(F.min("landed_at").alias("_first")).alias("f")
    same_run = [F.col(f"r.{c}") == F.col(f"f.{c}") for c in RUN]
    return run_records.alias("r").join(first, [*same_run, F.col("r.landed_at") <= F.col("f._first")], "left_semi")


def records_of(landings: DataFrame, run_records: DataFrame) -> DataFrame:
    """The records that came with the given landing of each run: ``landings`` has one ``first_landed_at`` per run.

    Keyed by run alone, like ``first_landings``. An equality of times would become part of the key,
    and the records would be shuffled a second time to lie together by run.
    """
    same_run = [F.col(f"r.{c}") == F.col(f"l.{c}") for c in RUN]
    same_time = F.col("r.landed_at").between(F.col("l.first_landed_at"), F.col("l.first_landed_at"))
    return run_records.alias("r").join(landings.alias("l"), [*same_run, same_time], "left_semi")


def one_per_timestamp(records: DataFrame, *within: Column) -> DataFrame:
    """Clean samples from records of one landing per run.

    ``within`` names columns derived from the timestamp (its month) to keep in front: the samples of a
    task then come sorted by them, as a partitioned table is written.

    Records sharing a timestamp collapse to one: the greatest record (compared
    field by field, NULL smallest) when they differ, so every run of the job keeps
    the same one.
    """
    key = ["athlete_id", "activity_id", "timestamp"]
    rest = [c for c in SAMPLE_COLUMNS if c not in key]
    cleaned = records.select(*within, *[_clean(records, c) for c in SAMPLE_COLUMNS])
    front = [c for c in cleaned.columns if c not in SAMPLE_COLUMNS]
    kept = cleaned.groupBy(*front, *key).agg(F.max(F.struct(*rest)).alias("_r"))
    return kept.select(*front, *key, *[F.col("_r")[c].alias(c) for c in rest])


def load_samples(run_records: DataFrame) -> DataFrame:
    """Decoded run records -> the clean samples table (see module doc)."""
    return one_per_timestamp(first_landings(run_records).repartition(*RUN))
