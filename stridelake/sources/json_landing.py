"""Landed vendor JSON documents read into the landed-table shape.

Documents land as one JSON object per file under ``<root>/<kind>/athlete_id=<id>/<file>.json``.
Reading a kind gives the columns of the landed table of that kind, with their declared types.
Devices and app versions write the same document differently, so reading is tolerant: fields
may be missing, unknown ones are ignored, whole numbers may come as ``55.0`` and ids as numbers. Files that hold
no document (cut off, empty, ``null`` or a list) are told apart by ``without_document``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DecimalType, LongType, StructField, StructType

from stridelake.sources.schemas import LANDED, schema

#: Folder of each kind of document -> the landed table it belongs to.
KINDS = {
    "sleep": "sleep_docs",
    "health": "health_docs",
    "hydration": "hydration_docs",
    "weight": "weight_docs",
    "hr_zones": "hr_zone_docs",
    "strength": "strength_docs",
    "plan": "plan_docs",
    "race_predictions": "race_prediction_docs",
    "profile": "profile_updates",
}

#: Columns that come from the landing or are derived from it, not from the document.
_LANDING_FIELDS = ("athlete_id", "file_name", "landed_at", "updated_at", "source", "lthr_bpm")


def document_schema(table: str) -> StructType:
    """Fields of one document of a landed table (without the landing columns)."""
    return StructType([f for f in schema(LANDED[table]).fields if f.name not in _LANDING_FIELDS])


def tolerant(kind: DataType) -> DataType:
    """``kind`` with whole numbers read as decimals, so that ``55.0`` is a whole number too."""
    if isinstance(kind, LongType):
        return DecimalType(28, 6)
    if isinstance(kind, ArrayType):
        return ArrayType(tolerant(kind.elementType))
    if isinstance(kind, StructType):
        return StructType([StructField(f.name, tolerant(f.dataType)) for f in kind.fields])
    return kind


def problem(body: Column) -> Column:
    """Why a file's text holds no document; null if it does."""
    parsed = F.try_parse_json(body)
    return (
        F.when(body.isNull() | body.rlike(r"^\s*$"), "empty file")
        .when(parsed.isNull(), "not JSON, or cut off")
        .when(~F.schema_of_variant(parsed).startswith("OBJECT"), "no document")
    )


def without_document(files: DataFrame) -> DataFrame:
    """Files (``athlete_id, path, landed_at, body``) that hold no document, with the ``problem``."""
    return files.select("athlete_id", "path", "landed_at", problem(F.col("body")).alias("problem")).where("problem is not null")


def parse_documents(files: DataFrame, table: str) -> DataFrame:
    """Documents of one kind from files (``athlete_id, path, landed_at, body``), in the shape of ``table``.

    A profile document is a user's edit at the time it landed. Files without a document give no rows."""
    wanted = document_schema(table)
    read = F.from_json("body", tolerant(wanted)).cast(wanted)
    docs = files.where(problem(F.col("body")).isNull()).select(
        "athlete_id", F.substring_index("path", "/", -1).alias("file_name"), "landed_at", F.col("landed_at").alias("updated_at"),
        F.lit("user").alias("source"), F.lit(None).cast("double").alias("lthr_bpm"), read.alias("doc"),
    )
    return docs.select(*(F.col(f.name if f.name in _LANDING_FIELDS else f"doc.{f.name}") for f in schema(LANDED[table]).fields))


def of_kind(files: DataFrame, kind: str) -> DataFrame:
    """The files of one kind among those of all kinds."""
    return files.where(F.col("path").startswith(f"{kind}/"))


def list_documents(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """Files under ``root/kind`` with their text; none if the folder does not exist."""
    try:
        files = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.json").text(f"{root.rstrip('/')}/{kind}", wholetext=True)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schema(LANDED["json_documents"]))
    path = F.col("_metadata.file_path")
    return files.select(
        F.regexp_extract(path, r"athlete_id=(\d+)", 1).cast("long").alias("athlete_id"),
        path.alias("path"), F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"), F.col("value").alias("body"),
    )


def read_json_documents(spark: SparkSession, root: str, table: str, kind: str | None = None) -> DataFrame:
    """All JSON documents of a landed table under ``root``, one row per file."""
    return parse_documents(list_documents(spark, root, kind or table), table)
