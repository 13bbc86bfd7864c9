"""Dates and timestamps from the vendor's text fields and file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
_FILE_DATE = r"(\d{4}-\d{2}-\d{2})"
_LOCAL_TS = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?$"
_ISO_TS = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?$"


def iso_date(text: Column) -> Column:
    """A ``yyyy-mm-dd`` text as a date; NULL when missing or not a valid date."""
    return F.when(text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def file_date(file_name: Column) -> Column:
    """The ``yyyy-mm-dd`` date embedded in a landed file name."""
    return iso_date(F.regexp_extract(file_name, _FILE_DATE, 1))


def local_timestamp(text: Column, separators: str = "T ") -> Column:
    """A local wall-clock text as ``timestamp_ntz``; NULL when not a valid time.

    ``separators`` lists the characters accepted between date and time: ``"T "``
    accepts both ``2025-12-01T07:30:00`` and ``2025-12-01 07:30:00``, ``"T"``
    only the first. An optional fraction of a second is accepted.
    """
    pattern = _LOCAL_TS if " " in separators else _ISO_TS
    return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def week_start(day: Column) -> Column:
    """Monday of the week holding ``day``."""
    return F.trunc(day, "week")
