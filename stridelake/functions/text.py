"""Clock and pace text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pace_text(speed_m_s: Column, suffix: str = " min/km", missing: str | None = "N/A") -> Column:
    """Pace ``M:SS`` per kilometre from a speed in m/s.

    Minutes and seconds are truncated, seconds padded to two digits
    (2.78 m/s gives ``5:59``). ``missing`` is returned for a NULL or
    non-positive speed.
    """
    secs = F.try_divide(F.lit(1000.0), speed_m_s)
    minutes = F.floor(secs / 60)
    seconds = F.floor(secs - minutes * 60)
    text = F.format_string("%d:%02d" + suffix, minutes, seconds)
    return F.when(speed_m_s.isNull() | (speed_m_s <= 0), F.lit(missing)).otherwise(text)


def clock_text(seconds: Column) -> Column:
    """``H:MM:SS`` from one hour on, else ``M:SS`` with unpadded minutes.

    1518 gives ``25:18`` and 6984 gives ``1:56:24``; NULL or 0 gives NULL.
    """
    s = seconds.cast("long")
    hours = F.floor(s / 3600)
    minutes = F.floor((s % 3600) / 60)
    secs = s % 60
    return (
        F.when(s.isNull() | (s == 0), F.lit(None).cast("string"))
        .when(s >= 3600, F.format_string("%d:%02d:%02d", hours, minutes, secs))
        .otherwise(F.format_string("%d:%02d", F.floor(s / 60), secs))
    )


def signed_minutes_text(seconds: Column) -> Column:
    """``+M:SS`` for a positive number of seconds, ``-M:SS`` otherwise (0 gives ``-0:00``)."""
    s = seconds.cast("long")
    a = F.abs(s)
    body = F.format_string("%d:%02d", F.floor(a / 60), a % 60)
    return F.when(s.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.when(s > 0, F.lit("+")).otherwise(F.lit("-")), body)
    )
