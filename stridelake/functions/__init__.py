"""Column expressions shared by the operators."""

from stridelake.functions.rounding import half_even, half_up
from stridelake.functions.text import clock_text, pace_text, signed_minutes_text
from stridelake.functions.dates import file_date, iso_date, local_timestamp, week_start
from stridelake.functions.zones import DEFAULT_EDGES, zone_edges, zone_of
from stridelake.functions.bands import band

__all__ = [
    "half_even",
    "half_up",
    "clock_text",
    "pace_text",
    "signed_minutes_text",
    "file_date",
    "iso_date",
    "local_timestamp",
    "week_start",
    "DEFAULT_EDGES",
    "zone_edges",
    "zone_of",
    "band",
]
