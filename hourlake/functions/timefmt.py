"""Event-time helpers that never depend on the session time zone.

Event times are zoneless (``timestamp_ntz``).  Rendering goes through the
zoneless text form of the value, so a wall-clock time is written as stored
even in a zone where it falls into a daylight-saving gap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

def format_event_time(c: Column, input_type: DataType | None = None) -> Column:
    """``yyyy-MM-dd-HH:mm:ss``: dash before the hour, fraction truncated, no zone.

    A text input is taken as already rendered and returned unchanged.
    """
    if isinstance(input_type, StringType):
        return c
    text = c.cast("timestamp_ntz").cast("string")  # yyyy-MM-dd HH:mm:ss[.ffffff]
    return F.concat(F.substring(text, 1, 10), F.lit("-"), F.substring(text, 12, 8))


def slice_start(date: Column, hour: Column) -> Column:
    """Midnight of ``date`` plus ``hour`` hours, as a zoneless timestamp."""
    return F.timestamp_add("HOUR", hour, date.cast("timestamp_ntz"))


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a zoneless time read as UTC.

    Built from the date and clock fields, because Spark's timestamp difference
    on zoneless values passes through the session zone and shifts wall-clock
    times that fall into a daylight-saving gap.
    """
    t = ts.cast("timestamp_ntz")
    days = F.unix_date(t.cast("date")).cast("bigint")
    clock = F.hour(t).cast("bigint") * 3_600_000_000 + F.minute(t).cast("bigint") * 60_000_000
    seconds = (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("bigint")  # seconds with fraction
    return days * 86_400_000_000 + clock + seconds


def seconds_between(earlier: Column, later: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later`` (zoneless), truncated toward zero."""
    return ((epoch_micros(later) - epoch_micros(earlier)) / 1_000_000).cast("bigint")
