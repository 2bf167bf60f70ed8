"""Time arithmetic on record timestamps.

All bucketing works on epoch microseconds, so results never depend on the
session time zone: windows are aligned to 1970-01-01 00:00 UTC, hours are UTC
hours.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(ts: str | Column) -> Column:
    return F.unix_micros(_col(ts))


def floor_micros(us: Column, step_us: int | Column) -> Column:
    """``us`` rounded down to a multiple of ``step_us`` (also below zero)."""
    step = step_us if isinstance(step_us, Column) else F.lit(step_us).cast("long")
    return us - F.pmod(us, step)


def window_start(ts: str | Column, minutes: int | Column) -> Column:
    """Start of the epoch-aligned tumbling window of ``minutes`` holding ``ts``.

    A timestamp on a boundary belongs to the window starting there.
    """
    m = minutes if isinstance(minutes, Column) else F.lit(minutes)
    step = m.cast("long") * F.lit(MICROS_PER_MINUTE)
    return F.timestamp_micros(floor_micros(micros(ts), step))


def window_end(start: str | Column, minutes: int | Column) -> Column:
    m = minutes if isinstance(minutes, Column) else F.lit(minutes)
    return F.timestamp_micros(micros(start) + m.cast("long") * F.lit(MICROS_PER_MINUTE))


def hour_start(ts: str | Column) -> Column:
    """``ts`` truncated to the UTC hour."""
    return F.timestamp_micros(floor_micros(micros(ts), MICROS_PER_HOUR))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Difference in seconds with fractions."""
    return (micros(later) - micros(earlier)).cast("double") / F.lit(float(MICROS_PER_SECOND))


# Reading-time text formats devices use, read as UTC.
_ISO_MILLIS = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})\.(\d{3})Z\z"
_ISO_SECONDS = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})Z\z"
_SPACED = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"
_EPOCH_MILLIS = r"^\d+\z"


def _utc_millis(text: Column, pattern: str, with_millis: bool) -> Column:
    def part(i: int) -> Column:
        return F.regexp_extract(text, pattern, i).cast("int")

    seconds = F.regexp_extract(text, pattern, 6)
    if with_millis:
        seconds = F.concat(seconds, F.lit("."), F.regexp_extract(text, pattern, 7))
    ts = F.try_make_timestamp(
        part(1), part(2), part(3), part(4), part(5), seconds.cast("decimal(8,6)"), F.lit("UTC")
    )
    return F.unix_millis(ts)


def reading_time_millis(text: str | Column) -> Column:
    """Epoch milliseconds of a device reading time, or null when unreadable.

    Readable forms: ``YYYY-MM-DDTHH:MM:SS.fffZ``, ``YYYY-MM-DDTHH:MM:SSZ`` and
    ``YYYY-MM-DD HH:MM:SS`` (all UTC), or only digits (epoch milliseconds).
    Impossible dates are unreadable.
    """
    t = _col(text)
    return (
        F.when(t.rlike(_ISO_MILLIS), _utc_millis(t, _ISO_MILLIS, True))
        .when(t.rlike(_ISO_SECONDS), _utc_millis(t, _ISO_SECONDS, False))
        .when(t.rlike(_SPACED), _utc_millis(t, _SPACED, False))
        .when(t.rlike(_EPOCH_MILLIS), t.try_cast("bigint"))
    )
