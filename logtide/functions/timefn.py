"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a TIMESTAMP, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def tumbling_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned, half-open window of ``seconds`` holding ``ts``."""
    size = seconds * 1_000_000
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(size)))


def tumbling_end(start: Column, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(start) + F.lit(seconds * 1_000_000))


def duration_seconds(duration: str | int) -> int:
    """Seconds in a duration given as an int or as text such as ``"60 seconds"``,
    ``"1 minute"`` or ``"1 hour"``."""
    if isinstance(duration, int):
        return duration
    amount, _, unit = duration.strip().partition(" ")
    unit = unit.strip().lower().rstrip("s") or "second"
    factor = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}.get(unit)
    if factor is None:
        raise ValueError(f"unsupported duration unit in {duration!r}")
    return int(amount) * factor
