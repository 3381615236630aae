"""Time helpers that work on TIMESTAMP_NTZ columns without zone conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(c: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock timestamp, as a long."""
    return F.timestamp_diff("MICROSECOND", _epoch(), _col(c))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Elapsed seconds from start to end, microseconds kept, negative allowed."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)).cast("double") / 1e6
