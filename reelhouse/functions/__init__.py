"""Column functions shared by the jobs (JVM-side expressions only)."""

from reelhouse.functions.dates import (
    empty_to_null,
    is_calendar_date,
    micros_to_instant,
    micros_to_wall_time,
    strict_date,
)

__all__ = [
    "empty_to_null",
    "is_calendar_date",
    "micros_to_instant",
    "micros_to_wall_time",
    "strict_date",
]
