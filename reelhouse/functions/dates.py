"""Date and load-stamp conversions.

Load stamps are epoch microseconds in UTC. The curated tables store them as a
timestamp without time zone holding the UTC wall time, which must not move
with the session time zone, so the conversions add microseconds to the NTZ
epoch instead of casting a zoned timestamp.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date string is accepted only in this exact shape (four-digit year,
# two-digit month and day) and must name a real calendar day.
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DATE_PATTERN = "yyyy-MM-dd"



def _ntz_epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_to_null(c) -> Column:
    """Map exactly the empty string to NULL; everything else, spaces included, is kept."""
    c = _col(c)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def is_calendar_date(c) -> Column:
    """True when the text is a valid yyyy-MM-dd calendar date (no trimming)."""
    c = _col(c)
    return F.regexp_like(c, F.lit(DATE_SHAPE)) & F.try_to_date(c, DATE_PATTERN).isNotNull()


def strict_date(c, label: str = "date") -> Column:
    """Parse a date string under the silver date rule.

    NULL and '' give NULL, a valid yyyy-MM-dd calendar date gives that date, and
    any other text stops the query with an error naming the bad value.
    """
    c = _col(c)
    text = empty_to_null(c)
    return (
        F.when(text.isNull(), F.lit(None).cast("date"))
        .when(is_calendar_date(text), F.try_to_date(text, DATE_PATTERN))
        .otherwise(
            F.raise_error(F.concat(F.lit(f"invalid {label}: '"), text, F.lit("'"))).cast("date")
        )
    )


def micros_to_wall_time(c) -> Column:
    """Epoch microseconds to the UTC wall time as TIMESTAMP_NTZ, independent of session zone."""
    return F.timestamp_add("MICROSECOND", _col(c), _ntz_epoch())


def micros_to_instant(c) -> Column:
    """Epoch microseconds to an instant (TIMESTAMP with local time zone semantics)."""
    return F.timestamp_micros(_col(c))
