"""Wall-clock arithmetic on ``timestamp_ntz`` values, given as column names or SQL expressions.

``date_trunc``, ``timestampdiff`` and a cast to ``timestamp`` convert a wall-clock time to the
session time zone, which shifts times near a daylight-saving transition. ``to_date``, ``hour`` and
subtraction do not, so these helpers are built on them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND

_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def _micros_between(start: str, end: str) -> Column:
    return F.expr(f"(({end}) - ({start})) DIV {_MICROSECOND}")


def to_micros(timestamp: str) -> Column:
    """Convert a timestamp to epoch microseconds, without time zone conversion."""
    return _micros_between(_EPOCH_SQL, timestamp)


def from_micros(micros: str) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of :func:`to_micros`."""
    return F.expr(f"{_EPOCH_SQL} + {_MICROSECOND} * ({micros})")


def day_of(timestamp: str) -> Column:
    """Return the date of a timestamp."""
    return F.expr(f"to_date({timestamp})")


def to_epoch_day(timestamp: str) -> Column:
    """Return the number of days since 1970-01-01, as ``unix_date`` does."""
    return F.unix_date(day_of(timestamp))


def month_of(timestamp: str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(day_of(timestamp), "month")


def hour_of(timestamp: str) -> Column:
    """Return the hour of the day, from 0 to 23."""
    return F.expr(f"hour({timestamp})")


def iso_weekday(timestamp: str) -> Column:
    """Return the ISO day of the week, from Monday (1) to Sunday (7)."""
    return F.weekday(day_of(timestamp)) + 1


def seconds_between(start: str, end: str) -> Column:
    """Return fractional seconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return _micros_between(start, end) / MICROS_PER_SECOND
