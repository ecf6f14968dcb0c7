"""SQL expressions for date and time arithmetic on ``TIMESTAMP_NTZ`` values.

``date_trunc``, ``unix_timestamp`` and ``timestampdiff`` use the session time zone and shift
readings around daylight-saving transitions. These helpers are independent of the session time zone.
"""

from datetime import datetime

HOUR = "INTERVAL '1' HOUR"
MICROSECOND = "INTERVAL '0.000001' SECOND"
EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
MICROS_PER_HOUR = 3_600_000_000


def timestamp_literal(timestamp: datetime) -> str:
    """Build a ``TIMESTAMP_NTZ`` literal. ``F.lit`` would interpret the value in the local time zone."""
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(' ')}'"


def date_of(timestamp: str) -> str:
    """Cast a timestamp to a date."""
    return f"CAST({timestamp} AS DATE)"


def epoch_hour(timestamp: str) -> str:
    """Convert a timestamp to whole hours since the Unix epoch."""
    return f"(unix_date({date_of(timestamp)}) * 24 + hour({timestamp}))"


def hour_start(hours: str) -> str:
    """Convert hours since the Unix epoch to the timestamp at the start of that hour."""
    return add_hours(EPOCH, hours)


def add_hours(timestamp: str, hours: str) -> str:
    """Add a whole number of hours to a timestamp."""
    return f"({timestamp} + ({hours}) * {HOUR})"


def micros_between(start: str, end: str) -> str:
    """Return the number of microseconds from ``start`` to ``end``."""
    return f"(({end} - {start}) DIV {MICROSECOND})"


def epoch_micros(timestamp: str) -> str:
    """Convert a timestamp to microseconds since the Unix epoch, for much cheaper arithmetic."""
    return micros_between(EPOCH, timestamp)


def from_epoch_micros(micros: str) -> str:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return f"({EPOCH} + ({micros}) * {MICROSECOND})"


def hours_between(start: str, end: str) -> str:
    """Return the fractional hours from ``start`` to ``end``."""
    return f"({micros_between(start, end)} / {MICROS_PER_HOUR})"


def floor_hours_between(start: str, end: str) -> str:
    """Return the hours from ``start`` to ``end``, rounded down. Assumes ``start <= end``."""
    return f"(({end} - {start}) DIV {HOUR})"


def ceil_hours_between(start: str, end: str) -> str:
    """Return the hours from ``start`` to ``end``, rounded up. Assumes ``start <= end``."""
    return f"(({micros_between(start, end)} + {MICROS_PER_HOUR - 1}) DIV {MICROS_PER_HOUR})"


def utc_to_local(timestamp: str, time_zone: str) -> str:
    """Convert a UTC timestamp to local time in the given time zone."""
    return f"convert_timezone('UTC', {time_zone}, {timestamp})"


def is_weekend(timestamp: str) -> str:
    """Check whether a date or timestamp falls on a Saturday or Sunday."""
    return f"(weekday({timestamp}) >= 5)"


def day_type(timestamp: str) -> str:
    """Label a date or timestamp as ``Weekend`` or ``Weekday``."""
    return f"IF({is_weekend(timestamp)}, 'Weekend', 'Weekday')"
