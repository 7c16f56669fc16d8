"""Date and time arithmetic on timezone-naive timestamps.

``lit(datetime)``, ``date_trunc`` and ``timestampdiff`` all convert through the session time zone,
which shifts values near daylight-saving transitions. These helpers avoid that conversion.
"""

from datetime import datetime

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def timestamp_literal(timestamp: datetime) -> str:
    """Format a naive datetime as a ``TIMESTAMP_NTZ`` literal."""
    if timestamp.tzinfo is not None:
        raise ValueError(f"bank times have no zone, got {timestamp.isoformat()}")
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'"


def to_micros(timestamp: str) -> str:
    """Return microseconds since year 1. Never negative, so ``div`` gives equal-width buckets."""
    return f"(({timestamp} - {timestamp_literal(datetime.min)}) div INTERVAL '0.000001' SECOND)"


def day_of(timestamp: str) -> str:
    """Return the timestamp's calendar date."""
    return f"CAST({timestamp} AS DATE)"


def month_of(timestamp: str) -> str:
    """Return the first day of the timestamp's month."""
    return f"trunc({day_of(timestamp)}, 'month')"


def hour_of(timestamp: str) -> str:
    """Truncate the timestamp to the hour."""
    return f"(CAST({day_of(timestamp)} AS TIMESTAMP_NTZ) + INTERVAL 1 HOUR * hour({timestamp}))"


def calendar_days_between(start: str, end: str) -> str:
    """Return the difference in calendar days. For example, 23:59 to 00:01 counts as one day."""
    return f"datediff({day_of(end)}, {day_of(start)})"
