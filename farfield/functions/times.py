"""SQL expressions for UTC time periods that do not depend on the session's time zone."""

from __future__ import annotations

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def period_index(timestamp: str, period_micros: int) -> str:
    """Return the index of the fixed-length period containing the timestamp, counted from the epoch."""
    epoch_micros = f"unix_micros({timestamp})"
    return f"(({epoch_micros} - pmod({epoch_micros}, {period_micros}L)) DIV {period_micros}L)"


def period_start(timestamp: str, period_micros: int) -> str:
    """Truncate the timestamp to the start of its period."""
    return (
        f"timestamp_micros({period_index(timestamp, period_micros)} * {period_micros}L)"
    )


def epoch_day_range(start_micros: int, end_micros: int) -> range:
    """Return the epoch days that overlap the given time range, with both ends inclusive."""
    return range(start_micros // MICROS_PER_DAY, end_micros // MICROS_PER_DAY + 1)


def utc_day(timestamp: str) -> str:
    """Return the UTC date of the timestamp."""
    return (
        f"date_from_unix_date(CAST({period_index(timestamp, MICROS_PER_DAY)} AS INT))"
    )


def micros_between(start: str, end: str) -> str:
    """Return the number of microseconds from ``start`` to ``end``."""
    return f"(unix_micros({end}) - unix_micros({start}))"
