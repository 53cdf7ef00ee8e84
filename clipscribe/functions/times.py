"""Arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

``unix_micros``, ``date_trunc`` and ``timestampdiff`` interpret these in the session time zone,
which shifts them around daylight saving transitions. Interval arithmetic avoids this.
"""

from datetime import datetime

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def timestamp_literal(timestamp: datetime) -> str:
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'"


def timestamp_diff(start: str, end: str, unit: str) -> str:
    """Return ``end - start`` in the given unit, such as ``SECOND``, truncated to an integer."""
    return f"(({end} - {start}) div INTERVAL 1 {unit})"


def epoch_micros(timestamp: str) -> str:
    return timestamp_diff(_EPOCH, timestamp, "MICROSECOND")


def floor_time(timestamp: str, minutes: int) -> str:
    """Round ``timestamp`` down to a multiple of ``minutes`` since the epoch."""
    remainder = f"pmod({epoch_micros(timestamp)}, {minutes * 60_000_000})"
    return f"({timestamp} - INTERVAL 1 MICROSECOND * {remainder})"
