"""Arithmetic on the registry's UTC ``TIMESTAMP_NTZ`` values.

``date_trunc`` and ``timestampdiff`` convert through the session time zone, which shifts timestamps
that fall in a daylight-saving gap. These expressions avoid that conversion.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_literal(value: datetime) -> Column:
    """Convert ``value`` to a UTC ``TIMESTAMP_NTZ`` literal. Naive datetimes are treated as UTC."""
    if value.tzinfo:
        value = value.astimezone(timezone.utc).replace(tzinfo=None)
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def start_of_hour(column: str) -> Column:
    return F.expr(
        f"CAST(to_date({column}) AS timestamp_ntz) + make_dt_interval(0, hour({column}))"
    )


def start_of_second(column: str) -> Column:
    return F.expr(
        f"{column} - make_dt_interval(0, 0, 0, extract(SECOND FROM {column}) % 1)"
    )


def seconds_between(start: str, end: str) -> Column:
    """Return the whole seconds from ``start`` to ``end``. Assumes ``end >= start``."""
    return F.expr(f"({end} - {start}) DIV INTERVAL '1' SECOND")


def milliseconds_between(start: str, end: str) -> Column:
    """Return the whole milliseconds from ``start`` to ``end``. Assumes ``end >= start``."""
    return F.expr(f"({end} - {start}) DIV INTERVAL '0.001' SECOND")
