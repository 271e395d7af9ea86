"""Date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import date
from zoneinfo import ZoneInfo

_START_TIME_PATTERN = r"\A\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?\z"

CALENDAR_FIELDS = ("year", "month", "day")


def start_utc(expr: str) -> str:
    """Parse an ISO-8601 start time as UTC, returning null for other values such as 'TBD'.

    The offset is ignored because the feeds report UTC regardless of the offset they append.
    """
    timestamp = f"try_cast(left({expr}, 19) AS TIMESTAMP_NTZ)"
    return f"CASE WHEN {expr} RLIKE r'{_START_TIME_PATTERN}' THEN {timestamp} END"


def utc_to_local(utc_timestamp: str, time_zone: str) -> str:
    """Convert a UTC timestamp to local time in the given IANA time zone."""
    return f"convert_timezone('UTC', '{ZoneInfo(time_zone).key}', {utc_timestamp})"


def local_day(utc_timestamp: str, time_zone: str) -> str:
    """Return the local date of a UTC timestamp in `time_zone`."""
    return f"CAST({utc_to_local(utc_timestamp, time_zone)} AS DATE)"


def hour_start(timestamp: str) -> str:
    """Truncate a timestamp to the hour. Avoids `date_trunc`, which uses the session time zone."""
    fields = ", ".join(f"{field}({timestamp})" for field in (*CALENDAR_FIELDS, "hour"))
    return f"make_timestamp_ntz({fields}, 0, 0)"


def calendar_fields(date_expr: str) -> dict[str, str]:
    """Return the year, month and day expressions for a date, keyed by field name."""
    return {field: f"{field}({date_expr})" for field in CALENDAR_FIELDS}


def date_literal(value: date | None) -> str:
    """Format a date as a SQL literal. None becomes null, so comparisons with it never match."""
    return "CAST(NULL AS DATE)" if value is None else f"DATE '{value.isoformat()}'"


def date_sequence(start_date: str, end_date: str) -> str:
    """Generate an inclusive, ascending date range, or null if `start_date` is after `end_date`."""
    return f"CASE WHEN {start_date} <= {end_date} THEN sequence({start_date}, {end_date}) END"
