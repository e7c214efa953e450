"""Date parsing and comparison expressions, all independent of the session time zone."""

from typing import Literal

Granularity = Literal["day", "timestamp"]

# A date from year 0001 on, optionally followed by a space or T and a time. A cast alone would also accept
# surrounding whitespace, year-month values and time zone offsets.
DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d)?\z"

SECONDS_PER_DAY = 86_400


def parse_timestamp(text: str) -> str:
    """Parse a date string as ``timestamp_ntz``; null if the format, date or time is invalid."""
    return (
        f"if({text} RLIKE r'{DATE_PATTERN}', try_cast({text} AS timestamp_ntz), NULL)"
    )


def ends_before_start(
    start: str, end: str, granularity: Granularity = "timestamp"
) -> str:
    """Check whether end precedes start, by full timestamp or by calendar day; null if either is null."""
    if granularity == "day":
        return f"(CAST({end} AS date) < CAST({start} AS date))"
    return f"({end} < {start})"


def elapsed_days(start: str, end: str) -> str:
    """Count whole 24-hour days from start to end, rounded down: 23 hours gives 0, minus one hour gives -1."""
    return f"CAST(floor(CAST({end} - {start} AS decimal(18,6)) / {SECONDS_PER_DAY}) AS bigint)"
