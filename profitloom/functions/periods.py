"""SQL expressions for periods and timestamps. A period is a calendar month, stored as the date of its first day."""

from datetime import timedelta

from profitloom.functions.sql import sql_literal, case_when
from profitloom.layout import LENS_MONTHS

# Workbooks identify a month as MM/DD/YYYY - MM/DD/YYYY. Only the start date's month and year are used.
MONTH_RANGE_PATTERN = (
    r"(?:0[1-9]|1[0-2])/[0-9]{2}/[0-9]{4}\s*-\s*[0-9]{2}/[0-9]{2}/[0-9]{4}"
)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def has_month_range(text: str) -> str:
    """Check whether the text contains a month range. Never returns null."""
    return f"coalesce({text} RLIKE {sql_literal(MONTH_RANGE_PATTERN)}, false)"


def first_month_range(text: str) -> str:
    """Extract the first month range in the text, or an empty string if there is none."""
    return f"regexp_extract({text}, {sql_literal(MONTH_RANGE_PATTERN)}, 0)"


def all_month_ranges(text: str) -> str:
    """Extract all month ranges in the text as an array."""
    return f"regexp_extract_all({text}, {sql_literal(MONTH_RANGE_PATTERN)}, 0)"


def month_range_to_period(month_range: str) -> str:
    """Convert a match from ``first_month_range`` or ``all_month_ranges`` to a period, or null if nothing matched."""
    year = f"int(substr({month_range}, 7, 4))"
    month = f"int(substr({month_range}, 1, 2))"
    return f"CASE WHEN {month_range} != '' THEN make_date({year}, {month}, 1) END"


def month_index(period: str) -> str:
    """Return a sequential month number, for gap detection and range windows."""
    return f"(year({period}) * 12 + month({period}))"


def get_baseline_period(period: str, lens: str) -> str:
    """Return the baseline month for a period, given the comparison type in the ``lens`` column."""
    return f"add_months({period}, {case_when(lens, {name: str(-months) for name, months in LENS_MONTHS.items()})})"


def month_label(period: str) -> str:
    """Format a period as a display label, e.g. ``March 2025``."""
    return f"date_format({period}, 'MMMM yyyy')"


def month_key(period: str) -> str:
    """Format a period as a year-month key, e.g. ``2025-03``."""
    return f"substr(string({period}), 1, 7)"


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit used for timestamp comparisons."""
    return duration // timedelta(microseconds=1)


def microseconds_between(start: str, end: str) -> str:
    """Return the microseconds between two timestamps, independent of the session time zone."""
    return f"bigint(CAST({end} - {start} AS DECIMAL(19, 6)) * 1000000)"


def to_epoch_micros(timestamp: str) -> str:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return microseconds_between(_EPOCH, timestamp)


def from_epoch_micros(micros: str) -> str:
    """Convert epoch microseconds to a timestamp. Inverse of ``to_epoch_micros``."""
    return f"({_EPOCH} + {micros} * INTERVAL '0.000001' SECOND)"
