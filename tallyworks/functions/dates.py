"""Strict date parsing and reporting calendar helpers, all independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_add,
    date_format,
    datediff,
    dayofweek,
    dayofyear,
    floor,
    lit,
    make_dt_interval,
    month,
    to_date,
    trim,
    trunc,
    try_to_date,
    weekday,
    when,
    year,
)

from tallyworks.functions.columns import ColumnOrName, as_column, decode, first_match

_MONTH = "(?i:January|February|March|April|May|June|July|August|September|October|November|December)"
_SHORT_MONTH = "(?i:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"

# Accepted formats for manually entered dates in feeds: Spark date pattern -> regex the whole string must match.
TYPED_DATE_LAYOUTS = {
    "yyyy-M-d": r"\d{4}-\d\d?-\d\d?",
    "d/M/yyyy": r"\d\d?/\d\d?/\d{4}",
    "M-d-yyyy": r"\d\d?-\d\d?-\d{4}",
    "d-MMM-yyyy": r"\d\d?-" + _SHORT_MONTH + r"-\d{4}",
    "MMMM d, yyyy": _MONTH + r" \d\d?, \d{4}",
    "d-MMMM-yyyy": r"\d\d?-" + _MONTH + r"-\d{4}",
}

WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def _matches_pattern(text: ColumnOrName, regex: str) -> Column:
    return as_column(text).rlike(rf"\A{regex}\z")


def _parse_date(text: ColumnOrName, formats: dict[str, str]) -> Column:
    """Parse a date with the format whose regex matches, so each value is parsed once and failures are rare."""

    def parse(pattern: str) -> Column:
        # For the most common format, casting is much faster than parsing with a pattern.
        return (
            as_column(text).try_cast("date")
            if pattern == "yyyy-M-d"
            else try_to_date(text, pattern)
        )

    return first_match(
        (_matches_pattern(text, regex), parse(pattern))
        for pattern, regex in formats.items()
    )


def parse_typed_date(text: ColumnOrName) -> Column:
    """Trim and parse a date in any `TYPED_DATE_LAYOUTS` format, returning null if invalid."""
    return _parse_date(trim(text), TYPED_DATE_LAYOUTS)


def parse_short_date(text: ColumnOrName) -> Column:
    """Parse a d/M/yy date such as 31/8/20 (years 2000-2099), returning null if invalid."""
    return _parse_date(text, {"d/M/yy": r"\d\d?/\d\d?/\d\d"})


def parse_month_label(text: ColumnOrName) -> Column:
    """Parse a strict MMM-yy label such as Jan-26 (years 2000-2099) to the month's first day, or null if invalid."""
    return _parse_date(text, {"MMM-yy": r"[A-Z][a-z]{2}-\d\d"})


def parse_wall_time(text: ColumnOrName) -> Column:
    """Trim and parse a yyyy-MM-dd HH:mm:ss string as `timestamp_ntz`, returning null if invalid."""
    trimmed = trim(text)
    return when(
        _matches_pattern(trimmed, r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"),
        trimmed.try_cast("timestamp_ntz"),
    )


def seconds(count: int) -> Column:
    """Return an interval of `count` seconds for timestamp arithmetic and duration comparisons."""
    return make_dt_interval(secs=lit(count))


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed, fractional wall-clock minutes from `start` to `end`."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double") / 60


def time_slot(time: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket for a wall-clock timestamp, counted from 0001-01-01."""
    elapsed = as_column(time) - lit("0001-01-01").cast("timestamp_ntz")
    return floor(elapsed.cast("bigint") / bucket_seconds)


def month_number(day: ColumnOrName) -> Column:
    """Return a sequential month index: the number of calendar months since January 1970."""
    return (year(day) - 1970) * 12 + month(day) - 1


def month_from_number(month_index: ColumnOrName) -> Column:
    """Convert a `month_number` index to the first day of that month."""
    return add_months(lit(date(1970, 1, 1)), month_index)


def month_start(time: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(time), "month")


def month_text(day: ColumnOrName) -> Column:
    """Format a date as yyyy-MM."""
    return date_format(day, "yyyy-MM")


def monday_of(time: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the Monday that starts its week."""
    return trunc(to_date(time), "week")


def weekday_number(time: ColumnOrName) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(to_date(time)) + 1


def weekday_name(iso_weekday: ColumnOrName) -> Column:
    """Return the English day name for a `weekday_number`."""
    return decode(iso_weekday, dict(enumerate(WEEKDAY_NAMES, start=1)))


def iso_year(time: ColumnOrName) -> Column:
    """Return the ISO week-numbering year, which is the calendar year of the week's Thursday."""
    return year(date_add(monday_of(time), 3))


def sunday_week_of_year(day: ColumnOrName) -> Column:
    """Return the spreadsheet-style week number: weeks start on Sunday and week 1 contains 1 January."""
    days_before_new_year = dayofweek(trunc(day, "year")) - 1
    return (floor((dayofyear(day) - 1 + days_before_new_year) / 7) + 1).cast("int")


def relative_week_number(day: ColumnOrName, start_date: date) -> Column:
    """Return the week number in seven-day buckets: week 1 begins on `start_date`, earlier weeks are 0, -1, etc."""
    return (floor(datediff(day, lit(start_date)) / 7) + 1).cast("int")


def relative_week_start(week_number: ColumnOrName, start_date: date) -> Column:
    """Return the first day of the week identified by a `relative_week_number`."""
    return date_add(lit(start_date), (as_column(week_number) - 1) * 7)
