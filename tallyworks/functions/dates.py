"""Date and time expressions that are independent of the session time zone."""

import datetime as dt
import re
from collections.abc import Collection, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    hour,
    last_day,
    lit,
    make_date,
    regexp_replace,
    replace,
    substring_index,
    timestamp_add,
    trunc,
    when,
)

from tallyworks.functions.columns import ColumnOrName, as_column

# Formats for manually entered dates: year-month-day with an optional time, and month/day/year.
_YEAR_PATTERN = r"(?!0000)[0-9]{4}"
_TIME_PATTERN = r"(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]"
YEAR_FIRST_PATTERN = (
    rf"\A{_YEAR_PATTERN}-[0-9]{{1,2}}-[0-9]{{1,2}}(?: {_TIME_PATTERN})?\z"
)
MONTH_FIRST_PATTERN = rf"\A([0-9]{{1,2}})/([0-9]{{1,2}})/({_YEAR_PATTERN})\z"

# Years outside this range, such as 25 or 20244, are treated as data entry errors.
VALID_YEAR_RANGE = (2000, 2099)


def utc_today() -> dt.date:
    """Return the current UTC date, the default as-of date for all jobs."""
    return dt.datetime.now(dt.timezone.utc).date()


def month_start(value: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(as_column(value).cast("date"), "month")


def month_key(date: ColumnOrName) -> Column:
    """Return a date's month as a ``yyyyMM`` integer."""
    date = as_column(date)
    return F.year(date) * 100 + F.month(date)


def in_months(date: ColumnOrName, months: Collection[int]) -> Column:
    """Check whether a date falls in one of the given ``yyyyMM`` months.

    The redundant range filter enables Parquet predicate pushdown, which the month filter does not.
    """
    if not months:
        return lit(False)
    first_month, last_month = (
        make_date(lit(month // 100), lit(month % 100), lit(1))
        for month in (min(months), max(months))
    )
    return as_column(date).between(first_month, last_day(last_month)) & month_key(
        date
    ).isin(*months)


def month_index(date: ColumnOrName) -> Column:
    """Return a month ordinal in which consecutive calendar months differ by 1."""
    date = as_column(date)
    return F.year(date) * 12 + F.month(date)


def month_from_parts(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Return the first day of the given month, or null if either part is null or out of range."""
    year, month = as_column(year), as_column(month)
    return when(
        year.between(*VALID_YEAR_RANGE) & month.between(1, 12),
        make_date(year, month, lit(1)),
    )


def parse_date(text: ColumnOrName, further_forms: Sequence[str] = ()) -> Column:
    """Parse a date, returning null unless the entire string is a valid date in a supported format.

    ``further_forms``, such as ``y/m/d`` or ``d.m.y``, are tried in order after the default formats.
    """
    text = as_column(text)
    default_candidate = when(text.rlike(YEAR_FIRST_PATTERN), text).when(
        text.rlike(MONTH_FIRST_PATTERN),
        regexp_replace(text, MONTH_FIRST_PATTERN, "$3-$1-$2"),
    )
    fallbacks = (
        when(text.rlike(pattern), regexp_replace(text, pattern, "${y}-${m}-${d}"))
        for pattern in map(date_pattern, further_forms)
    )
    return coalesce(
        *(candidate.try_cast("date") for candidate in (default_candidate, *fallbacks))
    )


def date_pattern(form: str) -> str:
    """Build the regex for a date format made of separators and exactly one each of y, m and d."""
    if sorted(filter(str.isalnum, form)) != ["d", "m", "y"]:
        raise ValueError(
            f"A date form has y, m and d once each, and no other letter: {form!r}"
        )
    fields = {
        "y": f"(?<y>{_YEAR_PATTERN})",
        "m": "(?<m>[0-9]{1,2})",
        "d": "(?<d>[0-9]{1,2})",
    }
    return r"\A" + "".join(fields.get(char) or re.escape(char) for char in form) + r"\z"


def hour_start(time: ColumnOrName) -> Column:
    """Truncate a wall-clock time to the hour. ``date_trunc`` would shift it in a DST transition."""
    time = as_column(time)
    return timestamp_add("HOUR", hour(time), start_of_day(time))


def start_of_day(value: ColumnOrName) -> Column:
    """Truncate a date or timestamp to midnight, as ``timestamp_ntz``."""
    return as_column(value).cast("date").cast("timestamp_ntz")


def format_date(value: ColumnOrName) -> Column:
    """Format a date or timestamp as ``yyyy-MM-dd``."""
    return as_column(value).cast("date").cast("string")


def compact_date_text(value: ColumnOrName) -> Column:
    """Format a date or timestamp as ``yyyyMMdd``."""
    return replace(format_date(value), lit("-"), lit(""))


def time_text(time: ColumnOrName) -> Column:
    """Format a wall-clock time as ``yyyy-MM-dd HH:mm:ss``."""
    return substring_index(as_column(time).cast("string"), ".", 1)
