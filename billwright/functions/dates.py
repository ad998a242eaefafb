"""Date and time expressions that are independent of the session time zone and ANSI mode."""

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    regexp_replace,
    substring,
    timestamp_seconds,
    trunc,
    unix_seconds,
    when,
)

_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 86_400
_ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d\z"


# Regex for each date format field. All other characters in a format are matched literally.
_FORMAT_FIELDS = {
    "yyyy": r"(?<year>\d{4})",
    "MM": r"(?<month>\d\d)",
    "dd": r"(?<day>\d\d)",
    "HH": r"(?:[01]\d|2[0-3])",
    "mm": r"[0-5]\d",
    "ss": r"[0-5]\d",
    "SSS": r"\d{3}",
}


def is_valid_date(text: Column) -> Column:
    """Check whether a string is a valid date in strict ``yyyy-MM-dd`` format. Never returns null.

    A cast alone would also accept ``2024`` and timestamps.
    """
    return text.try_cast("date").isNotNull() & text.rlike(_ISO_DATE_PATTERN)


def to_iso_date(text: Column, date_format: str) -> Column:
    """Convert a valid date that exactly matches ``date_format`` to ``yyyy-MM-dd``, else null.

    Any time component is validated and then discarded, so time zones cannot shift the date.
    """
    parts = re.split(f"({'|'.join(_FORMAT_FIELDS)})", date_format.replace("'", ""))
    if (
        any(parts.count(field) != 1 for field in ("yyyy", "MM", "dd"))
        or "MMM" in date_format
    ):
        raise ValueError(f"Date format {date_format} needs yyyy, MM and dd, once each")
    pattern = (
        "^"
        + "".join(_FORMAT_FIELDS.get(part, re.escape(part)) for part in parts)
        + r"\z"
    )
    iso_date = regexp_replace(text, pattern, "${year}-${month}-${day}")
    return when(text.rlike(pattern) & is_valid_date(iso_date), iso_date)


def date_literal(day: dt.date | None) -> Column:
    """Return a date literal for any year, or a null date if ``day`` is None."""
    return lit(day and day.isoformat()).cast("date")


def month_start(date: Column | str = "date") -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def format_year_month(date: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    date = col(date) if isinstance(date, str) else date
    return substring(date.cast("string"), 1, 7)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    seconds = unix_seconds(timestamp)
    return timestamp_seconds(seconds - pmod(seconds, _SECONDS_PER_HOUR))
