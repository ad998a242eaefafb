"""Value-level cleaning: null handling, range clipping and text normalisation."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    contains,
    explode,
    isnull,
    lit,
    lower,
    substring,
    when,
)

# Sentinel values for reports. Cleaned names are lowercase, so they cannot collide with these.
ALL = "ALL"
UNKNOWN = "UNKNOWN"
UNTAGGED = "UNTAGGED"

# Placeholders that feeds use for missing names, after trimming and lowercasing.
PLACEHOLDER_NAMES = ("", "nan", "null", "n/a")

# The characters with Unicode's White_Space property.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def clip(value: Column, low: float, high: float | None = None) -> Column:
    """Clip a number to the given bounds. Unlike ``greatest`` and ``least``, preserves nulls."""
    clipped = when(value < low, low)
    if high is not None:
        clipped = clipped.when(value > high, high)
    return clipped.otherwise(value)


def to_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def fill_null(column: Column | str, default: str) -> Column:
    """Replace nulls with a default value."""
    return coalesce(column, lit(default))


def explode_with_total(column: Column | str) -> Column:
    """Explode each row into one for the column's value, if non-null, and one for ``ALL``."""
    total = lit(ALL)
    return explode(when(isnull(column), array(total)).otherwise(array(column, total)))


def normalise_text(text: Column) -> Column:
    """Trim Unicode whitespace and convert to lowercase. Nulls become empty strings."""
    # Trimming by a set of characters is slow, and most names have nothing to trim.
    whitespace = lit(WHITESPACE_CHARS)
    first_char = substring(text, 1, 1)
    last_char = substring(text, -1, 1)
    is_padded = contains(whitespace, first_char) | contains(whitespace, last_char)
    return lower(coalesce(when(is_padded, btrim(text, whitespace)), text, lit("")))


def null_if_in(text: Column, tokens: tuple[str, ...]) -> Column:
    """Replace values that match any of ``tokens`` with null."""
    return when(~text.isin(*tokens), text)
