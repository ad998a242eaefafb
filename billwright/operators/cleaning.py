"""Clean and normalise raw billing data for downstream reports.

Cleaning is a projection and one filter, so it needs no shuffle and also works on streaming
DataFrames. Columns outside the billing schema pass through.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    month,
    quarter,
    struct,
    weekday,
    weekofyear,
    when,
    year,
)

from billwright.functions.dates import to_iso_date, is_valid_date
from billwright.functions.values import (
    PLACEHOLDER_NAMES,
    clip,
    normalise_text,
    null_if_in,
)
from billwright.operators.filters import is_within_lookback, get_latest_date
from billwright.schemas import BILLING_RAW, CALENDAR, require_columns

# Services billed by storage size, in their providers' original spelling.
STORAGE_SERVICES = ("S3", "BlobStorage", "EBS", "ManagedDisks")

# Columns that are entered manually or spelled inconsistently across feeds. IDs are compared exactly.
NAME_COLUMNS = (
    "company",
    "cloud_provider",
    "service",
    "region",
    "environment",
    "team",
    "waste_label",
)

# The upper bound of each usage metric.
USAGE_LIMITS = {
    "cpu_utilisation": 100.0,
    "memory_utilisation": 100.0,
    "usage_hours": 24.0,
}

_ID_COLUMNS = ("resource_id", "account_id", "instance_type")
_DAILY_COLUMNS = (*USAGE_LIMITS, "cost_usd", "waste_score", "get_requests", "date")
_SATURDAY = 5


def clean_billing(raw: DataFrame, other_date_formats: Sequence[str] = ()) -> DataFrame:
    """Apply every cleaning rule. Only rows without a valid date are dropped.

    This is not idempotent, so apply it to raw rows only: storage services are matched by their
    original spelling, and a second pass would reset ``storage_gb`` to 0.
    """
    return (
        require_columns(raw, BILLING_RAW, "raw billing")
        .transform(parse_dates, other_date_formats)
        .transform(blanks_to_null)
        .transform(clip_usage)
        .transform(floor_cost)
        .transform(impute_storage)
        .transform(normalise_names)
        .transform(add_calendar)
    )


def clean_recent_billing(raw: DataFrame, days: int) -> DataFrame:
    """Clean only the rows for the latest date and the ``days`` days before it."""
    return clean_billing(
        raw.filter(is_within_lookback(get_latest_date(parse_dates(raw)), days))
    )


def parse_dates(billing: DataFrame, other_formats: Sequence[str] = ()) -> DataFrame:
    """Parse ``date`` as ``yyyy-MM-dd`` or one of ``other_formats``, dropping rows that fail."""
    date = col("date")
    billing = with_iso_dates(billing, other_formats)
    return billing.filter(is_valid_date(date)).withColumn("date", date.try_cast("date"))


def with_iso_dates(raw: DataFrame, formats: Sequence[str]) -> DataFrame:
    """Convert dates to ISO using the first matching format, such as ``dd/MM/yyyy``.

    Formats are never inferred, since day and month could be swapped.
    """
    candidates = [to_iso_date(col("date"), date_format) for date_format in formats]
    return raw.withColumn("date", coalesce(*candidates, "date")) if candidates else raw


def blanks_to_null(billing: DataFrame) -> DataFrame:
    """Replace NaN and empty IDs with null. Spark would otherwise sort NaN above every number."""
    double_columns = [name for name, dtype in BILLING_RAW.items() if dtype == "double"]
    return billing.withColumns(
        {name: F.expr(f"nanvl({name}, NULL)") for name in double_columns}
        | {name: F.expr(f"nullif({name}, '')") for name in _ID_COLUMNS}
    )


def clip_usage(billing: DataFrame) -> DataFrame:
    """Clip utilisation percentages and usage hours to their valid ranges."""
    return billing.withColumns(
        {name: clip(col(name), 0.0, limit) for name, limit in USAGE_LIMITS.items()}
    )


def floor_cost(billing: DataFrame) -> DataFrame:
    """Set negative costs (credits) to 0. The rows are kept because they still report usage."""
    return billing.withColumn("cost_usd", clip(col("cost_usd"), 0.0))


def impute_storage(billing: DataFrame) -> DataFrame:
    """Set ``storage_gb`` to 0 where it is null or the service is not a storage service."""
    storage_gb = when(col("service").isin(*STORAGE_SERVICES), col("storage_gb"))
    return billing.withColumn("storage_gb", coalesce(storage_gb, lit(0.0)))


def normalise_names(
    rows: DataFrame, columns: Sequence[str] = NAME_COLUMNS
) -> DataFrame:
    """Trim and lower-case names, and replace placeholders such as ``N/A`` with null."""
    exprs = {name: col(name) for name in columns}
    # Use two projections so that Spark normalises each name once rather than once per reference.
    return rows.withColumns(
        {name: normalise_text(expr) for name, expr in exprs.items()}
    ).withColumns(
        {name: null_if_in(expr, PLACEHOLDER_NAMES) for name, expr in exprs.items()}
    )


def add_calendar(billing: DataFrame) -> DataFrame:
    """Add calendar columns derived from ``date``.

    Monday is day 0. ``week_num`` is the ISO week, but ``year`` is the calendar year.
    """
    return billing.withColumns(
        {
            "year": year("date"),
            "month": month("date"),
            "day_of_week": weekday("date"),
            "is_weekend": weekday("date") >= _SATURDAY,
            "week_num": weekofyear("date"),
            "quarter": quarter("date"),
        }
    )


def drop_calendar_columns(billing: DataFrame) -> DataFrame:
    """Drop calendar columns to reduce shuffle size. Restore them with :func:`add_calendar`.

    Columns that change daily are moved last, so the rest of a row compresses as one contiguous run.
    """
    with_daily_struct = billing.withColumn("_daily", struct(*_DAILY_COLUMNS))
    return (
        with_daily_struct.drop(*CALENDAR, *_DAILY_COLUMNS)
        .select("*", "_daily.*")
        .drop("_daily")
    )


def build_cleaning_audit(raw: DataFrame) -> DataFrame:
    """Return one row of dropped and clipped record counts, to reconcile a load with its source."""
    flags = raw.select(
        is_valid_date(col("date")).alias("is_kept"),
        (col("cost_usd") < 0).alias("is_credit"),
    )
    return flags.selectExpr(
        "count(*) AS rows_in",
        "count_if(NOT is_kept) AS bad_dates",
        "count_if(is_kept AND is_credit) AS negative_costs",
        "count_if(is_kept) AS rows_kept",
        "count(*) - count_if(is_kept) AS rows_dropped",
    )
