"""Compute features for part of the history, reading only the lookback data they require.

Rolling windows are row-based, so no fixed date range is guaranteed to cover them: a resource may
have had no rows for a year. A small index of billed days per resource and month identifies
exactly which months fall within the lookback of others.
"""

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_count,
    col,
    count,
    count_if,
    desc,
    expr,
    least,
    lit,
    when,
)

from billwright.cluster.scratch import materialise
from billwright.functions.ordering import ROW_ORDER, descending
from billwright.operators.features import (
    LOOKBACK_ROWS,
    RESOURCE_MONTH_KEYS,
    build_features,
)
from billwright.operators.filters import (
    drop_null_rows,
    is_within_lookback,
    get_latest_date,
    build_bitmap_filter,
)
from billwright.operators.skew import get_top_n_per_key

# A transformation from source table rows to cleaned billing data.
PrepareFn = Callable[[DataFrame], DataFrame]

# Enough days to cover a window's lookback rows, unless a resource has several missing days.
_INITIAL_LOOKBACK_DAYS = LOOKBACK_ROWS + 6


def already_clean(billing: DataFrame) -> DataFrame:
    """Return ``billing`` unchanged: a no-op :data:`PrepareFn` for already cleaned tables."""
    return billing


def compute_recent_features(
    billing: DataFrame, days: int, prepare: PrepareFn = already_clean
) -> tuple[DataFrame, dt.date | None]:
    """Return the feature rows starting ``days`` before the latest date, along with that date.

    Recent rows are selected by a date filter before ``prepare``. Older rows are filtered at scan
    time to resources that need more history, and only the latest few per resource are shuffled.
    """
    as_of = get_latest_date(drop_null_rows(prepare(billing), "resource_id"))
    is_target = is_within_lookback(as_of, days)
    is_recent = is_within_lookback(as_of, days + _INITIAL_LOOKBACK_DAYS)
    recent_rows = drop_null_rows(prepare(billing.filter(is_recent)), "resource_id")
    resource_counts = materialise(
        recent_rows.groupBy("resource_id").agg(
            count("*").alias("count"), count_if(~is_target).alias("context")
        )
    )
    incomplete_resources = resource_counts.filter(
        col("context") < least("count", lit(LOOKBACK_ROWS))
    )
    older_rows = prepare(
        billing.filter(
            ~is_recent & build_bitmap_filter(incomplete_resources, ["resource_id"])
        )
    )
    lookback_rows = get_top_n_per_key(
        older_rows, ["resource_id"], descending(ROW_ORDER), LOOKBACK_ROWS
    )
    return (
        build_features(recent_rows.unionByName(lookback_rows), resource_counts).filter(
            is_target
        ),
        as_of,
    )


def build_month_index(billing: DataFrame) -> DataFrame:
    """Compute ``rows``, ``last_date`` and the number of billed ``days`` per resource and month.

    Bit n of ``day_bits`` is set if day n was billed, so each month is shuffled as one small row.
    """
    return (
        drop_null_rows(billing, "resource_id")
        .groupBy(*RESOURCE_MONTH_KEYS)
        .agg(
            count("*").alias("rows"),
            expr("bit_or(shiftleft(1L, day(date)))").alias("day_bits"),
            F.max("date").alias("last_date"),
        )
        .withColumn("days", bit_count("day_bits"))
    )


def is_in_lookback_of(is_target: Column) -> Column:
    """Match target months in the month index, plus earlier months their windows may cover."""
    return _is_within_lookback(is_target, desc("year"), desc("month"))


def is_affected_by(is_target: Column) -> Column:
    """Match target months in the month index, plus later months whose windows may cover them."""
    return _is_within_lookback(is_target, asc("year"), asc("month"))


def find_required_months(index: DataFrame, is_target: Column) -> DataFrame:
    """Return the month index rows required to compute features for the target months."""
    return (
        index.withColumn("_needed", is_in_lookback_of(is_target))
        .filter("_needed")
        .drop("_needed")
    )


def find_latest_frame_months(index: DataFrame) -> DataFrame:
    """Return the month index rows covered by the window frames of each resource's latest row."""
    descending_window = Window.partitionBy("resource_id").orderBy(
        desc("year"), desc("month")
    )
    running_counts = index.withColumn(
        "_later_rows", F.sum("rows").over(descending_window) - col("rows")
    )
    return running_counts.filter(col("_later_rows") <= LOOKBACK_ROWS).drop(
        "_later_rows"
    )


def _is_within_lookback(is_target: Column, *order_by: Column) -> Column:
    # Days are counted rather than rows: a day has at least one row even after it is restated.
    resource_window = Window.partitionBy("resource_id").orderBy(*order_by)
    cumulative_window = resource_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative_days = F.sum("days").over(cumulative_window)
    days_at_last_target = F.max(when(is_target, cumulative_days)).over(
        cumulative_window
    )
    return cumulative_days - col("days") - days_at_last_target < LOOKBACK_ROWS
