"""Track resource attribute changes as a type 2 slowly changing dimension (SCD2)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    explode,
    expr,
    lag,
    last,
    lead,
    lit,
    row_number,
    sequence,
    struct,
)

from billwright.cluster.partitioning import repartition_by_hash
from billwright.functions.dates import month_start
from billwright.operators.filters import drop_null_rows

TRACKED_ATTRIBUTES = (
    "instance_type",
    "environment",
    "team",
    "is_reserved",
    "waste_label",
)


def build_resource_history(
    billing: DataFrame, attributes: Sequence[str] = TRACKED_ATTRIBUTES
) -> DataFrame:
    """Build one row per resource version, valid until the day before the next version starts.

    Null attributes are forward-filled, and conflicting values within a day resolve to the minimum.
    Rows are aggregated by day first, so a window partition holds at most one row per date.
    """
    resource_window = Window.partitionBy("resource_id").orderBy("date")
    fill_window = resource_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    state = struct(*attributes)
    return (
        _find_change_days(drop_null_rows(billing, "resource_id"), attributes)
        .withColumns(
            {
                name: last(name, ignorenulls=True).over(fill_window)
                for name in attributes
            }
        )
        .withColumn("is_unchanged", state.eqNullSafe(lag(state).over(resource_window)))
        .filter("NOT is_unchanged")
        .select(
            "resource_id",
            row_number().over(resource_window).alias("version_no"),
            col("date").alias("valid_from"),
            date_sub(lead("date").over(resource_window), 1).alias("valid_to"),
            *attributes,
        )
    )


def _find_change_days(billing: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return daily attribute minimums, skipping days with the same values as the previous day.

    Each resource-month is encoded as one row per attribute combination, where bit n of ``_days``
    is set if the combination appears on day n. The first day of a month is always kept.
    """
    month_keys = ["resource_id", "_month"]
    day_bitmaps = (
        billing.withColumn("_month", month_start())
        .groupBy(*month_keys, *attributes)
        .agg(expr("bit_or(shiftleft(1L, day(date)))").alias("_days"))
    )
    change_mask = expr("bit_or(_days ^ shiftleft(_days, 1))").over(
        Window.partitionBy(*month_keys)
    )
    return (
        repartition_by_hash(day_bitmaps, *month_keys)
        .withColumn("_days", col("_days").bitwiseAND(change_mask))
        .withColumn("_day", explode(sequence(lit(1), lit(31))))
        .filter("bit_get(_days, _day) = 1")
        .groupBy(*month_keys, "_day")
        .agg(*(F.min(name).alias(name) for name in attributes))
        .select("resource_id", expr("date_add(_month, _day - 1) AS date"), *attributes)
    )
