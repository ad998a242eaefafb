"""Data quality checks and missing-value backfills for billing feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, expr, inline, lit

from billwright.cluster.scratch import materialise
from billwright.functions import exact, signals
from billwright.functions.values import UNKNOWN, fill_null
from billwright.operators.cleaning import clean_billing
from billwright.operators.features import RESOURCE_MONTH_KEYS
from billwright.operators.filters import drop_null_rows, semi_join, build_bitmap_filter
from billwright.operators.lookback import build_month_index
from billwright.schemas import BILLING_RAW

_PROFILED_COLUMNS = {
    name: dtype for name, dtype in BILLING_RAW.items() if name != "date"
}


def build_quality_profile(raw_billing: DataFrame) -> DataFrame:
    """Count missing values before and after cleaning, and changed values, by provider and column.

    All columns are counted in a single pass, and only the totals are unpivoted into rows.
    """
    raw_columns_sql = ", ".join(
        f"nanvl({name}, NULL) AS {name}" if dtype == "double" else name
        for name, dtype in _PROFILED_COLUMNS.items()
    )
    counts = (expr(f"""struct(
                '{name}' AS column_name,
                count(*) AS row_count,
                count(*) - count(received.{name}) AS missing_before,
                count(*) - count({name}) AS missing_after,
                count_if(received.{name} IS DISTINCT FROM {name}) AS changed
            )""") for name in _PROFILED_COLUMNS)
    return (
        clean_billing(
            raw_billing.withColumn("received", expr(f"struct({raw_columns_sql})"))
        )
        .groupBy(fill_null("cloud_provider", UNKNOWN).alias("provider"))
        .agg(array(*counts).alias("columns"))
        .select(col("provider").alias("cloud_provider"), inline("columns"))
    )


def find_duplicate_charges(billing: DataFrame) -> DataFrame:
    """Find resource-days billed more than once, with the cost in excess of the largest charge.

    Only months with more rows than billed days can contain duplicates, so only those are grouped
    by day, reading three columns. Full rows are compared only for the few days with duplicates.
    """
    day_keys = ["resource_id", "date"]
    candidate_months = materialise(
        build_month_index(billing).filter("rows > days").select(*RESOURCE_MONTH_KEYS)
    )
    candidate_rows = drop_null_rows(billing, "resource_id").filter(
        build_bitmap_filter(candidate_months, RESOURCE_MONTH_KEYS)
    )
    daily_charges = candidate_rows.groupBy(*day_keys).agg(
        count("*").alias("row_count"),
        exact.exact_sum("cost_usd").alias("cost"),
        coalesce(F.max("cost_usd"), lit(0.0)).alias("largest"),
    )
    duplicates = materialise(daily_charges.filter("row_count > 1"))
    distinct_rows = (
        semi_join(candidate_rows, duplicates, day_keys).select(*BILLING_RAW).distinct()
    )
    return duplicates.join(distinct_rows.groupBy(*day_keys).count(), day_keys).select(
        *day_keys,
        "row_count",
        col("count").alias("distinct_rows"),
        exact.round_amount("cost", 4).alias("total_cost"),
        exact.round_amount("cost - largest", 4).alias("excess_cost"),
    )


def backfill_waste_score(billing: DataFrame) -> DataFrame:
    """Add ``computed_score`` and use it to fill null ``waste_score`` values."""
    computed_score = signals.waste_score(
        col("cpu_utilisation"), col("memory_utilisation"), col("usage_hours")
    )
    return billing.withColumn("computed_score", computed_score).withColumns(
        {
            "is_backfilled": expr("waste_score IS NULL AND computed_score IS NOT NULL"),
            "waste_score": coalesce("waste_score", "computed_score"),
        }
    )
