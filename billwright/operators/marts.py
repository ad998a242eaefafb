"""Build the data marts that serve cost dashboards."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from billwright import schemas
from billwright.cluster.scratch import materialise
from billwright.functions import exact, labels, signals
from billwright.functions.ordering import ROW_ORDER, ascending
from billwright.operators.filters import (
    drop_null_rows,
    aggregate_non_null_groups,
    build_bitmap_filter,
)
from billwright.operators.skew import get_top_n_per_key


def compute_subtotals(features: DataFrame, by_month: bool = True) -> DataFrame:
    """Pre-aggregate features by resource, dimensions and optionally month in a single pass.

    Several summaries can reuse the result in place of the features by passing ``merge=True``.
    ``date`` is the earliest date in each group.
    """
    measures = (
        "cost_usd",
        "weekend_cost",
        "cpu_utilisation",
        "memory_utilisation",
        "waste_score",
    )
    flags = "zombie_signal", "overprov_signal", "zero_request_flag"
    period_keys = ("year", "month") if by_month else ()
    return (
        _add_weekend_cost(features)
        .groupBy("resource_id", *schemas.RESOURCE_DIMENSIONS, *period_keys)
        .agg(
            *(exact.partial_sums(name).alias(name) for name in measures),
            *(F.sum(name).alias(name) for name in flags),
            count("*").alias("days_active"),
            F.min("date").alias("date"),
            F.max("date").alias("last_seen"),
        )
    )


def resource_dimension(billing: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """Return each resource's attributes from its earliest billing row, without backfilling nulls.

    First dates are computed from two columns, so very few other rows are cleaned or sorted. Pass
    ``dates`` (``resource_id``, ``date``) to skip that scan; it must include each resource's first
    date.
    """
    valid_rows = drop_null_rows(billing, "resource_id")
    dates = valid_rows if dates is None else drop_null_rows(dates, "resource_id")
    first_dates = materialise(
        dates.groupBy("resource_id").agg(F.min("date").alias("date"))
    )
    candidate_rows = valid_rows.filter(
        build_bitmap_filter(first_dates, ["resource_id", "date"])
    )
    earliest_rows = get_top_n_per_key(
        candidate_rows, ["resource_id"], ascending(ROW_ORDER)
    )
    return earliest_rows.select(*schemas.RESOURCES)


def daily_costs(features: DataFrame) -> DataFrame:
    """Select the feature columns used by dashboards, keeping all rows."""
    return features.select(*schemas.DAILY_COSTS)


def monthly_summary(billing: DataFrame, merge: bool = False) -> DataFrame:
    """Aggregate spend, waste and utilisation by company, provider, service and month.

    Accepts cleaned rows, feature rows or, with ``merge=True``, :func:`compute_subtotals` output.
    Rows with a null resource ID or grouping key are excluded.
    """
    return aggregate_non_null_groups(
        drop_null_rows(billing, "resource_id"),
        ("company", "cloud_provider", "service", "year", "month"),
        exact.rounded_sum("cost_usd", merge=merge).alias("total_cost"),
        exact.rounded_sum(labels.WASTED_COST_SQL, merge=merge).alias(
            "total_waste_cost"
        ),
        exact.mean("cpu_utilisation", 4, merge=merge).alias("avg_cpu"),
        exact.mean("memory_utilisation", 4, merge=merge).alias("avg_memory"),
        count_distinct("resource_id").alias("active_resources"),
    ).withColumn("waste_pct", labels.waste_pct("total_waste_cost", "total_cost"))


def waste_summary(
    features: DataFrame,
    rates: Mapping[str, float] = labels.SAVINGS_RATES,
    merge: bool = False,
) -> DataFrame:
    """Extend :func:`estimate_savings` with lifetime cost, utilisation and signals per resource."""
    return estimate_savings(
        features,
        exact.rounded_sum("cost_usd", merge=merge).alias("total_cost"),
        exact.mean("cpu_utilisation", 4, merge=merge).alias("avg_cpu"),
        exact.mean("memory_utilisation", 4, merge=merge).alias("avg_memory"),
        exact.mean("waste_score", 4, merge=merge).alias("avg_waste_score"),
        F.sum("zombie_signal").alias("zombie_days"),
        F.sum("overprov_signal").alias("overprov_days"),
        F.sum("zero_request_flag").alias("zero_req_days"),
        rates=rates,
        merge=merge,
    ).select(*schemas.WASTE_SUMMARY)


def estimate_savings(
    billing: DataFrame,
    *aggregates: Column,
    rates: Mapping[str, float] = labels.SAVINGS_RATES,
    merge: bool = False,
) -> DataFrame:
    """Estimate monthly savings from each resource's waste label, with any extra aggregates.

    Returns one row per resource and combination of dimension values; rows with a null dimension
    are excluded. With ``merge=True``, ``billing`` is the output of :func:`compute_subtotals`.

    The ``dev_env_leak`` estimate treats the weekend cost of the whole history as that of one
    weekend, so it grows with the history. ``waste.estimate_weekend_leak_savings`` gives the figure
    per observed weekend.
    """
    savings = labels.monthly_savings(
        col("waste_label"), col("avg_daily_cost"), col("weekend_cost"), rates
    )
    return aggregate_non_null_groups(
        billing if merge else _add_weekend_cost(billing),
        ("resource_id", *schemas.RESOURCE_DIMENSIONS),
        exact.mean("cost_usd", 4, merge=merge).alias("avg_daily_cost"),
        (F.sum("days_active") if merge else count("*")).alias("days_active"),
        exact.rounded_sum("weekend_cost", merge=merge).alias("weekend_cost"),
        F.max("last_seen" if merge else "date").alias("last_seen"),
        *aggregates,
    ).withColumn("est_monthly_savings", savings)


def _add_weekend_cost(billing: DataFrame) -> DataFrame:
    weekend_cost = signals.weekend_cost(col("is_weekend"), col("cost_usd"))
    return billing.withColumn("weekend_cost", weekend_cost)
