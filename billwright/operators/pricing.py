"""Look up list prices in provider rate cards and compare them with billed cost.

Rate cards are deduplicated by join key before any join, so pricing never drops or duplicates rows.
Spark broadcasts them automatically based on their stored size; no broadcast hints are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    get,
    sort_array,
    struct,
    try_divide,
    when,
)

from billwright.functions import exact, signals
from billwright.functions.dates import format_year_month, month_start
from billwright.functions.labels import DAYS_PER_MONTH
from billwright.operators.cleaning import NAME_COLUMNS, normalise_names
from billwright.operators.filters import (
    drop_null_rows,
    aggregate_non_null_groups,
    recent_window,
)
from billwright.operators.percentiles import compute_exact_percentiles

# Reserved capacity cost as a fraction of list price, and storage price per GB-month.
RESERVED_RATE = 0.60
STORAGE_PRICE = 0.023

RIGHTSIZING_DAYS = 30
PEAK_PERCENTILE = 0.95

_INSTANCE_TYPE_KEY = ["cloud_provider", "instance_type"]


def price_usage(
    usage: DataFrame, instance_rates: DataFrame, region_rates: DataFrame
) -> DataFrame:
    """Add ``price``, ``cost_multiplier`` and ``list_cost_usd`` to cleaned batch or streaming rows.

    An unlisted instance type or region falls back to the provider's default entry. The list cost
    is null if that default is also missing, or if usage hours are null.
    """
    priced_usage = join_rates(usage, instance_rates, region_rates)
    discount = when(col("is_reserved"), RESERVED_RATE).otherwise(1.0)
    compute_cost = col("price") * col("cost_multiplier") * discount * col("usage_hours")
    storage_cost = col("storage_gb") * STORAGE_PRICE / DAYS_PER_MONTH
    return priced_usage.withColumn(
        "list_cost_usd", exact.round_half_even(compute_cost + storage_cost, 4)
    )


def join_rates(
    df: DataFrame, instance_rates: DataFrame, region_rates: DataFrame
) -> DataFrame:
    """Add the ``price`` of each row's instance type and the ``cost_multiplier`` of its region."""
    with_price = _join_rate(df, instance_rates, "instance_type", "price")
    return _join_rate(with_price, region_rates, "region", "cost_multiplier")


def compute_price_variance(priced_usage: DataFrame) -> DataFrame:
    """Compare billed and list cost by company, provider, service and month, for rows with both."""
    has_both_costs = expr("cost_usd IS NOT NULL AND list_cost_usd IS NOT NULL")
    return aggregate_non_null_groups(
        priced_usage.withColumn("billing_month", month_start()),
        ("company", "cloud_provider", "service", "billing_month"),
        count_if(has_both_costs).alias("compared_rows"),
        count_if(~has_both_costs).alias("skipped_rows"),
        exact.rounded_sum("nvl2(list_cost_usd, cost_usd, 0)").alias("billed_cost"),
        exact.rounded_sum("nvl2(cost_usd, list_cost_usd, 0)").alias("list_cost"),
    ).withColumns(
        {
            "billing_month": format_year_month("billing_month"),
            "variance_usd": exact.round_half_even(expr("billed_cost - list_cost"), 4),
            "billed_to_list": try_divide("billed_cost", "list_cost"),
        }
    )


def rightsizing_candidates(billing: DataFrame, instance_rates: DataFrame) -> DataFrame:
    """Suggest cheaper instance types for resources with low p95 utilisation in the last 30 days.

    ``list_savings`` is what downsizing would have saved over that period at list price.
    """
    keys = ["resource_id", *_INSTANCE_TYPE_KEY]
    metric_columns = ["cpu_utilisation", "memory_utilisation"]
    active_usage = drop_null_rows(
        recent_window(billing, RIGHTSIZING_DAYS - 1), *keys
    ).filter("usage_hours > 0")
    peak_utilisation = compute_exact_percentiles(
        active_usage.select(*keys, *metric_columns, "usage_hours"),
        keys,
        metric_columns,
        [PEAK_PERCENTILE],
        exact.exact_sum("usage_hours").alias("hours"),
        interpolate=False,
    )
    return (
        peak_utilisation.withColumn("cpu_p95", get("cpu_utilisation", 0))
        .withColumn("mem_p95", get("memory_utilisation", 0))
        .filter(signals.is_underutilised(col("cpu_p95"), col("mem_p95")))
        .join(_find_downsizing_targets(instance_rates), _INSTANCE_TYPE_KEY)
        .selectExpr(
            *keys,
            "cpu_p95",
            "mem_p95",
            "target.instance_type AS target_type",
            "coalesce((price - target.price) * hours, 0) AS list_savings",
        )
    )


def _join_rate(
    usage: DataFrame, rate_card: DataFrame, key: str, rate_column: str
) -> DataFrame:
    """Add the lowest rate for each row's provider and ``key``, falling back to the default."""
    join_keys = ["cloud_provider", key]
    rate_card = normalise_names(
        rate_card, [name for name in join_keys if name in NAME_COLUMNS]
    )
    listed_rates = rate_card.groupBy(*join_keys).agg(
        F.min(rate_column).alias("_listed")
    )
    default_rates = (
        rate_card.filter("is_default")
        .groupBy("cloud_provider")
        .agg(F.min(rate_column).alias("_default"))
    )
    return (
        usage.join(listed_rates, join_keys, "left")
        .join(default_rates, "cloud_provider", "left")
        .select(*usage.columns, coalesce("_listed", "_default").alias(rate_column))
    )


def _find_downsizing_targets(instance_rates: DataFrame) -> DataFrame:
    """Return the ``price`` and downsizing ``target`` for each listed instance type.

    The target is the cheapest lower-priced type with at least half the vCPUs and RAM, if any.
    """

    def is_downsizing_candidate(offer: Column) -> Column:
        current = col("current")
        return (
            (offer["price"] < current["price"])
            & (offer["vcpu"] >= current["vcpu"] / 2)
            & (offer["ram"] >= current["ram"] / 2)
        )

    rate_card = normalise_names(instance_rates, ["cloud_provider"])
    offer = struct("price", "instance_type", "vcpu", "ram")
    # collect_list is safe here: a provider lists a few hundred prices regardless of billing volume.
    provider_offers = rate_card.groupBy("cloud_provider").agg(
        sort_array(collect_list(offer)).alias("offers")
    )
    return (
        rate_card.groupBy(*_INSTANCE_TYPE_KEY)
        .agg(F.min(offer).alias("current"))
        .join(provider_offers, "cloud_provider")
        .withColumn("target", get(F.filter("offers", is_downsizing_candidate), 0))
        .select(*_INSTANCE_TYPE_KEY, "current.price", "target")
    )
