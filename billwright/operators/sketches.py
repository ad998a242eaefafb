"""Approximate aggregations using mergeable sketches, so shuffle size is independent of resource count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
)

from billwright.functions.dates import format_year_month, month_start
from billwright.functions.values import ALL, fill_null
from billwright.operators.filters import drop_null_rows

UTILISATION_METRICS = ("cpu_utilisation", "memory_utilisation")


def approx_active_resources(billing: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct resources per company and month, with ``ALL`` totals over either or both.

    Billing is scanned once into HyperLogLog sketches of ``2 ** precision`` registers, which are
    merged for the totals. The standard error is 0.8% at the default precision.
    """
    sketches = (
        drop_null_rows(billing, "company", "resource_id")
        .groupBy("company", month_start().alias("month_start"))
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("resource_id", precision).alias("sketch"),
        )
    )
    merged = sketches.cube("company", "month_start").agg(
        F.sum("rows").alias("row_count"), hll_union_agg("sketch").alias("sketch")
    )
    # The estimate of an unmerged sketch depends on insertion order. A union with itself makes
    # the estimate depend only on the set of resources.
    estimate = hll_sketch_estimate(hll_union("sketch", "sketch"))
    return merged.select(
        fill_null("company", ALL).alias("company"),
        fill_null(format_year_month("month_start"), ALL).alias("billing_month"),
        "row_count",
        estimate.alias("approx_resources"),
    )


def approx_utilisation_percentiles(
    billing: DataFrame, accuracy: int = 1_000
) -> DataFrame:
    """Estimate p50, p95 and p99 CPU and memory utilisation per provider and instance type.

    Only running resources are included. The relative rank error is at most about ``1 / accuracy``.
    """
    keys = ["cloud_provider", "instance_type"]
    metric_summaries = (
        struct(
            lit(metric).alias("metric"),
            count(metric).alias("n_values"),
            percentile_approx(metric, [0.5, 0.95, 0.99], accuracy).alias("levels"),
        )
        for metric in UTILISATION_METRICS
    )
    return (
        drop_null_rows(billing.filter("usage_hours > 0"), *keys)
        .groupBy(*keys)
        .agg(array(*metric_summaries).alias("metrics"))
        .select(*keys, inline("metrics"))
        .filter("n_values > 0")
        .selectExpr(
            *keys,
            "metric",
            "n_values",
            "levels[0] p50",
            "levels[1] p95",
            "levels[2] p99",
        )
    )
