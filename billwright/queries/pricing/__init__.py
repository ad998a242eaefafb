"""Queries that compare billing with provider rate cards."""

from pyspark.sql import DataFrame, SparkSession

from billwright.operators import pricing, reservations
from billwright.queries.common import cleaned, load_recent_clean_billing
from billwright.sources.inputs import read_input, read_rate_cards


def price_usage(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the cost of each usage row at list price."""
    dimension_columns = [
        "resource_id",
        "company",
        "cloud_provider",
        "service",
        "instance_type",
        "region",
    ]
    cost_columns = ["cost_usd", "price", "cost_multiplier", "list_cost_usd"]
    return _load_priced_usage(spark, tables).select(
        "date", *dimension_columns, *cost_columns
    )


def price_variance(spark: SparkSession, tables: str) -> DataFrame:
    """Compare billed cost with list cost per company, provider, service and month."""
    return pricing.compute_price_variance(_load_priced_usage(spark, tables))


def rightsizing_candidates(spark: SparkSession, tables: str) -> DataFrame:
    """Suggest a cheaper instance type, at least half the size, for resources with low peak load."""
    rates = read_input(spark, tables, "instance_rates")
    recent_billing = load_recent_clean_billing(
        spark, tables, pricing.RIGHTSIZING_DAYS - 1
    )
    return pricing.rightsizing_candidates(recent_billing, rates)


def reservation_plan(spark: SparkSession, tables: str) -> DataFrame:
    """Recommend reserved instance counts per company, type and region from the last 90 days."""
    recent_billing = load_recent_clean_billing(
        spark, tables, reservations.PLANNING_DAYS - 1
    )
    return reservations.reservation_plan(
        recent_billing, *read_rate_cards(spark, tables)
    )


def _load_priced_usage(spark: SparkSession, tables: str) -> DataFrame:
    return pricing.price_usage(cleaned(spark, tables), *read_rate_cards(spark, tables))
