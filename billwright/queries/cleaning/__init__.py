"""Billing export cleaning and data quality reports."""

from pyspark.sql import DataFrame, SparkSession

from billwright.cluster.session import with_small_splits
from billwright.operators import cleaning, quality
from billwright.plans import datasets, stages
from billwright.queries.common import cleaned, open_warehouse
from billwright.sources.inputs import read_input


def clean_billing(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Clean the billing export and write it as a sorted CSV stage."""
    warehouse = open_warehouse(spark, output)
    stages.clean(read_input(with_small_splits(spark), tables, "billing_raw"), warehouse)
    return warehouse[datasets.BILLING_CLEAN].read()


def cleaning_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Count the rows kept, dropped and clipped during cleaning."""
    return cleaning.build_cleaning_audit(read_input(spark, tables, "billing_raw"))


def billing_quality_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile how often values are missing or need repair, per provider and column."""
    return quality.build_quality_profile(read_input(spark, tables, "billing_raw"))


def duplicate_charges(spark: SparkSession, tables: str) -> DataFrame:
    """Find resource-days billed more than once and the potential overcharge."""
    return quality.find_duplicate_charges(cleaned(spark, tables))


def waste_score_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a waste score for every row and use it to backfill missing scores."""
    return quality.backfill_waste_score(cleaned(spark, tables)).select(
        "date",
        "resource_id",
        "company",
        "computed_score",
        "waste_score",
        "is_backfilled",
    )
