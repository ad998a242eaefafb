"""Queries that build and publish the serving tables."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billwright.cluster.session import with_small_splits
from billwright.operators import marts
from billwright.plans import datasets, stages
from billwright.queries.common import (
    cleaned,
    materialise_feature_stage,
    load_billing_features,
    open_warehouse,
    publish_table,
)
from billwright.sources.inputs import read_input


def resource_dimension(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Publish the resource dimension, using each resource's attributes when first billed."""
    return publish_table(
        datasets.RESOURCES, marts.resource_dimension(cleaned(spark, tables)), output
    )


def daily_costs(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Publish daily costs and signals for lookups by date, resource and company."""
    table = open_warehouse(spark, output)[datasets.DAILY_COSTS]
    table.replace_in_runs(marts.daily_costs(load_billing_features(spark, tables)))
    return table.read()


def monthly_summary(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Publish monthly spend and waste percentage per company, provider and service."""
    summary = marts.monthly_summary(cleaned(spark, tables))
    return publish_table(datasets.MONTHLY_SUMMARY, summary, output)


def waste_summary(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Publish each resource's lifetime cost, waste signals and estimated monthly savings."""
    return publish_table(
        datasets.WASTE_SUMMARY,
        marts.waste_summary(load_billing_features(spark, tables)),
        output,
    )
