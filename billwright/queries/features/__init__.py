"""Rolling cost, utilisation and waste signals."""

from pyspark.sql import DataFrame, SparkSession

from billwright.plans import datasets, stages
from billwright.queries.common import materialise_clean_stage, open_warehouse


def build_features(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Add features to the cleaned stage and write the result as a sorted CSV stage."""
    warehouse = open_warehouse(spark, output)
    stages.derive_features(
        materialise_clean_stage(tables, warehouse.with_small_splits()), warehouse
    )
    return warehouse[datasets.BILLING_FEATURES].read()
