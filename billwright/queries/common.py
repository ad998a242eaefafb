"""Input and output helpers shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from billwright.cluster.scratch import create_scratch_folder
from billwright.operators.cleaning import clean_billing, clean_recent_billing
from billwright.operators.features import build_features
from billwright.plans.datasets import (
    BILLING_CLEAN,
    BILLING_FEATURES,
    make_intermediate_dataset,
)
from billwright.plans.stages import read_stage
from billwright.sources.inputs import read_input
from billwright.sources.warehouse import Dataset, Warehouse


def read_raw_billing(spark: SparkSession, tables: str) -> DataFrame:
    """Read the raw billing export."""
    return read_input(spark, tables, "billing_raw")


def cleaned(spark: SparkSession, tables: str) -> DataFrame:
    """Read and clean the billing export."""
    return clean_billing(read_raw_billing(spark, tables))


def load_recent_clean_billing(spark: SparkSession, tables: str, days: int) -> DataFrame:
    """Load cleaned billing for the export's latest date and the preceding ``days`` days."""
    return clean_recent_billing(read_raw_billing(spark, tables), days)


def load_billing_features(spark: SparkSession, tables: str) -> DataFrame:
    """Load cleaned billing and add all feature columns."""
    return build_features(cleaned(spark, tables))


def open_warehouse(spark: SparkSession, output: str | None = None) -> Warehouse:
    """Open the warehouse at ``output``, defaulting to a new scratch folder."""
    return Warehouse(spark, output or create_scratch_folder(spark))


def materialise_clean_stage(tables: str, warehouse: Warehouse) -> DataFrame:
    """Write cleaned billing to an intermediate table and read it as a downstream job would."""
    warehouse[make_intermediate_dataset(BILLING_CLEAN)].replace(
        cleaned(warehouse.spark, tables)
    )
    return read_stage(warehouse, BILLING_CLEAN)


def materialise_feature_stage(tables: str, warehouse: Warehouse) -> DataFrame:
    """Write billing features to an intermediate table and read it as a downstream job would."""
    warehouse[make_intermediate_dataset(BILLING_FEATURES)].replace(
        load_billing_features(warehouse.spark, tables)
    )
    return read_stage(warehouse, BILLING_FEATURES)


def publish_table(dataset: Dataset, df: DataFrame, output: str | None) -> DataFrame:
    """Overwrite a table with ``df`` and read it back."""
    table = open_warehouse(df.sparkSession, output)[dataset]
    table.replace(df)
    return table.read()
