"""Readers for input tables, each stored as ``<folder>/<name>.parquet`` (a file or a directory)."""

from pyspark.sql import DataFrame, SparkSession

from billwright import schemas

INPUT_TABLES = {
    "billing_raw": schemas.BILLING_RAW,
    "billing_updates": schemas.BILLING_UPDATES,
    "billing_files": schemas.BILLING_FILES,
    "resource_catalogue": schemas.RESOURCE_CATALOGUE,
    "instance_rates": schemas.INSTANCE_RATES,
    "region_rates": schemas.REGION_RATES,
}


def read_parquet(spark: SparkSession, path: str, schema: schemas.Schema) -> DataFrame:
    """Read the declared columns from Parquet and cast them to their declared types.

    The stored columns are validated first, as Spark would fill a missing column with nulls.
    """
    df = schemas.require_columns(spark.read.parquet(path), schema, path)
    return df.selectExpr(
        *(f"CAST({name} AS {data_type}) {name}" for name, data_type in schema.items())
    )


def read_input(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read one of :data:`INPUT_TABLES` from ``folder``."""
    return read_parquet(
        spark, f"{folder}/{table_name}.parquet", INPUT_TABLES[table_name]
    )


def read_rate_cards(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the instance and region rate tables."""
    return read_input(spark, folder, "instance_rates"), read_input(
        spark, folder, "region_rates"
    )
