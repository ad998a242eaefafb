"""Ingestion of uploaded CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from billwright.plans import datasets, stages
from billwright.queries.common import open_warehouse
from billwright.sources.inputs import read_input


def ingest_billing_files(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Load uploaded CSV files into one typed table, quarantining unreadable files and lines."""
    warehouse = open_warehouse(spark, output)
    stages.ingest_uploads(read_input(spark, tables, "billing_files"), warehouse)
    return warehouse[datasets.UPLOADED_BILLING].read()
