"""Spend analysis and cost allocation reports."""

from pyspark.sql import DataFrame, SparkSession

from billwright.cluster.scratch import materialise
from billwright.cluster.session import run_concurrently, with_small_splits
from billwright.operators import marts, scorecard, sketches, spend
from billwright.operators.anomaly.model import detect_anomalies
from billwright.operators.anomaly.vectors import build_current_vectors
from billwright.operators.cleaning import clean_billing
from billwright.operators.forecast import model, series
from billwright.plans import datasets, stages
from billwright.queries.common import cleaned, read_raw_billing, open_warehouse


def spend_overview(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise row and resource counts, date range, spend and waste, overall and per provider."""
    return spend.build_spend_overview(cleaned(spark, tables))


def provider_extracts(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Export all cleaned billing as sorted CSV split by provider, and return control totals."""
    warehouse = open_warehouse(spark, output)
    stages.export_by_provider(cleaned(with_small_splits(spark), tables), warehouse)
    return spend.compute_provider_totals(warehouse[datasets.PROVIDER_EXTRACTS].read())


def team_showback(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate each company's monthly spend and waste by team and environment, with subtotals."""
    return spend.build_team_showback(cleaned(spark, tables))


def cost_spikes(spark: SparkSession, tables: str) -> DataFrame:
    """Find days when a resource cost more than twice its mean over the previous 30 days."""
    return spend.detect_cost_spikes(cleaned(spark, tables))


def monthly_cost_movers(spark: SparkSession, tables: str) -> DataFrame:
    """Find the top five resources driving each company's month-over-month change in spend."""
    return spend.find_monthly_cost_movers(cleaned(spark, tables))


def approx_active_resources(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate distinct resource counts per company and month, with totals over both dimensions."""
    return sketches.approx_active_resources(cleaned(spark, tables))
