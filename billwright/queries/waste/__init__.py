"""Waste detection and savings estimates."""

from pyspark.sql import DataFrame, SparkSession

from billwright.operators import fixes, marts, sketches, waste
from billwright.queries.common import cleaned, load_billing_features


def savings_recommendations(spark: SparkSession, tables: str) -> DataFrame:
    """Recommend each company's top ten cost-saving actions for resources still being billed."""
    return waste.recommend_savings(marts.estimate_savings(cleaned(spark, tables)))


def realised_savings(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each resource's cost before and after a fix or retirement with estimated savings."""
    return fixes.compute_realised_savings(cleaned(spark, tables))


def weekend_leak_savings(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate savings per observed weekend from stopping development resources left running."""
    return waste.estimate_weekend_leak_savings(cleaned(spark, tables))


def reservation_utilisation(spark: SparkSession, tables: str) -> DataFrame:
    """Compute monthly reservation utilisation and coverage per company."""
    return waste.compute_reservation_utilisation(cleaned(spark, tables))


def idle_streaks(spark: SparkSession, tables: str) -> DataFrame:
    """Find each resource's streaks of seven or more zero-request days, with their cost."""
    return waste.find_idle_streaks(cleaned(spark, tables))


def signal_label_agreement(spark: SparkSession, tables: str) -> DataFrame:
    """Measure agreement between each rule-based waste signal and the supplied labels."""
    return waste.compute_signal_label_agreement(load_billing_features(spark, tables))


def approx_utilisation_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate percentiles for typical and peak CPU and memory utilisation per instance type."""
    return sketches.approx_utilisation_percentiles(cleaned(spark, tables))
