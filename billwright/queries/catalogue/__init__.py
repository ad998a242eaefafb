"""Queries on the resource catalogue and resource history."""

from pyspark.sql import DataFrame, SparkSession

from billwright.operators import catalogue, history
from billwright.queries.common import cleaned
from billwright.sources.inputs import read_input


def label_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the waste label distribution of each company's catalogued resources."""
    return catalogue.compute_label_distribution(_listed(spark, tables))


def resource_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Generate a deterministic surrogate key for each catalogued resource and flag collisions."""
    return catalogue.generate_resource_keys(_listed(spark, tables))


def active_days(spark: SparkSession, tables: str) -> DataFrame:
    """Return the resource-days in the billing period that are expected to be billed."""
    period = catalogue.get_billing_period(cleaned(spark, tables))
    return catalogue.explode_active_days(_listed(spark, tables), period)


def billing_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Find date ranges in which a catalogued resource is missing expected billing rows."""
    return catalogue.find_billing_gaps(cleaned(spark, tables), _listed(spark, tables))


def catalogue_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile billing with the catalogue to find uncatalogued spend and unbilled resources."""
    return catalogue.reconcile_catalogue(cleaned(spark, tables), _listed(spark, tables))


def resource_history(spark: SparkSession, tables: str) -> DataFrame:
    """Build each resource's version history from changes to its type, tags, reservation or label."""
    return history.build_resource_history(cleaned(spark, tables))


def _listed(spark: SparkSession, tables: str) -> DataFrame:
    return read_input(spark, tables, "resource_catalogue")
