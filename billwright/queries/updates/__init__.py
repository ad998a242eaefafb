"""Late-arriving and restated billing updates for stored tables."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from billwright.cluster.scratch import materialise
from billwright.operators import marts
from billwright.operators.cleaning import clean_billing
from billwright.plans import datasets
from billwright.queries.common import cleaned, read_raw_billing, open_warehouse
from billwright.schemas import BILLING_FEATURES
from billwright.sources.inputs import read_input


def _read_billing_updates(spark: SparkSession, tables: str) -> DataFrame:
    return read_input(spark, tables, "billing_updates")
