"""Daily spend series: one per company, and one per company and service."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from billwright.cluster.partitioning import repartition_by_hash
from billwright.functions import exact
from billwright.functions.values import ALL, explode_with_total
from billwright.operators.filters import drop_null_rows
from billwright.schemas import SERIES_KEY

COMPANY_LEVEL = "company"
SERVICE_LEVEL = "service"

HORIZON_DAYS = 90
# Minimum billed dates required to build a service series and to fit any series, respectively.
MIN_SERVICE_POINTS = 30
MIN_FIT_POINTS = 2


def build_company_series(billing: DataFrame) -> DataFrame:
    """Aggregate ``spend`` per company and billed date. Missing dates are not filled."""
    return _add_level(
        _aggregate_company_daily_spend(billing).withColumn("service", lit(ALL))
    )


def build_candidate_series(billing: DataFrame) -> DataFrame:
    """Build company- and service-level series in one pass, with no minimum length.

    A company-level series includes all of that company's rows.
    """
    return _add_level(
        drop_null_rows(billing, "company")
        .withColumn("service", explode_with_total("service"))
        .groupBy("company", "service", "date")
        .agg(exact.exact_sum("cost_usd").alias("spend"))
    )


def build_daily_spend_series(billing: DataFrame) -> DataFrame:
    """Build company- and service-level series in long format, excluding short service series."""
    point_count = count("*").over(Window.partitionBy(*SERIES_KEY))
    series = build_candidate_series(billing).withColumn("n_points", point_count)
    return series.filter(~_is_too_short(col("n_points"))).drop("n_points")


def build_all_histories(billing: DataFrame) -> DataFrame:
    """Build one row per series, with a sorted ``history`` array of (date, spend).

    Short service series are excluded. The array has one entry per date, so its length is
    independent of company size.
    """
    return _collect_history(build_candidate_series(billing), *SERIES_KEY).filter(
        ~_is_too_short(size("history"))
    )


def build_company_histories(billing: DataFrame) -> DataFrame:
    """Build only the company-level rows of :func:`build_all_histories`."""
    return _add_level(
        _collect_history(_aggregate_company_daily_spend(billing), "company").withColumn(
            "service", lit(ALL)
        )
    )


def get_forecast_status(billing: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Return the forecast status and forecast row count for each candidate series."""
    status = (
        when(_is_too_short(col("n_points")), "too_short")
        .when(
            (col("n_points") < MIN_FIT_POINTS) | (col("peak") == float("inf")), "failed"
        )
        .otherwise("fitted")
    )
    row_count = when(col("status") == "fitted", col("n_points") + horizon).otherwise(0)
    return (
        build_candidate_series(billing)
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("n_points"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.max("spend").alias("peak"),
        )
        .withColumn("status", status)
        .withColumn("forecast_rows", row_count)
        .drop("peak")
    )


def _aggregate_company_daily_spend(billing: DataFrame) -> DataFrame:
    grouped = drop_null_rows(billing, "company").groupBy("company", "date")
    return grouped.agg(exact.exact_sum("cost_usd").alias("spend"))


def _collect_history(series: DataFrame, *keys: str) -> DataFrame:
    history = sort_array(collect_list(struct("date", "spend")))
    return (
        repartition_by_hash(series, *keys).groupBy(*keys).agg(history.alias("history"))
    )


def _add_level(series: DataFrame) -> DataFrame:
    level = when(col("service") == ALL, COMPANY_LEVEL).otherwise(SERVICE_LEVEL)
    non_key_columns = [name for name in series.columns if name not in SERIES_KEY]
    return series.withColumn("level", level).select(*SERIES_KEY, *non_key_columns)


def _is_too_short(point_count: Column) -> Column:
    return (col("level") == SERVICE_LEVEL) & (point_count < MIN_SERVICE_POINTS)
