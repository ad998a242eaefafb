"""Feature vectors summarising each resource's recent behaviour, the input to every anomaly model."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    date_sub,
    datediff,
    explode,
    sequence,
)

from billwright.cluster.scratch import materialise
from billwright.functions import exact
from billwright.functions.dates import month_start
from billwright.functions.ordering import first_non_null
from billwright.operators.features import (
    RESOURCE_MONTH_KEYS,
    add_unskewed_history_features,
    add_row_signals,
    build_features,
)
from billwright.operators.filters import (
    drop_null_rows,
    recent_window,
    build_bitmap_filter,
)
from billwright.operators.lookback import (
    PrepareFn,
    already_clean,
    build_month_index,
    find_required_months,
    compute_recent_features,
)
from billwright.operators.skew import split_skewed_keys
from billwright.schemas import ANOMALY_FEATURES, RESOURCE_DIMENSIONS, RESOURCE_VECTORS

# Lookback from a window's end date. Both bounds are inclusive, so it spans 31 days.
WINDOW_DAYS = 30

# These two features average the daily readings, not the rolling columns of the same name.
_FEATURE_SOURCES = {"cpu_7d_avg": "cpu_utilisation", "mem_7d_avg": "memory_utilisation"}


def resource_vectors(features: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Return one row per resource billed in the window ending on ``as_of`` (default: latest date).

    Each dimension takes the resource's first non-null value in the window.
    """
    return (
        recent_window(features, WINDOW_DAYS, as_of)
        .groupBy("resource_id")
        .agg(
            *_feature_aggregates(),
            exact.mean("cost_usd").alias("avg_daily_cost"),
            *(first_non_null(name).alias(name) for name in RESOURCE_DIMENSIONS),
        )
        .select(*RESOURCE_VECTORS)
    )


def build_current_vectors(
    billing: DataFrame, prepare: PrepareFn = already_clean
) -> DataFrame:
    """Build :func:`resource_vectors` from billing, without shuffling the older history."""
    return resource_vectors(*compute_recent_features(billing, WINDOW_DAYS, prepare))


def build_previous_and_current_vectors(
    billing: DataFrame, prepare: PrepareFn = already_clean
) -> tuple[DataFrame, DataFrame]:
    """Build vectors for the previous and current windows from billing."""
    features, as_of = compute_recent_features(billing, 2 * WINDOW_DAYS + 1, prepare)
    features = materialise(features)
    previous_end = as_of and as_of - dt.timedelta(days=WINDOW_DAYS + 1)
    return resource_vectors(features, previous_end), resource_vectors(features, as_of)


def build_month_end_vectors(billing: DataFrame) -> DataFrame:
    """Build vectors ``as_of`` the latest billed date of each calendar month from cleaned billing.

    Adjacent windows may overlap, in which case a row counts in both.
    """
    months = drop_null_rows(billing, "resource_id").groupBy(month_start())
    window_dates = months.agg(F.max("date").alias("as_of")).select(
        "as_of",
        explode(sequence(date_sub("as_of", WINDOW_DAYS), "as_of")).alias("date"),
    )
    # Safe to broadcast: 31 rows per calendar month, regardless of the number of resources.
    windowed_features = build_features(billing).join(broadcast(window_dates), "date")
    by_window = windowed_features.groupBy("resource_id", "as_of")
    return by_window.agg(count("*").alias("window_rows"), *_feature_aggregates())


def select_latest_history(billing: DataFrame) -> DataFrame:
    """Filter cleaned billing to the months that :func:`build_latest_vectors` needs.

    The result may include a few extra months.
    """
    latest_date = F.max("last_date").over(Window.partitionBy("resource_id"))
    required_months = find_required_months(
        build_month_index(billing), datediff(latest_date, "last_date") <= WINDOW_DAYS
    )
    return drop_null_rows(billing, "resource_id").filter(
        build_bitmap_filter(materialise(required_months), RESOURCE_MONTH_KEYS)
    )


def build_latest_vectors(billing: DataFrame) -> DataFrame:
    """Build each resource's vector for the window ending on its latest date, from cleaned billing."""
    unskewed_df, skewed_df = split_skewed_keys(
        drop_null_rows(billing, "resource_id"), ["resource_id"]
    )
    vectors = (
        add_unskewed_history_features(unskewed_df)
        .transform(_filter_to_resource_window)
        .transform(add_row_signals)
        .groupBy("resource_id", "as_of")
        .agg(count("*").alias("window_rows"), *_feature_aggregates())
    )
    return (
        vectors
        if skewed_df is None
        else vectors.unionByName(_build_latest_skewed_vectors(skewed_df))
    )


def _build_latest_skewed_vectors(billing: DataFrame) -> DataFrame:
    """Pre-aggregate by day before finding the latest date, so that skewed keys stay distributed."""
    sources = {name: _FEATURE_SOURCES.get(name, name) for name in ANOMALY_FEATURES}
    return (
        build_features(billing)
        .groupBy("resource_id", "date")
        .agg(
            count("*").alias("rows"),
            exact.exact_sum("cost_usd").alias("cost"),
            *(
                exact.exact_sum(source).alias(f"{name}_total")
                for name, source in sources.items()
            ),
            *(count(source).alias(f"{name}_count") for name, source in sources.items()),
        )
        .transform(_filter_to_resource_window)
        .groupBy("resource_id", "as_of")
        .agg(
            F.sum("rows").alias("window_rows"),
            *(
                exact.pooled_mean(f"{name}_total", f"{name}_count").alias(name)
                for name in sources
            ),
            exact.exact_sum("cost").alias("total_30d_cost"),
        )
    )


def _filter_to_resource_window(rows: DataFrame) -> DataFrame:
    with_as_of = rows.withColumn(
        "as_of", F.max("date").over(Window.partitionBy("resource_id"))
    )
    return with_as_of.filter(datediff("as_of", "date") <= WINDOW_DAYS)


def _feature_aggregates() -> list[Column]:
    means = [
        exact.mean(_FEATURE_SOURCES.get(name, name)).alias(name)
        for name in ANOMALY_FEATURES
    ]
    return [*means, exact.exact_sum("cost_usd").alias("total_30d_cost")]
