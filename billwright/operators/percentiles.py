"""Compute exact percentiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lit,
    percentile,
    when,
)

from billwright.cluster.scratch import materialise
from billwright.operators.skew import (
    get_max_group_rows,
    add_skewed_row_index,
    split_skewed_keys,
)


def compute_exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    quantiles: Sequence[float],
    *aggregates: Column,
    interpolate: bool = True,
) -> DataFrame:
    """Compute a percentile array for each column, ``count`` and any extra aggregates per key.

    Nulls are ignored. With ``interpolate``, quantile p lies at 0-based position p * (n - 1) among
    the n sorted values; otherwise it is the value at 1-based rank ceil(p * n).

    Spark's percentile aggregates hold a group's values in one task's memory, so they are used only
    for non-skewed keys. Skewed keys use a distributed sort and select the required ranks.
    """
    non_skewed_rows, skewed_rows = split_skewed_keys(df, keys)
    aggregates = (count("*").alias("count"), *aggregates)
    percentiles = non_skewed_rows.groupBy(*keys).agg(
        *(
            _compute_percentiles_in_memory(column, quantiles, interpolate).alias(column)
            for column in columns
        ),
        *aggregates,
    )
    if skewed_rows is None:
        return percentiles
    skewed_percentiles = _compute_percentiles_by_rank(
        skewed_rows, keys, columns, quantiles, interpolate
    )
    skewed_aggregates = skewed_rows.groupBy(*keys).agg(*aggregates)
    return percentiles.unionByName(
        skewed_aggregates.join(skewed_percentiles, list(keys), "left")
    )


def compute_global_percentiles(
    df: DataFrame, columns: Sequence[str], quantiles: Sequence[float]
) -> DataFrame:
    """Return one row with an array of interpolated percentiles over all rows for each column."""
    if df.count() > get_max_group_rows(df.sparkSession):
        return _compute_percentiles_by_rank(
            materialise(df.select(*columns)), [], columns, quantiles, interpolate=True
        )
    return df.agg(
        *(percentile(column, list(quantiles)).alias(column) for column in columns)
    )


def _compute_percentiles_in_memory(
    column: str, quantiles: Sequence[float], interpolate: bool
) -> Column:
    if interpolate:
        return percentile(column, list(quantiles))
    return array(
        *(
            expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY {column})")
            for p in quantiles
        )
    )


def _compute_percentiles_by_rank(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    quantiles: Sequence[float],
    interpolate: bool,
) -> DataFrame:
    unpivoted = df.unpivot(list(keys), list(columns), "column", "value").filter(
        "value IS NOT NULL"
    )
    position_sql = (
        "level * (key_rows - 1)" if interpolate else "ceil(level * key_rows) - 1"
    )
    bounds = (
        add_skewed_row_index(unpivoted, [*keys, "column"], ["value"])
        .withColumn("level", explode(lit(list(quantiles))))
        .withColumn("place", expr(position_sql))
        .filter("row_index IN (floor(place), ceil(place))")
        .groupBy(*keys, "column", "level", "place")
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
    )
    value = expr(
        "if(low = high, low, (ceil(place) - place) * low + (place - floor(place)) * high)"
    )

    def select_percentile(column: str, quantile: float) -> Column:
        return F.max(
            when((col("column") == column) & (col("level") == quantile), value)
        )

    return bounds.groupBy(*keys).agg(
        *(
            array(*(select_percentile(column, p) for p in quantiles)).alias(column)
            for column in columns
        )
    )
