"""Rolling cost, utilisation and waste signals for every cleaned billing row.

Rolling windows cover a resource's last 7 or 30 *rows*, so they span more days where dates are
missing and fewer where a date is billed twice.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    expr,
    inline,
    lit,
    min_by,
    struct,
)

from billwright.cluster.partitioning import (
    RANGE_ID_COLUMN,
    repartition_by_key_range,
    sort_with_skew_handling,
)
from billwright.cluster.scratch import materialise
from billwright.functions import exact, signals
from billwright.functions.ordering import ROW_ORDER, ascending, descending
from billwright.operators.cleaning import add_calendar, drop_calendar_columns
from billwright.operators.filters import drop_null_rows
from billwright.operators.skew import (
    get_max_group_rows,
    split_into_overlapping_blocks,
    split_skewed_keys,
    get_top_n_per_key,
)
from billwright.schemas import (
    BILLING_CLEAN,
    BILLING_FEATURES,
    RESOURCE_SIGNALS,
    require_columns,
)

SHORT_FRAME_ROWS = 7
LONG_FRAME_ROWS = 30
LOOKBACK_ROWS = LONG_FRAME_ROWS - 1

RESOURCE_MONTH_KEYS = ["resource_id", "year", "month"]


def build_features(
    billing: DataFrame,
    rows_per_resource: DataFrame | None = None,
    ordered: bool = False,
    row_count: int = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the 15 feature columns to each cleaned row with a resource ID, preserving other columns.

    This takes one shuffle and one sort, even if the result is ``ordered`` by resource and date.
    Skewed resources with too many rows for one task are processed in blocks instead; pass
    ``rows_per_resource`` (``resource_id``, ``count``) to skip the scan that detects them.

    An ordered result recomputes its calendar columns from the date. If ``row_count`` is given, the
    sort uses enough tasks to avoid spilling, and ``rows_per_resource`` also avoids the pass that
    finds the range boundaries. An unordered result is computed in ``num_partitions`` partitions,
    or in as many as Spark chooses if that is not set.
    """
    rows = drop_null_rows(
        require_columns(billing, BILLING_CLEAN, "cleaned billing"), "resource_id"
    )
    unskewed, skewed = split_skewed_keys(rows, ["resource_id"], rows_per_resource)
    sort_keys = [*RESOURCE_MONTH_KEYS, *ascending(["date"])]
    if ordered:
        features = _add_history_features_by_range(
            unskewed, rows_per_resource, row_count
        )
    else:
        features = add_unskewed_history_features(unskewed, num_partitions)
    if skewed is not None:
        features = features.unionByName(
            _add_history_features_by_block(skewed, num_partitions or 0)
        )
        features = (
            sort_with_skew_handling(features, sort_keys, row_count)
            if ordered
            else features
        )
    extra_columns = [name for name in billing.columns if name not in BILLING_FEATURES]
    return add_row_signals(features).select(*BILLING_FEATURES, *extra_columns)


def add_unskewed_history_features(
    billing: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Add the rolling and monthly features to resources that each fit into one task."""
    # Repartition explicitly; the windows' own shuffle would also carry their aggregate inputs.
    if num_partitions:
        return _add_history_features(billing.repartition(num_partitions, "resource_id"))
    return _add_history_features(billing.repartition("resource_id"))


def add_row_signals(billing: DataFrame) -> DataFrame:
    """Add the features that depend only on the current row."""
    cost = col("cost_usd")
    hours = col("usage_hours")
    cpu = col("cpu_utilisation")
    memory = col("memory_utilisation")
    return with_zero_request_flag(billing).withColumns(
        {
            "cost_per_hour": signals.cost_per_hour(cost, hours),
            "idle_ratio": signals.idle_ratio(cpu, hours),
            "util_efficiency": signals.util_efficiency(cpu, memory),
            "weekend_cost": signals.weekend_cost(col("is_weekend"), cost),
            "reservation_gap": signals.reservation_gap(col("is_reserved"), hours),
            "zombie_signal": signals.zombie_signal(hours, cpu),
        }
    )


def with_zero_request_flag(rows: DataFrame) -> DataFrame:
    """Add ``zero_request_flag`` if the column is missing, as it is in older feature stages."""
    if "zero_request_flag" in rows.columns:
        return rows
    return rows.withColumn(
        "zero_request_flag", signals.zero_request_flag(col("get_requests"))
    )


def compute_current_signals(
    billing: DataFrame,
    previous_signals: DataFrame | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Return each resource's latest feature row, with ``rows_seen`` and last 30 rows as ``tail``.

    ``previous_signals`` is an earlier result to update incrementally with ``billing``. The tail is
    the only state the rolling frames need, since a late-arriving row can only evict others from
    it. If ``counts`` (``resource_id``, ``rows_seen``) is given, ``billing`` only needs to contain
    each resource's last 30 new rows.
    """
    rows = drop_null_rows(billing, "resource_id").select(*BILLING_CLEAN)
    if counts is None:
        counts = rows.select("resource_id", lit(1).cast("bigint").alias("rows_seen"))
    if previous_signals is not None:
        rows = rows.unionByName(previous_signals.select(inline("tail")))
        counts = counts.unionByName(previous_signals.select("resource_id", "rows_seen"))
    latest_rows = get_top_n_per_key(
        rows, ["resource_id"], descending(ROW_ORDER), LONG_FRAME_ROWS, "recency"
    )
    total_counts = counts.groupBy("resource_id").agg(
        F.sum("rows_seen").alias("rows_seen")
    )
    # Only the latest row's frames are needed, so plain aggregates over the tail replace the windows.
    in_short_frame = f"recency <= {SHORT_FRAME_ROWS}"
    is_recent_zero_request = expr(in_short_frame) & (
        signals.zero_request_flag(col("get_requests")) == 1
    )
    return (
        latest_rows.groupBy("resource_id")
        .agg(
            min_by(struct(*BILLING_CLEAN), "recency").alias("last"),
            collect_list(struct(*BILLING_CLEAN)).alias("tail"),
            exact.mean(f"if({in_short_frame}, cost_usd, NULL)", 4).alias(
                "rolling_7d_cost"
            ),
            exact.mean("cost_usd", 4).alias("rolling_30d_cost"),
            exact.mean(f"if({in_short_frame}, cpu_utilisation, NULL)", 2).alias(
                "cpu_7d_avg"
            ),
            exact.mean(f"if({in_short_frame}, memory_utilisation, NULL)", 2).alias(
                "mem_7d_avg"
            ),
            count_if(is_recent_zero_request).cast("int").alias("zero_req_7d_sum"),
        )
        .withColumns(
            {name: col("last")[name] for name in BILLING_CLEAN if name != "resource_id"}
        )
        .transform(_add_rolling_signals)
        .transform(add_row_signals)
        .join(total_counts, "resource_id")
        .select(*RESOURCE_SIGNALS, "tail")
    )


def _add_history_features(
    billing: DataFrame, partition_keys: Sequence[str] = ("resource_id",)
) -> DataFrame:
    # Year and month don't change the order, but let the monthly window reuse this sort.
    history_window = Window.partitionBy(*partition_keys).orderBy(
        "year", "month", *ascending(ROW_ORDER)
    )
    monthly_cost = exact.exact_sum(
        "cost_usd", Window.partitionBy(*partition_keys, "year", "month")
    )
    return _add_rolling_features(billing, history_window).withColumn(
        "monthly_cost", monthly_cost
    )


def _add_history_features_by_range(
    billing: DataFrame, counts: DataFrame | None, row_count: int
) -> DataFrame:
    if counts is not None:
        counts = counts.filter(col("count") <= get_max_group_rows(billing.sparkSession))
    partitioned = repartition_by_key_range(
        drop_calendar_columns(billing), "resource_id", row_count, counts
    )
    partition_keys = [
        name for name in ("resource_id", RANGE_ID_COLUMN) if name in partitioned.columns
    ]
    features = _add_history_features(add_calendar(partitioned), partition_keys)
    features = features.sortWithinPartitions(
        *partition_keys, "year", "month", *ascending(["date"])
    )
    # Recompute the calendar columns so that the sort carries only the ones it needs.
    return add_calendar(features).drop(RANGE_ID_COLUMN)


def _add_history_features_by_block(
    billing: DataFrame, min_partitions: int
) -> DataFrame:
    sort_keys = ["resource_id", *ascending(ROW_ORDER)]
    blocks = split_into_overlapping_blocks(
        billing, sort_keys, LOOKBACK_ROWS, at_least=min_partitions
    )
    # Replicate each monthly total per block, so the join key includes the block and avoids skew.
    keys = [*RESOURCE_MONTH_KEYS, "block"]
    month_window = Window.partitionBy(*RESOURCE_MONTH_KEYS)
    partial_sums = (
        blocks.filter("NOT is_overlap")
        .groupBy(*keys)
        .agg(exact.exact_sum("cost_usd").alias("cost"))
    )
    monthly_totals = materialise(
        partial_sums.select(
            *keys, exact.exact_sum("cost", month_window).alias("monthly_cost")
        )
    )
    return (
        _add_rolling_features(
            blocks, Window.partitionBy("block", "resource_id").orderBy("position")
        )
        .filter("NOT is_overlap")
        .join(monthly_totals, keys)
        .drop("position", "block", "is_overlap")
    )


def _add_rolling_features(billing: DataFrame, history_window: WindowSpec) -> DataFrame:
    short_frame = history_window.rowsBetween(1 - SHORT_FRAME_ROWS, Window.currentRow)
    long_frame = history_window.rowsBetween(1 - LONG_FRAME_ROWS, Window.currentRow)
    zero_request_flag = signals.zero_request_flag(col("get_requests"))
    return billing.withColumns(
        {
            "rolling_7d_cost": exact.mean("cost_usd", 4, short_frame),
            "rolling_30d_cost": exact.mean("cost_usd", 4, long_frame),
            "cpu_7d_avg": exact.mean("cpu_utilisation", 2, short_frame),
            "mem_7d_avg": exact.mean("memory_utilisation", 2, short_frame),
            "zero_req_7d_sum": F.sum(zero_request_flag).over(short_frame).cast("int"),
        }
    ).transform(_add_rolling_signals)


def _add_rolling_signals(rolling: DataFrame) -> DataFrame:
    return rolling.withColumns(
        {
            "cost_vs_30d_avg": signals.cost_ratio(
                col("cost_usd"), col("rolling_30d_cost")
            ),
            "overprov_signal": signals.overprov_signal(
                col("cpu_7d_avg"), col("mem_7d_avg"), col("usage_hours")
            ),
        }
    )
