"""Actionable waste reports: savings, unused reservations, idle streaks and zombie episodes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    desc,
    explode,
    expr,
    inline,
    lag,
    lit,
    size,
    sort_array,
    struct,
    trunc,
    try_divide,
)

from billwright.cluster.scratch import materialise
from billwright.functions import exact, labels, signals
from billwright.functions.dates import date_literal, format_year_month, month_start
from billwright.operators.features import SHORT_FRAME_ROWS
from billwright.operators.filters import drop_null_rows, get_latest_date
from billwright.operators.skew import get_top_n_per_key
from billwright.schemas import RESOURCE_DIMENSIONS

HOURS_PER_DAY = 24

# Each entry is (signal column, trigger value, waste label that the signal should detect).
SIGNAL_LABELS = (
    ("zombie_signal", 1, "zombie_instance"),
    ("overprov_signal", 1, "overprovisioned"),
    ("reservation_gap", 1, "reservation_waste"),
    ("zero_req_7d_sum", SHORT_FRAME_ROWS, "idle_storage"),
)


def recommend_savings(
    savings: DataFrame, top_n: int = 10, max_age_days: int = 30
) -> DataFrame:
    """Return each company's top savings actions from the waste summary or savings estimates.

    Uses each resource's latest row and skips the resource if it is older than ``max_age_days``.
    ``company_savings`` sums all of a company's candidates, including those outside the top N.
    """
    latest_first = [desc("last_seen"), desc("days_active"), *RESOURCE_DIMENSIONS]
    resource_cols = ["resource_id", "service", "team", "waste_label"]
    latest = get_top_n_per_key(savings, ["resource_id"], latest_first)
    latest = materialise(
        latest.select("company", *resource_cols, "last_seen", "est_monthly_savings")
    )
    age_days = datediff(date_literal(get_latest_date(latest, "last_seen")), "last_seen")
    candidates = latest.filter(
        (age_days <= max_age_days) & (col("est_monthly_savings") > 0)
    )
    totals = candidates.groupBy("company")
    totals = totals.agg(exact.exact_sum("est_monthly_savings").alias("company_savings"))
    savings_order = [desc("est_monthly_savings"), "resource_id"]
    return (
        get_top_n_per_key(candidates, ["company"], savings_order, top_n, "savings_rank")
        .join(totals, "company")
        .withColumn("action", labels.action(col("waste_label")))
        .select(
            "company",
            "savings_rank",
            *resource_cols,
            "action",
            "est_monthly_savings",
            "company_savings"
        )
    )


def estimate_weekend_leak_savings(billing: DataFrame) -> DataFrame:
    """Estimate monthly savings from stopping development resources left running at weekends.

    ``monthly_savings`` uses the mean cost per observed weekend. ``whole_history_savings`` uses the
    waste summary's formula, which overstates savings by a factor of the number of weekends.
    """
    leaks = billing.filter(
        col("is_weekend") & (col("waste_label") == labels.DEV_ENV_LEAK)
    )
    cost = col("weekend_cost")
    return (
        drop_null_rows(leaks, "company", "resource_id")
        .groupBy("company", "resource_id")
        .agg(
            count_distinct(trunc("date", "week")).alias("weekends"),
            exact.exact_sum("cost_usd").alias("weekend_cost"),
        )
        .withColumns(
            {
                "whole_history_savings": cost * labels.WEEKS_PER_MONTH,
                "monthly_savings": cost / col("weekends") * labels.WEEKS_PER_MONTH,
            }
        )
    )


def compute_reservation_utilisation(billing: DataFrame) -> DataFrame:
    """Compute reservation utilisation and coverage of total usage hours per company and month."""
    is_reserved = col("is_reserved")
    hours = col("usage_hours")

    def reserved_hours_pct(denominator: Column) -> Column:
        return 100 * try_divide("reserved_hours", denominator)

    return (
        drop_null_rows(billing, "company", "usage_hours")
        .groupBy("company", month_start().alias("billing_month"))
        .agg(
            count_if(is_reserved).alias("reserved_days"),
            F.sum(signals.reservation_gap(is_reserved, hours)).alias("gap_days"),
            exact.exact_sum("if(is_reserved, usage_hours, 0)").alias("reserved_hours"),
            exact.exact_sum("usage_hours").alias("total_hours"),
        )
        .withColumns(
            {
                "billing_month": format_year_month("billing_month"),
                "utilisation_pct": reserved_hours_pct(
                    col("reserved_days") * HOURS_PER_DAY
                ),
                "coverage_pct": reserved_hours_pct(col("total_hours")),
            }
        )
    )


def find_idle_streaks(billing: DataFrame, min_days: int = 7) -> DataFrame:
    """Find each resource's streaks of consecutive zero-request days. Null does not count as zero."""
    # Gaps and islands: date minus row number is constant within a streak, so it identifies it.
    row_number = F.row_number().over(Window.partitionBy("resource_id").orderBy("date"))
    latest_date = billing.agg(F.max("date")).scalar()
    return (
        drop_null_rows(billing, "resource_id")
        .groupBy("resource_id", "date")
        .agg(
            expr("bool_and(get_requests = 0)").alias("is_idle"),
            exact.exact_sum("cost_usd").alias("cost"),
        )
        .filter("is_idle")
        .withColumn("run", date_sub("date", row_number))
        .groupBy("resource_id", "run")
        .agg(
            F.min("date").alias("streak_start"),
            F.max("date").alias("streak_end"),
            count("*").cast("int").alias("idle_days"),
            exact.exact_sum("cost").alias("idle_cost"),
        )
        .filter(col("idle_days") >= min_days)
        .withColumn("is_ongoing", col("streak_end") == latest_date)
        .drop("run")
    )


def filter_zombie_rows(billing: DataFrame) -> DataFrame:
    """Select resource, date and cost from rows matching the zombie rule (batch or streaming)."""
    is_zombie = signals.zombie_signal(col("usage_hours"), col("cpu_utilisation")) == 1
    return drop_null_rows(billing.filter(is_zombie), "resource_id").select(
        "resource_id", "date", "cost_usd"
    )


def zombie_episodes(
    zombie_rows: DataFrame,
    existing_episodes: DataFrame | None = None,
    max_gap_days: int = 3,
) -> DataFrame:
    """Sessionise zombie rows at most ``max_gap_days`` apart into episodes.

    Each episode retains its ``dates``, so a result can be extended later as ``existing_episodes``.
    """
    if existing_episodes is not None:
        # Episodes never shrink or split, so the total cost can be assigned to the first day.
        episode_days = existing_episodes.withColumn("date", explode("dates"))
        cost = expr("if(date = episode_start, zombie_cost, 0) AS cost_usd")
        zombie_rows = zombie_rows.unionByName(
            episode_days.select("resource_id", "date", cost)
        )
    resource_window = Window.partitionBy("resource_id").orderBy("date")
    is_new_episode = datediff("date", lag("date").over(resource_window)) > max_gap_days
    return (
        zombie_rows.groupBy("resource_id", "date")
        .agg(exact.exact_sum("cost_usd").alias("zombie_cost"))
        .withColumn("episode", count_if(is_new_episode).over(resource_window))
        .groupBy("resource_id", "episode")
        .agg(
            sort_array(collect_set("date")).alias("dates"),
            exact.exact_sum("zombie_cost").alias("zombie_cost"),
        )
        .select(
            "resource_id",
            array_min("dates").alias("episode_start"),
            array_max("dates").alias("episode_end"),
            size("dates").cast("bigint").alias("zombie_days"),
            "zombie_cost",
            "dates",
        )
    )


def compute_signal_label_agreement(features: DataFrame) -> DataFrame:
    """Compute the confusion matrix, precision and recall of each waste signal against its label."""
    matrices = []
    for signal, trigger_value, label in SIGNAL_LABELS:
        predicted = col(signal) == trigger_value
        actual = col("waste_label") == label
        matrices.append(
            struct(
                lit(signal).alias("signal"),
                lit(label).alias("waste_label"),
                count_if(predicted & actual).alias("true_positives"),
                count_if(predicted & ~actual).alias("false_positives"),
                count_if(~predicted & actual).alias("false_negatives"),
                count_if(~predicted & ~actual).alias("true_negatives"),
            )
        )
    return (
        drop_null_rows(features, "waste_label")
        .agg(array(*matrices).alias("matrices"))
        .select(inline("matrices"))
        .selectExpr(
            "*",
            "try_divide(true_positives, true_positives + false_positives) AS signal_precision",
            "try_divide(true_positives, true_positives + false_negatives) AS signal_recall",
        )
    )
