"""Realised savings from fixing wasteful resources."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    datediff,
    expr,
    first,
    inline,
    lag,
    last,
    lead,
    unix_date,
    when,
)

from billwright.functions import exact, labels
from billwright.functions.dates import date_literal
from billwright.operators.filters import drop_null_rows, get_latest_date

COMPARISON_WINDOW_DAYS = 30


def compute_realised_savings(
    billing: DataFrame, days: int = COMPARISON_WINDOW_DAYS
) -> DataFrame:
    """Return one row per fix, with the mean daily cost over the ``days`` days before and after it.

    The period after a fix includes the fix date. A resource is ``relabelled`` on the day its label
    changes from a wasteful one to ``normal``. It is ``retired`` the day after its last bill if that
    bill was labelled wasteful and is more than ``days`` days old. Labels follow
    :func:`billwright.operators.history.build_resource_history`, and the company comes from the
    first bill. Rows are aggregated by day first, so a window holds at most one row per date.
    """
    resource_window = Window.partitionBy("resource_id").orderBy("day")
    cumulative_frame = resource_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    frame_bounds = {
        "before": (-days, -1),
        "through": (1 - days, 0),
        "after": (0, days - 1),
    }
    daily_billing = (
        drop_null_rows(billing, "resource_id")
        .groupBy("resource_id", "date")
        .agg(
            F.min("company").alias("company"),
            F.min("waste_label").alias("label"),
            when(count("cost_usd") > 0, exact.exact_sum("cost_usd")).alias("cost"),
        )
        .withColumn("day", unix_date("date"))
        .withColumns(
            {
                "company": first("company").over(cumulative_frame),
                "label": last("label", ignorenulls=True).over(cumulative_frame),
                "is_last": lead("day").over(resource_window).isNull(),
            }
            | {
                name: exact.mean("cost", over=resource_window.rangeBetween(*bounds))
                for name, bounds in frame_bounds.items()
            }
        )
        .withColumn("previous", lag("label").over(resource_window))
    )
    label = col("label")
    waste_labels = list(labels.ACTIONS)
    is_inactive = col("is_last") & (
        datediff(date_literal(get_latest_date(billing)), "date") > days
    )
    fix_template = "struct({} fix_date, '{}' outcome, {} waste_label, {} cost_before, {} cost_after)"
    fixes = array(
        when(
            (label == labels.NORMAL) & col("previous").isin(waste_labels),
            expr(
                fix_template.format("date", "relabelled", "previous", "before", "after")
            ),
        ),
        when(
            is_inactive & label.isin(waste_labels),
            expr(fix_template.format("date + 1", "retired", "label", "through", "0D")),
        ),
    )
    cost_before = col("cost_before")
    days_per_month = labels.DAYS_PER_MONTH
    return daily_billing.select(
        "resource_id", "company", inline(array_compact(fixes))
    ).select(
        "resource_id",
        "fix_date",
        "company",
        "outcome",
        "waste_label",
        cost_before,
        "cost_after",
        (days_per_month * (cost_before - col("cost_after"))).alias("realised_monthly"),
        (cost_before * days_per_month * labels.savings_rate(col("waste_label"))).alias(
            "estimated_monthly"
        ),
    )
