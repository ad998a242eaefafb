"""Spend breakdowns and trends. Every operator takes cleaned billing rows."""

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, unix_date

from billwright.cluster.scratch import materialise
from billwright.functions import exact
from billwright.functions.dates import format_year_month, month_start
from billwright.functions.labels import WASTED_COST_SQL
from billwright.functions.values import (
    ALL,
    UNKNOWN,
    UNTAGGED,
    fill_null,
    explode_with_total,
)
from billwright.operators.filters import drop_null_rows
from billwright.operators.skew import get_top_n_per_key


def build_spend_overview(billing: DataFrame) -> DataFrame:
    """Summarise rows, resources, date range, spend and waste per provider, with an ``ALL`` total."""
    per_resource = billing.groupBy("cloud_provider", "resource_id").agg(
        count("*").alias("row_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        exact.exact_sum("cost_usd").alias("total_spend"),
        exact.exact_sum(WASTED_COST_SQL).alias("waste_spend"),
    )
    return (
        _group_by_provider_with_total(per_resource)
        .agg(
            F.sum("row_count").alias("row_count"),
            count_distinct("resource_id").alias("resources"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            exact.decimal_sum("total_spend").alias("total_spend"),
            exact.decimal_sum("waste_spend").alias("waste_spend"),
        )
        .withColumn("waste_pct", expr("try_divide(100 * waste_spend, total_spend)"))
    )


def compute_provider_totals(billing: DataFrame) -> DataFrame:
    """Compute control totals for each provider's extract, with an ``ALL`` grand total."""
    per_resource = billing.groupBy("cloud_provider", "resource_id", "team").agg(
        count("*").alias("row_count"), exact.exact_sum("cost_usd").alias("cost")
    )
    return (
        _group_by_provider_with_total(per_resource)
        .agg(
            F.sum("row_count").alias("row_count"),
            count_distinct("resource_id").alias("resources"),
            count_distinct("team").alias("teams"),
            exact.decimal_sum("cost").alias("total_cost"),
        )
        .withColumnRenamed("cloud_provider", "extract_name")
    )


def daily_spend(billing: DataFrame) -> DataFrame:
    """Aggregate row count, spend and waste by company, service and date (batch or streaming)."""
    return (
        drop_null_rows(billing, "company")
        .groupBy("company", fill_null("service", UNKNOWN).alias("service"), "date")
        .agg(
            count("*").alias("row_count"),
            exact.exact_sum("cost_usd").alias("spend"),
            exact.exact_sum(WASTED_COST_SQL).alias("waste_spend"),
        )
    )


def build_team_showback(billing: DataFrame) -> DataFrame:
    """Roll up monthly spend and waste by team and environment, with ``ALL`` subtotals and totals."""
    month_keys = ["company", "billing_month"]
    tags = ["team", "environment"]
    per_resource = (
        drop_null_rows(billing, "company")
        .withColumns(
            {"billing_month": month_start()} | {t: fill_null(t, UNTAGGED) for t in tags}
        )
        .groupBy(*month_keys, *tags, "resource_id")
        .agg(
            exact.exact_sum("cost_usd").alias("cost"),
            exact.exact_sum(WASTED_COST_SQL).alias("waste"),
        )
    )
    rollup = materialise(
        per_resource.groupingSets(
            [month_keys + tags, [*month_keys, "team"], month_keys], *month_keys, *tags
        ).agg(
            exact.exact_sum("cost").alias("total_cost"),
            exact.exact_sum("waste").alias("waste_cost"),
            count_distinct("resource_id").alias("resources"),
        )
    )
    totals = rollup.filter("team IS NULL").select(
        *month_keys, col("total_cost").alias("month_cost")
    )
    return rollup.join(totals, month_keys).select(
        "company",
        format_year_month("billing_month").alias("billing_month"),
        *(fill_null(tag, ALL).alias(tag) for tag in tags),
        "total_cost",
        "waste_cost",
        "resources",
        expr("try_divide(100 * total_cost, month_cost)").alias("share_pct"),
    )


def detect_cost_spikes(
    billing: DataFrame,
    ratio: float = 2.0,
    lookback_days: int = 30,
    min_prior_days: int = 7,
) -> DataFrame:
    """Find days on which a resource's cost exceeded ``ratio`` times its trailing mean.

    The mean covers only billed days within the previous ``lookback_days`` calendar days.
    """
    trailing_window = (
        Window.partitionBy("resource_id")
        .orderBy("day")
        .rangeBetween(-lookback_days, -1)
    )
    return (
        drop_null_rows(billing, "resource_id", "cost_usd")
        .groupBy("resource_id", unix_date("date").alias("day"))
        .agg(exact.exact_sum("cost_usd").alias("day_cost"))
        .withColumns(
            {
                "prior_days": count("day_cost").over(trailing_window),
                "prior": exact.exact_sum("day_cost", trailing_window),
            }
        )
        .filter((col("prior_days") >= min_prior_days) & (col("prior") > 0))
        .filter(exact.exceeds_mean("day_cost", ratio, "prior", "prior_days"))
        .selectExpr(
            "resource_id",
            "date_from_unix_date(day) AS date",
            "day_cost",
            "int(prior_days) AS prior_days",
            "prior / prior_days AS prior_avg_cost",
            "day_cost / (prior / prior_days) AS spike_ratio",
        )
    )


def find_monthly_cost_movers(billing: DataFrame, top_n: int = 5) -> DataFrame:
    """Find the resources with the largest month-over-month cost change per company and month.

    New and removed resources cost 0 in the missing month. A company's first month has no movers.
    """
    keys = ["company", "billing_month"]
    # Emit each month's cost twice: for its own month, and as the next month's previous cost.
    stacked_costs = expr(
        "stack(2, month_start, cost, 0D, add_months(month_start, 1), 0D, cost)"
        " AS (billing_month, monthly_cost, previous_cost)"
    )
    changes = (
        drop_null_rows(billing, "company", "resource_id")
        .groupBy("company", "resource_id", month_start().alias("month_start"))
        .agg(exact.exact_sum("cost_usd").alias("cost"))
        .select("company", "resource_id", stacked_costs)
        .groupBy(*keys, "resource_id")
        .agg(
            exact.rounded_sum("monthly_cost").alias("monthly_cost"),
            exact.rounded_sum("previous_cost").alias("previous_cost"),
            exact.rounded_sum("monthly_cost - previous_cost").alias("cost_change"),
        )
    )
    # Unchanged resources rank last and are filtered only at the end. This retains each company's
    # first month and the month after its last, which gives both bounds without another scan.
    order_by = [F.abs("cost_change").desc(), "resource_id"]
    movers = get_top_n_per_key(changes, keys, order_by, top_n, "mover_rank")
    company_window = Window.partitionBy("company")
    month = col("billing_month")
    is_comparable = (month > F.min(month).over(company_window)) & (
        month < F.max(month).over(company_window)
    )
    return (
        movers.withColumn("is_compared", is_comparable)
        .filter("is_compared AND cost_change != 0")
        .withColumn("billing_month", format_year_month(month))
        .select(
            *keys,
            "mover_rank",
            "resource_id",
            "monthly_cost",
            "previous_cost",
            "cost_change",
        )
    )


def _group_by_provider_with_total(per_resource: DataFrame) -> GroupedData:
    # Add a zero-count placeholder so that empty input still produces a total row.
    placeholder = per_resource.sparkSession.sql("SELECT 0L AS row_count")
    df = per_resource.unionByName(placeholder, allowMissingColumns=True)
    df = df.withColumn("cloud_provider", explode_with_total("cloud_provider"))
    return df.groupBy("cloud_provider")
