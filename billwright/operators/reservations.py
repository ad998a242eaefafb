"""Reserved instance capacity planning."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, count_if, expr

from billwright.functions import exact
from billwright.functions.dates import date_literal
from billwright.operators.filters import drop_null_rows, get_latest_date, recent_window
from billwright.operators.pricing import RESERVED_RATE, join_rates
from billwright.operators.waste import HOURS_PER_DAY

PLANNING_DAYS = 90

# A reservation applies to any resource in the same pool.
POOL_KEY = ("company", "cloud_provider", "region", "instance_type")


def reservation_plan(
    billing: DataFrame,
    instance_rates: DataFrame,
    region_rates: DataFrame,
    days: int = PLANNING_DAYS,
) -> DataFrame:
    """Find each pool's smallest reserved instance count that minimises cost over the last ``days``.

    Reserved instances are billed all day at a discount, and excess demand at list price. Cost is
    convex in the instance count, and lowest where the fraction of days with excess demand equals
    ``RESERVED_RATE``, so only the two integers around that point are compared.
    """
    as_of = get_latest_date(billing)
    is_currently_reserved = col("is_reserved") & (col("date") == date_literal(as_of))
    pools = (
        drop_null_rows(
            recent_window(billing, days - 1, as_of),
            *POOL_KEY,
            "resource_id",
            "usage_hours",
        )
        .groupBy(*POOL_KEY, "date", "resource_id")
        .agg(
            F.max("usage_hours").alias("hours"),
            F.max(is_currently_reserved).alias("is_held"),
        )
        .groupBy(*POOL_KEY, "date")
        .agg(
            exact.exact_sum("hours").alias("demand"), count_if("is_held").alias("held")
        )
        .groupBy(*POOL_KEY)
        .agg(
            exact.exact_sum("demand").alias("demand_hours"),
            F.sum("held").alias("current_reserved"),
            expr(
                "sort_array(collect_list(CAST(demand AS DECIMAL(28, 10))), false) demands"
            ),
        )
    )
    break_even_days = math.floor(days * Fraction(str(RESERVED_RATE)))
    lower_count_sql = (
        f"coalesce(get(demands, {break_even_days}), 0) DIV {HOURS_PER_DAY}"
    )
    charge_sql = f"""aggregate(
        demands,
        CAST(k * {HOURS_PER_DAY * days} * {RESERVED_RATE}BD AS DECIMAL(32, 10)),
        (sum, demand) -> CAST(sum + greatest(demand - k * {HOURS_PER_DAY}, 0) AS DECIMAL(32, 10))
    )"""
    candidates_sql = f"transform(array({lower_count_sql}, {lower_count_sql} + 1), k -> struct({charge_sql} charge, k AS k))"
    recommendations = pools.withColumn("best", array_min(expr(candidates_sql)))
    return join_rates(recommendations, instance_rates, region_rates).selectExpr(
        *POOL_KEY,
        "demand_hours",
        "current_reserved",
        "best.k AS recommended_reserved",
        "price * cost_multiplier AS hourly_rate",
        "price * cost_multiplier * demand_hours AS on_demand_cost",
        "price * cost_multiplier * least(double(best.charge), demand_hours) AS planned_cost",
    )
