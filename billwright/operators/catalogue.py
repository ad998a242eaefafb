"""Resource catalogue operators: label distribution, surrogate keys and billing reconciliation.

A resource may be listed several times. Every operator first deduplicates the catalogue to one row
per resource, so duplicate listings never inflate counts or fan out joins.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    coalesce,
    col,
    concat_ws,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    get,
    greatest,
    isnull,
    lag,
    lit,
    make_date,
    md5,
    posexplode_outer,
    sequence,
    substring,
    transform,
    when,
)

from billwright.cluster.partitioning import repartition_by_hash
from billwright.functions import exact
from billwright.functions.dates import date_literal
from billwright.functions.ordering import ascending
from billwright.operators.cleaning import normalise_names
from billwright.operators.filters import drop_null_rows
from billwright.operators.lookback import build_month_index
from billwright.operators.skew import add_row_index, get_top_n_per_key

# Surrogate keys are this prefix and the first hex digits of the MD5 of prefix-company-index-salt.
KEY_PREFIX = "res"
KEY_SALT = 42
KEY_DIGITS = 10

Period = tuple[dt.date | None, dt.date | None]


def compute_label_distribution(catalogue: DataFrame) -> DataFrame:
    """Count resources per company and waste label, using each resource's earliest listing.

    Unlabelled resources are left out of the result but count towards the denominator of ``pct``.
    """
    normalised = normalise_names(catalogue, ["company", "waste_label"])
    earliest = get_top_n_per_key(
        normalised, ["resource_id"], ascending(["created_at", "company", "waste_label"])
    )
    counts = drop_null_rows(earliest, "company").groupBy("company", "waste_label")
    counts = counts.agg(count("*").alias("resources"))
    pct = (
        100 * col("resources") / F.sum("resources").over(Window.partitionBy("company"))
    )
    return drop_null_rows(counts.withColumn("pct", pct), "waste_label")


def resource_key(
    company: Column, index: Column, salt: int = KEY_SALT, digits: int = KEY_DIGITS
) -> Column:
    """Build a deterministic surrogate key.

    With ten digits, collisions become likely at around a million resources.
    """
    digest = md5(concat_ws("-", lit(KEY_PREFIX), company, index, lit(salt)))
    return concat_ws("-", lit(KEY_PREFIX), substring(digest, 1, digits))


def generate_resource_keys(
    catalogue: DataFrame, salt: int = KEY_SALT, digits: int = KEY_DIGITS
) -> DataFrame:
    """Index each company's resources by creation date, derive their keys and flag collisions."""
    resources = (
        drop_null_rows(normalise_names(catalogue, ["company"]), "company")
        .groupBy("company", "resource_id")
        .agg(F.min("created_at").alias("created_at"))
    )
    return (
        add_row_index(resources, ["company"], ascending(["created_at", "resource_id"]))
        .select("company", "resource_id", col("row_index").alias("idx"))
        .withColumn(
            "resource_key", resource_key(col("company"), col("idx"), salt, digits)
        )
        .withColumn(
            "is_collision", count("*").over(Window.partitionBy("resource_key")) > 1
        )
    )


def get_billing_period(billing: DataFrame) -> Period:
    """Return the first and last date of cleaned billing, or ``(None, None)`` if it is empty."""
    return tuple(billing.agg(F.min("date"), F.max("date")).first())


def explode_active_days(catalogue: DataFrame, period: Period) -> DataFrame:
    """Return a row for each day of the period on which a resource existed, with its age in days."""
    start, end = map(date_literal, period)
    resources = _get_creation_dates(catalogue).filter(col("created_at") <= end)
    return (
        repartition_by_hash(resources, "resource_id")
        .withColumn("date", explode(_date_sequence(greatest("created_at", start), end)))
        .select("resource_id", "date", datediff("date", "created_at").alias("age_days"))
    )


def find_billing_gaps(billing: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Find unbilled date ranges between each resource's creation and its latest bill.

    Gaps are derived from consecutive billed dates, so no date spine is generated
    and only one row per resource and month is shuffled.
    """
    start = date_literal(get_billing_period(billing)[0])
    resource_window = Window.partitionBy("resource_id").orderBy("last_date")
    billed_days = F.filter(
        expr("sequence(1, 31)"), lambda day: bit_get("day_bits", day) == 1
    )
    billed_dates = transform(billed_days, lambda day: make_date("year", "month", day))
    previous_date = coalesce(get("dates", col("place") - 1), "last_before")
    return (
        build_month_index(billing)
        .withColumns(
            {
                "dates": billed_dates,
                "last_before": lag("last_date").over(resource_window),
            }
        )
        .select("*", posexplode_outer("dates").alias("place", "date"))
        .withColumn("unbilled_from", coalesce(date_add(previous_date, 1), start))
        .filter("unbilled_from < date")
        .join(_get_creation_dates(catalogue), "resource_id")
        .filter("created_at < date")
        .withColumn("gap_start", greatest("unbilled_from", "created_at"))
        .select(
            "resource_id",
            "gap_start",
            date_sub("date", 1).alias("gap_end"),
            datediff("date", "gap_start").alias("missing_days"),
        )
    )


def reconcile_catalogue(billing: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the reconciliation status of every resource in billing or the catalogue."""
    billed = (
        drop_null_rows(billing, "resource_id")
        .groupBy("resource_id")
        .agg(
            F.min("date").alias("first_billed"),
            F.max("date").alias("last_billed"),
            exact.exact_sum("cost_usd").alias("total_cost"),
        )
    )
    listed = _get_creation_dates(catalogue).withColumn("is_listed", lit(True))
    status = (
        when(isnull("is_listed"), "uncatalogued")
        .when(isnull("first_billed"), "never_billed")
        .when(expr("first_billed < created_at"), "billed_before_creation")
        .otherwise("matched")
    )
    return billed.join(listed, "resource_id", "full").select(
        "resource_id",
        status.alias("status"),
        "created_at",
        "first_billed",
        "last_billed",
        coalesce("total_cost", lit(0.0)).alias("total_cost"),
    )


def _get_creation_dates(catalogue: DataFrame) -> DataFrame:
    return catalogue.groupBy("resource_id").agg(F.min("created_at").alias("created_at"))


def _date_sequence(start: Column, end: Column) -> Column:
    return sequence(start, end, expr("INTERVAL 1 DAY"))
