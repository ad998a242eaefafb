"""Deterministic ordering of a resource's billing rows.

A resource may be billed several times on one day, and Spark does not preserve file order. Ties on
the date are therefore broken by the remaining columns from left to right, nulls last. Rows that
still tie are exact duplicates, so results are independent of input order.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import asc_nulls_last, desc_nulls_first, expr

from billwright.schemas import BILLING_RAW

ROW_ORDER = tuple(name for name in BILLING_RAW if name != "resource_id")


def ascending(columns: Iterable[str]) -> list[Column]:
    """Return ascending sort keys with nulls last."""
    return [asc_nulls_last(name) for name in columns]


def descending(columns: Iterable[str]) -> list[Column]:
    """Return descending sort keys with nulls first, the exact reverse of :func:`ascending`."""
    return [desc_nulls_first(name) for name in columns]


def first_non_null(column: str) -> Column:
    """Aggregate: return a column's first non-null value, ordered by :data:`ROW_ORDER`."""
    # Structs sort nulls first, hence the IS NULL checks. Later columns can't affect the result.
    preceding_columns = ROW_ORDER[: ROW_ORDER.index(column)]
    sort_key = ", ".join(f"{name} IS NULL, {name}" for name in preceding_columns)
    return expr(
        f"min(if({column} IS NULL, NULL, struct({sort_key}, {column}))).{column}"
    )
