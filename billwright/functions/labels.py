"""Rules for the input waste labels: wasted spend, recommended actions and estimated savings."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, rint, when

from billwright.functions import exact

NORMAL = "normal"
DEV_ENV_LEAK = "dev_env_leak"

# Fraction of a resource's monthly cost saved by each label's recommended action.
SAVINGS_RATES = {
    "zombie_instance": 0.95,
    "overprovisioned": 0.40,
    "idle_storage": 0.90,
    "reservation_waste": 0.30,
}

# Recommended action for each label.
ACTIONS = {
    "zombie_instance": "terminate",
    "overprovisioned": "right_size",
    "idle_storage": "delete_or_archive",
    "reservation_waste": "resize_reservation",
    DEV_ENV_LEAK: "stop_weekends",
}

KNOWN_LABELS = (NORMAL, *ACTIONS)

DAYS_PER_MONTH = 30
WEEKS_PER_MONTH = 52 / 12
_MIN_TOTAL = 0.01

# SQL expression for a row's cost, or null if labelled normal. Unlabelled spend counts as waste.
WASTED_COST_SQL = f"if(waste_label = '{NORMAL}', NULL, cost_usd)"


def waste_pct(waste: str, total: str) -> Column:
    """Return waste as a percentage of the total (clamped to at least one cent), to 2 decimals."""
    denominator = exact.to_fixed_point(f"greatest({total}, {_MIN_TOTAL}D)")
    return rint(exact.to_fixed_point(waste) * 10_000 / denominator) / 100


def monthly_savings(
    label: Column,
    daily_cost: Column,
    weekend_cost: Column,
    rates: Mapping[str, float] = SAVINGS_RATES,
) -> Column:
    """Estimate the monthly USD savings from a label's recommended action, or 0 if it has none.

    For ``dev_env_leak``, the savings are ``weekend_cost`` times the number of weeks per month.
    """
    rate = savings_rate(label, rates)
    savings = (
        when(rate.isNotNull(), daily_cost * DAYS_PER_MONTH * rate)
        .when(label == DEV_ENV_LEAK, weekend_cost * WEEKS_PER_MONTH)
        .otherwise(0.0)
    )
    return exact.round_half_even(savings, 2)


def savings_rate(label: Column, rates: Mapping[str, float] = SAVINGS_RATES) -> Column:
    """Return the fraction of cost saved for a label, or null if it has no fixed rate."""
    return _map_label(label, rates)


def action(label: Column) -> Column:
    """Return the recommended action for a label, or null if it has none."""
    return _map_label(label, ACTIONS)


def _map_label(label: Column, mapping: Mapping[str, object]) -> Column:
    return coalesce(*(when(label == name, value) for name, value in mapping.items()))
