"""Row-level utilisation and waste metrics.

Null inputs fail every condition and propagate through arithmetic. Percentages range from 0 to 100.
"""

from pyspark.sql import Column
from pyspark.sql.functions import try_divide, when

from billwright.functions.exact import round_half_even
from billwright.functions.values import clip, to_flag

# Waste rule thresholds, in percent or hours per day.
OVERPROVISIONED_CPU_THRESHOLD = 30
OVERPROVISIONED_MEMORY_THRESHOLD = 40
RESERVATION_GAP_HOURS_THRESHOLD = 10
ZOMBIE_MIN_HOURS = 22
ZOMBIE_CPU_THRESHOLD = 5

# Composite waste score weights, and the minimum daily hours for a resource to count as always on.
IDLE_WEIGHT = 0.4
OVERSIZE_WEIGHT = 0.35
ALWAYS_ON_WEIGHT = 0.25
ALWAYS_ON_MIN_HOURS = 20

_MIN_UTILISATION = 0.1


def cost_per_hour(cost: Column, hours: Column) -> Column:
    """Return the cost per running hour, or 0 if the resource didn't run."""
    return when(hours > 0, round_half_even(try_divide(cost, hours), 6)).otherwise(0.0)


def cost_ratio(cost: Column, baseline_cost: Column) -> Column:
    """Return the ratio of cost to baseline cost, or 1 if there is no positive baseline."""
    return when(
        baseline_cost > 0, round_half_even(try_divide(cost, baseline_cost), 4)
    ).otherwise(1.0)


def idle_ratio(cpu: Column, hours: Column) -> Column:
    """Return the unused fraction of CPU, or 0 if the resource didn't run."""
    return when(hours > 0, round_half_even(_unused_fraction(cpu), 4)).otherwise(0.0)


def util_efficiency(cpu: Column, memory: Column) -> Column:
    """Return the harmonic mean of CPU and memory utilisation, which is low if either is low."""
    cpu = clip(cpu, _MIN_UTILISATION)
    memory = clip(memory, _MIN_UTILISATION)
    return round_half_even(2 * cpu * memory / (cpu + memory), 2)


def weekend_cost(is_weekend: Column, cost: Column) -> Column:
    """Return the cost on Saturdays and Sundays, or 0 on weekdays."""
    return when(is_weekend, round_half_even(cost, 4)).otherwise(0.0)


def is_underutilised(cpu: Column, memory: Column) -> Column:
    """Check whether CPU and memory utilisation are both below the overprovisioning thresholds."""
    return (cpu < OVERPROVISIONED_CPU_THRESHOLD) & (
        memory < OVERPROVISIONED_MEMORY_THRESHOLD
    )


def overprov_signal(cpu: Column, memory: Column, hours: Column) -> Column:
    """Return 1 if a running resource is overprovisioned, else 0."""
    return to_flag(is_underutilised(cpu, memory) & (hours > 0))


def reservation_gap(is_reserved: Column, hours: Column) -> Column:
    """Return 1 if reserved capacity was unused for most of the day, else 0."""
    return to_flag(is_reserved & (hours < RESERVATION_GAP_HOURS_THRESHOLD))


def zombie_signal(
    hours: Column, cpu: Column, min_hours: float = ZOMBIE_MIN_HOURS
) -> Column:
    """Return 1 if a resource ran for at least ``min_hours`` with a nearly idle CPU, else 0."""
    return to_flag((hours >= min_hours) & (cpu < ZOMBIE_CPU_THRESHOLD))


def zero_request_flag(requests: Column) -> Column:
    """Return 1 if the request count is zero, or 0 if it is non-zero or null."""
    return to_flag(requests == 0)


def waste_score(cpu: Column, memory: Column, hours: Column) -> Column:
    """Compute a waste score from 0 (busy) to 1 (always on and idle) for feeds that lack one."""
    score = (
        IDLE_WEIGHT * _unused_fraction(cpu)
        + OVERSIZE_WEIGHT * (_unused_fraction(cpu) * _unused_fraction(memory))
        + ALWAYS_ON_WEIGHT * zombie_signal(hours, cpu, ALWAYS_ON_MIN_HOURS)
    )
    return round_half_even(clip(score, 0.0, 1.0), 4)


def _unused_fraction(percent: Column) -> Column:
    return 1 - clip(percent, 0.0, 100.0) / 100
