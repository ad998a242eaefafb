"""Deterministic sums, means and rounding that are independent of row order.

Summing doubles in a different order changes the last digit, which is enough to flip a rounding tie
or a budget comparison between runs. ``DECIMAL`` avoids this but is several times slower, especially
in sliding windows. Instead, each value is split into two integers: a fixed-point value in units of
1e-4 (the usual billing precision) and a remainder in millionths of that unit. Integers sum exactly
in doubles, so results match decimal arithmetic for values with up to ten decimal places and totals
up to 9e11. Larger totals lose precision but never overflow, so organisation-wide totals are
computed from subtotals with :func:`decimal_sum`.

Values and amounts are passed as a column name or a SQL expression.
"""

from fractions import Fraction

from pyspark.sql import Column, WindowSpec
from pyspark.sql.functions import coalesce, expr, lit, rint, try_divide

FIXED_POINT_DECIMALS = 4
_FIXED_POINT_SCALE = 10.0**FIXED_POINT_DECIMALS
_REMAINDER_SCALE = 1e6


def round_half_even(value: Column, decimals: int) -> Column:
    """Round a double by scaling it, rounding half to even and scaling back. Never returns -0.0."""
    scale = 10.0**decimals
    return rint(value * scale) / scale + 0.0


def exact_sum(value: str, over: WindowSpec | None = None) -> Column:
    """Aggregate: return the exact sum of the non-null values, or 0 if there are none."""
    return coalesce(_sum_fixed_point(value, over) / _FIXED_POINT_SCALE, lit(0.0))


def decimal_sum(subtotal: str) -> Column:
    """Aggregate: like :func:`exact_sum`, but uses ``DECIMAL`` to be exact at any realistic size."""
    fits_decimal = f"abs({subtotal}) < 1e18"
    in_range_sum = expr(
        f"sum(CAST(if({fits_decimal}, {subtotal}, 0) AS DECIMAL(38, 10)))"
    )
    out_of_range_sum = expr(f"sum(if({fits_decimal}, NULL, {subtotal}))")
    return coalesce(in_range_sum.cast("double"), lit(0.0)) + coalesce(
        out_of_range_sum, lit(0.0)
    )


def partial_sums(value: str) -> Column:
    """Aggregate: return partial sums for :func:`rounded_sum` or :func:`mean` to merge exactly."""
    scaled, remainder = _split(value)
    return expr(
        f"struct(sum({scaled}) whole, sum({remainder}) remainder, count({value}) count)"
    )


def rounded_sum(
    value: str, decimals: int = FIXED_POINT_DECIMALS, merge: bool = False
) -> Column:
    """Aggregate: return the exact sum rounded half to even, or 0 if there are no values."""
    scaled_sum = _sum_fixed_point(value, merge=merge)
    return coalesce(_round_fixed_point(scaled_sum, lit(1), decimals), lit(0.0))


def mean(
    value: str,
    decimals: int | None = None,
    over: WindowSpec | None = None,
    merge: bool = False,
) -> Column:
    """Aggregate: return the exact mean of the non-null values, optionally rounded half to even."""
    scaled_sum = _sum_fixed_point(value, over, merge)
    count = _aggregate(f"sum(({value}).count)" if merge else f"count({value})", over)
    if decimals is None:
        return try_divide(scaled_sum, count * _FIXED_POINT_SCALE)
    return _round_fixed_point(scaled_sum, count, decimals)


def pooled_mean(subtotal: str, count: str) -> Column:
    """Aggregate: return the exact mean from pre-aggregated subtotals and counts."""
    return try_divide(
        _sum_fixed_point(subtotal), expr(f"sum({count})") * _FIXED_POINT_SCALE
    )


def to_fixed_point(amount: str) -> Column:
    """Convert an amount to fixed-point units of 1e-4 for exact subtraction and comparison."""
    scaled, remainder = _split(amount)
    return expr(f"{scaled} + {remainder} / {_REMAINDER_SCALE}D")


def round_amount(amount: str, decimals: int, divisor: int = 1) -> Column:
    """Round ``amount / divisor`` half to even, matching decimal arithmetic."""
    return _round_fixed_point(to_fixed_point(amount), lit(divisor), decimals)


def exceeds_mean(amount: str, ratio: float, total: str, count: str | int) -> Column:
    """Check whether ``amount > ratio * total / count``, cross-multiplying to avoid division."""
    exact_ratio = Fraction(str(ratio))
    scaled_count = expr(f"({count}) * {exact_ratio.denominator}L")
    return (
        to_fixed_point(amount) * scaled_count
        > to_fixed_point(total) * exact_ratio.numerator
    )


def _split(value: str) -> tuple[str, str]:
    scaled = f"rint(({value}) * {_FIXED_POINT_SCALE}D)"
    remainder = f"(({value}) - {scaled} / {_FIXED_POINT_SCALE}D)"
    return (
        scaled,
        f"nanvl(rint({remainder} * {_FIXED_POINT_SCALE * _REMAINDER_SCALE}D), 0D)",
    )


def _aggregate(sql: str, over: WindowSpec | None) -> Column:
    return expr(sql) if over is None else expr(sql).over(over)


def _sum_fixed_point(
    value: str, over: WindowSpec | None = None, merge: bool = False
) -> Column:
    parts = (f"({value}).whole", f"({value}).remainder") if merge else _split(value)
    scaled, remainder = (_aggregate(f"sum({part})", over) for part in parts)
    return scaled + remainder / _REMAINDER_SCALE


def _round_fixed_point(amount: Column, divisor: Column, decimals: int) -> Column:
    # Divide only once, so that a true tie reaches rint with a fractional part of exactly 0.5.
    quotient = try_divide(amount, divisor * 10.0 ** (FIXED_POINT_DECIMALS - decimals))
    return rint(quotient) / 10.0**decimals + 0.0
