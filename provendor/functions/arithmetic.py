"""Sums, means and rounding that match decimal arithmetic at the speed of doubles.

Prices, rates and hours are stored as doubles but represent decimal values. A naive floating-point sum depends on how
the rows are partitioned, and a mean such as 2.675 rounds incorrectly. Spark's decimal type avoids this at several
times the cost. These functions instead scale values to integer millionths, which doubles can sum exactly.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    col,
    greatest,
    least,
    lit,
    rint,
    try_divide,
    when,
)

_MILLION = 1e6

# Larger values have no fractional digits to preserve, and scaling them to millionths could overflow.
_MAX_SPLIT_MAGNITUDE = 1e18

# The relative error that can accumulate over a short chain of double multiplications and divisions.
_RELATIVE_TOLERANCE = 2e-15

# In units of the last retained digit. Without this cap, any fraction of a very large value would be treated as a tie.
_MAX_ROUNDING_TOLERANCE = 1e-3


def exact_sum(value: Column | str) -> Column:
    """Aggregate function: return the sum of ``value``, or null if there are no values.

    Exact for values with up to six decimal places and totals up to 9e9; otherwise as precise as a regular sum.
    """
    millionths, remainder = map(F.sum, split_millionths(value))
    return millionths / _MILLION + remainder


def exact_mean(
    value: Column | str, count: Column | None = None, window: WindowSpec | None = None
) -> Column:
    """Aggregate function: return the mean of the non-null values, or null if there are none.

    Equal means produce identical doubles, so ties are preserved. If ``value`` holds subtotals, pass the aggregate
    that counts the underlying values as ``count``.
    """
    aggs = [
        *map(F.sum, split_millionths(value)),
        F.count(value) if count is None else count,
    ]
    return mean_from_split_sums(
        *(agg if window is None else agg.over(window) for agg in aggs)
    )


def rounded_decimal_mean(value: Column | str, places: int) -> Column:
    """Aggregate function: return the mean rounded half to even in decimal arithmetic, for unbounded values.

    More expensive than rounding an ``exact_mean``. Falls back to a regular mean if any value is 1e16 or more, which
    overflows the decimal type.
    """
    decimal_value = _to_column(value).try_cast("decimal(28, 12)")
    rounded_mean = bround(avg(decimal_value), places).cast("double")
    return when(F.count(decimal_value) == F.count(value), rounded_mean).otherwise(
        avg(value)
    )


def split_millionths(value: Column | str) -> tuple[Column, Column]:
    """Split a value into integer millionths and a remainder, which is 0 for values with up to six decimal places."""
    value = _to_column(value)
    millionths = when(F.abs(value) > _MAX_SPLIT_MAGNITUDE, 0.0).otherwise(
        rint(value * _MILLION)
    )
    return millionths, value - millionths / _MILLION


def mean_from_split_sums(
    millionths: Column | str, remainder: Column | str, count: Column | str
) -> Column:
    """Compute a mean from the sums of the two ``split_millionths`` components; null if ``count`` is 0."""
    return try_divide(millionths, _to_column(count) * _MILLION) + try_divide(
        remainder, count
    )


def round_half_even(value: Column | str, places: int) -> Column:
    """Round a product, quotient or mean to ``places`` decimal places, with ties going to the even digit.

    The value is rounded twice, offset down and up by the floating-point tolerance. The results differ only if it is a
    tie to 15 significant digits; their mean is then exactly the midpoint, which ``rint`` rounds to even.
    """
    scale = 10.0**places
    scaled = _to_column(value) * scale
    tolerance = least(F.abs(scaled) * _RELATIVE_TOLERANCE, lit(_MAX_ROUNDING_TOLERANCE))
    # Adding zero normalizes -0.0 to 0.0.
    return rint((rint(scaled - tolerance) + rint(scaled + tolerance)) / 2) / scale + 0.0


def round_float_error(value: Column) -> Column:
    """Round to nine decimal places to remove floating-point error from a sum or difference of short decimals."""
    return rint(value * 1e9) / 1e9


def zero_if_tiny(value: Column) -> Column:
    """Replace a statistic with 0 if its magnitude is below 1e-9, where it is only floating-point error."""
    return when(F.abs(value) < 1e-9, 0.0).otherwise(value)


def sample_variance(count: Column, total: Column, sum_of_squares: Column) -> Column:
    """Compute the sample variance of integers from their count, sum and sum of squares; null for fewer than two.

    Doubles represent integers exactly, so the result is independent of row order and safe to compare to a threshold.
    """
    count = count.cast("double")
    total = total.cast("double")
    return try_divide(
        greatest(count * sum_of_squares - total * total, lit(0.0)), count * (count - 1)
    )


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if ``denominator`` is zero."""
    return try_divide(_to_column(numerator) * 100.0, denominator)


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clamp ``value`` to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
