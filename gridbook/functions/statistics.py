"""Standard deviation of integers, computed from exact sums.

Rounding in Spark's `stddev_samp` depends on row order, so tied drivers would rank differently between runs. Sums also
allow rows to be retracted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import sqrt, try_divide


def square(value: Column) -> Column:
    """Square an integer, returning a decimal so that sums do not overflow."""
    return (value.cast("bigint") * value).cast("decimal(19)")


def sample_deviation(count: Column, total: Column, sum_of_squares: Column) -> Column:
    """Compute the sample standard deviation: exactly 0 for identical values and null for fewer than two."""
    count = count.cast("decimal(19)")
    total = total.cast("decimal(19)")
    variance_numerator = count * sum_of_squares - total * total
    return sqrt(
        try_divide(
            variance_numerator.cast("double"), (count * (count - 1)).cast("double")
        )
    )
