"""Column helpers shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL: Spark orders NaN above every number and ``NaN > 0``
    is true, so a NaN left in a rate would win an allocation."""
    c = col_of(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def positive_or_null(c) -> Column:
    """The value if it is a positive number, else NULL (NaN, zero, negative)."""
    c = col_of(c)
    return F.when(F.isnan(c) | (c <= 0), F.lit(None).cast("double")).otherwise(c)


def is_missing(c) -> Column:
    """True for NULL and NaN."""
    c = col_of(c)
    return c.isNull() | F.isnan(c)


def ratio_change(numerator, denominator) -> Column:
    """``numerator / denominator - 1``; NULL if either is NULL or the divisor is 0."""
    return F.try_divide(col_of(numerator), col_of(denominator)) - F.lit(1.0)


def guarded_rolling(agg, value, window: Window, size: int) -> Column:
    """Aggregate over a row frame of ``size`` rows, NULL unless all are non-NULL.

    Spark alone would emit values from partial frames (the first rows of a
    partition, or frames with gaps); the count guard makes a rolling statistic
    need a full window, as pandas' ``rolling(size)`` does.
    """
    frame = window.rowsBetween(-(size - 1), 0)
    value = col_of(value)
    return F.when(F.count(value).over(frame) == size, agg(value).over(frame))


def rolling_stddev(value, window: Window, size: int) -> Column:
    """Sample standard deviation over the last ``size`` rows, full windows only."""
    return guarded_rolling(F.stddev_samp, value, window, size)


def rolling_mean(value, window: Window, size: int) -> Column:
    """Mean over the last ``size`` rows, full windows only."""
    return guarded_rolling(F.avg, value, window, size)


def running_product(value, window: Window) -> Column:
    """Product of ``value`` over the partition's rows up to the current one."""
    return F.product(col_of(value)).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow))


def reasons(*checks: tuple[str, Column]) -> Column:
    """Comma-joined names of the checks that hold, in the given order; '' if none."""
    return F.concat_ws(",", *[F.when(cond, F.lit(name)) for name, cond in checks])
