"""Aggregates for correlation, linear regression and error metrics.

These use Spark's central moments, which merge across partitions and batches without the catastrophic
cancellation of raw sums of squares. Undefined metrics return null instead of raising an error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    covar_pop,
    hll_sketch_agg,
    lit,
    regr_intercept,
    regr_slope,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

# 2^14 registers: a standard error of 0.8% in at most 16 KB per sketch.
DISTINCT_SKETCH_BITS = 14


def has_multiple_values(value: Column) -> Column:
    """Check whether the group has at least two distinct values."""
    return F.min(value) < F.max(value)


def pearson(x: Column, y: Column) -> Column:
    """Compute the Pearson correlation of non-null pairs; null if either column is constant."""
    r = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(has_multiple_values(x) & has_multiple_values(y), r)


def line_fit(x: Column, y: Column) -> list[Column]:
    """Return the count ``n``, intercept ``alpha`` and slope ``beta`` of a least-squares regression of y on x."""
    return [
        count(lit(1)).alias("n"),
        when(has_multiple_values(x), regr_intercept(y, x)).alias("alpha"),
        when(has_multiple_values(x), regr_slope(y, x)).alias("beta"),
    ]


def mean_squared_error(predicted: Column, actual: Column) -> Column:
    """Compute the mean squared error in double precision."""
    error = predicted.cast("double") - actual.cast("double")
    return avg(error * error)


def rmse(predicted: Column, actual: Column) -> Column:
    """Compute the root mean squared error."""
    return sqrt(mean_squared_error(predicted, actual))


def r_squared(predicted: Column, actual: Column) -> Column:
    """Compute the fraction of the variance in ``actual`` explained by the predictions."""
    unexplained_fraction = try_divide(
        mean_squared_error(predicted, actual), var_pop(actual)
    )
    return when(has_multiple_values(actual), 1 - unexplained_fraction)


def distinct_sketch(value: Column) -> Column:
    """Build a mergeable HyperLogLog sketch of the non-null values.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    return hll_sketch_agg(
        when(value.isNotNull(), xxhash64(value)), DISTINCT_SKETCH_BITS
    )
