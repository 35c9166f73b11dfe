"""Arithmetic that stays exact where the plain operators would overflow or lose cents."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, when


def is_finite(*columns: str) -> Column:
    """Whether all columns hold numbers: not null, not NaN (the greatest value) and not infinite."""
    finite = lit(True)
    for column in columns:
        finite &= F.abs(column) < float("inf")
    return finite


def decimal_sum(column: str) -> Column:
    """The exact sum of 64-bit integers, as a decimal that may itself exceed 64 bits."""
    return F.sum(col(column).cast("decimal(38,0)"))


def rounded_mean(total: Column, n: Column) -> Column:
    """A decimal ``total`` divided by ``n``, to the cent with halves away from zero; null for n = 0.

    ``avg`` cuts to six places first, which can push 0.00499999 up to a cent. Integer division
    has no such intermediate step.
    """
    cents = call_function("div", F.abs(total) * 200 + n, n * 2)
    signed = when(total < 0, -cents).otherwise(cents)
    return when(n > 0, (signed.cast("decimal(18,0)") / 100).cast("decimal(7,2)"))
