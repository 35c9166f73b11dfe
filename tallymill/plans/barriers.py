"""Optimizer barriers that prevent repeated evaluation of expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated exactly once per row.

    Catalyst pushes a filter below a projection by inlining the projected expression into every
    predicate that uses it, so a parse could run five times per line. Filters on a generator's output
    cannot be pushed below it, and exploding a single-element array is the cheapest generator.
    """
    return df.withColumn(name, explode(array(value)))
