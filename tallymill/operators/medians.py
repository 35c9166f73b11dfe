"""Exact medians."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    element_at,
    floor,
    shiftright,
    size,
    sort_array,
    when,
)


def array_median(values: Column) -> Column:
    """Return the median of a non-empty array without nulls. Intended for groups known to be small."""
    n = size(values)
    middle = F.slice(sort_array(values), shiftright(n + 1, 1), 2 - n % 2)
    return (element_at(middle, 1) + element_at(middle, -1)).cast("double") / 2


def exact_median(
    histogram: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    count_col: str,
    band_width: float,
) -> DataFrame:
    """Compute each group's ``median`` from a histogram of values (``value_col``) and frequencies (``count_col``).

    Values are binned into bands of ``band_width``. Cumulative counts over the bands locate the median,
    and only the one or two bands containing it are sorted. A task thus processes either one row per
    band or the histogram rows of one band. Null values are ignored; group columns must not be null.
    """
    band_cols = [*group_cols, "band"]
    banded = histogram.filter(col(value_col).isNotNull()).select(
        *group_cols,
        value_col,
        count_col,
        floor(col(value_col) / band_width).alias("band"),
    )
    group_window = Window.partitionBy(*group_cols)
    n = F.sum("in_band").over(group_window)
    band_counts = banded.groupBy(band_cols).agg(F.sum(count_col).alias("in_band"))
    band_offsets = band_counts.select(
        *band_cols,
        "in_band",
        (F.sum("in_band").over(group_window.orderBy("band")) - col("in_band")).alias(
            "before"
        ),
        shiftright(n + 1, 1).alias("lower_middle"),
        shiftright(n + 2, 1).alias("upper_middle"),
    )
    median_bands = band_offsets.filter(
        "before < upper_middle AND before + in_band >= lower_middle"
    )

    cumulative_count = col("before") + F.sum(count_col).over(
        Window.partitionBy(band_cols).orderBy(value_col)
    )
    ranked = banded.join(median_bands, band_cols).withColumn(
        "reached", cumulative_count
    )
    lower, upper = (
        F.min(when(col("reached") >= col(position_col), col(value_col)))
        for position_col in ("lower_middle", "upper_middle")
    )
    return ranked.groupBy(*group_cols).agg(
        ((lower + upper).cast("double") / 2).alias("median")
    )
