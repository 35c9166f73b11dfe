"""Split DataFrames randomly or into sequential batches."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    explode,
    floor,
    lit,
    pmod,
    size,
    spark_partition_id,
    transform,
    unix_date,
    when,
    xxhash64,
)

from tallymill.operators.copies import (
    chunk_copy_numbers,
    count_duplicates,
    number_duplicates,
)

TRAIN = "train"
VALIDATION = "validation"
DEFAULT_WEIGHTS = {TRAIN: 0.75, VALIDATION: 0.25}
DEFAULT_SEED = 42

_HASH_BUCKETS = 2**40


def random_split(
    df: DataFrame,
    weights: Mapping[str, float] = DEFAULT_WEIGHTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``split`` column, assigning each row independently to one of the names in ``weights``.

    The assignment hashes the seed, the row and its index among its duplicates. Duplicate rows can thus
    land in different splits, while the result is independent of file layout and task retries.
    """
    split = _assign_split(df.columns, col("copy_no"), weights, seed)
    return number_duplicates(df).select(*df.columns, split.alias("split"))


def count_by_split(
    df: DataFrame,
    weights: Mapping[str, float] = DEFAULT_WEIGHTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Count the duplicates ``n`` of each row that ``random_split`` assigns to each ``split``, without exploding them.

    A heavily duplicated row yields several partial counts per split, which must be summed.
    """
    assignments = transform(
        "copy_nos", lambda copy_no: _assign_split(df.columns, copy_no, weights, seed)
    )
    n = size("draws") - size(array_remove("draws", col("split")))
    return (
        chunk_copy_numbers(count_duplicates(df), "n_copies")
        .withColumn("draws", assignments)
        .withColumn("split", explode(array_distinct("draws")))
        .select(*df.columns, "split", n.cast("bigint").alias("n"))
    )


def in_split(name: str) -> Column:
    """Return a predicate matching the rows that ``random_split`` assigned to the named split."""
    return col("split") == name


def split_by_arrival_date(df: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split rows into batches covering equal ranges of the ``arrived`` date, earliest first."""
    day = unix_date("arrived")
    min_day, max_day = df.agg(F.min(day), F.max(day)).first()
    if min_day is None:
        return [df]
    batch_no = floor(
        (coalesce(day, lit(min_day)) - min_day) * n_batches / (max_day - min_day + 1)
    )
    return [df.filter(batch_no == i) for i in range(n_batches)]


def build_file_range_filters(df: DataFrame, n_ranges: int) -> list[Column]:
    """Build filters that split the sorted ``file_name``s into ranges with roughly equal file counts.

    The filters are pushed down to the scan, so a backlog can be processed in batches without rescanning it.
    """
    file_names = (
        df.select("file_name").distinct().repartitionByRange(n_ranges, "file_name")
    )
    bounds = (
        file_names.groupBy(spark_partition_id())
        .agg(F.min("file_name"), F.max("file_name"))
        .take(n_ranges)
    )
    filters = [
        col("file_name").between(first, last) for _, first, last in sorted(bounds)
    ]
    return filters + [lit(False)] * (n_ranges - len(filters))


def _assign_split(
    columns: Sequence[str], copy_no: Column, weights: Mapping[str, float], seed: int
) -> Column:
    total_weight = sum(weights.values())
    if total_weight <= 0 or min(weights.values()) < 0:
        raise ValueError("Weights must not be negative, and one must be positive.")
    hash_fraction = (
        pmod(xxhash64(lit(seed), *columns, copy_no), _HASH_BUCKETS) / _HASH_BUCKETS
    )
    *leading_splits, last_split = weights
    cases, cumulative_weight = [], 0.0
    for name in leading_splits:
        cumulative_weight += weights[name]
        cases.append(when(hash_fraction < cumulative_weight / total_weight, name))
    return coalesce(*cases, lit(last_split))
