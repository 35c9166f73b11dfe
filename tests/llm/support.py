"""Helpers for building and inspecting small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally, plus some that need quoting.
CLASHING_COLUMNS = (
    *(
        "row_key",
        "Key",
        "row_no",
        "block",
        "origin",
        "measures",
        "row",
        "spans",
        "shortened",
        "copy",
        "count",
    ),
    *("start", "label", "first_position", "size_", "a.b", "odd `name`"),
)


def frame(spark, rows, ddl="doc_id bigint, text string"):
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_clashing_columns(df):
    """Add each of ``CLASHING_COLUMNS`` as a literal column containing its own name."""
    return df.withColumns({name: lit(name) for name in CLASHING_COLUMNS})


def assert_clashing_columns_intact(df):
    rows = df.toArrow().to_pylist()
    assert rows and all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def collect_by_id(df, key="doc_id"):
    """Collect rows as dictionaries indexed by ``key``, asserting that the key is unique."""
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def read_sample_rows(data_dir, *columns, table="documents"):
    """Read the given columns of a sample table as a list of tuples."""
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def words(seed, n):
    """Generate ``n`` random words. Different seeds are unlikely to produce the same words."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(3, 9)))
        for _ in range(n)
    ]


def generate_text(seed, n):
    return " ".join(words(seed, n))
