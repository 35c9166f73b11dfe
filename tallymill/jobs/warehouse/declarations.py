"""Warehouse table definitions, including keys and length limits, and readers for their inputs.

Length limits are enforced on load. Key constraints are not enforced; ``checks`` reports violations.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import length

from tallymill.jobs.warehouse.amenities import AMENITIES, validate_amenity_lines
from tallymill.sources import schemas
from tallymill.sources.files import read_checked_csv, read_csv, read_lines
from tallymill.sources.tables import read_table
from tallymill.storage.catalog import TableSpec


@dataclass(frozen=True)
class Declaration:
    """A table's schema, primary key, string length limits and foreign keys."""

    name: str
    columns: str
    key: str
    limits: Mapping[str, int]
    foreign_keys: Mapping[str, str] = field(default_factory=dict)

    @property
    def spec(self) -> TableSpec:
        """The table spec, with length limits applied as ``varchar`` types."""
        schema = self.columns
        for column, limit in self.limits.items():
            schema = schema.replace(f"{column} string", f"{column} varchar({limit})")
        return TableSpec(self.name, schema)

    def too_long(self, column: str) -> Column:
        """Return a predicate that is true when the value, including whitespace, exceeds its length limit."""
        return length(column) > self.limits[column]


TABLE_DEFINITIONS = {
    table_def.name: table_def
    for table_def in (
        Declaration(
            "amenities",
            AMENITIES.columns,
            key="amenid",
            limits={"amenid": 11, "amenity": 256, "amname": 256},
        ),
        Declaration(
            "customers",
            schemas.CUSTOMER_SCHEMA,
            key="custid",
            limits={
                "custid": 11,
                "custname": 256,
                "street": 256,
                "city": 256,
                "province": 2,
                "postalcode": 6,
            },
        ),
        Declaration(
            "paymentmethods",
            schemas.PAYMENT_METHOD_SCHEMA,
            key="pmid",
            limits={
                "pmid": 9,
                "custid": 11,
                "card_number": 20,
                "expdate": 5,
                "mtype": 6,
            },
            foreign_keys={"custid": "customers"},
        ),
        Declaration(
            "purchases",
            schemas.PURCHASE_SCHEMA,
            key="purchid",
            limits={"purchid": 15, "custid": 11, "pmid": 9, "amenid": 11},
            foreign_keys={
                "custid": "customers",
                "pmid": "paymentmethods",
                "amenid": "amenities",
            },
        ),
    )
}

CsvTable = Literal["customers", "paymentmethods", "purchases"]
_CSV_TABLES = get_args(CsvTable)


def read_table_inputs(
    spark: SparkSession, data_dir: str, *amenity_fields: str
) -> dict[str, DataFrame]:
    """Read each table's input from a data folder. Amenities are parsed with ``validate_amenity_lines``."""
    lines = read_table(spark, data_dir, "amenity_lines")
    inputs = {
        name: read_table(spark, data_dir, name).drop("arrived") for name in _CSV_TABLES
    }
    return {"amenities": validate_amenity_lines(lines, *amenity_fields), **inputs}


def read_file_inputs(
    spark: SparkSession,
    source_folder: str,
    checked: bool = False,
    multi_line: bool = True,
) -> dict[str, DataFrame]:
    """Read each table's input from the subfolder of the same name: JSON Lines for amenities, otherwise CSV.

    If ``checked`` is true, CSV records that do not match the schema include a ``reason`` and the raw ``line``.
    """
    lines = read_lines(spark, f"{source_folder}/amenities")
    csv_reader = read_checked_csv if checked else read_csv
    inputs = {
        name: csv_reader(
            spark,
            f"{source_folder}/{name}",
            TABLE_DEFINITIONS[name].columns,
            multi_line,
        )
        for name in _CSV_TABLES
    }
    return {"amenities": validate_amenity_lines(lines), **inputs}
