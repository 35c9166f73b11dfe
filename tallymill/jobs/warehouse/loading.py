"""Create, bulk-load and tear down the warehouse."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from tallymill.jobs import Report
from tallymill.jobs.warehouse.amenities import amenity_reject_reason, with_reject_reason
from tallymill.jobs.warehouse.declarations import (
    TABLE_DEFINITIONS,
    CsvTable,
    Declaration,
    read_file_inputs,
    read_table_inputs,
)
from tallymill.jobs.warehouse.metro import (
    METRO_PREFIXES,
    METRO_VIEW,
    PREFIXES,
    build_prefix_table,
    create_metro_view,
)
from tallymill.operators.copies import union_all
from tallymill.plans.concurrency import run_concurrently
from tallymill.sources.files import read_checked_csv, read_csv
from tallymill.sources.schemas import FILE_LINE_SCHEMA, POSTAL_PREFIX_SCHEMA
from tallymill.storage.catalog import Namespace, Table, TableSpec


def load_warehouse(
    inputs: Mapping[str, DataFrame], prefixes: DataFrame, namespace: Namespace
) -> DataFrame:
    """Overwrite all tables and return the number of rows read, loaded and rejected per table.

    Rows that violate their table definition are written to ``<table>_rejects`` with a reject reason.
    """
    load_summaries = run_concurrently(
        namespace.spark,
        lambda table_def: _load_table(inputs[table_def.name], table_def, namespace),
        list(TABLE_DEFINITIONS.values()),
    )
    namespace.table(PREFIXES).replace(prefixes)
    create_metro_view(namespace)
    return union_all(load_summaries)


def load_csv(
    namespace: Namespace, folder: str, table: CsvTable, multi_line: bool = True
) -> tuple[Table, Table]:
    """Overwrite a typed table and its rejects table from CSV files, without enforcing string length limits."""
    schema = TABLE_DEFINITIONS[table].columns
    records = read_checked_csv(namespace.spark, folder, schema, multi_line)
    return namespace.load(records, TableSpec(table, schema), f"{schema}, line string")


def drop_warehouse(namespace: Namespace) -> None:
    """Drop the warehouse's view and tables if they exist. Data files are not deleted."""
    namespace.spark.sql(f"DROP VIEW IF EXISTS {namespace.qualify(METRO_VIEW)}")
    for name in (
        PREFIXES.name,
        *TABLE_DEFINITIONS,
        *(f"{name}_rejects" for name in TABLE_DEFINITIONS),
    ):
        namespace.drop_table(name)


def warehouse_load(
    spark: SparkSession, data_dir: str, *, prefixes: Sequence[str] = METRO_PREFIXES
) -> DataFrame:
    """Build the warehouse from its inputs and reconcile each table's row counts.

    Rows loaded plus rows rejected equals rows read. Use ``run_warehouse_load`` to load source files
    into a persistent location and ``run_warehouse_teardown`` to drop the tables.
    """
    namespace = Namespace.scratch(spark, "warehouse")
    return load_warehouse(
        read_table_inputs(spark, data_dir),
        build_prefix_table(spark, prefixes),
        namespace,
    )


def warehouse_reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows a warehouse load would reject, by table and first reject reason."""
    inputs = read_table_inputs(spark, data_dir, *TABLE_DEFINITIONS["amenities"].limits)
    reasons = union_all(
        df.select(
            lit(name).alias("table_name"),
            _reject_reason(df, TABLE_DEFINITIONS[name]).alias("reason"),
        )
        for name, df in inputs.items()
    )
    return (
        reasons.dropna().groupBy("table_name", "reason").agg(count("*").alias("n_rows"))
    )


def run_csv_bulk_load(
    spark: SparkSession,
    input_folder: str,
    table: CsvTable,
    namespace: str,
    *,
    location: str | None = None,
    single_line: bool = False,
) -> Report:
    """Overwrite a typed table from CSV files, rejecting records with an invalid field count or amount.

    With single_line, fields must not contain line breaks, and large files are split across tasks.
    """
    loaded, rejects = load_csv(
        Namespace(spark, namespace, location), input_folder, table, not single_line
    )
    return {"loaded": loaded.read().count(), "rejected": rejects.read().count()}


def run_warehouse_load(
    spark: SparkSession,
    source_folder: str,
    location: str,
    *,
    namespace: str = "warehouse",
    prefixes: Sequence[str] = METRO_PREFIXES,
    prefix_file: str | None = None,
    single_line: bool = False,
) -> Report:
    """Load the amenities, customers, paymentmethods and purchases subfolders into typed tables.

    With single_line, CSV fields must not contain line breaks, and large files are split across tasks.
    """
    metro_prefixes = (
        read_csv(spark, prefix_file, POSTAL_PREFIX_SCHEMA)
        if prefix_file
        else build_prefix_table(spark, prefixes)
    )
    inputs = read_file_inputs(
        spark, source_folder, checked=True, multi_line=not single_line
    )
    load_summary = load_warehouse(
        inputs, metro_prefixes, Namespace(spark, namespace, location)
    )
    return {
        "tables": [row.asDict() for row in load_summary.take(len(TABLE_DEFINITIONS))]
    }


def run_warehouse_teardown(
    spark: SparkSession, location: str, *, namespace: str = "warehouse"
) -> None:
    """Drop the warehouse's tables and view from the catalog. This operation is idempotent."""
    drop_warehouse(Namespace(spark, namespace, location))


def _reject_reason(df: DataFrame, table_def: Declaration) -> Column:
    """Return a row's first reject reason, checking parse errors before length violations."""
    parse_errors = (
        [amenity_reject_reason()]
        if table_def.name == "amenities"
        else {"reason"}.intersection(df.columns)
    )
    length_errors = [
        when(table_def.too_long(column), f"too_long_{column}")
        for column in table_def.limits
    ]
    return coalesce(*parse_errors, *length_errors)


def _load_table(
    df: DataFrame, table_def: Declaration, namespace: Namespace
) -> DataFrame:
    reason = _reject_reason(df, table_def)
    if table_def.name == "amenities":
        validated = with_reject_reason(df, reason)
        reject_schema = FILE_LINE_SCHEMA
    else:
        validated = df.withColumn("reason", reason)
        reject_schema = (
            f"{table_def.columns}, line string"
            if "line" in df.columns
            else table_def.columns
        )
    input_observation = Observation()
    loaded, rejects = namespace.load(
        validated.observe(input_observation, count("*").alias("n")),
        table_def.spec,
        reject_schema,
    )
    load_flags = (
        loaded.read()
        .selectExpr("true AS loaded")
        .union(rejects.read().selectExpr("false"))
    )
    return load_flags.select(
        lit(table_def.name).alias("table_name"),
        lit(input_observation.get["n"]).cast("bigint").alias("rows_read"),
        count_if("loaded").alias("rows_loaded"),
        count_if(~col("loaded")).alias("rows_rejected"),
    )
