"""Parse and load amenities (places of business) from JSON Lines with free-form tags."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    map_values,
    size,
    when,
)

from tallymill.functions.times import parse_utc
from tallymill.jobs import Report
from tallymill.plans.quoting import quote_name
from tallymill.sinks.files import write_lines
from tallymill.sources.files import read_lines
from tallymill.sources.json_lines import json_record_sql, with_json_record
from tallymill.sources.schemas import FILE_LINE_SCHEMA
from tallymill.sources.tables import read_table
from tallymill.storage.catalog import Namespace, Table, TableSpec
from tallymill.storage.folders import exists, new_scratch_path

AMENITIES = TableSpec(
    "amenities",
    "amenid string, lat double, lon double, ts timestamp, amenity string, amname string, "
    "tags map<string, string>",
)
DECLARED_TAGS = ("cuisine", "brand", "opening_hours", "takeaway", "wheelchair")

_JSON_TYPES = {
    "amenid": "string",
    "lat": "double",
    "lon": "double",
    "ts": "string",
    "amenity": "string",
    "amname": "string",
    "tags": "map<string, string>",
}
_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_RAW_LINES = TableSpec(
    "amenity_lines",
    "line string",
    format="text",
    options={"recursiveFileLookup": "true", "lineSep": "\n"},
)


def validate_amenity_lines(lines: DataFrame, *fields: str) -> DataFrame:
    """Parse each line as JSON, adding an ``is_record`` flag and the requested ``fields`` (all by default)."""
    fields = fields or tuple(_JSON_TYPES)
    parsed = with_json_record(
        lines, ", ".join(f"{name} {_JSON_TYPES[name]}" for name in fields)
    )
    record = col("record")
    converted = {
        "ts": parse_utc(record["ts"], _TIME_FORMAT),
        "tags": _deduplicate_map_keys(record["tags"]),
    }
    values = [converted.get(name, record[name]).alias(name) for name in fields]
    return parsed.select(*lines.columns, record.isNotNull().alias("is_record"), *values)


def parse_amenities(lines: DataFrame, *fields: str) -> DataFrame:
    """Return the lines that contain a single JSON object, with its ``fields`` as columns."""
    return validate_amenity_lines(lines, *fields).filter("is_record").drop("is_record")


def amenity_reject_reason() -> Column:
    """Return the reject reason for a row from ``validate_amenity_lines``, or null if it is valid."""
    return (
        when(~col("is_record"), "malformed")
        .when(col("amenid").isNull(), "missing_amenid")
        .when(col("amenity").isNull(), "missing_amenity")
    )


def with_reject_reason(validated: DataFrame, reason: Column) -> DataFrame:
    """Add ``reason``, keeping the raw line and file name only for rejected rows."""
    raw_columns = {
        name: when(col("reason").isNotNull(), col(name))
        for name in ("file_name", "line")
    }
    return validated.withColumn("reason", reason).withColumns(raw_columns)


def load_amenities(lines: DataFrame, namespace: Namespace) -> tuple[Table, Table]:
    """Overwrite the amenities table and its rejects table. ``tags['x']`` is null for a missing tag."""
    rows = with_reject_reason(validate_amenity_lines(lines), amenity_reject_reason())
    return namespace.load(rows, AMENITIES, f"{FILE_LINE_SCHEMA}, is_record boolean")


def register_external_amenities(
    namespace: Namespace, folder: str, tags: Sequence[str]
) -> DataFrame:
    """Register JSON files for querying in place as ``amenities``, with ``tags`` as a struct.

    The files back an external text table, and ``amenities`` is a view that parses it. Spark's
    native JSON tables would count truncated lines whenever a query reads none of their fields.
    """
    if not exists(namespace.spark, folder):
        raise FileNotFoundError(f"There is no folder {folder}.")
    raw_table = namespace.table_over(_RAW_LINES, folder)
    tag_fields = ", ".join(f"{quote_name(tag)} string" for tag in tags)
    field_types = {**_JSON_TYPES, "tags": f"struct<{tag_fields}>"}
    schema = ", ".join(f"{name} {json_type}" for name, json_type in field_types.items())
    return namespace.publish_view(
        "amenities",
        f"""
        SELECT record.amenid, record.lat, record.lon,
               try_to_timestamp(record.ts || ' Z', '{_TIME_FORMAT} X') AS ts,
               record.amenity, record.amname, record.tags
        FROM {raw_table.name} LATERAL VIEW {json_record_sql(schema)} AS record
        WHERE record IS NOT NULL""",
    )


def profile_tags(amenities: DataFrame) -> DataFrame:
    """Count the records, non-null values and distinct values for each ``tag``."""
    return (
        amenities.select(explode("tags").alias("tag", "value"))
        .groupBy("tag")
        .agg(
            count("*").alias("n_records"),
            count("value").alias("n_filled"),
            count_distinct("value").alias("n_values"),
        )
    )


def amenities_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load amenities into a table with typed columns and a map of all tags.

    Returns the loaded rows with their non-null tag count and cuisine. Use ``run_amenities_load`` to load
    files and report reject counts.
    """
    lines = read_table(spark, data_dir, "amenity_lines")
    amenities, _ = load_amenities(lines, Namespace.scratch(spark, "places"))
    n_tags = coalesce(array_size(array_compact(map_values("tags"))), lit(0))
    summary_columns = {"n_tags": n_tags, "cuisine": col("tags")["cuisine"]}
    return amenities.read().withColumns(summary_columns).drop("tags")


def amenities_external_table(
    spark: SparkSession, data_dir: str, *, tags: Sequence[str] = DECLARED_TAGS
) -> DataFrame:
    """Query amenities directly from JSON files, with the selected ``tags`` as columns.

    The lines are first exported to a folder. Use ``run_amenities_external_table`` to register an
    existing folder.
    """
    folder = new_scratch_path(spark, "amenity-files")
    write_lines(read_table(spark, data_dir, "amenity_lines"), folder)
    amenities = register_external_amenities(
        Namespace.scratch(spark, "external"), folder, tags
    )
    return amenities.select("amenid", "amenity", "amname", "tags.*")


def amenity_tag_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile tag usage to help decide which tags to promote to columns."""
    return profile_tags(
        parse_amenities(read_table(spark, data_dir, "amenity_lines"), "tags")
    )


def run_amenities_load(
    spark: SparkSession,
    input_folder: str,
    namespace: str,
    *,
    location: str | None = None,
) -> Report:
    """Load plain or gzipped JSON Lines files into the amenities and amenities_rejects tables."""
    lines = read_lines(spark, input_folder)
    amenities, rejects = load_amenities(lines, Namespace(spark, namespace, location))
    reject_counts = rejects.read().agg(
        count_if(~col("is_record")).alias("skipped_lines"),
        count_if("is_record").alias("rejected_records"),
    )
    return {"loaded": amenities.read().count(), **reject_counts.first().asDict()}


def run_amenities_external_table(
    spark: SparkSession,
    input_folder: str,
    namespace: str,
    *,
    location: str | None = None,
    tags: Sequence[str] = DECLARED_TAGS,
) -> None:
    """Register a folder of JSON Lines files as the amenities view without copying the data."""
    register_external_amenities(
        Namespace(spark, namespace, location), input_folder, tags
    )


def _deduplicate_map_keys(tags: Column) -> Column:
    """Keep the last value for each duplicate map key, consistent with how other duplicate JSON fields are parsed."""
    keys = map_keys(tags)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~array_contains(F.slice(keys, index + 2, size(keys)), entry["key"])

    has_duplicates = size(array_distinct(keys)) < size(keys)
    return when(
        has_duplicates,
        map_from_entries(F.filter(map_entries(tags), is_last_occurrence)),
    ).otherwise(tags)
