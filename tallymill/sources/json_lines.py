"""Strict reading of lines that should each hold exactly one JSON object.

Left alone, ``from_json`` accepts text after the object, single quotes and the readable half of a
cut-off line. So each line is parsed inside an envelope, as the first of two array elements: anything
other than one complete object keeps the second, the seal, from its place. The array and the seal have a
random name, so no line can imitate them.
"""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, schema_of_variant, when

from tallymill.plans.quoting import quote_literal

_SENTINEL_KEY = f"k{secrets.token_hex(8)}"
_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'problem')"


def json_record_sql(fields: str) -> str:
    """A SQL generator that yields one record per ``line``, which is null if the line holds no object.

    A value of the wrong type is reported like a syntax error, but should only make its own field
    null. The few lines with a problem are therefore parsed again without types to tell which.
    """
    return f"""
        explode(transform(array({_envelope_sql(fields)}), envelope ->
            CASE WHEN size(envelope.{_SENTINEL_KEY}) = 2 AND get(envelope.{_SENTINEL_KEY}, 1).{_SENTINEL_KEY}
                  AND (envelope.problem IS NULL OR {_envelope_sql("unused string")}.problem IS NULL)
                 THEN envelope.{_SENTINEL_KEY}[0] END))"""


def with_json_record(lines: DataFrame, fields: str) -> DataFrame:
    """Add ``record``: the declared ``fields`` of the line's object, or null if it holds none.

    A missing key or a value of another type gives a null field, except that ``string`` fields
    take any value as its JSON text. Undeclared keys are skipped without being decoded.
    """
    return lines.withColumn("record", expr(json_record_sql(fields)))


def json_string(value: Column) -> Column:
    """The text of a field declared as ``variant``; null unless it is a JSON string."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def _envelope_sql(fields: str) -> str:
    schema = f"{_SENTINEL_KEY} array<struct<{fields}, {_SENTINEL_KEY} boolean>>, problem string"
    wrapped = (
        f"""concat('{{"{_SENTINEL_KEY}":[', line, ',{{"{_SENTINEL_KEY}":true}}]}}')"""
    )
    return f"from_json({wrapped}, {quote_literal(schema)}, {_STRICT_JSON_OPTIONS})"
