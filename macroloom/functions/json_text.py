"""Strict JSON parsing and variant helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    is_variant_null,
    lit,
    schema_of_variant,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from macroloom.functions.core import bind_once, lookup

STRING = "string"
INTEGER = "integer"
BOOLEAN = "boolean"
STRING_LIST = "list of strings"
OTHER = "other"

# Maps Spark variant types to JSON types. Spark parses 2.0 as a low-precision decimal and only
# integers beyond 64 bits as high-precision decimals; an all-null array is ARRAY<VOID>.
_JSON_TYPES = {
    "STRING": STRING,
    "BIGINT": INTEGER,
    "BOOLEAN": BOOLEAN,
    "ARRAY<STRING>": STRING_LIST,
    "ARRAY<VOID>": STRING_LIST,
}
_LONG_INTEGER = r"\ADECIMAL\((19|[23]\d),0\)"

# Spark's default parser options accept non-standard JSON.
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def variant_to_map(variant: Column) -> Column:
    """Cast a variant to ``map<string,variant>``, returning null if it is not an object."""
    return variant.try_cast("map<string,variant>")


def variant_to_array(variant: Column) -> Column:
    """Cast a variant to ``array<variant>``, returning null if it is not an array."""
    return variant.try_cast("array<variant>")


def field(variant: Column, path: str) -> Column:
    """Extract a nested field from a variant, treating JSON null as missing."""
    field_value = try_variant_get(variant, f"$.{path}", "variant")
    return when(~is_variant_null(field_value), field_value)


def parse_json(text: Column, schema: str) -> Column:
    """Parse JSON text with the given schema. Fields with a mismatched type become null."""
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one complete JSON object."""
    elements = parse_json(_wrap_with_sentinel(text), "array<string>")
    return F.slice(elements, 2, 2).eqNullSafe(array(_end_sentinel(text)))


def to_json_object(text: Column) -> Column:
    """Parse the text as a variant, or return null unless it is exactly one complete JSON object."""

    def extract_single_object(elements: Column) -> Column:
        trailing = transform(
            F.slice(elements, 2, 2), lambda element: element.try_cast("string")
        )
        return when(trailing.eqNullSafe(array(_end_sentinel(text))), elements[0])

    return bind_once(
        variant_to_array(try_parse_json(_wrap_with_sentinel(text))),
        extract_single_object,
    )


def _wrap_with_sentinel(text: Column) -> Column:
    """Wrap text that starts with ``{`` in a JSON array, followed by a sentinel element.

    Spark's parsers stop after the first value and ignore trailing content. Inside an array,
    trailing content causes a parse error, adds a third element, or closes the array before the
    sentinel, all of which can be detected.
    """
    wrapped = concat(lit("["), text, lit(","), _end_sentinel(text), lit("]"))
    return when(text.rlike(r"\A\s*\{"), wrapped)


def _end_sentinel(text: Column) -> Column:
    """Return the text's own hash, used as a sentinel that the input cannot spoof."""
    return xxhash64(text).cast("string")


def json_type(variant: Column) -> Column:
    """Return the JSON type of a variant as one of this module's type constants."""
    spark_type = schema_of_variant(variant)
    return coalesce(
        lookup(_JSON_TYPES, spark_type),
        when(spark_type.rlike(_LONG_INTEGER), INTEGER).otherwise(OTHER),
    )
