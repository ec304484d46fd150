"""Type-preserving JSON parsing.

``from_json`` coerces numbers to strings when the schema declares a string, and stops after the first object. This
module parses into variants instead, which distinguish the string "151" from the number 151.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    get,
    lit,
    octet_length,
    schema_of_variant,
    substring,
    try_parse_json,
    try_to_binary,
    try_validate_utf8,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StringType, StructType

from plumehouse.functions.parsing import parse_number
from plumehouse.functions.values import lookup

JSON_WHITESPACE = " \t\r\n"

# Maps schema_of_variant type name prefixes to JSON types.
_JSON_TYPES = {
    "STR": "string",
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "BOO": "boolean",
    "OBJ": "object",
    "ARR": "array",
    "VOI": "null",
}


def json_type(value: Column) -> Column:
    """Return 'string', 'number', 'boolean', 'object', 'array' or 'null'. A missing value returns SQL null."""
    return lookup(_JSON_TYPES, _type_prefix(value))


def declared_json_type(data_type: DataType) -> str:
    return "string" if isinstance(data_type, StringType) else "number"


def json_string(value: Column, path: str = "$") -> Column:
    """Extract the JSON string at ``path``. Casting through binary makes every other JSON type null."""
    return try_variant_get(value, path, "binary").cast("string")


def json_integer(value: Column) -> Column:
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def json_number(value: Column, path: str = "$", quoted_numbers: bool = False) -> Column:
    """Extract the JSON number at ``path`` as a double. With ``quoted_numbers``, also accept numeric strings."""
    numeric_prefixes = [
        prefix for prefix, name in _JSON_TYPES.items() if name == "number"
    ]
    is_number = _type_prefix(try_variant_get(value, path, "variant")).isin(
        numeric_prefixes
    )
    number = when(is_number, try_variant_get(value, path, "double"))
    return (
        number.otherwise(parse_number(json_string(value, path)))
        if quoted_numbers
        else number
    )


def json_fields(
    document: Column, schema: StructType, quoted_numbers: bool = False
) -> dict[str, Column]:
    """Extract the top-level string and double fields in ``schema``. Missing fields and type mismatches become null."""
    fields = {}
    for field in schema:
        path = f"$.{field.name}"
        is_string = declared_json_type(field.dataType) == "string"
        fields[field.name] = (
            json_string(document, path)
            if is_string
            else json_number(document, path, quoted_numbers)
        )
    return fields


def parse_leading_object(text: Column) -> Column:
    """Parse the JSON object at the start of ``text``, ignoring trailing content. Return null if missing or invalid."""
    return when(_starts_with_object(text), try_parse_json(text))


def parse_strict_object(text: Column) -> Column:
    """Parse ``text`` as exactly one JSON object with optional surrounding whitespace, or return null.

    Spark's parser ignores content after the first value. To detect it, parse the array ``[text, sentinel]``, where
    the sentinel is a hash of the text. It is the second element only if the text contains exactly one value.
    """
    sentinel = xxhash64(text)
    wrapped = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )
    validated = _null_unless(
        wrapped, lambda parsed: try_variant_get(parsed, "$[1]", "bigint") == sentinel
    )
    return when(
        _starts_with_object(text), try_variant_get(validated, "$[0]", "variant")
    )


def base64_text(data: Column) -> Column:
    """Decode padded standard base64 to UTF-8 text, or return null for invalid input.

    Spark's decoder also accepts whitespace and missing padding, so reject these by checking the decoded length.
    """
    padding = data.endswith("=").cast("int") + data.endswith("==").cast("int")
    expected_length = octet_length(data) / 4 * 3 - padding
    text = try_validate_utf8(try_to_binary(data, lit("base64")).cast("string"))
    return _null_unless(text, lambda decoded: octet_length(decoded) == expected_length)


def _null_unless(value: Column, condition: Callable[[Column], Column]) -> Column:
    """Equivalent to ``when(condition(value), value)``, but evaluates ``value`` only once."""
    return get(F.filter(array(value), condition), 0)


def _type_prefix(value: Column) -> Column:
    return substring(schema_of_variant(value), 1, 3)


def _starts_with_object(text: Column) -> Column:
    return text.rlike(rf"^[{JSON_WHITESPACE}]*+\{{")
