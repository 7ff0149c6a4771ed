"""Strictly typed access to untrusted JSON.

``from_json`` coerces numbers to strings and rejects an entire array if one element has the wrong type.
Variants preserve each value's type, so a mistyped value can become null without affecting the others.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    from_json,
    lit,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import VariantType

from stowline.functions.json_text import Shape, prune_json

# Randomly generated so that input text cannot forge it.
_END_SENTINEL = uuid.uuid4().hex


def with_parsed_document(df: DataFrame, text_column: str, shape: Shape) -> DataFrame:
    """Parse ``text_column`` into a ``document`` column for :func:`document_value`. Duplicate keys keep the last value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped
    in an array with a sentinel, which is only the second element if nothing else follows that value.

    The parser also rejects some valid JSON: very deep nesting, very long numbers, keys or strings, and in most
    sessions duplicate keys. Such text is pruned to ``shape`` and parsed again, so the fields in ``shape`` parse
    the same regardless of the rest of the document.
    """

    def wrap_with_sentinel(json: Column) -> Column:
        return concat(lit("["), json, lit(f',"{_END_SENTINEL}"]'))

    pruned_document = from_json(
        wrap_with_sentinel(expr(prune_json(text_column, shape))),
        VariantType(),
        {"maxStringLen": str(2**31 - 1)},
    )
    return df.withColumn(
        "document",
        coalesce(try_parse_json(wrap_with_sentinel(col(text_column))), pruned_document),
    )


def document_value(document: Column, path: str = "") -> Column:
    """Return the variant at a path such as ``.a.b``, or null if it is missing or the JSON was invalid."""
    is_fully_parsed = try_variant_get(document, "$[1]", "string") == _END_SENTINEL
    return when(is_fully_parsed, try_variant_get(document, f"$[0]{path}", "variant"))


def get_field(value: Column, name: str) -> Column:
    """Return an object's field as a variant, or null if it is missing."""
    return try_variant_get(value, f"$.{name}", "variant")


def elements(value: Column) -> Column:
    """Return an array's elements as variants, or null if the value is not an array."""
    return try_variant_get(value, "$", "array<variant>")


def is_object(value: Column) -> Column:
    """Return whether the value is a JSON object. Only objects cast to a struct, regardless of its field names."""
    return try_variant_get(value, "$", "struct<any_field:variant>").isNotNull()


def get_string_field(value: Column, name: str) -> Column:
    """Return an object's field if it is a JSON string, otherwise null."""
    return _get_typed_field(value, name, "STRING")


def get_integer_field(value: Column, name: str) -> Column:
    """Return an object's field if it is a JSON integer, otherwise null."""
    return _get_typed_field(value, name, "BIGINT")


def _get_typed_field(value: Column, name: str, type_name: str) -> Column:
    has_type = schema_of_variant(get_field(value, name)) == type_name
    return when(has_type, try_variant_get(value, f"$.{name}", type_name))
