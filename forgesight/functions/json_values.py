"""Strict JSON parsing using Spark's VARIANT type.

`from_json` coerces values and cannot distinguish a missing key from an explicit null. A variant
preserves each value's original type, so payloads can be validated without leaving the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

from forgesight.functions.times import parse_api_time

# JSON number grammar (RFC 8259, section 6).
_NUMBER_PATTERN = r"\A-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?\z"


def parse_value(text: Column, reader: Callable[[Column], Column]) -> Column:
    """Parse `text` as a variant (null unless exactly one JSON value) and apply `reader` to it."""
    return _evaluate_once(_parse_strict(text, "variant"), reader)


def parse_array(text: Column, reader: Callable[[Column], Column]) -> Column:
    """Apply `reader` to each element, or return null unless `text` is exactly one JSON array."""
    return F.transform(_parse_strict(text, "array<variant>"), reader)


def parse_array_with_text(
    text: Column, reader: Callable[[Column, Column], Column]
) -> Column:
    """Like `parse_array`, but `reader` also receives each element as a JSON string.

    Objects are extracted directly from `text`, which is faster than serialising their variants.
    """
    return F.zip_with(
        _parse_strict(text, "array<variant>"),
        F.from_json(text, "array<string>"),
        lambda value, raw: reader(
            value, F.when(is_object(value), raw).otherwise(F.to_json(value))
        ),
    )


def is_object(value: Column) -> Column:
    """Check whether a value is a JSON object. Never returns null."""
    return _get_path(value, "$", "struct<>").isNotNull()


def has_key(value: Column, path: str) -> Column:
    """Check whether a dotted path exists, even if its value is null."""
    return _get_path(value, f"$.{path}").isNotNull()


def extract_text(value: Column, path: str) -> Column:
    """Extract a string as is, or any other type as JSON text. Return null if missing or null."""
    return _get_path(value, f"$.{path}", "string")


def extract_identifier(value: Column, path: str) -> Column:
    """Extract a string as is, or an integer as a decimal string. Return null for other types."""
    variant_type = F.schema_of_variant(_get_path(value, f"$.{path}"))
    text = extract_text(value, path)
    is_large_integer = (
        variant_type.like("DECIMAL(%,0)") & text.try_cast("bigint").isNull()
    )
    return F.when(variant_type.isin("STRING", "BIGINT") | is_large_integer, text)


def extract_number(value: Column, path: str) -> Column:
    """Extract a finite number or numeric string as a double. Return null for anything else."""
    number = F.regexp_extract(extract_text(value, path), _NUMBER_PATTERN, 0).try_cast(
        "double"
    )
    return F.when(F.abs(number) < float("inf"), number)


class JsonType(Enum):
    """Expected type of a non-null JSON field. The enum values appear in error messages."""

    TEXT = "text"
    INT = "a 32-bit integer"
    LONG = "a 64-bit integer"
    NUMBER = "a finite number"
    TIME = "a time"
    OBJECT = "an object"


@dataclass(frozen=True)
class JsonField:
    """Schema of a JSON field, with its output column and optional post-processing function."""

    path: str
    kind: JsonType
    column: str | None = None
    nullable: bool = True
    optional: bool = False
    finish: Callable[[Column], Column] | None = None


def parse_record(value: Column, fields: Sequence[JsonField]) -> Column:
    """Return a struct of `problem` and the parsed columns, valid only when `problem` is null."""

    def validate_record(converted: Column) -> Column:
        typed_values = {field: converted[field.path] for field in fields}
        error = F.coalesce(
            F.when(value.isNull(), "not one complete JSON value"),
            F.when(~is_object(value), "not a JSON object"),
            *[_validate_field(value, field, typed_values[field]) for field in fields],
        )
        columns = [
            typed_values[field].alias(field.column) for field in fields if field.column
        ]
        return F.struct(error.alias("problem"), *columns)

    return _evaluate_once(
        F.struct(*[_convert_field(value, field).alias(field.path) for field in fields]),
        validate_record,
    )


_SQL_TYPES = {
    JsonType.TEXT: "string",
    JsonType.INT: "int",
    JsonType.LONG: "bigint",
    JsonType.OBJECT: "struct<>",
}
# Casting coerces "5" to 5 and 5 to "5", so these types also check the underlying variant type.
_VARIANT_TYPES = {
    JsonType.TEXT: "STRING",
    JsonType.INT: "BIGINT",
    JsonType.LONG: "BIGINT",
}


def _parse_strict(text: Column, sql_type: str) -> Column:
    """Parse exactly one JSON value, rejecting trailing content that Spark's parser would ignore.

    Wrapping the text in a two-element array forces the parser to consume all of it. The second
    element is a sentinel, the text's hash, which the input cannot forge by closing the array early.
    """
    sentinel = F.xxhash64(text)
    return _evaluate_once(
        F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))),
        lambda pair: F.when(
            _get_path(pair, "$[1]", "bigint") == sentinel,
            _get_path(pair, "$[0]", sql_type),
        ),
    )


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating `expr` once. Spark lambdas lack subexpression elimination."""
    return F.transform(F.array(expr), func)[0]


def _get_path(value: Column, path: str, sql_type: str = "variant") -> Column:
    return F.try_variant_get(value, path, sql_type)


def _convert_field(record: Column, field: JsonField) -> Column:
    if field.kind is JsonType.TIME:
        return parse_api_time(extract_text(record, field.path))
    if field.kind is JsonType.NUMBER:
        return extract_number(record, field.path)
    value = _get_path(record, f"$.{field.path}", _SQL_TYPES[field.kind])
    return field.finish(value) if field.finish else value


def _validate_field(record: Column, field: JsonField, typed_value: Column) -> Column:
    value = _get_path(record, f"$.{field.path}")
    is_valid = typed_value.isNotNull()
    if field.kind in _VARIANT_TYPES:
        is_valid &= F.schema_of_variant(value) == _VARIANT_TYPES[field.kind]
    elif field.kind is JsonType.TIME:
        is_valid |= extract_text(record, field.path) == ""
    return (
        F.when(is_valid, None)
        .when(value.isNull(), None if field.optional else f"{field.path} is missing")
        .when(
            F.is_variant_null(value),
            None if field.nullable else f"{field.path} is null",
        )
        .otherwise(f"{field.path} is not {field.kind.value}")
    )
