"""Serialize nested values as Python-style strings for CSV exports. Embedded quotes are not escaped."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    concat_ws,
    length,
    lit,
    map_entries,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    MapType,
    StringType,
    StructType,
)

from assaylake.functions.text import blank_to_null, fill_null


def render_nested(value: Column, data_type: DataType) -> Column:
    """Render an array as ``['B', 'A']`` and a map or struct as ``{'b': 0.5, 'a': None}``. Null input returns null."""
    if isinstance(data_type, ArrayType):
        return _render_collection(
            "[",
            transform(value, lambda item: _render_element(item, data_type.elementType)),
            "]",
        )
    if isinstance(data_type, MapType):
        pairs = transform(
            map_entries(value),
            lambda entry: concat_ws(
                ": ",
                _render_element(entry["key"], data_type.keyType),
                _render_element(entry["value"], data_type.valueType),
            ),
        )
        return _render_collection("{", pairs, "}")
    if isinstance(data_type, StructType):
        pairs = [
            concat(lit(f"'{f.name}': "), _render_element(value[f.name], f.dataType))
            for f in data_type
        ]
        return when(value.isNotNull(), _render_collection("{", array(*pairs), "}"))
    if isinstance(data_type, StringType):
        return concat(lit("'"), value, lit("'"))
    if isinstance(data_type, DoubleType):
        return _format_small_number(value.cast("string"))
    return value.cast("string")


def render_labels(labels: Column) -> Column:
    """Render a string array as ``['B', 'A']``."""
    return render_nested(labels, ArrayType(StringType()))


def parse_rendered_struct(text: Column, field_names: Sequence[str]) -> Column:
    """Parse a rendered struct of simple string values. ``None`` values and missing keys become null fields."""
    fields = [
        blank_to_null(
            regexp_extract(
                text, rf"'{name}':\s*(?:None|'?([^'{{}}]*?)'?\s*(?:,\s*'|}}))", 1
            )
        )
        for name in field_names
    ]
    return when(
        text.isNotNull(),
        struct(*[field.alias(name) for field, name in zip(fields, field_names)]),
    )


def _format_small_number(text: Column) -> Column:
    """Convert small floats from Java format (``5.0E-4``, ``1.5E-7``) to Python format (``0.0005``, ``1.5e-07``)."""
    mantissa = regexp_replace(text, r"(\.0)?E.*", "")
    exponent = substring_index(text, "E-", -1)
    return (
        when(~text.contains("E-"), text)
        .when(
            exponent == "4", regexp_replace(mantissa, r"^(-?)([0-9])\.?", r"$1\0.000$2")
        )
        .otherwise(
            concat(
                mantissa, when(length(exponent) == 1, "e-0").otherwise("e-"), exponent
            )
        )
    )


def _render_element(value: Column, data_type: DataType) -> Column:
    return fill_null(render_nested(value, data_type), "None")


def _render_collection(prefix: str, elements: Column, suffix: str) -> Column:
    return concat(lit(prefix), array_join(elements, ", "), lit(suffix))
