"""Strict parsing of JSON documents stored in string columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    isnull,
    lit,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from assaylake.runtime import evaluate_once
from assaylake.schemas import LONG, TEXT, record

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def parse_json_body(df: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``body`` with ``schema`` into ``document``, which is null unless the body is exactly one valid JSON object.

    Fields with a type mismatch are also null. Only in that case is the full body reparsed into the variant column
    ``misfit``. Supports streaming DataFrames.
    """
    # Spark ignores anything after the first JSON value. To detect trailing content, wrap the body in an array and
    # require the second element to be a sentinel that the body cannot contain: its own hash.
    sentinel = xxhash64("body")
    wrapped = concat(
        lit('{"values":['),
        "body",
        lit(',{"_seal":'),
        sentinel.cast("string"),
        lit("}]}"),
    )
    wrapper_schema = record(
        values=ArrayType(StructType([*schema, *record(_seal=LONG)])), misfit=TEXT
    )
    parsed = evaluate_once(
        df,
        _parsed=from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS),
        _seal=sentinel,
    )
    values = col("_parsed.values")
    rescued = try_parse_json("_parsed.misfit")
    is_valid = (get(values, 1)["_seal"] == col("_seal")) & (
        isnull("_parsed.misfit") | rescued.isNotNull()
    )
    return parsed.select(
        *df.columns,
        when(is_valid, get(values, 0)).alias("document"),
        try_variant_get(rescued, "$.values[0]", "variant").alias("misfit"),
    )
