"""Read and parse bioactivity service responses: JSON objects containing an array of activity records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    format_string,
    from_json,
    posexplode,
    posexplode_outer,
    struct,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StructType

from assaylake import schemas
from assaylake.runtime import evaluate_once
from assaylake.schemas import LONG, TEXT, record
from assaylake.sources.json_bodies import parse_json_body
from assaylake.sources.raw_archive import source_file_name

# Read records as strings first so that one malformed element cannot invalidate the whole array.
_ACTIVITY_RESPONSE = record(
    activities=ArrayType(TEXT), page_meta=record(total_count=LONG)
)


def with_listed_records(answers: DataFrame) -> DataFrame:
    """Add ``total_count`` and ``listed``, the raw JSON records (null if ``body`` has no parsable activity array)."""
    return parse_json_body(answers, _ACTIVITY_RESPONSE).select(
        *answers.columns,
        col("document.activities").alias("listed"),
        zeroifnull("document.page_meta.total_count").alias("total_count"),
    )


def explode_records(answers: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode ``listed`` into one row per record, with its array index ``pos`` and the activity schema's columns.

    Missing fields are null, unknown fields are ignored, and numbers in string fields are converted to strings. With
    ``keep_empty``, a response without records produces one row of nulls.
    """
    passthrough_cols = [column for column in answers.columns if column != "listed"]
    explode = posexplode_outer if keep_empty else posexplode
    # The service quotes integers inconsistently, so read every scalar field except the ID as a string first.
    raw_types = {
        f.name: f.dataType if isinstance(f.dataType, StructType) else TEXT
        for f in schemas.ACTIVITY
    }
    exploded = answers.select(
        *passthrough_cols, explode("listed").alias("pos", "written")
    )
    parsed = evaluate_once(
        exploded,
        parsed=from_json("written", record(**raw_types | {"activity_id": LONG})),
    )
    typed_cols = [
        col("parsed")[field.name].try_cast(field.dataType).alias(field.name)
        for field in schemas.ACTIVITY
    ]
    return parsed.select(*passthrough_cols, "pos", *typed_cols)


def read_saved_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``*.json`` files in ``folder`` as ``file_name``, ``body`` and a ``sequence`` that sorts by file name."""
    files = spark.read.text(folder, wholetext=True, pathGlobFilter="*.json")
    return _select_response_columns(
        files, source_file_name(), col("value"), source_file_name()
    )


def extract_recorded_responses(pages: DataFrame) -> DataFrame:
    """Return replies that have a body in the :func:`read_saved_responses` format, sequenced by recording order."""
    replies = pages.select(
        "request_id", posexplode("replies.body").alias("reply", "body")
    ).dropna(subset="body")
    file_name = format_string("%d-%d.json", "request_id", "reply")
    return _select_response_columns(
        replies, file_name, col("body"), struct("request_id", "reply")
    )


def _select_response_columns(
    df: DataFrame, file_name: Column, body: Column, sequence: Column
) -> DataFrame:
    return df.select(file_name, body, sequence).toDF("file_name", "body", "sequence")
