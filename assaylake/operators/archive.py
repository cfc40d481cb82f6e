"""File filtering, cleaning and type casting for the raw CSV archive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    get,
    lit,
    lower,
    regexp_replace,
    upper,
    when,
)
from pyspark.sql.types import StructField, StructType

from assaylake import schemas
from assaylake.functions.numbers import DECIMAL_NUMBER, is_full_match
from assaylake.functions.rendering import parse_rendered_struct
from assaylake.functions.text import raw_file_label
from assaylake.runtime import broadcast_if_small
from assaylake.sources.raw_archive import RawArchive

# Ordered from narrowest to widest: each type can represent all values of the preceding types.
TYPES_BY_WIDTH = ["empty", "bigint", "double", "string"]
INTEGER_PATTERN = "[+-]?[0-9]{1,18}"


def filter_csv_files(files: DataFrame) -> DataFrame:
    """Keep files with a ``.csv`` extension, excluding backups such as ``.csv.bak``."""
    return files.filter(col("file_name").endswith(".csv"))


def filter_panel_files(files: DataFrame, panel: DataFrame) -> DataFrame:
    """Keep files named after a lowercase panel label and add the uppercase label as ``diana_objetivo``."""
    labels = broadcast_if_small(panel.select(lower("diana_objetivo").alias("label")))
    matched_files = files.withColumn("label", raw_file_label(col("file_name"))).join(
        labels, "label", "semi"
    )
    return matched_files.select(*files.columns, upper("label").alias("diana_objetivo"))


def sort_in_file_order(records: DataFrame, panel: DataFrame) -> DataFrame:
    """Sort the numbered records of panel files by panel position, file name and position within the file."""
    positions = (
        panel.groupBy(upper(lower("diana_objetivo")))
        .min("panel_pos")
        .toDF("diana_objetivo", "panel_pos")
    )
    return records.join(broadcast_if_small(positions), "diana_objetivo").orderBy(
        "panel_pos", "file_name", "place"
    )


def import_records(archive: RawArchive, always: tuple[str, ...] = ()) -> DataFrame:
    """Read all records with the union of all file columns, the activity columns and the columns in ``always``.

    ``activity_id`` is parsed as an integer and ``ligand_efficiency`` as a struct; other columns stay raw strings.
    """
    columns = list(
        dict.fromkeys([*schemas.ACTIVITY.names, *always, *archive.column_names()])
    )
    parsed_columns = {
        name: _parse_field(schemas.ACTIVITY[name])
        for name in ("activity_id", "ligand_efficiency")
    }
    return archive.table(columns).withColumns(parsed_columns)


def parse_activity_records(archive: RawArchive) -> DataFrame:
    """Parse all records into the activity schema. Values that cannot be cast become null."""
    parsed_columns = {
        field.name: _parse_field(field)
        for field in schemas.ACTIVITY
        if field.dataType != schemas.TEXT
    }
    return archive.table(schemas.ACTIVITY.names).withColumns(parsed_columns)


def _parse_field(field: StructField) -> Column:
    """Parse a string column as a struct or an integer. Some writers format integers with a trailing ``.0``."""
    if isinstance(field.dataType, StructType):
        return parse_rendered_struct(col(field.name), field.dataType.names)
    return regexp_replace(field.name, r"\.0*\z", "").try_cast(field.dataType)


def infer_column_types(archive: RawArchive) -> DataFrame:
    """Return each column's file count, non-empty value count and the narrowest type that fits all its values."""
    value = col("value")
    type_index = (
        when(is_full_match(value, INTEGER_PATTERN), 1)
        .when(is_full_match(value, DECIMAL_NUMBER), 2)
        .otherwise(3)
    )
    value_stats = (
        archive.cells()
        .groupBy("column_name")
        .agg(count("*").alias("filled"), F.max(type_index).alias("width"))
    )
    headers = archive.files.select(
        explode(array_distinct("header")).alias("column_name")
    )
    return (
        headers.groupBy("column_name")
        .agg(count("*").alias("files"))
        .join(value_stats, "column_name", "left")
        .fillna(0)
        .select(
            "column_name",
            "files",
            "filled",
            get(lit(TYPES_BY_WIDTH), "width").alias("inferred_type"),
        )
    )
