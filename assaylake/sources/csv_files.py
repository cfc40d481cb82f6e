"""Read and write CSV with headers in the pandas and spreadsheet dialect: doubled quotes, no backslash escapes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, struct
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from assaylake.functions.rendering import render_nested
from assaylake.sources.filesystem import SUCCESS_MARKER_OPTIONS

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so cap the size of each part file.
RECORDS_PER_FILE = 500_000

_NESTED_TYPES = (ArrayType, MapType, StructType)


def stringify_nested_columns(df: DataFrame) -> DataFrame:
    """Convert every array, map and struct column to a string."""
    nested_fields = [
        field for field in df.schema if isinstance(field.dataType, _NESTED_TYPES)
    ]
    return df.withColumns(
        {
            field.name: render_nested(col(field.name), field.dataType)
            for field in nested_fields
        }
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the export at ``path``, writing nested columns as strings. Part file names sort in row order."""
    writer = stringify_nested_columns(df).write.options(
        **CSV_OPTIONS, **SUCCESS_MARKER_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE
    )
    writer.csv(path, mode="overwrite", emptyValue="", lineSep="\n")


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read files that share a header, with all columns as strings. For differing headers, see ``raw_archive``."""
    return _csv_reader(spark).csv(path)


def read_csv_typed(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read files that share a header, inferring ``schema`` if omitted. Nested columns are read as strings."""
    if schema is None:
        return _csv_reader(spark).csv(path, inferSchema=True)
    flat = [
        StructField(
            f.name,
            StringType() if isinstance(f.dataType, _NESTED_TYPES) else f.dataType,
        )
        for f in schema
    ]
    return _csv_reader(spark).csv(path, schema=StructType(flat), mode="FAILFAST")


def read_csv_in_order(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the ``schema`` columns by name and add ``place``, a sort key of file path and record order."""
    header = read_csv_text(spark, path).columns
    file_schema = StructType(
        [
            schema[c] if c in schema.names else StructField(c, StringType())
            for c in header
        ]
    )
    # Each file is read by a single task, so the IDs increase in record order within it.
    sort_key = struct(
        "_metadata.file_path", monotonically_increasing_id().alias("record")
    ).alias("place")
    return read_csv_typed(spark, path, file_schema).select(*schema.names, sort_key)


def _csv_reader(spark: SparkSession):
    # Spark matches columns by position; disabling enforceSchema makes it reject files with mismatched headers.
    return spark.read.options(**CSV_OPTIONS, multiLine=True, enforceSchema=False)
