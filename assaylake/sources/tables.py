"""Readers for the input tables in the landing directory."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from assaylake import schemas
from assaylake.sources.filesystem import files_signature

# The default study: Alzheimer's disease, and four of its targets by label and ChEMBL id, in panel order.
DEFAULT_DISEASE = "MONDO_0004975"
DEFAULT_PANEL = {
    "ACHE": "CHEMBL220",
    "BACE1": "CHEMBL4822",
    "MAPT": "CHEMBL2363065",
    "GSK3B": "CHEMBL262",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def table_signature(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Return a fingerprint that changes whenever a file of the named tables is added, removed or rewritten."""
    return files_signature(spark, *[table_path(data_dir, name) for name in names])


def make_panel(
    spark: SparkSession, targets: Mapping[str, str] = DEFAULT_PANEL
) -> DataFrame:
    """Build a panel table from an ordered mapping of labels to target ids."""
    schema = schemas.TABLES["panel"]
    columns = [list(range(len(targets))), list(targets), list(targets.values())]
    return spark.createDataFrame(pa.table(columns, names=schema.names), schema)
