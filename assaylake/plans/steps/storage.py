"""Pipeline steps for file and table I/O. Steps that write data read it back and return it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, upper

from assaylake import schemas
from assaylake.functions.text import raw_file_label
from assaylake.operators import reports, silver
from assaylake.plans.bioactivity import stages
from assaylake.plans.inputs import (
    load_panel_archive,
    load_panel_silver,
    load_full_archive,
)
from assaylake.sources import bronze, csv_files, sql_tables
from assaylake.sources.tables import read_table, read_tables
from assaylake.sources.workspace import Workspace


def scan_csv_text(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export silver's raw input columns to CSV and read them back as strings, without a schema."""
    raw_df = read_table(spark, data_dir, "activities").select(
        "activity_id", *silver.SILVER_INPUTS
    )
    return csv_files.read_csv_text(
        spark, Workspace(spark, output_dir).export("raw_measurements", raw_df)
    )


def scan_csv_typed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export silver to CSV and read it back with an inferred schema."""
    export_path = stages.export_silver(
        Workspace(spark, output_dir), load_panel_silver(spark, data_dir)
    )
    return csv_files.read_csv_typed(spark, export_path)


def write_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export silver to CSV and read it back with the declared schema."""
    export_path = stages.export_silver(
        Workspace(spark, output_dir), load_panel_silver(spark, data_dir)
    )
    return csv_files.read_csv_typed(spark, export_path, schemas.SILVER)


def write_by_target(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the silver rows partitioned by target label."""
    df = load_panel_silver(spark, data_dir).select(*silver.SILVER_COLUMNS)
    return bronze.write_by_target(
        df, Workspace(spark, output_dir).path("silver_by_target")
    ).select(*df.columns)


def replace_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the gold table directly from the silver rows."""
    df = load_panel_silver(spark, data_dir).select(*silver.SILVER_COLUMNS)
    return Workspace(spark, output_dir).replace_table(stages.GOLD, df)


def query_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    sql: str = stages.GOLD_SUMMARY_SQL
) -> DataFrame:
    """Overwrite the gold table and run ``sql``, which references the table as ``IDENTIFIER(:table)``."""
    workspace = Workspace(spark, output_dir)
    workspace.replace_table(
        stages.GOLD, load_panel_silver(spark, data_dir).select(*silver.SILVER_COLUMNS)
    )
    return sql_tables.query_table(spark, sql, workspace.table_name(stages.GOLD))


def target_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the target label from each raw file name, or null if the name does not match the expected pattern."""
    label = upper(raw_file_label(col("file_name"))).alias("diana_objetivo")
    return read_table(spark, data_dir, "raw_exports").select("file_name", label)


def scan_target_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uncleaned records from the panel's raw files, with their target labels."""
    return load_panel_archive(spark, data_dir).table(
        ["activity_id", *silver.SILVER_INPUTS]
    )


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union initial records, updates and archived records by column name, keeping any provenance columns."""
    activities, updates = read_tables(spark, data_dir, "activities", "activity_updates")
    columns = ["molecule_chembl_id", "standard_value", "pchembl_value"]
    archived_df = load_full_archive(spark, data_dir).table(["curator_note", *columns])
    return reports.union_by_name(
        [
            activities.select(*columns),
            updates.select("update_id", *columns),
            archived_df,
        ]
    )
