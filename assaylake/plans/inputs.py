"""Shared loaders that build job inputs from the landed tables."""

from pyspark.sql import DataFrame, SparkSession

from assaylake.operators import archive, silver
from assaylake.sources.raw_archive import RawArchive, read_folder
from assaylake.sources.tables import read_table, read_tables


def load_panel_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the panel's valid measurements, with one row per measurement and target label."""
    return silver.silver_rows(*read_tables(spark, data_dir, "activities", "panel"))


def load_all_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid measurements for all targets, including off-panel targets."""
    return silver.get_delivered_measurements(read_table(spark, data_dir, "activities"))


def load_response_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Load the association and drug response tables, in that order."""
    return read_tables(spark, data_dir, "association_responses", "drug_responses")


def load_full_archive(
    spark: SparkSession, data_dir: str, raw_dir: str | None = None
) -> RawArchive:
    """Load all raw CSV files from ``raw_dir`` if given, otherwise from the ``raw_exports`` table."""
    return RawArchive.from_contents(
        archive.filter_csv_files(_read_raw_files(spark, data_dir, raw_dir))
    )


def load_panel_archive(
    spark: SparkSession, data_dir: str, raw_dir: str | None = None
) -> RawArchive:
    """Load the raw files whose names match a panel label, with the label in ``diana_objetivo``."""
    panel = read_table(spark, data_dir, "panel")
    return RawArchive.from_contents(
        archive.filter_panel_files(_read_raw_files(spark, data_dir, raw_dir), panel)
    )


def _read_raw_files(
    spark: SparkSession, data_dir: str, raw_dir: str | None
) -> DataFrame:
    return (
        read_folder(spark, raw_dir)
        if raw_dir
        else read_table(spark, data_dir, "raw_exports")
    )
