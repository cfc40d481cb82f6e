"""Data quality jobs for the activity records and the panel."""

from pyspark.sql import DataFrame, SparkSession

from assaylake.operators import quality
from assaylake.plans.inputs import load_all_measurements
from assaylake.sources.tables import read_table, read_tables
from assaylake.sources.workspace import Workspace


def curate_potency(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the median potency per molecule and target, using exact, wild-type measurements with no validity flag."""
    curated_potencies = quality.curate_potencies(load_all_measurements(spark, data_dir))
    return Workspace(spark, output_dir).replace_table(
        "curated_potency", curated_potencies
    )


def harmonize_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert IC50 values from any molar unit to nM and flag whether each reported potency matches its value."""
    return quality.normalize_units(read_table(spark, data_dir, "activities"))


def profile_activity_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, empty and distinct values in each activity column, to identify columns useful for analysis."""
    return quality.profile_columns(read_table(spark, data_dir, "activities"))


def audit_panel_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each panel ID matches its labelled gene and has data, since a wrong ID mislabels every layer."""
    return quality.audit_panel(
        *read_tables(spark, data_dir, "panel", "target_dictionary", "activities")
    )


def find_repeated_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List values cited from an earlier document, which inflate a molecule's measurement count."""
    return quality.repeated_citations(load_all_measurements(spark, data_dir))


def find_replicate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List measurements that differ at least 10-fold from their replicate median, which suggests a unit error."""
    return quality.replicate_outliers(load_all_measurements(spark, data_dir))


def source_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, censored, validity-flagged and incomplete records by journal and depositing source."""
    return quality.summarize_source_quality(read_table(spark, data_dir, "activities"))
