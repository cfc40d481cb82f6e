"""Pipeline steps from raw activity records to the multi-target ranking."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from assaylake.functions import numbers
from assaylake.operators import genes, mining, reports, silver
from assaylake.plans.inputs import load_panel_silver
from assaylake.sources.tables import read_table, read_tables

_MEASURE_COLUMNS = ("standard_value", "pchembl_value")


def scan_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw activity records with the declared schema and flatten the ``ligand_efficiency`` struct."""
    return (
        read_table(spark, data_dir, "activities")
        .select("*", "ligand_efficiency.*")
        .drop("ligand_efficiency")
    )


def filter_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IC50 records measured in nM, across all targets."""
    ic50_df = silver.filter_activities(read_table(spark, data_dir, "activities"))
    return ic50_df.select("activity_id", "target_chembl_id", *silver.SILVER_INPUTS)


def join_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join activity records of any type to the panel targets, adding their labels."""
    joined_df = silver.join_panel(*read_tables(spark, data_dir, "activities", "panel"))
    return joined_df.select(
        "panel_pos",
        "diana_objetivo",
        "target_chembl_id",
        "activity_id",
        "standard_type",
    )


def sample_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten IC50 records for each target in the target dictionary."""
    samples = genes.sample_activities(
        *read_tables(spark, data_dir, "activities", "target_dictionary")
    )
    return samples.select(
        "target_chembl_id",
        "rank",
        "activity_id",
        "molecule_chembl_id",
        *_MEASURE_COLUMNS,
    )


def strip_non_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's measures, both raw and stripped of everything but digits and dots."""
    cleaned_columns = [
        numbers.strip_non_numeric(col(name)).alias(f"{name}_digits")
        for name in _MEASURE_COLUMNS
    ]
    return _select_per_record(spark, data_dir, *_MEASURE_COLUMNS, *cleaned_columns)


def to_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw measures and their parsed numeric values."""
    return _select_per_record(spark, data_dir, *_MEASURE_COLUMNS, "ic50_nm", "pchembl")


def to_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw and parsed publication year."""
    return _select_per_record(
        spark,
        data_dir,
        "document_year",
        numbers.to_year(col("document_year")).alias("year"),
    )


def fill_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's name and year, filling missing values with placeholders."""
    return _select_per_record(spark, data_dir, "nombre", "anio")


def project_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the panel's IC50 records, including invalid ones, to the typed silver columns."""
    bronze_df = silver.bronze_rows(*read_tables(spark, data_dir, "activities", "panel"))
    return silver.project_silver(bronze_df).select(*silver.SILVER_COLUMNS[:-1])


def filter_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed rows that identify a molecule and have both measures above zero."""
    return silver.filter_valid(project_silver(spark, data_dir))


def classify_potency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a potency band to every typed row, including invalid ones."""
    return silver.classify_potency(project_silver(spark, data_dir))


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the silver rows."""
    return reports.count_rows(load_panel_silver(spark, data_dir))


def count_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the silver rows per target label."""
    return reports.count_by_target(load_panel_silver(spark, data_dir))


def molecule_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the silver rows per molecule."""
    return _load_profiles(spark, data_dir).select("id_farmaco", "num_apariciones")


def molecule_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each molecule's target labels in panel order."""
    return mining.with_rendered_labels(
        _load_profiles(spark, data_dir).select("id_farmaco", "lista_dianas")
    )


def molecule_potency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each molecule's mean potency across all its target labels."""
    return _load_profiles(spark, data_dir).select("id_farmaco", "potencia_media")


def molecule_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name from each molecule's first silver row."""
    return _load_profiles(spark, data_dir).select("id_farmaco", "nombre")


def filter_multitarget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profiles of molecules with two or more silver rows."""
    return mining.with_rendered_labels(
        mining.filter_multitarget(_load_profiles(spark, data_dir))
    )


def sort_multitarget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the multi-target molecules by row count."""
    return mining.rank_multitarget(
        filter_multitarget(spark, data_dir).select("id_farmaco", "num_apariciones")
    )


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten multi-target molecules by row count."""
    return reports.preview(
        filter_multitarget(spark, data_dir), [desc("num_apariciones"), "id_farmaco"]
    )


def _select_per_record(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    return silver.project_silver(read_table(spark, data_dir, "activities")).select(
        "activity_id", *columns
    )


def _load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return mining.molecule_profiles(load_panel_silver(spark, data_dir))
