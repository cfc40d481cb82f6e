"""Jobs that process raw CSV files from the ``raw_exports`` table or, if given, the ``raw_dir`` directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trim, upper

from assaylake import schemas
from assaylake.functions.numbers import DECIMAL_NUMBER, plain_number
from assaylake.operators import archive, reports, silver
from assaylake.plans.bioactivity import stages
from assaylake.plans.inputs import load_panel_archive, load_full_archive
from assaylake.sources.csv_files import read_csv_typed
from assaylake.sources.filesystem import files_signature
from assaylake.sources.tables import read_table, table_path
from assaylake.sources.workspace import Workspace, log

_FREE_TEXT_COLUMNS = ["assay_description", "molecule_pref_name", "canonical_smiles"]


def consolidate_raw_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    raw_dir: str | None = None,
    ordered: bool = False,
) -> DataFrame:
    """Clean the panel's raw files into one silver export. Headers may differ; nothing is written without files.

    With ``ordered``, the export is ordered by panel position, file name and record position, which requires a sort.
    """
    panel_archive = load_panel_archive(spark, data_dir, raw_dir)
    cleaned = silver.clean(panel_archive.table(silver.SILVER_INPUTS, numbered=True))
    if panel_archive.files.isEmpty():
        log.warning("No raw file belongs to the panel, so nothing was written.")
        return cleaned.select(*silver.SILVER_COLUMNS)
    workspace = Workspace(spark, output_dir)
    stored = workspace.store(
        "consolidated", cleaned.select(*silver.SILVER_COLUMNS, "file_name", "place")
    )
    export_df = (
        archive.sort_in_file_order(stored, read_table(spark, data_dir, "panel"))
        if ordered
        else stored
    )
    stages.export_silver(workspace, export_df)
    workspace.report("consolidated_rows", reports.count_with_total(stored))
    return stored.select(*silver.SILVER_COLUMNS)


def run_track_from_raw_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    raw_dir: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Run the full bioactivity track on the panel's raw files instead of landed records, and reconcile its layers.

    Labels are derived from file names; the target ids, types and units in the files are not validated.
    """
    workspace = Workspace(spark, output_dir)
    panel = read_table(spark, data_dir, "panel").withColumn(
        "diana_objetivo", upper("diana_objetivo")
    )
    records = archive.parse_activity_records(
        load_panel_archive(spark, data_dir, raw_dir)
    )
    signature = files_signature(
        spark,
        raw_dir or table_path(data_dir, "raw_exports"),
        table_path(data_dir, "panel"),
    )
    stages.build_bioactivity_track(workspace, records, panel, signature, table).run()
    return stages.reconcile_layers(workspace, panel, table)


def import_raw_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    raw_dir: str | None = None,
) -> DataFrame:
    """Import all CSV files into one table with a merged schema, preserving text and parsing ligand efficiencies."""
    records = archive.import_records(
        load_full_archive(spark, data_dir, raw_dir), always=("curator_note",)
    )
    stored = Workspace(spark, output_dir).store("imported", records)
    efficiencies = [
        plain_number(trim(f"ligand_efficiency.{name}"), DECIMAL_NUMBER).alias(name)
        for name in schemas.LIGAND_EFFICIENCY.names
    ]
    return stored.select(
        "file_name", "activity_id", *_FREE_TEXT_COLUMNS, "curator_note", *efficiencies
    )


def infer_raw_schema(
    spark: SparkSession, data_dir: str, *, raw_dir: str | None = None
) -> DataFrame:
    """Profile the archive's columns, reporting the frequency, completeness and inferred type of each."""
    return archive.infer_column_types(load_full_archive(spark, data_dir, raw_dir))


def export_activities_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all activity records as CSV, and read back the fields most prone to round-trip corruption."""
    export_path = Workspace(spark, output_dir).export(
        "activities", read_table(spark, data_dir, "activities")
    )
    reloaded = read_csv_typed(spark, export_path, schemas.ACTIVITY)
    return reloaded.select(
        "activity_id", *_FREE_TEXT_COLUMNS, "standard_value", "ligand_efficiency"
    )
