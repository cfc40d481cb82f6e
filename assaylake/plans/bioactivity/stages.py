"""Stages of the bioactivity track, with their outputs and reports."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, when

from assaylake import schemas
from assaylake.operators import mining, reports, silver
from assaylake.plans.track import MissingInputError, Stage, Track
from assaylake.runtime import broadcast_if_small
from assaylake.sources import bronze, csv_files, filesystem, sql_tables
from assaylake.sources.workspace import Workspace

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"
MULTITARGET = "multitarget"

GOLD_SUMMARY_SQL = (
    "SELECT diana_objetivo, count(*) AS total FROM IDENTIFIER(:table) GROUP BY ALL"
)


def store_bronze(
    workspace: Workspace, records: DataFrame, panel: DataFrame
) -> DataFrame:
    """Overwrite the bronze partition of each label in ``records``, and report extracted and stored rows per label."""
    observation = Observation()
    stored = bronze.write_by_target(
        records.select(*schemas.BRONZE.names),
        workspace.path(BRONZE),
        written=observation,
    )
    extracted_count = when(
        col("diana_objetivo").isin(observation.get["labels"]), col("stored")
    ).otherwise(0)
    counts = reports.count_per_panel_entry(panel, stored=stored)
    workspace.report(
        "bronze_rows",
        counts.select("diana_objetivo", extracted_count.alias("extracted"), "stored"),
    )
    return stored


def store_silver(workspace: Workspace, bronze_rows: DataFrame) -> DataFrame:
    """Overwrite the silver layer with the cleaned ``bronze_rows``, and report per-label and total row counts."""
    stored = workspace.store(
        SILVER, silver.clean(bronze_rows).select(*silver.SILVER_RECORD_COLUMNS)
    )
    workspace.report("silver_rows", reports.count_with_total(stored))
    return stored


def export_silver(workspace: Workspace, silver_rows: DataFrame) -> str:
    """Overwrite the CSV export of the eight silver columns, and return its path."""
    return workspace.export(SILVER, silver_rows.select(*silver.SILVER_COLUMNS))


def require_export(spark: SparkSession, path: str) -> str:
    """Check that a CSV file or directory exists and is not partially written, and return its path."""
    is_available = filesystem.exists(spark, path) and not filesystem.exists(
        spark, f"{path}/_temporary"
    )
    if not is_available or not (
        filesystem.is_complete(spark, path)
        or filesystem.list_files(spark, path).head(1)
    ):
        raise MissingInputError(f"There is no complete silver export at {path}.")
    return path


def load_gold_table(
    workspace: Workspace, silver_rows: DataFrame, table: str | None = None
) -> DataFrame:
    """Overwrite the gold table with ``silver_rows``, and query it for the row count per label."""
    workspace.replace_table(GOLD, silver_rows.select(*silver.SILVER_COLUMNS), table)
    return sql_tables.query_table(
        workspace.spark, GOLD_SUMMARY_SQL, workspace.table_name(GOLD, table)
    )


def round_trip_export(workspace: Workspace, silver_rows: DataFrame) -> DataFrame:
    """Overwrite the silver export, and read it back with typed columns."""
    export_path = require_export(workspace.spark, export_silver(workspace, silver_rows))
    return csv_files.read_csv_typed(workspace.spark, export_path, schemas.SILVER)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a silver export as typed records with their position in ``place``. Raise if it is missing or incomplete."""
    return csv_files.read_csv_in_order(
        spark, require_export(spark, path), schemas.SILVER
    )


def publish_multitarget(
    workspace: Workspace, profiles: DataFrame, by: str = "rows"
) -> DataFrame:
    """Export the ranked recurring molecules, and report their count and the top ten."""
    ranked = mining.rank_multitarget(mining.filter_multitarget(profiles, by))
    workspace.export(MULTITARGET, ranked)
    workspace.report("multitarget", reports.headline(ranked, ["rank"]))
    return ranked


def build_bioactivity_track(
    workspace: Workspace,
    records: DataFrame,
    panel: DataFrame,
    input_signature: str,
    table: str | None = None,
) -> Track:
    """Build the ``bronze``, ``silver``, ``gold`` and ``multitarget`` stages from filtered, labelled ``records``.

    ``input_signature`` identifies the source files of the records and the panel. Each downstream stage reads the
    stored output of the stage it depends on.
    """
    positions = broadcast_if_small(
        panel.groupBy("diana_objetivo").agg(F.min("panel_pos").alias("panel_pos"))
    )

    def run_silver() -> None:
        bronze_rows = bronze.read_bronze(workspace.spark, workspace.path(BRONZE))
        store_silver(workspace, bronze_rows.join(positions, "diana_objetivo", "semi"))

    def run_gold() -> None:
        exported = round_trip_export(workspace, workspace.load(SILVER))
        workspace.report("gold_rows", load_gold_table(workspace, exported, table))

    def run_multitarget() -> None:
        profiles = mining.molecule_profiles(
            workspace.load(SILVER).join(positions, "diana_objetivo")
        )
        workspace.store(MULTITARGET, publish_multitarget(workspace, profiles))

    stages = {
        BRONZE: Stage(
            lambda: store_bronze(workspace, records, panel), inputs=input_signature
        ),
        SILVER: Stage(run_silver, needs=BRONZE),
        GOLD: Stage(run_gold, needs=SILVER, inputs=table or ""),
        MULTITARGET: Stage(run_multitarget, needs=SILVER),
    }
    return Track(workspace, stages)


def reconcile_layers(
    workspace: Workspace, panel: DataFrame, table: str | None = None
) -> DataFrame:
    """Count the rows in each stored layer and the mined multi-target molecules, per label."""
    return reports.count_per_panel_entry(
        panel,
        bronze_rows=bronze.read_bronze(workspace.spark, workspace.path(BRONZE)),
        silver_rows=workspace.load(SILVER, schemas.SILVER),
        gold_rows=workspace.spark.read.schema(schemas.SILVER).parquet(
            workspace.table_path(GOLD, table)
        ),
        multitarget_molecules=workspace.load(MULTITARGET).select(
            explode("lista_dianas").alias("diana_objetivo")
        ),
    )
