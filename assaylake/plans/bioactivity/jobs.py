"""Jobs for the bioactivity track."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnull, lit

from assaylake import schemas
from assaylake.operators import genes, mining, silver
from assaylake.plans.bioactivity import stages
from assaylake.plans.inputs import load_panel_silver
from assaylake.plans.track import Track
from assaylake.runtime import materialize
from assaylake.sources import sql_tables
from assaylake.sources.tables import read_table, read_tables, table_signature
from assaylake.sources.workspace import Workspace


def extract_bronze(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the panel's raw IC50 records, partitioned by label. Labels with no records keep their existing rows."""
    stored = stages.store_bronze(
        Workspace(spark, output_dir), *_load_bronze_rows_and_panel(spark, data_dir)
    )
    return stored.select("diana_objetivo", "activity_id", *silver.SILVER_INPUTS)


def build_silver(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the panel's valid measurements with typed columns and a potency band."""
    bronze_rows = silver.bronze_rows(
        *read_tables(spark, data_dir, "activities", "panel")
    )
    return stages.store_silver(Workspace(spark, output_dir), bronze_rows)


def build_silver_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver with signs and exponents preserved, flagging the rows that the default parser gets wrong."""
    strict_silver = silver.silver_rows(
        *read_tables(spark, data_dir, "activities", "panel"), strict=True
    )
    return silver.mark_corrupted(strict_silver).select(
        "diana_objetivo",
        "activity_id",
        "id_farmaco",
        "ic50_nm",
        "pchembl",
        "nivel_potencia",
        "differs",
    )


def quarantine_silver_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid records with all their columns and a rejection reason, and report the reject counts."""
    workspace = Workspace(spark, output_dir)
    bronze_rows = silver.bronze_rows(
        *read_tables(spark, data_dir, "activities", "panel")
    )
    rejects = workspace.store(
        "quarantine",
        silver.get_rejected_rows(bronze_rows.select(*schemas.BRONZE.names)),
    )
    workspace.report("rejects", rejects.groupBy("diana_objetivo", "reason").count())
    return rejects.select(
        "diana_objetivo", "activity_id", "standard_value", "pchembl_value", "reason"
    )


def load_gold(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    export: str | None = None,
    table: str | None = None,
    jdbc_url: str | None = None,
) -> DataFrame:
    """Overwrite the gold SQL table from a silver export, and return its row count per label.

    If ``export`` is omitted, one is first generated from the landed records. ``table`` defaults to a name derived
    from ``output_dir``. If ``jdbc_url`` is given, the table of the same name in that database is also overwritten.
    """
    workspace = Workspace(spark, output_dir)
    if export:
        records = stages.read_export(spark, export)
    else:
        records = stages.round_trip_export(
            workspace, load_panel_silver(spark, data_dir)
        )
    summary = stages.load_gold_table(workspace, records, table)
    table_name = workspace.table_name(stages.GOLD, table)
    if jdbc_url:
        sql_tables.replace_jdbc_table(spark.table(table_name), jdbc_url, table_name)
    return summary


def mine_multitarget(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    by: str = "rows",
) -> DataFrame:
    """Rank and export the molecules that recur across the panel, with their labels, mean potency and name.

    By default, two measurements qualify a molecule, even on the same target; ``by="targets"`` requires two labels.
    """
    profiles = mining.molecule_profiles(load_panel_silver(spark, data_dir))
    return mining.with_rendered_labels(
        stages.publish_multitarget(Workspace(spark, output_dir), profiles, by)
    )


def load_and_mine_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    export: str | None = None,
    table: str | None = None,
    by: str = "rows",
) -> DataFrame:
    """Load an existing silver export into a gold table and mine it, without modifying the export.

    ``export`` is a CSV file or directory, defaulting to the one earlier jobs wrote to ``data_dir``. Labels and names
    follow its record order. ``gold_rows`` is each mined molecule's row count in the stored ``table``.
    """
    workspace = Workspace(spark, output_dir)
    records = stages.read_export(
        spark, export or Workspace(spark, data_dir).path("exports", stages.SILVER)
    )
    workspace.report("gold_rows", stages.load_gold_table(workspace, records, table))
    ranked = stages.publish_multitarget(
        workspace, mining.build_profiles_in_row_order(records), by
    )
    gold = spark.table(workspace.table_name(stages.GOLD, table))
    counts = gold.groupBy("id_farmaco").agg(count("*").alias("gold_rows"))
    return (
        mining.with_rendered_labels(ranked)
        .drop("rank")
        .join(counts, "id_farmaco", "left")
    )


def run_bioactivity_track(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    table: str | None = None,
) -> DataFrame:
    """Run the stages not yet completed in ``output_dir`` for these inputs, and reconcile the layers per label.

    A first run builds the layers; a second run resumes from the persisted state alone and publishes them.
    """
    workspace = Workspace(spark, output_dir)
    _build_track(workspace, data_dir, table).run(until=stages.SILVER)
    _build_track(workspace, data_dir, table).run()
    return stages.reconcile_layers(
        workspace, read_table(spark, data_dir, "panel"), table
    )


def run_bioactivity_stage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    stage: str = stages.BRONZE,
    table: str | None = None,
) -> DataFrame:
    """Run or rerun a single stage (bronze, silver, gold or multitarget), and return the track's progress."""
    track = _build_track(Workspace(spark, output_dir), data_dir, table)
    track.run_stage(stage)
    return track.progress()


def resolve_target(
    spark: SparkSession, data_dir: str, *, gene: str | None = None
) -> DataFrame:
    """Resolve ``gene``, or each name in ``gene_lookups``, to a target id, reporting unmatched and ambiguous names."""
    if gene is None:
        lookups = read_table(spark, data_dir, "gene_lookups")
    else:
        lookups = (
            spark.range(1, numPartitions=1)
            .select("id", lit(gene))
            .toDF("lookup_id", "gene_name")
        )
    return genes.resolve_targets(
        lookups, read_table(spark, data_dir, "target_dictionary")
    )


def probe_gene(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    gene: str | None = None,
    size: int = genes.SAMPLE_SIZE,
) -> DataFrame:
    """Export the first IC50 records for the target of ``gene``, or of each lookup, and report unresolved genes."""
    workspace = Workspace(spark, output_dir)
    resolved = materialize(resolve_target(spark, data_dir, gene=gene))
    workspace.report(
        "unresolved_genes",
        resolved.filter(isnull("target_chembl_id")).groupBy("gene_name").count(),
    )
    records = materialize(
        genes.sample_lookup_records(
            resolved, read_table(spark, data_dir, "activities"), size
        )
    )
    workspace.export("gene_probes", records)
    output_columns = [
        "target_chembl_id",
        "activity_id",
        "molecule_chembl_id",
        "standard_value",
        "standard_units",
    ]
    return records.select("lookup_id", "rank", *output_columns)


def _load_bronze_rows_and_panel(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    activities, panel = read_tables(spark, data_dir, "activities", "panel")
    return silver.bronze_rows(activities, panel), panel


def _build_track(workspace: Workspace, data_dir: str, table: str | None) -> Track:
    signature = table_signature(workspace.spark, data_dir, "activities", "panel")
    return stages.build_bioactivity_track(
        workspace,
        *_load_bronze_rows_and_panel(workspace.spark, data_dir),
        signature,
        table,
    )
