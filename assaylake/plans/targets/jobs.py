"""Target pipeline jobs. In ``strict`` mode they fail if any disease has no successful response."""

from pyspark.sql import DataFrame, SparkSession

from assaylake.operators import drugs, targets
from assaylake.plans.inputs import load_response_tables
from assaylake.plans.targets import stages
from assaylake.sources import sql_tables
from assaylake.sources.tables import read_table, read_tables
from assaylake.sources.workspace import Workspace


def discover_targets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    size: int = targets.CLASSIFIED_PER_DISEASE,
    strict: bool = False,
    genetic: float = targets.THRESHOLDS.genetic,
    clinical: float = targets.THRESHOLDS.clinical,
    low_genetic: float = targets.THRESHOLDS.low_genetic,
    literature: float = targets.THRESHOLDS.literature,
) -> DataFrame:
    """Export each disease's top targets, scored by datasource and classified by evidence category.

    The first matching rule applies: a genetic score above ``genetic``; a clinical score above ``clinical`` with a
    genetic score below ``low_genetic``; a literature score above ``literature``.
    """
    thresholds = targets.Thresholds(genetic, clinical, low_genetic, literature)
    responses = read_table(spark, data_dir, "association_responses")
    entries = targets.associations_or_status(responses, *targets.DATASOURCE_DETAILS)
    return stages.publish_classified(
        Workspace(spark, output_dir), entries, size, strict, thresholds
    )


def discover_drug_landscape(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the drugs and trials of each disease's classified targets. A failed lookup is treated as no drugs."""
    association_responses, drug_responses = load_response_tables(spark, data_dir)
    classified_df = targets.classified_targets(association_responses)
    return stages.publish_landscape(
        Workspace(spark, output_dir), classified_df, drug_responses
    )


def export_top_targets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    size: int = targets.EXPORTED_PER_DISEASE,
    strict: bool = False,
    table: str | None = None,
    jdbc_url: str | None = None,
) -> DataFrame:
    """Publish each disease's top targets, scored by datatype, as a SQL table and a sorted export.

    If ``table`` is omitted, the table name is derived from ``output_dir``. If ``jdbc_url`` is set, the table of the
    same name in that database is also overwritten.
    """
    workspace = Workspace(spark, output_dir)
    responses = read_table(spark, data_dir, "association_responses")
    entries = targets.associations_or_status(responses, *targets.DATATYPE_DETAILS)
    published_df = stages.publish_top_targets(workspace, entries, size, strict, table)
    if jdbc_url:
        sql_tables.replace_jdbc_table(
            published_df, jdbc_url, workspace.table_name(stages.TOP_TARGETS, table)
        )
    return published_df


def run_target_track(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
    table: str | None = None,
) -> DataFrame:
    """Run all stages not yet finished in ``output_dir`` for the current inputs, and count targets per category.

    A first pass classifies the targets. A second pass resumes from the stored output and publishes the rest.
    """
    workspace = Workspace(spark, output_dir)
    stages.build_target_track(workspace, data_dir, strict, table).run(
        until=stages.CLASSIFIED
    )
    stages.build_target_track(workspace, data_dir, strict, table).run()
    return drugs.summarize_categories(
        workspace.load(stages.CLASSIFIED), workspace.load(stages.LANDSCAPE)
    )


def run_target_stage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    stage: str = stages.CLASSIFIED,
) -> DataFrame:
    """Run or rerun one stage (classified_targets, drug_landscape or top_targets) and return every stage's status."""
    track = stages.build_target_track(Workspace(spark, output_dir), data_dir)
    track.run_stage(stage)
    return track.progress()


def panel_evidence(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    depth: int = targets.PANEL_EVIDENCE_DEPTH,
) -> DataFrame:
    """Export each panel gene's score per disease. Genes outside a disease's top ``depth`` targets score 0."""
    workspace = Workspace(spark, output_dir)
    scores = targets.get_panel_scores(
        *read_tables(spark, data_dir, "association_responses", "gene_panel"), depth
    )
    evidence_df = workspace.store("panel_evidence", scores)
    workspace.export("panel_evidence", evidence_df)
    return evidence_df
