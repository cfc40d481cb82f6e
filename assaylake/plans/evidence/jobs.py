"""Jobs that analyze disease-target evidence and the associated clinical outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, isnull

from assaylake.operators import drugs, evidence, panels, targets
from assaylake.plans.inputs import (
    load_all_measurements,
    load_response_tables,
    load_panel_silver,
)
from assaylake.runtime import materialize
from assaylake.schemas import TARGET
from assaylake.sources.tables import read_table, read_tables
from assaylake.sources.workspace import Workspace


def target_dossier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join evidence with bioactivity and write one row per target with its diseases, drugs and potent molecules."""
    target_dictionary = read_table(spark, data_dir, "target_dictionary")
    dossier = evidence.build_target_dossier(
        *load_response_tables(spark, data_dir),
        target_dictionary,
        load_all_measurements(spark, data_dir),
    )
    return Workspace(spark, output_dir).replace_table("target_dossier", dossier)


def rank_molecules_by_evidence(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the molecules that hit multiple panel genes, sorted by descending evidence score."""
    workspace = Workspace(spark, output_dir)
    gene_panel, responses = read_tables(
        spark, data_dir, "gene_panel", "association_responses"
    )
    scored_molecules = evidence.molecules_by_evidence(
        load_panel_silver(spark, data_dir), gene_panel, responses
    )
    stored_molecules = workspace.store("molecules_by_evidence", scored_molecules)
    workspace.export(
        "molecules_by_evidence",
        stored_molecules.orderBy(desc("evidence_score"), "id_farmaco"),
    )
    return stored_molecules


def mine_disease_panels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    depth: int = targets.CLASSIFIED_PER_DISEASE,
    size: int = panels.SHORTLIST_SIZE,
) -> DataFrame:
    """Build a screening panel from each disease's top ``depth`` targets and shortlist molecules potent on several.

    Molecules are ranked by the number of panel targets they hit, then by their minimum potency on those targets.
    """
    workspace = Workspace(spark, output_dir)
    responses, target_dictionary = read_tables(
        spark, data_dir, "association_responses", "target_dictionary"
    )
    symbols = materialize(panels.resolve_symbols(responses, target_dictionary, depth))
    workspace.report(
        "unresolved_symbols", symbols.filter(isnull(TARGET)).groupBy("symbol").count()
    )
    disease_panels = workspace.store(
        "disease_panels", symbols.select("disease_id", TARGET).dropna().distinct()
    )
    shortlists = workspace.store(
        "disease_shortlists",
        panels.build_shortlists(
            disease_panels, load_all_measurements(spark, data_dir), size
        ),
    )
    workspace.export("disease_shortlists", shortlists.orderBy("disease_id", "rank"))
    return shortlists


def evidence_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the evidence IDs present in each vocabulary, to check that no score depends on a missing ID."""
    return evidence.coverage(read_table(spark, data_dir, "association_responses"))


def reclassify_by_datatype(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the disease-target links whose category differs between score vocabularies."""
    return evidence.find_reclassified_links(
        read_table(spark, data_dir, "association_responses")
    )


def drug_phase_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the clinical phases drugs reach and how often their trials are stopped, by evidence category."""
    association_responses, drug_responses = load_response_tables(spark, data_dir)
    return drugs.summarize_phases_by_category(
        targets.classified_targets(association_responses), drug_responses
    )


def genetic_support_vs_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the odds of reaching each clinical phase for targets with and without genetic support."""
    return evidence.compute_support_by_phase(*load_response_tables(spark, data_dir))


def undrugged_genetic_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each disease's genetically supported targets that are confirmed to have no known drug."""
    return evidence.find_undrugged_targets(*load_response_tables(spark, data_dir))


def multitarget_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clinical drugs with more than one known target."""
    return drugs.find_multitarget_drugs(read_table(spark, data_dir, "drug_responses"))


def rank_drugs_for_disease(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten approved drugs to repurpose for each disease, ranked by the evidence for their targets."""
    return evidence.find_repurposing_candidates(*load_response_tables(spark, data_dir))


def target_disease_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish disease-specific targets from those associated with many diseases."""
    return evidence.compute_disease_breadth(
        read_table(spark, data_dir, "association_responses")
    )


def similar_diseases(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all pairs of diseases that have at least half of their top targets in common."""
    return evidence.find_similar_disease_pairs(
        read_table(spark, data_dir, "association_responses")
    )
