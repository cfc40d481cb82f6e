"""Jobs that run iterative graph algorithms."""

from pyspark.sql import DataFrame, SparkSession

from assaylake.operators import drugs, networks, targets
from assaylake.plans.inputs import load_all_measurements
from assaylake.sources.tables import read_table, read_tables


def dense_activity_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dense core of the molecule-target graph, which has enough cross-testing to compare selectivity."""
    return networks.find_dense_core(load_all_measurements(spark, data_dir))


def propagate_panel_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score diseases and targets by personalized PageRank seeded on the panel genes, to find off-panel candidates."""
    responses, gene_panel = read_tables(
        spark, data_dir, "association_responses", "gene_panel"
    )
    return networks.compute_personalized_pagerank(targets.links(responses), gene_panel)


def panel_drug_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hop count from each reachable target to its nearest panel gene, using shared drugs as edges."""
    responses, gene_panel = read_tables(spark, data_dir, "drug_responses", "gene_panel")
    return networks.compute_drug_distances(
        drugs.get_named_drug_records(responses), gene_panel
    )


def select_target_panel(
    spark: SparkSession, data_dir: str, *, size: int = 10
) -> DataFrame:
    """Greedily select targets for a new panel to maximize disease coverage."""
    return networks.select_covering_panel(
        targets.links(read_table(spark, data_dir, "association_responses")), size
    )
