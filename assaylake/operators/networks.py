"""Iterative graph algorithms on the molecule-target, disease-target and drug-target networks.

Each iteration takes a few shuffles. Lineage is truncated by materializing tables to shared storage, so losing
an executor only requires recomputing the current iteration.
"""

from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    desc,
    explode,
    lit,
    zeroifnull,
)

from assaylake.distributed.skew import HotKeys
from assaylake.operators.reports import union_by_name
from assaylake.operators.silver import compute_max_potency
from assaylake.runtime import broadcast_if_small, materialize

RESTART_PROBABILITY = 0.15
MIN_COVERAGE_SCORE = 0.3

_MAX_PRUNING_ROUNDS_PER_CHECK = 6
_PICKS_SCHEMA = pa.schema(
    {
        "pick": pa.int32(),
        "target_id": pa.string(),
        "new_diseases": pa.int64(),
        "covered_diseases": pa.int64(),
    }
)


def find_dense_core(
    measurements: DataFrame, min_targets: int = 3, min_molecules: int = 5
) -> DataFrame:
    """Find the largest subgraph in which every molecule and every target meets its minimum degree.

    Molecule-target pairs below either threshold are pruned iteratively until convergence.
    """
    pairs = materialize(
        compute_max_potency(measurements, "target_chembl_id").withColumnRenamed(
            "pchembl", "best_pchembl"
        )
    )
    hot_molecules = HotKeys.find(pairs, ["id_farmaco"])
    hot_targets = HotKeys.find(pairs, ["target_chembl_id"])
    has_targets = col("molecule_targets") >= min_targets
    has_molecules = col("target_molecules") >= min_molecules
    # Pruning usually converges immediately. The longer it takes, the more rounds run between convergence checks.
    for iteration in count(1):
        for _ in range(min(iteration, _MAX_PRUNING_ROUNDS_PER_CHECK)):
            pairs = hot_molecules.with_stats(
                pairs, molecule_targets=F.count("*")
            ).filter(has_targets)
            pairs = hot_targets.with_stats(pairs, target_molecules=F.count("*")).filter(
                has_molecules
            )
        pairs = hot_targets.with_stats(pairs, target_molecules=F.count("*"))
        pairs = materialize(
            hot_molecules.with_stats(pairs, molecule_targets=F.count("*"))
        )
        if pairs.filter(~(has_targets & has_molecules)).isEmpty():
            break
        pairs = pairs.filter(has_targets & has_molecules)
    return pairs.select(
        "id_farmaco",
        "target_chembl_id",
        "molecule_targets",
        "target_molecules",
        "best_pchembl",
    )


def compute_personalized_pagerank(
    links: DataFrame, gene_panel: DataFrame, iterations: int = 5
) -> DataFrame:
    """Run ``2 * iterations`` steps of personalized PageRank over the links, seeded from the panel genes.

    The graph is bipartite, so updating one side needs only the other side's previous weights. Each iteration
    therefore propagates from targets to diseases and back, tracking two consecutive steps at once (``now``
    and ``next``), which halves the number of passes over the edges.
    """
    edges = materialize(
        links.filter(col("score") > 0).select("disease_id", "target_id", "score")
    )
    seeds = gene_panel.select(
        col("ensembl_id").alias("target_id"), lit(1.0).alias("start")
    ).distinct()
    seed_count = (
        edges.join(broadcast_if_small(seeds), "target_id", "semi")
        .select("target_id")
        .distinct()
        .count()
    )
    start = col("start")
    score = col("score")
    total = col("total")
    targets = (
        edges.groupBy("target_id")
        .agg(F.sum(score).alias("total"))
        .join(broadcast_if_small(seeds), "target_id", "left")
        .withColumn("start", zeroifnull(start) / max(seed_count, 1))
        .withColumns({"now": start, "next": RESTART_PROBABILITY * start})
    )

    hot_targets = HotKeys.find(edges, ["target_id"])
    damping = 1 - RESTART_PROBABILITY
    window = Window.partitionBy("disease_id")
    for _ in range(iterations):
        weighted_edges = hot_targets.join(edges, targets)
        edge_prob = score / F.sum(score).over(window)
        contributions = {
            step: damping * F.sum(col(step) * score / total).over(window) * edge_prob
            for step in ("now", "next")
        }
        targets = materialize(
            weighted_edges.withColumns(contributions)
            .groupBy("target_id", "total", "start")
            .agg(
                *[
                    (RESTART_PROBABILITY * start + damping * F.sum(step)).alias(step)
                    for step in contributions
                ]
            )
        )

    diseases = weighted_edges.groupBy("disease_id").agg(
        (damping * F.sum(col("next") * score / total)).alias("now")
    )
    weights_by_kind = {"disease": diseases, "target": targets}
    nodes = [
        weights.select(lit(kind), f"{kind}_id", "now")
        for kind, weights in weights_by_kind.items()
    ]
    return nodes[0].union(nodes[1]).toDF("kind", "node_id", "weight")


def compute_drug_distances(drug_records: DataFrame, gene_panel: DataFrame) -> DataFrame:
    """Compute each reachable target's distance from the nearest panel gene, in shared-drug hops.

    The breadth-first search alternates between targets and drugs, which avoids generating all target pairs
    for a high-degree drug.
    """
    edges = materialize(drug_records.select("target_id", "drug").distinct())
    hot_drugs = HotKeys.find(edges, ["drug"])
    nearest = F.min("nearest_panel_id").alias("nearest_panel_id")
    sources = (
        gene_panel.select("ensembl_id", "ensembl_id")
        .toDF("target_id", "nearest_panel_id")
        .distinct()
    )
    levels = [sources.withColumn("hops", lit(0))]
    for hops in count(1):
        shared_drugs = edges.join(levels[-1], "target_id").groupBy("drug").agg(nearest)
        neighbors = (
            hot_drugs.join(edges, shared_drugs).groupBy("target_id").agg(nearest)
        )
        # Visited neighbors can only be in the last two levels, so the anti join can skip earlier ones.
        unvisited = neighbors.join(union_by_name(levels[-2:]), "target_id", "anti")
        frontier = materialize(unvisited.withColumn("hops", lit(hops)))
        if frontier.isEmpty():
            break
        levels.append(frontier)
    return union_by_name(levels).select("target_id", "hops", "nearest_panel_id")


def select_covering_panel(
    links: DataFrame, size: int = 10, min_score: float = MIN_COVERAGE_SCORE
) -> DataFrame:
    """Greedily select up to ``size`` targets, each covering the most diseases not yet covered.

    Each pick runs one aggregation over the uncovered diseases and collects only the top row to the driver.
    """
    links_by_disease = links.filter(col("score") > min_score).groupBy("disease_id")
    # Each disease's target list is bounded by the size of the single response it came from.
    uncovered = materialize(
        links_by_disease.agg(collect_list("target_id").alias("targets")).select(
            "targets"
        )
    )
    picks, covered_count = [], 0
    for pick_number in range(1, size + 1):
        gains = (
            uncovered.select(explode("targets").alias("target_id"))
            .groupBy("target_id")
            .count()
        )
        best_target = gains.orderBy(desc("count"), "target_id").first()
        if best_target is None:
            break
        covered_count += best_target["count"]
        picks.append(
            dict(zip(_PICKS_SCHEMA.names, (pick_number, *best_target, covered_count)))
        )
        uncovered = uncovered.filter(~array_contains("targets", best_target.target_id))
    return links.sparkSession.createDataFrame(
        pa.Table.from_pylist(picks, _PICKS_SCHEMA)
    )
