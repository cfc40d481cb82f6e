"""Analyses of disease-target links, on their own and joined with drug and chemistry data."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    inline,
    lit,
    lower,
    map_filter,
    median,
    posexplode_outer,
    row_number,
    size,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from assaylake.distributed.ranking import top_per_group
from assaylake.distributed.similarity import similarity_join
from assaylake.distributed.skew import skew_join, with_group_stats, with_median_input
from assaylake.functions.potency import ACTIVE, POTENT
from assaylake.functions.scores import score_or_zero
from assaylake.operators import drugs, targets
from assaylake.operators.potency import compute_gene_potencies
from assaylake.operators.silver import compute_max_potency
from assaylake.runtime import broadcast_if_small, evaluate_once, materialize

PHASES = (1, 2, 3, 4)
CANDIDATES_PER_DISEASE = 10
POINTS_PER_SCORE = 1_000_000
MIN_SHARED_TARGETS, MIN_DISEASE_JACCARD = 3, 0.5


def _genetic_score() -> Column:
    return score_or_zero(col("datatype"), "genetic_association")


def coverage(responses: DataFrame) -> DataFrame:
    """Compute link coverage, mean score and sole-evidence link count per vocabulary and evidence id."""
    link_scores = targets.unpivot_vocabularies(
        targets.links(responses, *targets.VOCABULARIES)
    )
    non_null_scores = link_scores.withColumn(
        "scores", map_filter("scores", lambda _, score: score.isNotNull())
    )
    evidence = non_null_scores.select(
        "vocabulary",
        "disease_id",
        "target_id",
        (size("scores") == 1).alias("alone"),
        posexplode_outer("scores").alias("place", "evidence_id", "score"),
    )
    summary = evidence.groupBy("vocabulary", "evidence_id").agg(
        count("*").alias("links"),
        count_distinct("disease_id").alias("diseases"),
        count_distinct("target_id").alias("targets"),
        avg("score").alias("mean_score"),
        count_if("alone").alias("sole_evidence"),
        count_if(zeroifnull("place") == 0).alias("leading"),
    )
    # Each link has exactly one leading row per vocabulary: position 0, or a null row if it has no scores.
    total_links = F.sum("leading").over(Window.partitionBy("vocabulary"))
    with_coverage = summary.withColumn("coverage", col("links") / total_links).dropna(
        subset="evidence_id"
    )
    return with_coverage.select(
        "vocabulary",
        "evidence_id",
        "links",
        "diseases",
        "targets",
        "coverage",
        "mean_score",
        "sole_evidence",
    )


def find_reclassified_links(responses: DataFrame) -> DataFrame:
    """Find links whose datasource category differs from their datatype category."""
    links = targets.links(responses, "symbol", *targets.VOCABULARIES)
    for scoring in (
        targets.BY_DATASOURCE,
        replace(targets.BY_DATATYPE, digits=targets.BY_DATASOURCE.digits),
    ):
        name_template = scoring.vocabulary + "_{}"
        category_columns = {
            name_template.format("category"): targets.evidence_category(name_template)
        }
        links = evaluate_once(
            targets.with_scores(links, scoring, name_template), **category_columns
        )
    categories = links.select(
        "disease_id", "target_id", "symbol", "datasource_category", "datatype_category"
    )
    return categories.filter(col("datasource_category") != col("datatype_category"))


def compute_support_by_phase(
    association_responses: DataFrame, drug_responses: DataFrame
) -> DataFrame:
    """Cross-tabulate links by genetic support and whether they reached each clinical phase, with the odds ratio.

    Targets without a successful drug response are excluded because their highest phase is unknown.
    """
    is_supported = _genetic_score() > targets.THRESHOLDS.genetic
    link_counts = (
        targets.links(association_responses, "datatype")
        .groupBy("target_id")
        .agg(
            count_if(is_supported).alias("supported"),
            count_if(~is_supported).alias("unsupported"),
        )
    )
    max_phases = drugs.get_latest_drug_lists(drug_responses, ["trial_phase"]).select(
        "target_id", zeroifnull(drugs.highest_phase()).alias("reach")
    )

    def build_contingency_table(phase: int) -> Column:
        outcomes = {"reached": col("reach") >= phase, "short": col("reach") < phase}
        cells = [
            zeroifnull(F.sum(when(condition, col(support)))).alias(
                f"{support}_{outcome}"
            )
            for support in ("supported", "unsupported")
            for outcome, condition in outcomes.items()
        ]
        return struct(lit(phase).alias("phase"), *cells)

    tables = link_counts.join(max_phases, "target_id").agg(
        array(*map(build_contingency_table, PHASES)).alias("phases")
    )
    odds_ratio = try_divide(
        col("supported_reached").cast("double") * col("unsupported_short"),
        col("supported_short").cast("double") * col("unsupported_reached"),
    )
    return tables.select(inline("phases")).withColumn("odds_ratio", odds_ratio)


def find_undrugged_targets(
    association_responses: DataFrame, drug_responses: DataFrame
) -> DataFrame:
    """Rank each disease's genetically supported targets whose latest successful drug response lists no drugs."""
    links = targets.links(association_responses, "symbol", "datatype").select(
        "disease_id",
        "target_id",
        "symbol",
        _genetic_score().alias("genetic_score"),
        "score",
    )
    supported = links.filter(col("genetic_score") > targets.THRESHOLDS.genetic)
    undrugged = drugs.get_latest_drug_lists(drug_responses, ["trial_phase"]).filter(
        size("entries") == 0
    )
    candidates = skew_join(
        supported, undrugged.select("target_id"), ["target_id"], "semi"
    )
    rank_window = Window.partitionBy("disease_id").orderBy(
        desc("genetic_score"), desc("score"), "target_id"
    )
    return candidates.select(
        *links.columns, row_number().over(rank_window).alias("rank")
    )


def find_repurposing_candidates(
    association_responses: DataFrame,
    drug_responses: DataFrame,
    limit: int = CANDIDATES_PER_DISEASE,
) -> DataFrame:
    """Return the top approved drugs per disease, ranked by the total evidence score of their targets.

    Scores are summed as integer points, so ranks do not depend on floating-point summation order.
    """
    drug_targets = drugs.get_named_drug_records(drug_responses).groupBy(
        "target_id", "drug"
    )
    drug_targets = with_group_stats(
        drug_targets.agg(F.max("trial_phase").alias("phase")),
        ["drug"],
        reach=F.max("phase"),
    )
    # Each target's collected drug list is bounded by the size of the single response it came from.
    approved_by_target = drug_targets.filter(
        col("reach") >= drugs.APPROVED_PHASE
    ).groupBy("target_id")
    links = targets.links(association_responses).select(
        "disease_id",
        "target_id",
        floor(col("score") * POINTS_PER_SCORE).alias("points"),
    )
    scored = (
        skew_join(
            links,
            approved_by_target.agg(collect_list("drug").alias("drugs")),
            ["target_id"],
        )
        .withColumn("drug", explode("drugs"))
        .groupBy("disease_id", "drug")
        .agg(count("*").alias("targets"), F.sum("points").alias("points"))
    )
    ranked = top_per_group(scored, ["disease_id"], [desc("points"), "drug"], limit)
    return ranked.select("disease_id", "rank", "drug", "targets", "points")


def compute_disease_breadth(responses: DataFrame) -> DataFrame:
    """Compute each target's linked disease count and the top disease's share of its total evidence score."""
    is_top_target = col("score") == F.max("score").over(
        Window.partitionBy("disease_id")
    )
    links = targets.links(responses).select(
        "disease_id", "target_id", "score", is_top_target.alias("is_first")
    )
    return (
        with_median_input(links, ["target_id"], col("score"))
        .groupBy("target_id")
        .agg(
            count("*").alias("diseases"),
            count_if("is_first").alias("first_places"),
            F.min(struct(-col("score"), "disease_id"))["disease_id"].alias(
                "best_disease"
            ),
            F.max("score").alias("best_score"),
            median("median_input").alias("median_score"),
            try_divide(F.max("score"), F.sum("score")).alias("specificity"),
        )
    )


def find_similar_disease_pairs(
    responses: DataFrame,
    min_jaccard: float = MIN_DISEASE_JACCARD,
    min_shared: int = MIN_SHARED_TARGETS,
) -> DataFrame:
    """Find all disease pairs whose top targets meet the ``min_jaccard`` and ``min_shared`` overlap thresholds."""
    top_targets = targets.top_n(
        targets.associations(responses), targets.CLASSIFIED_PER_DISEASE
    )
    target_sets = top_targets.groupBy(col("disease_id").alias("id")).agg(
        collect_set("target_id").alias("tokens")
    )
    pairs = similarity_join(
        target_sets.filter(size("tokens") >= min_shared),
        min_jaccard,
        min_shared=min_shared,
    )
    return pairs.select(
        col("id_a").alias("disease_a"),
        col("id_b").alias("disease_b"),
        col("shared").cast("long"),
        col("similarity").alias("jaccard"),
    )


def build_target_dossier(
    association_responses: DataFrame,
    drug_responses: DataFrame,
    target_dictionary: DataFrame,
    measurements: DataFrame,
) -> DataFrame:
    """Build one row per linked target summarizing its disease evidence, clinical drugs and gene-level chemistry."""
    evidence_stats = (
        targets.links(association_responses, "symbol")
        .groupBy("target_id")
        .agg(
            F.min("symbol").alias("symbol"),
            count("*").alias("diseases"),
            F.max("score").alias("best_score"),
        )
    )
    drug_stats = drugs.get_latest_drug_lists(
        drug_responses, ["drug_name", "trial_phase"]
    ).select(
        "target_id",
        size(array_distinct(array_compact("entries.drug.name")))
        .cast("long")
        .alias("drugs"),
        drugs.highest_phase().alias("max_phase"),
    )
    chemistry_stats = (
        compute_gene_potencies(measurements, target_dictionary)
        .groupBy("gene")
        .agg(
            count("*").alias("molecules"),
            count_if(col("pchembl") >= POTENT).alias("potent_molecules"),
            F.max("pchembl").alias("best_pchembl"),
        )
    )
    target_stats = evidence_stats.join(drug_stats, "target_id", "left").withColumn(
        "gene", lower("symbol")
    )
    joined = skew_join(target_stats, chemistry_stats, ["gene"], "left")
    return joined.drop("gene").fillna(0, ["drugs", "molecules", "potent_molecules"])


def molecules_by_evidence(
    silver: DataFrame, gene_panel: DataFrame, responses: DataFrame
) -> DataFrame:
    """Score molecules active on two or more target labels by summing the mean disease evidence of each label's genes."""
    genes = broadcast_if_small(gene_panel.withColumnRenamed("ensembl_id", "target_id"))
    gene_links = targets.links(responses).join(genes, "target_id")
    weights = materialize(
        gene_links.groupBy("diana_objetivo").agg(avg("score").alias("weight"))
    )
    hits = compute_max_potency(
        silver.filter(col("pchembl") >= ACTIVE), "diana_objetivo"
    )
    molecules = (
        hits.join(broadcast_if_small(weights), "diana_objetivo", "left")
        .groupBy("id_farmaco")
        .agg(
            count("*").alias("num_dianas"),
            F.sum(zeroifnull("weight")).alias("evidence_score"),
            F.min("pchembl").alias("weakest_pchembl"),
        )
    )
    return molecules.filter(col("num_dianas") >= 2)
