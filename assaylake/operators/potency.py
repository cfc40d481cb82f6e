"""Potency analyses across all recorded targets. Input comes from ``silver.get_delivered_measurements``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    desc,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    median,
    pmod,
    stddev_pop,
    struct,
    try_divide,
    when,
    xxhash64,
)

from assaylake.distributed.overlaps import find_shared_members
from assaylake.distributed.ranking import top_per_group
from assaylake.distributed.skew import skew_join, with_group_stats, with_median_input
from assaylake.functions.numbers import plain_number
from assaylake.functions.potency import POTENT, TENFOLD_LOG_DIFF, log_difference
from assaylake.functions.text import blank_to_null
from assaylake.operators.genes import get_gene_targets
from assaylake.operators.silver import compute_max_potency, deduplicate_measurements
from assaylake.runtime import broadcast_if_small, materialize
from assaylake.schemas import TARGET

HUMAN = "human"
SHORTLIST_SIZE = 10
MIN_SHARED_MOLECULES = 3
SIGNED_DECIMAL_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"

_PARETO_FRONT_BUCKETS = 256


def get_top_molecules(measurements: DataFrame, size: int = SHORTLIST_SIZE) -> DataFrame:
    """Return each target's most potent molecules, breaking ties by most measurements, then smallest id."""
    best_activity = F.min(struct(-col("pchembl"), "activity_id"))
    molecules = (
        deduplicate_measurements(measurements)
        .groupBy(TARGET, "id_farmaco")
        .agg(
            F.max("pchembl").alias("best_pchembl"),
            best_activity["activity_id"].alias("best_activity_id"),
            count("*").alias("measurements"),
        )
    )
    order_by = [desc("best_pchembl"), desc("measurements"), "id_farmaco"]
    ranked = top_per_group(molecules, [TARGET], order_by, size)
    return ranked.select(
        TARGET, "rank", "id_farmaco", "best_pchembl", "best_activity_id", "measurements"
    )


def compute_selectivity(measurements: DataFrame) -> DataFrame:
    """Compute fold selectivity between the top two targets of each molecule measured on multiple targets."""
    potencies = with_group_stats(
        compute_max_potency(measurements, TARGET),
        ["id_farmaco"],
        targets=count("*"),
        potent_targets=count_if(col("pchembl") >= POTENT),
    )
    top_two = top_per_group(
        potencies.filter(col("targets") >= 2),
        ["id_farmaco"],
        [desc("pchembl"), TARGET],
        2,
    )
    second_best = lead(struct(TARGET, "pchembl")).over(
        Window.partitionBy("id_farmaco").orderBy("rank")
    )
    return (
        top_two.withColumn("second", second_best)
        .filter(isnotnull("second"))
        .select(
            "id_farmaco",
            "targets",
            col(TARGET).alias("best_target"),
            col("pchembl").alias("best_pchembl"),
            col("second")[TARGET].alias("second_target"),
            col("second.pchembl").alias("second_pchembl"),
            F.pow(10.0, col("pchembl") - col("second.pchembl")).alias(
                "fold_selectivity"
            ),
            "potent_targets",
        )
    )


def compute_target_overlaps(
    measurements: DataFrame, min_shared: int = MIN_SHARED_MOLECULES
) -> DataFrame:
    """Compute Jaccard similarity and potency correlation for target pairs that share molecules."""
    potencies = materialize(compute_max_potency(measurements, TARGET))
    a, b = col("value_a"), col("value_b")
    both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    pairs = (
        find_shared_members(potencies, TARGET, "id_farmaco", "pchembl", min_shared)
        .groupBy(col("group_a").alias("target_a"), col("group_b").alias("target_b"))
        .agg(
            count("*").alias("shared"),
            count_if(least(a, b) >= POTENT).alias("potent_on_both"),
            when(
                both_vary, try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))
            ).alias("correlation"),
        )
        .filter(col("shared") >= min_shared)
    )
    molecule_counts = potencies.groupBy(TARGET).count()
    for side in "ab":
        pairs = pairs.join(
            molecule_counts.toDF(f"target_{side}", f"size_{side}"), f"target_{side}"
        )
    jaccard = col("shared") / (col("size_a") + col("size_b") - col("shared"))
    return pairs.select(
        "target_a",
        "target_b",
        "shared",
        "potent_on_both",
        jaccard.alias("jaccard"),
        "correlation",
    )


def find_off_panel_activity(measurements: DataFrame, panel: DataFrame) -> DataFrame:
    """Find the strongest off-panel activity of each molecule that is potent on the panel."""
    on_panel = panel.select(TARGET, lit(True).alias("on_panel")).distinct()
    potencies = compute_max_potency(
        measurements.join(broadcast_if_small(on_panel), TARGET, "left"),
        TARGET,
        "on_panel",
    )
    is_off_panel = isnull("on_panel")
    molecules = potencies.groupBy("id_farmaco").agg(
        F.max(when(~is_off_panel, col("pchembl"))).alias("panel_pchembl"),
        count_if(is_off_panel).alias("off_targets"),
        F.min(when(is_off_panel, struct(-col("pchembl"), TARGET)))[TARGET].alias(
            "off_target"
        ),
        F.max(when(is_off_panel, col("pchembl"))).alias("off_pchembl"),
    )
    verdict = when(col("off_targets") == 0, "untested").when(
        col("off_pchembl") >= POTENT, "liability"
    )
    return molecules.filter(col("panel_pchembl") >= POTENT).withColumn(
        "verdict", verdict.otherwise("clear")
    )


def compute_efficiency_front(measurements: DataFrame) -> DataFrame:
    """Return the measurements on each target's Pareto front of potency and lipophilic efficiency.

    Only the highest efficiency at each potency can be on the front. Those points are first pruned within hash
    buckets, so the per-target window only processes each bucket's non-dominated points.
    """
    efficiency = plain_number(
        col("ligand_efficiency.lle"), SIGNED_DECIMAL_PATTERN
    ).alias("lle")
    rows = measurements.select(
        "activity_id", TARGET, "id_farmaco", "pchembl", efficiency
    ).dropna(subset="lle")
    points = rows.groupBy(TARGET, "pchembl").agg(F.max("lle").alias("lle"))
    bucket_fronts = _filter_non_dominated(
        points, TARGET, pmod(xxhash64("pchembl"), lit(_PARETO_FRONT_BUCKETS))
    )
    front = materialize(_filter_non_dominated(bucket_fronts, TARGET))
    return (
        skew_join(rows, front, front.columns, "semi").select(*rows.columns).distinct()
    )


def _filter_non_dominated(points: DataFrame, *keys: Column | str) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(desc("pchembl"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_prior_max = points.withColumn("rival", F.max("lle").over(window))
    return with_prior_max.filter(isnull("rival") | (col("lle") > col("rival"))).drop(
        "rival"
    )


def compute_yearly_trend(measurements: DataFrame) -> DataFrame:
    """Compute measurement counts, new molecule counts and running max potency per target and publication year."""
    dated = measurements.filter(col("anio") > 0)
    yearly_stats = (
        deduplicate_measurements(dated, "anio")
        .groupBy(TARGET, "anio")
        .agg(
            count("*").alias("measurements"),
            avg("pchembl").alias("potencia_media"),
            F.max("pchembl").alias("best"),
        )
    )
    first_seen = dated.groupBy(TARGET, "id_farmaco").agg(F.min("anio").alias("anio"))
    new_molecules = first_seen.groupBy(TARGET, "anio").agg(
        count("*").alias("new_molecules")
    )
    window = Window.partitionBy(TARGET).orderBy("anio")
    previous_best = F.max("best").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_stats = {
        "known_molecules": F.sum("new_molecules").over(window),
        "best_so_far": F.max("best").over(window),
        "is_record": coalesce(col("best") > previous_best, lit(True)),
    }
    return (
        yearly_stats.join(new_molecules, [TARGET, "anio"], "left")
        .fillna(0)
        .withColumns(running_stats)
        .drop("best")
    )


def compute_mutation_shifts(measurements: DataFrame) -> DataFrame:
    """Summarize potency shifts per target and mutation, for molecules also tested on the wild-type protein."""
    variant_keys = [TARGET, "id_farmaco", "mutation"]
    rows = deduplicate_measurements(
        measurements, blank_to_null(col("assay_variant_mutation")).alias("mutation")
    )
    medians = (
        with_median_input(rows, variant_keys, col("pchembl"))
        .groupBy(*variant_keys)
        .agg(median("median_input").alias("potency"))
    )
    wild_type_potency = F.max(when(isnull("mutation"), col("potency")))
    paired = with_group_stats(
        medians, [TARGET, "id_farmaco"], normal=wild_type_potency
    ).dropna()
    shifts = paired.select(
        *variant_keys, log_difference(col("potency"), col("normal")).alias("shift")
    )
    return (
        with_median_input(shifts, [TARGET, "mutation"], col("shift"))
        .groupBy(TARGET, "mutation")
        .agg(
            count("*").alias("molecules"),
            median("median_input").alias("median_shift"),
            count_if(col("shift") <= -TENFOLD_LOG_DIFF).alias("resistant"),
            F.min(struct("shift", "id_farmaco"))["id_farmaco"].alias("worst_molecule"),
        )
    )


def compute_gene_potencies(
    measurements: DataFrame, dictionary: DataFrame, *keys: str
) -> DataFrame:
    """Compute each molecule's max potency per lowercase ``gene`` and ``keys``, across all of the gene's targets."""
    with_genes = measurements.join(
        broadcast_if_small(get_gene_targets(dictionary).dropna()), TARGET
    )
    return compute_max_potency(with_genes, "gene", *keys)


def compute_species_differences(
    measurements: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Compare non-human and human potencies of the same molecules, aggregated by gene and species."""
    with_organism = measurements.withColumnRenamed(
        "target_organism", "organism"
    ).filter(col("organism") != "")
    potencies = compute_gene_potencies(with_organism, dictionary, "organism").filter(
        col("gene") != ""
    )
    is_human = col("organism") == HUMAN
    paired = with_group_stats(
        potencies, ["gene", "id_farmaco"], human=F.max(when(is_human, col("pchembl")))
    )
    return (
        paired.filter(~is_human & isnotnull("human"))
        .withColumn("difference", F.abs(log_difference(col("pchembl"), col("human"))))
        .groupBy("gene", "organism")
        .agg(
            count("*").alias("molecules"),
            avg("difference").alias("mean_difference"),
            count_if(col("difference") >= TENFOLD_LOG_DIFF).alias("tenfold_apart"),
        )
    )
