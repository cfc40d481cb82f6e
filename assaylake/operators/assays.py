"""Comparability of a target's assays. Each operator takes the output of ``silver.get_delivered_measurements``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    to_json,
    when,
    zeroifnull,
)

from assaylake.distributed.components import connected_components
from assaylake.distributed.overlaps import find_shared_members
from assaylake.distributed.skew import HotKeys, skew_join, with_group_stats
from assaylake.functions.potency import TENFOLD_LOG_DIFF, log_difference
from assaylake.operators.silver import compute_max_potency, deduplicate_measurements
from assaylake.runtime import materialize
from assaylake.schemas import ASSAY, TARGET

MIN_SHARED_MOLECULES = 5
BIAS_ITERATIONS = 10

_ITERATIONS_PER_CHECKPOINT = 3


def _filter_with_assay_id(measurements: DataFrame) -> DataFrame:
    return measurements.filter(col(ASSAY) != "")


def compute_assay_agreement(
    measurements: DataFrame, min_shared: int = MIN_SHARED_MOLECULES
) -> DataFrame:
    """Summarize potency differences for each pair of a target's assays sharing at least ``min_shared`` molecules."""
    potencies = compute_max_potency(_filter_with_assay_id(measurements), TARGET, ASSAY)
    return (
        find_shared_members(
            potencies, ASSAY, "id_farmaco", "pchembl", min_shared, scope=[TARGET]
        )
        .withColumn("difference", F.abs(log_difference(col("value_a"), col("value_b"))))
        .groupBy(
            TARGET, col("group_a").alias("assay_a"), col("group_b").alias("assay_b")
        )
        .agg(
            count("*").alias("shared"),
            avg("difference").alias("mean_difference"),
            F.max("difference").alias("max_difference"),
            count_if(col("difference") >= TENFOLD_LOG_DIFF).alias("tenfold_apart"),
        )
        .filter(col("shared") >= min_shared)
    )


def networks(measurements: DataFrame) -> DataFrame:
    """Assign each assay to a network: a connected component of its target's assays, linked by shared molecules.

    A molecule links its assays only to its anchor (the minimum assay id), so a common reference compound adds
    a star to the graph rather than a clique.
    """
    assay_molecules = (
        _filter_with_assay_id(measurements)
        .select(TARGET, ASSAY, "id_farmaco")
        .distinct()
    )
    with_anchor = with_group_stats(
        assay_molecules, [TARGET, "id_farmaco"], anchor=F.min(ASSAY)
    )
    # Count each molecule only at its anchor so the counts sum to the network's distinct molecule count.
    edges = with_anchor.groupBy(TARGET, ASSAY, "anchor").agg(
        count_if(col(ASSAY) == col("anchor")).alias("own")
    )
    node, anchor = (to_json(array(TARGET, assay)) for assay in (ASSAY, "anchor"))
    edges = materialize(edges.withColumns({"node": node, "anchor": anchor}))

    assays = edges.groupBy("node", TARGET, ASSAY).agg(F.sum("own").alias("own"))
    assay_components = assays.join(
        connected_components(edges.select("node", "anchor")), "node", "left"
    )
    return with_group_stats(
        assay_components.withColumn("component", coalesce("component", "node")),
        ["component"],
        network_id=F.min(ASSAY),
        assays=count("*"),
        molecules=F.sum("own"),
    ).select(TARGET, ASSAY, "network_id", "assays", "molecules")


def compute_bias_adjusted_potencies(
    measurements: DataFrame, iterations: int = BIAS_ITERATIONS
) -> DataFrame:
    """Compute the mean potency per target and molecule, both raw and adjusted for assay bias.

    Molecule potencies and assay biases are fitted alternately. Each bias is shrunk as if its assay had one extra
    unbiased measurement. ``iterations`` is the number of potency updates.
    """
    deduplicated = deduplicate_measurements(_filter_with_assay_id(measurements), ASSAY)
    potency_totals = deduplicated.groupBy(TARGET, "id_farmaco", ASSAY).agg(
        count("*").alias("n"), F.sum("pchembl").alias("sum")
    )
    potency_totals = materialize(
        with_group_stats(potency_totals, [TARGET, "id_farmaco"], assays=count("*"))
    )
    with_bias = skew_join(
        potency_totals,
        _fit_assay_biases(potency_totals, iterations - 1),
        [TARGET, ASSAY],
        "left",
    )
    return with_bias.groupBy(TARGET, "id_farmaco").agg(
        F.sum("n").alias("measurements"),
        (F.sum("sum") / F.sum("n")).alias("potencia_media"),
        (F.sum(col("sum") - col("n") * zeroifnull("bias")) / F.sum("n")).alias(
            "adjusted_pchembl"
        ),
    )


def _fit_assay_biases(potency_totals: DataFrame, iterations: int) -> DataFrame:
    """Estimate the bias of each assay that shares a molecule with another; all other biases are implicitly 0.

    The fit is linear, so molecules measured in only one assay (usually the majority) can be pooled into a
    single unit per assay without changing any bias.
    """
    is_shared = col("assays") > 1
    unit_key = when(is_shared, col("id_farmaco")).otherwise(col(ASSAY))
    pooled = potency_totals.groupBy(
        TARGET, ASSAY, is_shared.alias("shared"), unit_key.alias("unit")
    ).agg(F.sum("n").alias("n"), F.sum("sum").alias("sum"), lit(0.0).alias("bias"))
    linked = with_group_stats(pooled, [TARGET, ASSAY], linked=bool_or("shared")).filter(
        "linked"
    )
    state = materialize(linked.drop("linked"))

    unit_hot_keys = HotKeys.find(state, [TARGET, "shared", "unit"])
    assay_hot_keys = HotKeys.find(state, [TARGET, ASSAY])
    n = col("n")
    total = col("total")
    weight = col("weight")
    for iteration in range(1, iterations + 1):
        state = unit_hot_keys.with_stats(
            state, total=F.sum(col("sum") - n * col("bias")), weight=F.sum(n)
        )
        state = state.withColumn("level", total / weight).drop(
            "total", "weight", "bias"
        )
        state = assay_hot_keys.with_stats(
            state, total=F.sum(col("sum") - n * col("level")), weight=F.sum(n)
        )
        state = state.withColumn("bias", total / (weight + 1)).drop(
            "total", "weight", "level"
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            state = materialize(state)
    return state.groupBy(TARGET, ASSAY).agg(F.max("bias").alias("bias"))
