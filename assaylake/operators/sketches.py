"""Approximate aggregations using bounded-size sketches, which Spark builds per task and merges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
)

from assaylake.operators.silver import deduplicate_measurements

CELL_KEYS = ["target_chembl_id", "nivel_potencia"]

# 2^14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
HLL_PRECISION = 14

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# With this many counters, a count is overestimated by at most 1/4,000 of the label's row count.
TRACKED_MOLECULES = 10_000
_MERGING_TASKS = 500


def molecule_sketches(measurements: DataFrame) -> DataFrame:
    """Compute the exact measurement count and a HyperLogLog ``sketch`` of molecules per target and potency band."""
    return (
        deduplicate_measurements(measurements, "nivel_potencia")
        .groupBy(*CELL_KEYS)
        .agg(
            count("*").alias("measurements"),
            hll_sketch_agg("id_farmaco", HLL_PRECISION).alias("sketch"),
        )
    )


def estimate_distinct_molecules(sketches: DataFrame) -> DataFrame:
    """Estimate distinct molecules per cell, per target and overall. ``sketches`` may be a union of several loads."""
    rollup_level = (
        when(grouping_id() == 0, "cell")
        .when(grouping_id() == 1, "target")
        .otherwise("all")
    )
    merged = sketches.rollup(*CELL_KEYS).agg(
        rollup_level.alias("level"),
        F.sum("measurements").alias("measurements"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("molecules"),
    )
    return merged.select("level", *CELL_KEYS, "measurements", "molecules")


def estimate_potency_quantiles(measurements: DataFrame) -> DataFrame:
    """Compute approximate potency quantiles per target, along with the exact count, minimum and maximum."""
    estimates = percentile_approx(
        "pchembl", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        deduplicate_measurements(measurements)
        .groupBy("target_chembl_id")
        .agg(
            count("*").alias("measurements"),
            F.min("pchembl").alias("min_pchembl"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
            F.max("pchembl").alias("max_pchembl"),
        )
    )


def find_frequent_molecules(silver: DataFrame, k: int = 200) -> DataFrame:
    """Find heavy hitters: recurring molecules with about ``1 / k`` or more of a label's rows (Misra-Gries counters).

    Counts are never underestimated, so there are no false negatives. Partial sketches are merged in two stages to
    avoid shuffling every task's sketch for a label to a single task.
    """
    capacity = lit(TRACKED_MOLECULES)
    salted = silver.withColumn("share", spark_partition_id() % _MERGING_TASKS).groupBy(
        "diana_objetivo", "share"
    )
    partial_sketches = salted.agg(
        count("*").alias("rows"),
        call_function("approx_top_k_accumulate", "id_farmaco", capacity).alias(
            "summary"
        ),
    )
    merged_sketch = call_function("approx_top_k_combine", "summary", capacity)
    top_items = call_function("approx_top_k_estimate", merged_sketch, lit(2 * k))
    per_label = partial_sketches.groupBy("diana_objetivo").agg(
        F.sum("rows").alias("total"), top_items.alias("leaders")
    )
    molecules = per_label.select(
        "diana_objetivo",
        inline("leaders").alias("id_farmaco", "num_apariciones"),
        "total",
    )
    row_count = col("num_apariciones")
    return molecules.filter((row_count >= 2) & (row_count * k >= col("total")))
