"""Resolve gene names to target ids and sample their activity records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lower, min_by

from assaylake.distributed.ranking import top_per_group
from assaylake.distributed.skew import skew_join
from assaylake.operators.silver import filter_activities
from assaylake.runtime import broadcast_if_small, materialize, repartition_if_small
from assaylake.schemas import TARGET

SAMPLE_SIZE = 10


def build_gene_index(target_dictionary: DataFrame) -> DataFrame:
    """Map each lowercase ``gene`` to the first target listed by the service and the number of ``candidates``."""
    return target_dictionary.groupBy(lower("target_gene_name").alias("gene")).agg(
        min_by("target_chembl_id", "pos").alias("target_chembl_id"),
        count_distinct("target_chembl_id").alias("candidates"),
    )


def get_gene_targets(target_dictionary: DataFrame) -> DataFrame:
    """Return the distinct pairs of target id and lowercase ``gene``."""
    return target_dictionary.select(
        "target_chembl_id", lower("target_gene_name").alias("gene")
    ).distinct()


def resolve_targets(lookups: DataFrame, target_dictionary: DataFrame) -> DataFrame:
    """Resolve each gene name to a target, case-insensitively and without trimming whitespace.

    Unmatched names get a null id and 0 candidates.
    """
    normalized_lookups = lookups.select(
        "lookup_id", "gene_name", lower("gene_name").alias("gene")
    )
    return (
        skew_join(
            normalized_lookups, build_gene_index(target_dictionary), ["gene"], "left"
        )
        .drop("gene")
        .fillna({"candidates": 0})
    )


def sample_activities(
    activities: DataFrame, targets: DataFrame, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return each target's first ``sample_size`` IC50 records by activity id, in any units and with all columns.

    The ids are selected using only three columns, so the full wide table is filtered but never sorted. Range
    predicates on the target ids, and then on the selected ids, are pushed down to the scans for file skipping.
    """
    target_ids = targets.select(TARGET).distinct()
    records = filter_activities(activities, units=None).filter(
        _within_range(targets, TARGET)
    )
    candidate_ids = records.select(TARGET, "activity_id").join(
        broadcast_if_small(target_ids), TARGET, "semi"
    )
    sampled_ids = materialize(
        top_per_group(candidate_ids, [TARGET], ["activity_id"], sample_size).select(
            "activity_id"
        )
    )
    sampled_records = skew_join(
        records.filter(_within_range(sampled_ids, "activity_id")),
        sampled_ids,
        ["activity_id"],
        "semi",
    )
    return top_per_group(sampled_records, [TARGET], ["activity_id"], sample_size)


def sample_lookup_records(
    resolved_lookups: DataFrame, activities: DataFrame, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return sampled records for each resolved lookup. Each target is sampled once, even if requested repeatedly."""
    requests = resolved_lookups.select("lookup_id", "target_chembl_id").dropna()
    samples = materialize(sample_activities(activities, requests, sample_size))
    lookup_samples = skew_join(
        repartition_if_small(requests, "lookup_id"), samples, ["target_chembl_id"]
    )
    return lookup_samples.select("lookup_id", "rank", *activities.columns)


def _within_range(df: DataFrame, column: str) -> Column:
    return col(column).between(*df.agg(F.min(column), F.max(column)).first())
