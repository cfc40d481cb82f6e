"""Functions for sparse evidence arrays, ``array<struct<id, score>>``. Duplicate ids resolve to the last occurrence."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_position,
    array_size,
    coalesce,
    get,
    lit,
    map_from_arrays,
    reverse,
    transform,
    when,
)

UNKNOWN = "Unknown"


def last_score(scores: Column, evidence_id: Column | str) -> Column:
    """Return the last score for ``evidence_id``, or null. Avoids lambdas so the expression supports JVM codegen."""
    position_from_end = array_position(reverse(scores["id"]), evidence_id).cast("int")
    return get(scores["score"], array_size(scores) - position_from_end)


def score_or_zero(scores: Column, evidence_id: Column | str) -> Column:
    """Return the score for ``evidence_id``, or 0 if it is missing or null."""
    return coalesce(last_score(scores, evidence_id), lit(0.0))


def max_score(scores: Column, evidence_ids: tuple[str, ...]) -> Column:
    """Return the highest score among ``evidence_ids``, treating missing scores as 0."""
    return array_max(
        array(*[score_or_zero(scores, evidence_id) for evidence_id in evidence_ids])
    )


def scores_to_map(scores: Column) -> Column:
    """Convert the array to a map from each non-null id to its last score, with keys in first-seen order."""
    ids = array_distinct(array_compact(scores["id"]))
    return map_from_arrays(
        ids, transform(ids, lambda evidence_id: last_score(scores, evidence_id))
    )


def first_class(classes: Column) -> Column:
    """Return the label of a target's first class (even if null), or ``Unknown`` if it has no classes."""
    return when(array_size(classes) > 0, get(classes, 0)["label"]).otherwise(UNKNOWN)
