"""Validate landed responses and identify the lookups that need refetching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnull,
    lit,
    size,
    struct,
    unix_micros,
    when,
)

from assaylake.distributed.skew import with_group_stats
from assaylake.operators import targets
from assaylake.sources.responses import (
    ASSOCIATIONS,
    DRUGS,
    FAILED,
    OK,
    RECENCY,
    UnusableResponseError,
    parse_responses,
)

STALE_AFTER_HOURS = 720
_MICROS_PER_HOUR = 3_600_000_000


def get_response_statuses(
    association_responses: DataFrame, drug_responses: DataFrame
) -> DataFrame:
    """Union the responses of both services, with their ``kind``, ``status`` and number of ``entries``.

    Duplicates are kept. Supports streaming.
    """
    associations, drugs = (
        parse_responses(responses, kind).withColumns(
            {"kind": lit(kind.name), "entries": size("entries")}
        )
        for responses, kind in (
            (association_responses, ASSOCIATIONS),
            (drug_responses, DRUGS),
        )
    )
    return associations.unionByName(drugs).drop("root_name")


def mark_current(statuses: DataFrame) -> DataFrame:
    """Add ``is_current`` to deduplicated responses, true for the latest ok response per kind and request key."""
    recency = when(col("status") == OK, struct(*RECENCY))
    stats_df = with_group_stats(
        statuses, ["kind", "request_key"], latest=F.max(recency)
    )
    return stats_df.withColumn(
        "is_current", col("response_id").eqNullSafe(col("latest.response_id"))
    ).drop("latest")


def raise_if_unusable(unusable: DataFrame) -> None:
    """Enforce strict mode by raising if ``unusable`` is not empty. Expects ``disease_id`` and ``status`` columns."""
    first_row = unusable.first()
    if first_row is not None:
        raise UnusableResponseError(
            f"Disease {first_row.disease_id} has a response that is {first_row.status}."
        )


def refetch_worklist(
    association_responses: DataFrame,
    drug_responses: DataFrame,
    stale_after_hours: int = STALE_AFTER_HOURS,
) -> DataFrame:
    """Return the top targets whose drug lookup is missing, has always failed, or is stale as of the latest fetch."""
    top_entries = targets.top_n(
        targets.associations(association_responses), targets.CLASSIFIED_PER_DISEASE
    )
    disease_targets = top_entries.select("disease_id", "target_id").dropna().distinct()
    required_targets = disease_targets.groupBy("target_id").agg(
        count("*").alias("diseases")
    )

    is_failed = col("status") == FAILED
    fetched_micros = unix_micros("fetched_at")
    lookup_stats = (
        parse_responses(drug_responses, DRUGS)
        .groupBy(col("request_key").alias("target_id"))
        .agg(
            count_distinct(when(is_failed, col("response_id"))).alias("failures"),
            F.max(when(~is_failed, fetched_micros)).alias("answered"),
        )
    )
    age_micros = drug_responses.agg(F.max(fetched_micros)).scalar() - col("answered")
    reason = (
        when(isnull("failures"), "never_fetched")
        .when(isnull("answered"), "failed")
        .when(age_micros > stale_after_hours * _MICROS_PER_HOUR, "stale")
    )
    candidates = required_targets.join(lookup_stats, "target_id", "left").select(
        "target_id", reason.alias("reason"), "diseases", "failures"
    )
    return candidates.dropna(subset="reason").fillna(0)
