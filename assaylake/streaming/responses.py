"""Streaming flows for responses from the target-evidence service."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count,
    count_if,
    date_from_unix_date,
    desc,
    explode,
    floor,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    unix_micros,
    when,
)

from assaylake.operators import targets, validation
from assaylake.sources.responses import (
    ASSOCIATIONS,
    DRUGS,
    OK,
    RECENCY,
    STATUSES,
    get_latest_per_key,
    parse_ok_responses,
    parse_responses,
    explode_entries,
)
from assaylake.sources.workspace import Workspace
from assaylake.streaming.flow import (
    Flow,
    append_flow,
    deduplicate_stream,
    stage_batch,
    upsert_flow,
)

FOLLOW_UP_MINUTES = 30
JOIN_SALTS = 4

_MICROS_PER_MINUTE = 60_000_000
_MICROS_PER_DAY = 24 * 60 * _MICROS_PER_MINUTE
_DRUG = ["target_id", "drug_name"]


def top_targets_flow(responses: DataFrame, workspace: Workspace) -> Flow:
    """Maintain each disease's top targets in ``top_target_lists``, replacing the list when a newer one arrives.

    Each disease is stored as one row, so its entire list is replaced, and an empty list still supersedes older ones.
    """
    columns = ["target_id", "score", *targets.DATATYPE_DETAILS]
    schema = parse_ok_responses(responses, ASSOCIATIONS, columns).schema
    table = workspace.keyed_table("top_target_lists", schema, ["request_key"])

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        is_ok = col("status") == OK
        top_entries = targets.best_entries(col("entries"), targets.EXPORTED_PER_DISEASE)
        trimmed = {"entries": top_entries, "body": when(~is_ok, col("body"))}
        parsed = stage_batch(
            workspace,
            "top_targets",
            parse_responses(batch, ASSOCIATIONS, columns).withColumns(trimmed),
        )
        quarantined = parsed.filter(~is_ok).select(*batch.columns, "status")
        workspace.store(f"top_targets_set_aside/batch={batch_id}", quarantined)
        table.commit(
            table.newer_rows(get_latest_per_key(parsed.filter(is_ok)), RECENCY),
            batch_id,
        )

    def read_result() -> DataFrame:
        return targets.top_targets(
            targets.explode_disease_entries(table.read(), columns), keep=["response_id"]
        )

    return Flow(
        workspace,
        "top_target_lists",
        responses.writeStream.foreachBatch(process_batch),
        read_result,
    )


def fetch_health_flow(
    association_responses: DataFrame, drug_responses: DataFrame, workspace: Workspace
) -> Flow:
    """Maintain status counts, retry counts and the failure rate per service and UTC day in ``fetch_health``."""
    utc_day = date_from_unix_date(
        floor(unix_micros("fetched_at") / _MICROS_PER_DAY).cast("int")
    )
    statuses = validation.get_response_statuses(association_responses, drug_responses)
    dated_statuses = statuses.select(
        "kind", "response_id", utc_day.alias("fetch_day"), "status", "attempts"
    )
    daily_metrics = (
        deduplicate_stream(dated_statuses, ["kind", "response_id"])
        .groupBy("kind", "fetch_day")
        .agg(
            count("*").alias("responses"),
            *[count_if(col("status") == status).alias(status) for status in STATUSES],
            count_if(col("attempts") > 1).alias("retried"),
        )
        .withColumn("failure_rate", col("failed") / col("responses"))
    )
    return upsert_flow(workspace, "fetch_health", daily_metrics, ["kind", "fetch_day"])


def phase_milestones_flow(responses: DataFrame, workspace: Workspace) -> Flow:
    """Track in ``phase_milestones`` when each drug was first seen at each new highest phase for a target.

    A late response can backdate or remove a milestone, but can never turn a discarded observation into one, so the
    milestones are the only state needed.
    """
    columns = ["drug_name", "trial_phase"]
    observations = (
        explode_entries(parse_ok_responses(responses, DRUGS, columns), DRUGS, columns)
        .filter((col("drug_name") != "") & isnotnull("trial_phase"))
        .select("request_key", "drug_name", "trial_phase", struct(*RECENCY))
        .toDF(*_DRUG, "phase", "seen")
    )
    schema = _compute_milestones(
        workspace.spark.createDataFrame([], observations.schema)
    ).schema
    table = workspace.keyed_table("phase_milestones", schema, _DRUG)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        first_seen = stage_batch(
            workspace,
            "milestones",
            batch.groupBy(*_DRUG, "phase").agg(F.min("seen").alias("seen")),
        )
        existing = table.lookup(first_seen)
        updated = _compute_milestones(
            first_seen.unionByName(existing.select(*_DRUG, inline("milestones")))
        )
        table.commit(updated.join(existing, updated.columns, "anti"), batch_id)

    def read_result() -> DataFrame:
        exploded = table.read().select(
            "*", posexplode("milestones").alias("place", "milestone")
        )
        return exploded.select(
            *_DRUG,
            "milestone.phase",
            col("milestone.seen.fetched_at").alias("first_seen"),
            get("milestones.phase", col("place") - 1).alias("previous_phase"),
        )

    return Flow(
        workspace,
        "phase_milestones",
        observations.writeStream.foreachBatch(process_batch),
        read_result,
    )


def _compute_milestones(observations: DataFrame) -> DataFrame:
    """Collect, per target and drug, the phases observed before any higher phase, in ascending order."""
    first_seen = observations.groupBy(*_DRUG, "phase").agg(F.min("seen").alias("seen"))
    higher_phases = (
        Window.partitionBy(*_DRUG)
        .orderBy(desc("phase"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        first_seen.withColumn("overtaken", F.min("seen").over(higher_phases))
        .filter(isnull("overtaken") | (col("seen") < col("overtaken")))
        .groupBy(*_DRUG)
        .agg(sort_array(collect_list(struct("phase", "seen"))).alias("milestones"))
    )


def discovery_join_flow(
    association_responses: DataFrame,
    drug_responses: DataFrame,
    workspace: Workspace,
    window_minutes: int = FOLLOW_UP_MINUTES,
    num_salts: int = JOIN_SALTS,
) -> Flow:
    """Append to ``discovery_matches`` each drug response up to ``window_minutes`` after a disease fetch of its target.

    The join key includes a time bucket. This spreads a hot target across tasks, and compares each fetch with two
    buckets of drug responses instead of the target's full history. To handle skew from bulk fetches in one bucket,
    the fetches are salted across ``num_salts`` keys, and each drug response is replicated to all of them.
    """
    window_micros = window_minutes * _MICROS_PER_MINUTE
    event_time = unix_micros("fetched_at")
    bucket = floor(event_time / window_micros)

    def summarize_responses(parsed: DataFrame, summary: Column) -> DataFrame:
        return deduplicate_stream(
            parsed.select("request_key", *RECENCY, summary.alias("summary")),
            ["response_id"],
        )

    top_entries = targets.best_entries(col("entries"), targets.CLASSIFIED_PER_DISEASE)
    associations = parse_ok_responses(
        association_responses, ASSOCIATIONS, ["target_id", "score"]
    )
    disease_fetches = (
        summarize_responses(associations, array_distinct(top_entries["target"]["id"]))
        .select("response_id", "request_key", event_time, bucket, explode("summary"))
        .toDF("response_id", "disease_id", "asked", "slot", "target_id")
        .withColumn("salt", pmod(F.hash("response_id"), lit(num_salts)))
    )
    drug_fetches = (
        summarize_responses(parse_ok_responses(drug_responses, DRUGS), size("entries"))
        .select(
            "response_id",
            "request_key",
            "summary",
            event_time,
            explode(array(bucket - 1, bucket)),
        )
        .toDF("drug_response_id", "target_id", "drug_records", "answered", "slot")
        .withColumn("salt", explode(lit(list(range(num_salts)))))
    )
    within_window = (col("answered") - col("asked")).between(0, window_micros)
    matches = disease_fetches.join(drug_fetches, ["target_id", "slot", "salt"]).filter(
        within_window
    )
    columns = [
        "response_id",
        "target_id",
        "drug_response_id",
        "disease_id",
        "drug_records",
    ]
    return append_flow(workspace, "discovery_matches", matches.select(*columns))
