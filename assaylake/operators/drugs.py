"""Current and point-in-time views of the known drugs for each target."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    row_number,
    size,
    struct,
    unix_micros,
    upper,
    when,
)

from assaylake.distributed.skew import detect_hot_keys, skew_join
from assaylake.functions.scores import UNKNOWN
from assaylake.functions.text import fill_blank
from assaylake.operators import targets
from assaylake.sources.responses import (
    DRUGS,
    get_latest_per_key,
    parse_ok_responses,
    explode_entries,
)

APPROVED_PHASE = 4
STOPPED_STATUSES = ("Terminated", "Withdrawn", "Suspended")


def get_latest_drug_lists(responses: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``entries`` (possibly empty) of the latest successful response for each ``target_id``."""
    latest = get_latest_per_key(parse_ok_responses(responses, DRUGS, columns))
    return latest.select(col("request_key").alias("target_id"), "entries")


def highest_phase() -> Column:
    """Return the highest trial phase in a row's ``entries``, or null if there is none."""
    return array_max("entries.phase")


def drug_records(
    responses: DataFrame, columns: Sequence[str] = tuple(DRUGS.columns)
) -> DataFrame:
    """Return one row per entry in each target's latest successful response. Failed or unknown lookups yield none."""
    return _explode_drug_records(get_latest_drug_lists(responses, columns), columns)


def get_named_drug_records(responses: DataFrame) -> DataFrame:
    """Return the target, uppercase name (``drug``) and trial phase of each record that has a drug name."""
    named_records = drug_records(responses, ["drug_name", "trial_phase"]).filter(
        col("drug_name") != ""
    )
    return named_records.select(
        "target_id", upper("drug_name").alias("drug"), "trial_phase"
    )


def join_target_drugs(
    df: DataFrame, responses: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Inner join ``df`` to the drug records on ``target_id``, dropping targets without drugs.

    The drug arrays are exploded after the join, so the expanded rows are never shuffled.
    """
    drug_lists = get_latest_drug_lists(responses, columns).filter(size("entries") > 0)
    return _explode_drug_records(skew_join(df, drug_lists, ["target_id"]), columns)


def drug_landscape(classified_targets: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the drugs and trials for classified targets, across all indications."""
    target_details = classified_targets.select(
        "disease_id",
        "target_id",
        col("symbol").alias("target_symbol"),
        col("category").alias("target_category"),
    )
    columns = ["drug_name", "drug_type", "trial_phase", "trial_status"]
    return join_target_drugs(target_details, responses, columns).select(
        *target_details.columns, *columns
    )


def build_landscape_as_of(
    association_responses: DataFrame, drug_responses: DataFrame
) -> DataFrame:
    """As-of join the top targets of each historical disease fetch to the latest drug response at fetch time.

    Both event types are unioned into one timeline per target, and each fetch takes the preceding drug response.
    A range join on target and time would instead compare every fetch with every response.
    """
    event_time = unix_micros("fetched_at").alias("moment")
    entries = targets.explode_disease_entries(
        targets.get_all_association_lists(association_responses), ["target_id", "score"]
    )
    fetch_events = targets.top_n(entries, targets.CLASSIFIED_PER_DISEASE).select(
        "response_id",
        "rank",
        "disease_id",
        "target_id",
        event_time,
        lit(True).alias("is_fetch"),
    )
    drug_summary = struct(
        col("response_id").alias("drug_response_id"),
        size("entries").alias("drug_records"),
        highest_phase().alias("max_phase"),
    )
    drug_events = parse_ok_responses(drug_responses, DRUGS, ["trial_phase"]).select(
        "response_id",
        col("request_key").alias("target_id"),
        event_time,
        lit(False).alias("is_fetch"),
        drug_summary.alias("answer"),
    )
    timeline, hot_keys = detect_hot_keys(
        fetch_events.unionByName(drug_events.distinct(), allowMissingColumns=True),
        ["target_id"],
    )
    with_previous = hot_keys.with_neighbours(
        timeline, ["moment", "is_fetch", "response_id"], "answer"
    )
    return with_previous.filter("is_fetch").select(
        "response_id", "rank", "disease_id", "target_id", "previous.*"
    )


def summarize_phases_by_category(
    classified_targets: DataFrame, responses: DataFrame
) -> DataFrame:
    """Count the drug landscape's records, targets, drugs and stopped trials per evidence category and trial phase.

    A target's records are weighted by its occurrence count instead of being duplicated for every disease.
    """
    target_counts = classified_targets.groupBy(
        "target_id", col("category").alias("target_category")
    ).count()
    records = join_target_drugs(
        target_counts, responses, ["drug_name", "trial_phase", "trial_status"]
    )
    is_stopped = col("trial_status").isin(*STOPPED_STATUSES)
    phase_stats = records.groupBy("target_category", "trial_phase").agg(
        F.sum("count").alias("records"),
        count_distinct("target_id").alias("targets"),
        count_distinct("drug_name").alias("drugs"),
        F.sum(when(is_stopped, col("count")).otherwise(0)).alias("stopped"),
    )
    category_total = F.sum("records").over(Window.partitionBy("target_category"))
    return phase_stats.withColumns(
        {
            "stop_rate": col("stopped") / col("records"),
            "phase_share": col("records") / category_total,
        }
    )


def find_multitarget_drugs(responses: DataFrame) -> DataFrame:
    """Find drugs listed for two or more targets, along with the target that has the most records for each."""
    per_target = (
        get_named_drug_records(responses)
        .groupBy("drug", "target_id")
        .agg(count("*").alias("rows"), F.max("trial_phase").alias("phase"))
    )
    drugs = per_target.groupBy("drug").agg(
        count("*").alias("targets"),
        F.sum("rows").alias("records"),
        F.max("phase").alias("max_phase"),
        count_if(col("phase") >= APPROVED_PHASE).alias("approved_targets"),
        F.min(struct(-col("rows"), "target_id"))["target_id"].alias("lead_target"),
    )
    return drugs.filter(col("targets") >= 2)


def summarize_categories(
    classified_targets: DataFrame, landscape: DataFrame
) -> DataFrame:
    """Count targets and drug rows per disease and category, and rank each disease's categories by target count."""
    target_counts = classified_targets.groupBy("disease_id", "category").agg(
        count("*").alias("targets")
    )
    drug_row_counts = landscape.groupBy(
        "disease_id", col("target_category").alias("category")
    ).agg(count("*").alias("drug_rows"))
    rank_window = Window.partitionBy("disease_id").orderBy(desc("targets"), "category")
    summary = target_counts.join(
        drug_row_counts, ["disease_id", "category"], "left"
    ).fillna(0)
    return summary.withColumn("rank", row_number().over(rank_window))


def _explode_drug_records(drug_lists: DataFrame, columns: Sequence[str]) -> DataFrame:
    records = explode_entries(drug_lists, DRUGS, columns)
    if "trial_status" not in columns:
        return records
    return records.withColumn("trial_status", fill_blank(col("trial_status"), UNKNOWN))
