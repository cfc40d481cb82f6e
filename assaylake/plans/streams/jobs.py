"""Streaming jobs. Rerunning a job with the same ``output_dir`` processes only data added since the last run."""

from pyspark.sql import DataFrame, SparkSession

from assaylake.operators.mining import with_rendered_labels
from assaylake.operators.silver import SILVER_INPUTS
from assaylake.schemas import UPDATE_METADATA
from assaylake.sources.tables import read_table
from assaylake.sources.workspace import Workspace
from assaylake.streaming import activities, responses
from assaylake.streaming.flow import stream_raw_folder, stream_table

_RECORD_COLUMNS = [
    "activity_id",
    "target_chembl_id",
    "standard_type",
    "standard_units",
    *SILVER_INPUTS,
]


def stream_silver(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean, classify and store incoming activity records, deduplicating redelivered ones."""
    workspace = Workspace(spark, output_dir)
    stream_df = stream_table(workspace, data_dir, "activities", _RECORD_COLUMNS)
    return activities.silver_flow(
        stream_df, read_table(spark, data_dir, "panel"), workspace
    ).drain()


def stream_raw_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    raw_dir: str | None = None
) -> DataFrame:
    """Ingest each new file from ``raw_exports`` or ``raw_dir`` into silver once, with totals per target label."""
    workspace = Workspace(spark, output_dir)
    stream_df = (
        stream_raw_folder(workspace, raw_dir)
        if raw_dir
        else stream_table(workspace, data_dir, "raw_exports")
    )
    return activities.raw_files_flow(
        stream_df, read_table(spark, data_dir, "panel"), workspace
    ).drain()


def stream_multitarget(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the multi-target molecule list, publishing changed molecules after each micro-batch."""
    workspace = Workspace(spark, output_dir)
    stream_df = stream_table(workspace, data_dir, "activities", _RECORD_COLUMNS)
    flow = activities.multitarget_flow(
        stream_df, read_table(spark, data_dir, "panel"), workspace
    )
    return with_rendered_labels(flow.drain())


def stream_gold_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain counts per target label and potency band as records are updated, reassigned and withdrawn."""
    workspace = Workspace(spark, output_dir)
    stream_df = stream_table(
        workspace,
        data_dir,
        "activity_updates",
        [*UPDATE_METADATA.names, *_RECORD_COLUMNS],
    )
    return activities.gold_counts_flow(
        stream_df, read_table(spark, data_dir, "panel"), workspace
    ).drain()


def stream_top_targets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each disease's top 100 targets from its latest usable response, quarantining unusable responses."""
    workspace = Workspace(spark, output_dir)
    flow = responses.top_targets_flow(
        stream_table(workspace, data_dir, "association_responses"), workspace
    )
    score_columns = [
        "score_overall",
        "score_genetic",
        "score_clinical",
        "score_literature",
    ]
    return flow.drain().select(
        "disease_id", "rank", "ensembl_id", "gene_symbol", *score_columns, "response_id"
    )


def stream_fetch_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track failures and retries per service and day, so outages can be distinguished from an absence of data."""
    workspace = Workspace(spark, output_dir)
    return responses.fetch_health_flow(
        *_read_response_streams(workspace, data_dir), workspace
    ).drain()


def stream_phase_milestones(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record when each target-drug pair was first seen at a new highest trial phase."""
    workspace = Workspace(spark, output_dir)
    return responses.phase_milestones_flow(
        stream_table(workspace, data_dir, "drug_responses"), workspace
    ).drain()


def stream_discovery_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each disease fetch to the drug fetches for its top targets within the following 30 minutes."""
    workspace = Workspace(spark, output_dir)
    return responses.discovery_join_flow(
        *_read_response_streams(workspace, data_dir), workspace
    ).drain()


def _read_response_streams(workspace: Workspace, data_dir: str) -> list[DataFrame]:
    return [
        stream_table(workspace, data_dir, name)
        for name in ("association_responses", "drug_responses")
    ]
