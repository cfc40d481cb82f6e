"""Streaming flows for activity records, their revisions, and raw files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, when

from assaylake.operators import archive, mining, revisions, silver
from assaylake.operators.reports import union_by_name
from assaylake.schemas import SILVER
from assaylake.sources.raw_archive import RawArchive
from assaylake.sources.workspace import Workspace
from assaylake.streaming.flow import (
    Flow,
    append_flow,
    deduplicate_stream,
    stage_batch,
    upsert_flow,
)

_MAX_SUMMED_POTENCY = 1e9


def silver_flow(activities: DataFrame, panel: DataFrame, workspace: Workspace) -> Flow:
    """Append valid records to ``silver_stream``, deduplicated per label no matter how late a duplicate arrives."""
    silver_df = silver.silver_rows(activities, panel).select(
        *silver.SILVER_RECORD_COLUMNS
    )
    return append_flow(
        workspace, "silver_stream", deduplicate_stream(silver_df, revisions.GOLD_KEYS)
    )


def multitarget_flow(
    activities: DataFrame, panel: DataFrame, workspace: Workspace
) -> Flow:
    """Upsert multi-target molecules into ``multitarget_stream``, using the same aggregation as the batch job."""
    multitarget_df = mining.filter_multitarget(
        mining.molecule_profiles(silver.silver_rows(activities, panel))
    )
    return upsert_flow(workspace, "multitarget_stream", multitarget_df, ["id_farmaco"])


def gold_counts_flow(
    updates: DataFrame, panel: DataFrame, workspace: Workspace
) -> Flow:
    """Maintain counts and mean potency per label and band in ``gold_counts``, applying revisions and withdrawals.

    Each batch adds the contributions of its newer versions and retracts those of the versions they supersede.
    Potency is summed as a decimal, so retractions introduce no rounding error. A corrupt value that is too large
    for the decimal sum is counted in a separate row, keyed by ``outsized``.
    """
    is_counted = ~col("withdrawn") & silver.is_selected() & silver.is_valid()
    versions = silver.project_silver(updates).select(
        "activity_id",
        *revisions.RECENCY_COLUMNS,
        "target_chembl_id",
        when(is_counted, col("pchembl")).alias("pchembl"),
    )
    group_keys = ["diana_objetivo", "nivel_potencia"]

    def compute_deltas(df: DataFrame, sign: int) -> DataFrame:
        classified = silver.classify_potency(
            silver.join_panel(df.dropna(subset="pchembl"), panel)
        )
        in_range = col("pchembl") < _MAX_SUMMED_POTENCY
        return classified.select(
            *group_keys,
            when(in_range, 0.0).otherwise(col("pchembl")).alias("outsized"),
            lit(sign).cast("long").alias("total"),
            when(in_range, sign * col("pchembl"))
            .otherwise(0.0)
            .cast("decimal(38, 15)")
            .alias("potency"),
        )

    records = workspace.keyed_table(
        "gold_counts_records", versions.schema, ["activity_id"]
    )
    counts = workspace.keyed_table(
        "gold_counts", compute_deltas(versions, 1).schema, [*group_keys, "outsized"]
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if records.version() == batch_id:
            return
        upserts = stage_batch(
            workspace,
            "gold_counts",
            records.newer_rows(
                revisions.get_latest_updates(batch), revisions.RECENCY_COLUMNS
            ),
        )
        combined = (
            counts.read()
            .union(compute_deltas(upserts, 1))
            .union(compute_deltas(records.lookup(upserts), -1))
        )
        sums = [F.sum(column).alias(column) for column in ("total", "potency")]
        # Commit records last, so that a batch replayed before then still sees the versions it supersedes.
        counts.replace(combined.groupBy(*counts.keys).agg(*sums), batch_id)
        records.commit(upserts, batch_id)

    def read_result() -> DataFrame:
        potency_sum = F.sum("potency").cast("double") + F.sum(
            col("outsized") * col("total")
        )
        grouped = counts.read().filter(col("total") > 0).groupBy(*group_keys)
        return grouped.agg(
            F.sum("total").alias("total"),
            (potency_sum / F.sum("total")).alias("potencia_media"),
        )

    return Flow(
        workspace,
        "gold_counts",
        versions.writeStream.foreachBatch(process_batch),
        read_result,
    )


def raw_files_flow(files: DataFrame, panel: DataFrame, workspace: Workspace) -> Flow:
    """Ingest the valid records of each new panel file into ``raw_silver``, and maintain running totals per label.

    Each batch overwrites its own partition directory, so replays are idempotent.
    """
    metric_types = {
        "files": "bigint",
        "raw_rows": "bigint",
        "total": "bigint",
        "potency": "double",
    }
    template = panel.select(
        "diana_objetivo",
        *[lit(None).cast(dtype).alias(name) for name, dtype in metric_types.items()],
    )
    totals = workspace.keyed_table("raw_totals", template.schema, ["diana_objetivo"])

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        panel_files = archive.filter_panel_files(batch, panel)
        raw_df = stage_batch(
            workspace,
            "raw_totals",
            RawArchive.from_contents(panel_files).table(silver.SILVER_INPUTS),
        )
        silver_df = workspace.store(
            f"raw_silver/batch={batch_id}", silver.clean(raw_df).select(*SILVER.names)
        )
        metric_dfs = [
            totals.read(),
            panel_files.select("diana_objetivo", lit(1).alias("files")),
            raw_df.select("diana_objetivo", lit(1).alias("raw_rows")),
            silver_df.select(
                "diana_objetivo", lit(1).alias("total"), col("pchembl").alias("potency")
            ),
        ]
        new_totals = (
            union_by_name(metric_dfs)
            .groupBy("diana_objetivo")
            .agg(*[F.sum(name).alias(name) for name in metric_types])
        )
        totals.replace(new_totals.fillna(0), batch_id)

    def read_result() -> DataFrame:
        return (
            totals.read()
            .withColumn("potencia_media", try_divide("potency", "total"))
            .drop("potency")
        )

    return Flow(
        workspace,
        "raw_totals",
        files.writeStream.foreachBatch(process_batch),
        read_result,
    )
