"""Target pipeline stages, with the outputs and reports each one writes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from assaylake.operators import drugs, reports, targets, validation
from assaylake.plans.track import Stage, Track
from assaylake.runtime import materialize
from assaylake.sources.csv_files import stringify_nested_columns
from assaylake.sources.responses import OK
from assaylake.sources.tables import read_tables, table_signature
from assaylake.sources.workspace import Workspace

CLASSIFIED = "classified_targets"
LANDSCAPE = "drug_landscape"
TOP_TARGETS = "top_targets"
_ENTRIES = "best_entries"


def publish_classified(
    workspace: Workspace,
    entries: DataFrame,
    size: int = targets.CLASSIFIED_PER_DISEASE,
    strict: bool = False,
    thresholds: targets.Thresholds = targets.THRESHOLDS,
) -> DataFrame:
    """Export each disease's classified top targets and report the count per category."""
    classified_df = _filter_ok_responses(
        workspace, targets.classify_top(entries, size, ["status"], thresholds), strict
    )
    workspace.export(CLASSIFIED, classified_df)
    workspace.report("categories", reports.count_categories(classified_df))
    return classified_df


def publish_landscape(
    workspace: Workspace, classified_df: DataFrame, drug_responses: DataFrame
) -> DataFrame:
    """Store and export the drugs and trials for the targets in ``classified_df``."""
    landscape = workspace.store(
        LANDSCAPE, drugs.drug_landscape(classified_df, drug_responses)
    )
    workspace.export(LANDSCAPE, landscape)
    return landscape


def publish_top_targets(
    workspace: Workspace,
    entries: DataFrame,
    size: int = targets.EXPORTED_PER_DISEASE,
    strict: bool = False,
    table_name: str | None = None,
) -> DataFrame:
    """Overwrite the top-targets table, write a sorted export, and report its row count and first rows."""
    scored_df = stringify_nested_columns(
        targets.top_targets(entries, size, keep=["status"])
    )
    published_df = workspace.replace_table(
        TOP_TARGETS, _filter_ok_responses(workspace, scored_df, strict), table_name
    )
    sort_columns = ["disease_id", "rank"]
    workspace.export(TOP_TARGETS, published_df.orderBy(*sort_columns))
    workspace.report(TOP_TARGETS, reports.headline(published_df, sort_columns))
    return published_df


def build_target_track(
    workspace: Workspace, data_dir: str, strict: bool = False, table: str | None = None
) -> Track:
    """Build the ``classified_targets``, ``drug_landscape`` and ``top_targets`` stages for responses in ``data_dir``."""
    table_names = ["association_responses", "drug_responses"]
    association_responses, drug_responses = read_tables(
        workspace.spark, data_dir, *table_names
    )
    association_signature, drug_signature = (
        table_signature(workspace.spark, data_dir, name) for name in table_names
    )

    def parse_responses() -> None:
        entries = targets.associations_or_status(
            association_responses, *targets.DATASOURCE_DETAILS, "datatype"
        )
        workspace.store(
            _ENTRIES, targets.top_n(entries, targets.EXPORTED_PER_DISEASE).drop("rank")
        )

    def load_top_entries() -> DataFrame:
        """Load the top entries. Response bodies are parsed once, by the first stage that needs them."""
        Track(
            workspace, {_ENTRIES: Stage(parse_responses, inputs=association_signature)}
        ).run()
        return workspace.load(_ENTRIES)

    def classify_targets() -> None:
        workspace.store(
            CLASSIFIED, publish_classified(workspace, load_top_entries(), strict=strict)
        )

    def build_drug_landscape() -> None:
        publish_landscape(workspace, workspace.load(CLASSIFIED), drug_responses)

    def export_top_targets() -> None:
        publish_top_targets(
            workspace, load_top_entries(), strict=strict, table_name=table
        )

    stages = {
        CLASSIFIED: Stage(
            classify_targets, inputs=f"{association_signature} {strict=}"
        ),
        LANDSCAPE: Stage(build_drug_landscape, needs=CLASSIFIED, inputs=drug_signature),
        TOP_TARGETS: Stage(
            export_top_targets, inputs=f"{association_signature} {strict=} {table=}"
        ),
    }
    return Track(workspace, stages)


def _filter_ok_responses(
    workspace: Workspace, scored_df: DataFrame, strict: bool
) -> DataFrame:
    """Filter out and report diseases with no successful response. In ``strict`` mode, raise if there are any."""
    materialized_df = materialize(scored_df)
    is_ok = col("status") == OK
    failed_df = workspace.report(
        "unanswered_diseases",
        materialized_df.filter(~is_ok).select("disease_id", "status"),
    )
    if strict:
        validation.raise_if_unusable(failed_df)
    return materialized_df.filter(is_ok).drop("status")
