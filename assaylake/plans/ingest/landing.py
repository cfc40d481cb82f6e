"""Land data from remote services as input tables, so that a workspace can be used as a ``data_dir``."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    size,
    struct,
    when,
)

from assaylake import schemas
from assaylake.distributed.ranking import first_per_group
from assaylake.distributed.skew import skew_join
from assaylake.operators import reports, targets
from assaylake.runtime import broadcast_if_small, materialize, repartition_if_small
from assaylake.sources import activity_json, bronze, filesystem, services
from assaylake.sources.fetcher import Fetcher
from assaylake.sources.services import LISTING
from assaylake.sources.tables import read_table, table_path
from assaylake.sources.workspace import Workspace

_ENDED_SUFFIX = " ended"
_LABELLED_LISTING_KEYS = ["diana_objetivo", "release_id"]


def land_activities(
    workspace: Workspace,
    panel: DataFrame,
    listings: DataFrame,
    fetcher: Fetcher,
    page_size: int = services.PAGE_SIZE,
    refresh: bool = False,
) -> DataFrame:
    """Fetch the ``listings`` for panel targets and return the records of those that land successfully.

    A listing is landed only if all its pages are usable. It then overwrites its rows in ``landed_activities``, in the
    partition for each of its target's labels; other listings are unchanged. The ``activities`` table is rebuilt from
    the latest version of every record landed so far.
    """
    labels = broadcast_if_small(panel.select("diana_objetivo", schemas.TARGET))
    with _resumable_run(workspace, "activities", refresh) as run_id:
        panel_listings = listings.join(labels, schemas.TARGET, "semi")
        path = workspace.path("fetched", "activity_pages")
        pages = services.fetch_activity_pages(
            panel_listings, fetcher, path, run_id, page_size
        )
        reason = min_by(
            coalesce("error", lit("the answer has no list of records")), "offset"
        ).alias("reason")
        failed_listings = (
            pages.filter(isnull("listed"))
            .groupBy(*LISTING)
            .agg(F.min("offset").alias("offset"), reason)
        )
        complete_listing_pages = skew_join(
            pages, workspace.report("failed_listings", failed_listings), LISTING, "anti"
        )
        labelled_pages = complete_listing_pages.filter(size("listed") > 0).join(
            labels, schemas.TARGET
        )

        landed_keys = materialize(
            labelled_pages.select(*_LABELLED_LISTING_KEYS).distinct()
        )
        records = activity_json.explode_records(
            labelled_pages.select(
                *_LABELLED_LISTING_KEYS, "offset", "attempts", "listed"
            )
        )
        indexed_records = records.withColumn("pos", col("offset") + col("pos")).drop(
            "offset"
        )
        stored_records = _replace_listings(workspace, indexed_records, landed_keys)
        workspace.report(
            "landed_rows", reports.count_per_panel_entry(panel, total=stored_records)
        )
        records_with_id = stored_records.dropna(subset="activity_id")
        latest_first = [desc("release_id"), desc("pos"), "diana_objetivo"]
        _store_activities(
            workspace, first_per_group(records_with_id, ["activity_id"], latest_first)
        )
    return skew_join(stored_records, landed_keys, _LABELLED_LISTING_KEYS, "semi")


def land_evidence(
    workspace: Workspace,
    diseases: DataFrame,
    fetcher: Fetcher,
    page_size: int = services.PAGE_SIZE,
    drug_depth: int = 0,
    refresh: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Fetch each disease's targets and their drugs, append to the response tables, and return this run's responses.

    A nonzero ``drug_depth`` limits drug lookups to that many top targets per disease. A target shared by multiple
    diseases is requested only once.
    """

    def append_new_responses(name: str, responses: DataFrame) -> DataFrame:
        responses = materialize(responses)
        path = table_path(workspace.root, name)
        filesystem.make_folder(workspace.spark, path)
        existing_responses = read_table(workspace.spark, workspace.root, name)
        responses.join(existing_responses, "response_id", "anti").write.parquet(
            path, mode="append"
        )
        return responses

    with _resumable_run(workspace, "evidence", refresh) as run_id:
        association_responses = services.fetch_associations(
            diseases, fetcher, workspace.path("fetched", "diseases"), run_id, page_size
        )
        association_responses = append_new_responses(
            "association_responses", association_responses
        )
        entries = targets.associations(association_responses)
        selected_targets = targets.top_n(entries, drug_depth) if drug_depth else entries
        drug_responses = append_new_responses(
            "drug_responses",
            services.fetch_drugs(
                selected_targets, fetcher, workspace.path("fetched", "drugs"), run_id
            ),
        )
    return association_responses, drug_responses


def import_answers(workspace: Workspace, responses: DataFrame) -> DataFrame:
    """Write the latest version of each record in the saved ``responses`` to the ``activities`` table.

    Returns the deduplicated records with their occurrence count in ``copies``. Unreadable files and records without
    an ID are quarantined with a reason.
    """
    parsed_responses = activity_json.with_listed_records(
        repartition_if_small(responses, "file_name")
    )
    pruned_responses = parsed_responses.withColumn(
        "body", when(isnull("listed"), col("body"))
    )
    records = materialize(
        activity_json.explode_records(pruned_responses, keep_empty=True)
    )

    unreadable_reason = lit("not one JSON object with a list of activities").alias(
        "reason"
    )
    workspace.store(
        "unreadable_files",
        records.dropna(subset="body").select("file_name", "body", unreadable_reason),
    )
    records_without_id = records.filter(isnotnull("pos") & isnull("activity_id"))
    missing_id_reason = lit("no integer id").alias("reason")
    workspace.store(
        "records_without_id",
        records_without_id.select(
            "file_name", "pos", *schemas.ACTIVITY.names, missing_id_reason
        ),
    )

    latest_version = max_by(
        struct(*schemas.ACTIVITY.names), struct("sequence", "pos")
    ).alias("last")
    aggregated_records = (
        records.dropna(subset="activity_id")
        .groupBy("activity_id")
        .agg(latest_version, count("*").alias("copies"))
    )
    deduplicated_records = materialize(aggregated_records.select("last.*", "copies"))
    _store_activities(workspace, deduplicated_records)
    return deduplicated_records


def _replace_listings(
    workspace: Workspace, records: DataFrame, landed_keys: DataFrame
) -> DataFrame:
    """Overwrite the listings in ``landed_keys`` with ``records`` and return the full table.

    All releases for a label share one partition. Most are small, so per-release partitions would add far too much
    overhead for the rows they hold.
    """
    path = workspace.path("landed_activities")
    if filesystem.exists(workspace.spark, path):
        existing_records = bronze.read_bronze(workspace.spark, path, records.schema)
        records = records.unionByName(
            materialize(
                skew_join(existing_records, landed_keys, _LABELLED_LISTING_KEYS, "anti")
            )
        )
    return bronze.write_by_target(records, path)


def _store_activities(workspace: Workspace, records: DataFrame) -> None:
    workspace.store("activities.parquet", records.select(*schemas.ACTIVITY.names))


@contextmanager
def _resumable_run(workspace: Workspace, name: str, refresh: bool) -> Iterator[str]:
    """Yield the previous run's ID to resume it, or a new ID if none exists or it completed and ``refresh`` is set."""
    path = workspace.path("runs", name)
    previous_state = filesystem.read_text_file(workspace.spark, path)
    run_id = (
        uuid.uuid4().hex
        if not previous_state or (refresh and previous_state.endswith(_ENDED_SUFFIX))
        else previous_state.removesuffix(_ENDED_SUFFIX)
    )
    filesystem.write_text_file(workspace.spark, path, run_id)
    yield run_id
    filesystem.write_text_file(workspace.spark, path, run_id + _ENDED_SUFFIX)
