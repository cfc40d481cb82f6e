"""Jobs that fetch, validate and flatten service responses."""

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, when

from assaylake.functions.scores import first_class
from assaylake.operators import drugs, targets, validation
from assaylake.operators.silver import SILVER_INPUTS
from assaylake.plans.ingest import landing
from assaylake.plans.inputs import load_response_tables
from assaylake.runtime import materialize
from assaylake.sources import activity_json, filesystem, services
from assaylake.sources.fetcher import DEFAULT_CONCURRENCY, Fetcher
from assaylake.sources.responses import ASSOCIATIONS, OK
from assaylake.sources.tables import (
    DEFAULT_DISEASE,
    make_panel,
    read_table,
    read_tables,
    table_path,
)
from assaylake.sources.transports import (
    REPLAY,
    STRICT_POLICY,
    TOLERANT_POLICY,
    RetryPolicy,
    Transport,
    resolve_transport,
)
from assaylake.sources.workspace import Workspace

# Page sizes used when recording ``activity_pages`` and ``disease_pages``.
RECORDS_PER_RECORDED_PAGE = 20
ENTRIES_PER_RECORDED_PAGE = 100


def fetch_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    transport: str | Transport = REPLAY,
    concurrency: int = 0,
    pause_seconds: float = TOLERANT_POLICY.pause_seconds,
    requests_per_commit: int = 0,
    strict: bool = False,
    requests: str | None = None,
) -> DataFrame:
    """Send ``service_requests``, or the table at ``requests``, with timeouts and retries, and store the results.

    ``transport`` is ``replay`` (serves recorded responses with no delays), ``http`` or a custom callable.
    ``concurrency`` limits in-flight requests and defaults to 8, or one per core in replay mode. Reruns skip requests
    that already have a stored response. ``strict`` mode disables retries and raises on failure.
    """
    fetcher = _create_fetcher(
        spark,
        transport,
        concurrency,
        STRICT_POLICY if strict else RetryPolicy(pause_seconds=pause_seconds),
    )
    service_requests = (
        spark.read.parquet(requests)
        if requests
        else read_table(spark, data_dir, "service_requests")
    )
    path = Workspace(spark, output_dir).path("fetched", "responses")
    return (
        replace(fetcher, requests_per_commit=requests_per_commit)
        .fetch(service_requests, path)
        .drop("fetched_at")
    )


def fetch_activities_live(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    transport: str | Transport = REPLAY,
    concurrency: int = 0,
    pause_seconds: float = TOLERANT_POLICY.pause_seconds,
    release: int = 0,
    refresh: bool = False,
) -> DataFrame:
    """Fetch the panel's IC50 records from the paginated bioactivity service and land each complete listing.

    Replay mode fetches all releases in ``activity_pages``; any other ``transport`` stores its results as ``release``.
    Reruns request only pages with no response unless ``refresh`` is set. If ``data_dir`` has no panel, the default
    panel is used and stored alongside the records. See :func:`fetch_responses` for the other options.
    """
    workspace = Workspace(spark, output_dir)
    if filesystem.exists(spark, table_path(data_dir, "panel")):
        panel = read_table(spark, data_dir, "panel")
    else:
        panel = workspace.store("panel.parquet", make_panel(spark))
    fetcher = _create_fetcher(
        spark, transport, concurrency, RetryPolicy(pause_seconds=pause_seconds)
    )
    if transport == REPLAY:
        listings = read_table(spark, data_dir, "activity_pages")
        page_size = RECORDS_PER_RECORDED_PAGE
        fetcher = replace(
            fetcher,
            recordings=services.recordings(listings, *services.LISTING, "page_offset"),
        )
    else:
        listings = panel.withColumn("release_id", lit(release).cast("long"))
        page_size = services.PAGE_SIZE
    landed_records = landing.land_activities(
        workspace, panel, listings, fetcher, page_size, refresh
    )
    metadata_cols = ["diana_objetivo", "release_id", "pos", "attempts"]
    return landed_records.select(
        *metadata_cols, "activity_id", *SILVER_INPUTS, "ligand_efficiency.lle"
    )


def fetch_evidence_live(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    transport: str | Transport = REPLAY,
    concurrency: int = 0,
    pause_seconds: float = TOLERANT_POLICY.pause_seconds,
    diseases: str | None = None,
    drug_depth: int = 0,
    refresh: bool = True,
) -> DataFrame:
    """Land all targets and their drugs for the comma-separated ``diseases``, and return the status of each lookup.

    If ``diseases`` is omitted, replay mode fetches every disease in ``disease_pages`` and any other ``transport``
    fetches the default disease. A nonzero ``drug_depth`` limits drug lookups to that many top targets per disease.
    Responses are appended to those from previous runs. An interrupted run is always resumed. With ``refresh=False``,
    a completed run is also resumed, which retries its failed requests.
    """
    fetcher = _create_fetcher(
        spark, transport, concurrency, RetryPolicy(pause_seconds=pause_seconds)
    )
    disease_ids = spark.range(1).select(
        explode(lit((diseases or DEFAULT_DISEASE).split(","))).alias("disease_id")
    )
    page_size = services.PAGE_SIZE
    if transport == REPLAY:
        pages, recorded_drug_responses = read_tables(
            spark, data_dir, "disease_pages", "service_requests"
        )
        page_size = ENTRIES_PER_RECORDED_PAGE
        page_recordings = services.recordings(
            pages, "request_key", col("page_index") * page_size
        )
        fetcher = replace(
            fetcher,
            recordings=page_recordings.union(
                services.recordings(recorded_drug_responses, "request_key")
            ),
        )
        disease_ids = (
            disease_ids
            if diseases
            else pages.select(col("request_key").alias("disease_id"))
        )
    responses = landing.land_evidence(
        Workspace(spark, output_dir),
        disease_ids,
        fetcher,
        page_size,
        drug_depth,
        refresh,
    )
    return validation.get_response_statuses(*responses).select(
        "kind", "request_key", "status", "entries"
    )


def import_activity_json(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    json_dir: str | None = None,
) -> DataFrame:
    """Build an ``activities`` table from saved bioactivity responses, which may overlap or be malformed.

    Reads the JSON files in ``json_dir`` in file name order, or by default the recorded responses in
    ``activity_pages``. Records are deduplicated, keeping the latest version. ``output_dir`` can then be used as a
    ``data_dir``.
    """
    if json_dir:
        responses = activity_json.read_saved_responses(spark, json_dir)
    else:
        responses = activity_json.extract_recorded_responses(
            read_table(spark, data_dir, "activity_pages")
        )
    descriptive_cols = [
        "target_chembl_id",
        "molecule_chembl_id",
        "assay_description",
        "canonical_smiles",
    ]
    measurement_cols = [
        "standard_value",
        "pchembl_value",
        "document_year",
        "src_id",
        "ligand_efficiency.lle",
    ]
    imported_records = landing.import_answers(Workspace(spark, output_dir), responses)
    return imported_records.select(
        "activity_id", *descriptive_cols, *measurement_cols, "copies"
    )


def check_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Assign a status to each landed response, flag the current one per key, and quarantine unusable responses.

    In ``strict`` mode, raise if any disease response is not OK, after writing the quarantine table.
    """
    is_unusable = col("status") != OK
    statuses = validation.get_response_statuses(*load_response_tables(spark, data_dir))
    checked_responses = materialize(
        statuses.withColumn("body", when(is_unusable, col("body"))).distinct()
    )
    unusable_responses = Workspace(spark, output_dir).store(
        "unusable_responses", checked_responses.filter(is_unusable)
    )
    if strict:
        unusable_associations = unusable_responses.filter(
            col("kind") == ASSOCIATIONS.name
        )
        validation.raise_if_unusable(
            unusable_associations.select(
                col("request_key").alias("disease_id"), "status"
            )
        )
    flagged_responses = validation.mark_current(checked_responses.drop("body"))
    return flagged_responses.select(
        "kind", "response_id", "request_key", "status", "entries", "is_current"
    )


def scan_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each disease's latest usable response into one row per entry."""
    entries = targets.associations(
        read_table(spark, data_dir, "association_responses"),
        "symbol",
        "name",
        "classes",
    )
    target_class = first_class(col("classes")).alias("target_class")
    return entries.select(
        "disease_id",
        "pos",
        "disease_name",
        "target_id",
        "symbol",
        "name",
        target_class,
        "score",
    )


def scan_evidence_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode both sparse score arrays of every current entry into one long-format table."""
    responses = read_table(spark, data_dir, "association_responses")
    return targets.explode_evidence_scores(
        targets.associations(responses, *targets.VOCABULARIES)
    )


def scan_known_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each target's latest usable drug response into one row per entry."""
    return drugs.drug_records(read_table(spark, data_dir, "drug_responses"))


def drug_refetch_worklist(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find top targets whose drug data is missing or stale, and store the requests needed to refetch it."""
    workspace = Workspace(spark, output_dir)
    worklist = workspace.store(
        "refetch_worklist",
        validation.refetch_worklist(*load_response_tables(spark, data_dir)),
    )
    workspace.store(
        "drug_requests", services.drug_requests(worklist, run=uuid.uuid4().hex)
    )
    return worklist


def _create_fetcher(
    spark: SparkSession,
    transport: str | Transport,
    concurrency: int,
    policy: RetryPolicy,
) -> Fetcher:
    if transport == REPLAY:
        concurrency = concurrency or spark.sparkContext.defaultParallelism
        policy = replace(policy, pause_seconds=0.0)
    return Fetcher(
        resolve_transport(transport), policy, concurrency or DEFAULT_CONCURRENCY
    )
