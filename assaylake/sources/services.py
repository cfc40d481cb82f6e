"""Clients for two public APIs: ChEMBL for bioactivity records, and Open Targets for target evidence and drugs.

Request ids depend on ``run``, so stored responses are reused within a run and fetched again in a new one.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    flatten,
    format_string,
    isnotnull,
    isnull,
    lit,
    min_by,
    sequence,
    sort_array,
    struct,
    substr,
    to_json,
    url_encode,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from assaylake import schemas
from assaylake.distributed.ranking import first_per_group
from assaylake.runtime import materialize
from assaylake.schemas import LONG, TARGET, TEXT, record
from assaylake.sources.activity_json import with_listed_records
from assaylake.sources.fetcher import Fetcher
from assaylake.sources.json_bodies import parse_json_body

ACTIVITY_URL = "https://www.ebi.ac.uk/chembl/api/data/activity.json"
EVIDENCE_URL = "https://api.platform.opentargets.org/api/v4/graphql"
PAGE_SIZE = 1000

# Key columns of a listing: the records of one target in one release.
LISTING = ["release_id", TARGET]

_TARGET_PAGE = record(count=LONG, rows=ArrayType(TEXT))
_DISEASE_PAGE = record(
    data=record(disease=record(id=TEXT, name=TEXT, associatedTargets=_TARGET_PAGE))
)


def recordings(recorded: DataFrame, *key_columns: Column | str) -> DataFrame:
    """Return the latest recorded ``replies`` for each request. A page is keyed by its listing key and offset."""
    keyed = recorded.select(_request_key(key_columns), "request_id", "replies")
    return first_per_group(keyed, ["request_key"], [desc("request_id")]).drop(
        "request_id"
    )


def fetch_activity_pages(
    listings: DataFrame,
    fetcher: Fetcher,
    path: str,
    run: str,
    page_size: int = PAGE_SIZE,
    url: str = ACTIVITY_URL,
) -> DataFrame:
    """Fetch each listing's IC50 records in nM, one row per page ``offset``. Invalid pages have a null ``listed``."""

    def add_request_columns(pages: DataFrame) -> DataFrame:
        query = format_string(
            "?target_chembl_id=%s&standard_type=IC50&standard_units=nM&order_by=activity_id&limit=%d&offset=%d",
            url_encode(TARGET),
            lit(page_size),
            "offset",
        )
        return pages.withColumns({"url": concat(lit(url), query), "payload": lit("")})

    return _fetch_pages(
        listings.select(*LISTING),
        add_request_columns,
        with_listed_records,
        fetcher,
        path,
        run,
        page_size,
    )


def fetch_associations(
    diseases: DataFrame,
    fetcher: Fetcher,
    path: str,
    run: str,
    page_size: int = PAGE_SIZE,
    url: str = EVIDENCE_URL,
) -> DataFrame:
    """Fetch the associated targets of each distinct ``disease_id``, merging all its pages into one response.

    If a later page is invalid the response is marked as failed, so a partial list is not mistaken for a complete one.
    """
    selection = f"{{count rows{_build_selection_set(schemas.ASSOCIATION_ENTRY)}}}"
    root = f"disease(efoId: $key) {{id name associatedTargets(page: {{index: %d, size: {page_size}}}) {selection}}}"

    def add_request_columns(pages: DataFrame) -> DataFrame:
        query = format_string(root, (col("offset") / page_size).cast("int"))
        return pages.withColumns(
            {"url": lit(url), "payload": _build_graphql_payload(query, "disease_id")}
        )

    def parse_pages(pages: DataFrame) -> DataFrame:
        disease = col("document.data.disease")
        return parse_json_body(pages, _DISEASE_PAGE).select(
            *pages.columns,
            disease.dropFields("associatedTargets").alias("disease"),
            disease["associatedTargets"]["rows"].alias("listed"),
            zeroifnull(disease["associatedTargets"]["count"]).alias("total_count"),
        )

    pages = _fetch_pages(
        diseases.select("disease_id"),
        add_request_columns,
        parse_pages,
        fetcher,
        path,
        run,
        page_size,
    )
    return _to_response_schema(_merge_pages(pages))


def fetch_drugs(
    targets: DataFrame, fetcher: Fetcher, path: str, run: str, url: str = EVIDENCE_URL
) -> DataFrame:
    """Fetch known drugs, returning one response per distinct ``target_id``."""
    return _to_response_schema(
        fetcher.fetch(
            materialize(drug_requests(targets, run, url)), path, resend_failed=True
        )
    )


def drug_requests(targets: DataFrame, run: str, url: str = EVIDENCE_URL) -> DataFrame:
    """Build one known-drugs request per distinct ``target_id``."""
    root = lit(
        f"target(ensemblId: $key) {{knownDrugs {{rows{_build_selection_set(schemas.DRUG_ENTRY)}}}}}"
    )
    target_ids = targets.select("target_id").dropna().distinct()
    request_params = target_ids.withColumns(
        {"url": lit(url), "payload": _build_graphql_payload(root, "target_id")}
    )
    return _build_requests(request_params, ["target_id"], run).drop("target_id")


def _fetch_pages(
    listings: DataFrame,
    add_request_columns: Callable[[DataFrame], DataFrame],
    parse_pages: Callable[[DataFrame], DataFrame],
    fetcher: Fetcher,
    path: str,
    run: str,
    page_size: int,
) -> DataFrame:
    """Fetch each listing's first page to get the total count, then fetch the remaining pages in parallel."""
    page_keys = [*listings.columns, "offset"]

    def fetch_and_parse(pages: DataFrame) -> DataFrame:
        requests = materialize(
            _build_requests(add_request_columns(pages), page_keys, run)
        )
        responses = fetcher.fetch(requests, path, resend_failed=True)
        parsed = parse_pages(
            responses.join(requests.select("request_id", *page_keys), "request_id")
        )
        return materialize(
            parsed.withColumn("body", when(isnull("listed"), col("body")))
        )

    first_pages = fetch_and_parse(
        listings.dropna().distinct().withColumn("offset", lit(0).cast("long"))
    )
    multipage = first_pages.filter(
        isnotnull("listed") & (col("total_count") > page_size)
    )
    offsets = sequence(lit(page_size), col("total_count") - 1, lit(page_size))
    return first_pages.unionByName(
        fetch_and_parse(
            multipage.select(*listings.columns, explode(offsets).alias("offset"))
        )
    )


def _merge_pages(pages: DataFrame) -> DataFrame:
    """Merge each disease's pages into one response. A single page without a target list passes through unchanged."""
    is_gap = isnull("listed") & (col("offset") > 0)
    gap_error = format_string(
        "the page at %d is unusable: %s",
        "offset",
        coalesce("error", lit("it has no list")),
    )
    page_result = struct(
        "request_id", "disease", "body", "error", isnull("listed").alias("bare")
    )
    diseases = pages.groupBy(col("disease_id").alias("request_key")).agg(
        min_by(page_result, "offset").alias("first"),
        flatten(sort_array(collect_list(struct("offset", "listed")))["listed"]).alias(
            "entries"
        ),
        F.min(when(is_gap, gap_error)).alias("gap"),
        F.max("attempts").alias("attempts"),
        F.max("fetched_at").alias("fetched_at"),
    )
    merged_body = format_string(
        '{"data":{"disease":{"associatedTargets":{"rows":[%s]},%s}}',
        array_join("entries", ",", "null"),
        substr(to_json("first.disease", {"ignoreNullFields": "false"}), lit(2)),
    )
    body = when(col("first.bare"), col("first.body")).when(isnull("gap"), merged_body)
    return diseases.withColumns(
        {
            "request_id": col("first.request_id"),
            "body": body,
            "error": coalesce("first.error", "gap"),
        }
    )


def _to_response_schema(fetched: DataFrame) -> DataFrame:
    return fetched.withColumn(
        "response_id", xxhash64("request_id", "fetched_at")
    ).select(*schemas.RESPONSE.names)


def _request_key(key_columns: Sequence[Column | str]) -> Column:
    return concat_ws("@", *key_columns).alias("request_key")


def _build_requests(df: DataFrame, keys: Sequence[str], run: str) -> DataFrame:
    return df.select(
        xxhash64(lit(run), *keys, "url", "payload").alias("request_id"),
        _request_key(keys),
        "*",
    )


def _build_graphql_payload(root: Column, key_column: str) -> Column:
    query = concat(lit("query($key: String!) {"), root, lit("}"))
    return to_json(
        struct(
            query.alias("query"),
            struct(col(key_column).alias("key")).alias("variables"),
        )
    )


def _build_selection_set(data_type: DataType) -> str:
    """Build the GraphQL selection set from ``data_type``, so requests stay in sync with the parser's schema."""
    if isinstance(data_type, ArrayType):
        return _build_selection_set(data_type.elementType)
    if isinstance(data_type, StructType):
        return (
            " {"
            + " ".join(
                field.name + _build_selection_set(field.dataType) for field in data_type
            )
            + "}"
        )
    return ""
