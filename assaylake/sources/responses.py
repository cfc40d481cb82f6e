"""Validate and parse landed JSON responses from the target-evidence service, entirely in the JVM."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    posexplode,
    posexplode_outer,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from assaylake import schemas
from assaylake.distributed.ranking import first_per_group
from assaylake.schemas import TEXT, record
from assaylake.sources.json_bodies import parse_json_body

STATUSES = OK, NOT_FOUND, FAILED = "ok", "not_found", "failed"

# Columns that order responses from oldest to newest.
RECENCY = ("fetched_at", "response_id")


@dataclass(frozen=True)
class ResponseKind:
    """A response type with entries at ``data.<root>.<listing>.rows``. ``columns`` maps output names to entry paths."""

    name: str
    root: str
    listing: str
    entry: StructType
    columns: Mapping[str, str]


ASSOCIATIONS = ResponseKind(
    name="association",
    root="disease",
    listing="associatedTargets",
    entry=schemas.ASSOCIATION_ENTRY,
    columns={
        "target_id": "target.id",
        "symbol": "target.approvedSymbol",
        "name": "target.approvedName",
        "classes": "target.targetClass",
        "score": "score",
        "datasource": "datasourceScores",
        "datatype": "datatypeScores",
    },
)

DRUGS = ResponseKind(
    name="drug",
    root="target",
    listing="knownDrugs",
    entry=schemas.DRUG_ENTRY,
    columns={
        "drug_name": "drug.name",
        "drug_type": "drug.drugType",
        "drug_max_phase": "drug.maximumClinicalTrialPhase",
        "trial_phase": "phase",
        "trial_status": "status",
    },
)


class UnusableResponseError(RuntimeError):
    """Raised in strict mode when a disease's response status is not ``ok``."""


def parse_responses(
    responses: DataFrame, kind: ResponseKind, columns: Sequence[str] = ()
) -> DataFrame:
    """Add ``status``, ``root_name`` and the ``entries`` array, which is empty rather than null.

    The status is ``ok`` if the body is well-formed JSON with an object at ``data.<root>``, ``not_found`` if the
    service returned no root, and ``failed`` otherwise. Entries are pruned to the fields needed for ``columns``,
    so other fields are never parsed or shuffled. Supports streaming DataFrames.
    """
    entries_type = ArrayType(
        _select_paths(kind.entry, [kind.columns[column] for column in columns])
    )
    root_schema = record(name=TEXT, **{kind.listing: record(rows=entries_type)})
    parsed = parse_json_body(responses, record(data=record(**{kind.root: root_schema})))
    root = col("document.data")[kind.root]
    entries = when(col("status") == OK, root[kind.listing]["rows"])
    return parsed.withColumn("status", _status(kind)).select(
        *responses.columns,
        "status",
        root["name"].alias("root_name"),
        coalesce(entries, array().cast(entries_type)).alias("entries"),
    )


def parse_ok_responses(
    responses: DataFrame, kind: ResponseKind, columns: Sequence[str] = ()
) -> DataFrame:
    """Return the parsed responses with status ``ok``, without their bodies. Does not deduplicate."""
    parsed = parse_responses(responses, kind, columns).filter(col("status") == OK)
    return parsed.select("request_key", *RECENCY, "root_name", "entries")


def newest_first() -> list[Column]:
    """Return sort expressions that put the latest response first."""
    return [desc(column) for column in RECENCY]


def get_latest_per_key(responses: DataFrame) -> DataFrame:
    """Return the latest response for each request key."""
    return first_per_group(responses, ["request_key"], newest_first())


def explode_entries(
    parsed: DataFrame,
    kind: ResponseKind,
    columns: Sequence[str],
    keep_empty: bool = False,
) -> DataFrame:
    """Explode ``entries`` into one row per entry, with its array index ``pos`` and the requested ``columns``.

    With ``keep_empty``, a response without entries produces one row of nulls.
    """
    passthrough_cols = [column for column in parsed.columns if column != "entries"]
    explode = posexplode_outer if keep_empty else posexplode
    return parsed.select(
        *passthrough_cols, explode("entries").alias("pos", "entry")
    ).select(
        *passthrough_cols,
        "pos",
        *[col(f"entry.{kind.columns[column]}").alias(column) for column in columns],
    )


def _status(kind: ResponseKind) -> Column:
    data = col("document.data")
    has_invalid_root = try_variant_get(
        "misfit", f"$.data.{kind.root}", "string"
    ).isNotNull()
    return (
        when(data[kind.root].isNotNull(), OK)
        .when(data.isNull() | has_invalid_root, FAILED)
        .otherwise(NOT_FOUND)
    )


def _select_paths(schema: StructType, paths: Sequence[str]) -> StructType:
    """Prune ``schema`` to the fields referenced by the dot-separated ``paths``."""
    fields = []
    for field in schema:
        nested_paths = [
            path.partition(".")[2]
            for path in paths
            if path.startswith(f"{field.name}.")
        ]
        if field.name in paths:
            fields.append(field)
        elif nested_paths:
            fields.append(
                StructField(field.name, _select_paths(field.dataType, nested_paths))
            )
    return StructType(fields)
