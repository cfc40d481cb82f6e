"""Filter landed activity records into bronze, then clean and classify them into silver."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from assaylake import schemas
from assaylake.functions.numbers import scrubbed_number, strict_number, to_year
from assaylake.functions.potency import potency_band
from assaylake.functions.text import blank_to_null, fill_blank, fill_null, is_non_empty
from assaylake.runtime import broadcast_if_small, evaluate_once

UNNAMED = "Sin nombre"
UNKNOWN_YEAR = 0

# The raw columns from which silver is derived.
SILVER_INPUTS = [
    "molecule_chembl_id",
    "molecule_pref_name",
    "standard_value",
    "pchembl_value",
    "document_year",
    "canonical_smiles",
]
SILVER_COLUMNS = schemas.SILVER.names
SILVER_RECORD_COLUMNS = [SILVER_COLUMNS[0], "activity_id", *SILVER_COLUMNS[1:]]


def is_selected(
    target: str | None = None, kind: str | None = "IC50", units: str | None = "nM"
) -> Column:
    """Build an exact-match predicate on target id, measurement type and units. ``None`` skips a condition."""
    filters = {
        "target_chembl_id": target,
        "standard_type": kind,
        "standard_units": units,
    }
    conditions = [
        col(column) == value for column, value in filters.items() if value is not None
    ]
    return reduce(and_, conditions, lit(True))


def filter_activities(activities: DataFrame, **filters: str | None) -> DataFrame:
    """Keep the records matching :func:`is_selected`: by default, IC50 in nM on any target."""
    return activities.filter(is_selected(**filters))


def join_panel(activities: DataFrame, panel: DataFrame) -> DataFrame:
    """Inner join activities to the panel on target id, giving one row per record and matching label."""
    return activities.join(broadcast_if_small(panel), "target_chembl_id")


def bronze_rows(activities: DataFrame, panel: DataFrame) -> DataFrame:
    """Return the panel's IC50 records in nM, labelled but otherwise unmodified."""
    return join_panel(filter_activities(activities), panel)


def project_silver(raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Add the typed silver columns. ``strict`` preserves signs and exponents when parsing numbers."""
    parse_number = strict_number if strict else scrubbed_number
    parsed = evaluate_once(
        raw_df,
        ic50_nm=parse_number(col("standard_value")),
        pchembl=parse_number(col("pchembl_value")),
    )
    return parsed.withColumns(
        {
            "id_farmaco": blank_to_null(col("molecule_chembl_id")),
            "nombre": fill_blank(col("molecule_pref_name"), UNNAMED),
            "anio": fill_null(to_year(col("document_year")), UNKNOWN_YEAR),
            "smiles": blank_to_null(col("canonical_smiles")),
        }
    )


def is_valid() -> Column:
    """Build a predicate for projected rows with a molecule id and positive IC50 and pChEMBL values."""
    return isnotnull("id_farmaco") & (col("pchembl") > 0) & (col("ic50_nm") > 0)


def filter_valid(projected: DataFrame) -> DataFrame:
    """Keep the rows matching :func:`is_valid`."""
    return projected.filter(is_valid())


def classify_potency(projected: DataFrame) -> DataFrame:
    """Add the potency band, ``nivel_potencia``."""
    return projected.withColumn("nivel_potencia", potency_band(col("pchembl")))


def clean(raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Add the silver columns and drop invalid rows. Duplicates are kept and quality flags are ignored."""
    return classify_potency(filter_valid(project_silver(raw_df, strict)))


def silver_rows(
    activities: DataFrame, panel: DataFrame, strict: bool = False
) -> DataFrame:
    """Return the panel's valid measurements, cleaned and classified without a shuffle. Supports streaming."""
    return clean(bronze_rows(activities, panel), strict)


def get_delivered_measurements(activities: DataFrame) -> DataFrame:
    """Return the valid IC50 records of all targets, including duplicates.

    Analyses that only need min, max or distinct values can use this directly and skip the deduplication shuffle.
    """
    return clean(filter_activities(activities).filter(col("target_chembl_id") != ""))


def deduplicate_measurements(
    measurements: DataFrame, *columns: Column | str
) -> DataFrame:
    """Drop duplicate records, keeping the id columns, ``pchembl`` and ``columns``.

    Rows sharing an ``activity_id`` are identical, so ``distinct`` suffices and deduplicates partly before the shuffle.
    """
    return measurements.select(
        "activity_id", "target_chembl_id", "id_farmaco", "pchembl", *columns
    ).distinct()


def compute_max_potency(df: DataFrame, *keys: str) -> DataFrame:
    """Compute the maximum ``pchembl``, grouped by molecule and ``keys``."""
    return df.groupBy("id_farmaco", *keys).agg(F.max("pchembl").alias("pchembl"))


def get_rejected_rows(bronze: DataFrame) -> DataFrame:
    """Return the bronze rows that fail validation, with all their columns and the first matching ``reason``."""
    reason = when(isnull("id_farmaco"), "no_molecule")
    for name, raw_col, parsed_col in (
        ("value", "standard_value", "ic50_nm"),
        ("pchembl", "pchembl_value", "pchembl"),
    ):
        reason = (
            reason.when(~is_non_empty(col(raw_col)), f"{name}_missing")
            .when(isnull(parsed_col), f"{name}_unreadable")
            .when(col(parsed_col) == 0, f"{name}_zero")
        )
    return (
        project_silver(bronze)
        .select(*bronze.columns, reason.alias("reason"))
        .dropna(subset="reason")
    )


def mark_corrupted(strict_silver: DataFrame) -> DataFrame:
    """Add a ``differs`` flag to strictly parsed rows, true if the default parser disagrees on IC50 or pChEMBL."""
    same_value = col("ic50_nm").eqNullSafe(scrubbed_number(col("standard_value")))
    same_potency = col("pchembl").eqNullSafe(scrubbed_number(col("pchembl_value")))
    return strict_silver.withColumn("differs", ~(same_value & same_potency))
