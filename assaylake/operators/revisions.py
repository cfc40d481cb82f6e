"""Updates to activity records: latest-version resolution, change detection and version history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
)

from assaylake.distributed.ranking import first_per_group
from assaylake.distributed.skew import detect_hot_keys, skew_join
from assaylake.operators.mining import MIN_RECURRENCE

# Versions of a record are ordered by these columns: the greatest is the latest, and nulls sort first.
RECENCY_COLUMNS = ("fetched_at", "update_id")

GOLD_KEYS = ["diana_objetivo", "activity_id"]
GOLD_VALUES = [
    "id_farmaco",
    "nombre",
    "ic50_nm",
    "pchembl",
    "anio",
    "smiles",
    "nivel_potencia",
]
TRACKED_COLUMNS = ["withdrawn", "target_chembl_id", "standard_value", "pchembl_value"]


def as_versions(activities: DataFrame) -> DataFrame:
    """Convert initial records to the update schema, as not withdrawn and older than any update."""
    return activities.select(
        lit(None).cast("long").alias("update_id"),
        lit(None).cast("timestamp").alias("fetched_at"),
        lit(False).alias("withdrawn"),
        "*",
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest version of each updated record, including withdrawals."""
    return first_per_group(
        updates, ["activity_id"], [desc(column) for column in RECENCY_COLUMNS]
    )


def get_active_updates(updates: DataFrame) -> DataFrame:
    """Return the latest version of each updated record, excluding withdrawn records."""
    return get_latest_updates(updates).filter(~col("withdrawn"))


def filter_updated(df: DataFrame, updates: DataFrame) -> DataFrame:
    """Keep the rows whose ``activity_id`` appears in ``updates``."""
    return df.join(updates.select("activity_id").distinct(), "activity_id", "semi")


def filter_not_updated(df: DataFrame, updates: DataFrame) -> DataFrame:
    """Keep the rows whose ``activity_id`` does not appear in ``updates``."""
    return df.join(updates.select("activity_id").distinct(), "activity_id", "anti")


def gold_changes(old_gold: DataFrame, new_gold: DataFrame) -> DataFrame:
    """Return one row per changed label and record, with the ``change`` type and ``old`` and ``new`` structs."""
    before = old_gold.select(*GOLD_KEYS, struct(*GOLD_VALUES).alias("old"))
    after = new_gold.select(*GOLD_KEYS, struct(*GOLD_VALUES).alias("new"))
    change_type = (
        when(isnull("old"), "insert").when(isnull("new"), "delete").otherwise("update")
    )
    changed = before.join(after, GOLD_KEYS, "full").filter(
        ~col("old").eqNullSafe(col("new"))
    )
    return changed.select(*GOLD_KEYS, change_type.alias("change"), "old", "new")


def build_recurrence_profiles(df: DataFrame) -> DataFrame:
    """Compute the row count and mean potency of each molecule."""
    return df.groupBy("id_farmaco").agg(
        count("*").alias("num_apariciones"), avg("pchembl").alias("potencia_media")
    )


def recompute_affected_profiles(
    old_rows: DataFrame, new_rows: DataFrame, updates: DataFrame
) -> DataFrame:
    """Recompute profiles only for molecules affected by ``updates``; those with no rows left get a count of 0.

    ``new_rows`` are the silver rows of the active updates. Molecules referenced by superseded versions
    also count as affected, since an earlier refresh may have counted those versions.
    """
    referenced = updates.select(col("molecule_chembl_id").alias("id_farmaco")).dropna()
    affected_ids = (
        filter_updated(old_rows, updates)
        .select("id_farmaco")
        .unionByName(referenced)
        .distinct()
    )
    affected_rows = skew_join(old_rows, affected_ids, ["id_farmaco"], "semi")
    profiles = build_recurrence_profiles(
        filter_not_updated(affected_rows, updates).unionByName(new_rows)
    )
    return affected_ids.join(profiles, "id_farmaco", "left").fillna(
        {"num_apariciones": 0}
    )


def compute_membership_changes(
    old_profiles: DataFrame, new_profiles: DataFrame
) -> DataFrame:
    """Classify each molecule that recurs before or after a refresh as entered, left or stayed."""
    old_counts = old_profiles.select(
        "id_farmaco", col("num_apariciones").alias("old_apariciones")
    )
    joined = old_counts.join(new_profiles, "id_farmaco", "full").fillna(
        0, ["old_apariciones", "num_apariciones"]
    )
    was_recurring = col("old_apariciones") >= MIN_RECURRENCE
    is_recurring = col("num_apariciones") >= MIN_RECURRENCE
    movement = (
        when(~was_recurring, "entered").when(~is_recurring, "left").otherwise("stayed")
    )
    return joined.filter(was_recurring | is_recurring).withColumn("movement", movement)


def build_record_history(activities: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: each version that differs from the previous one, with its validity period.

    Only records with updates are sorted; all others map directly to a single version.
    """
    state = struct(*TRACKED_COLUMNS).alias("state")
    initial = (
        as_versions(activities).select("activity_id", "fetched_at", state).distinct()
    )
    deduped_updates = first_per_group(
        updates, ["activity_id", "fetched_at"], [desc("update_id")]
    )
    sort_key = coalesce(unix_micros("fetched_at"), lit(-(2**62))).alias("moment")
    versions = filter_updated(initial, updates).unionByName(
        deduped_updates.select("activity_id", "fetched_at", state)
    )

    versions, hot_keys = detect_hot_keys(
        versions.select("*", sort_key), ["activity_id"]
    )
    with_previous = hot_keys.with_neighbours(versions, ["moment"], "state")
    changed = with_previous.filter(~col("state").eqNullSafe(col("previous"))).select(
        *versions.columns
    )
    periods = hot_keys.with_neighbours(changed, ["moment"], "fetched_at")
    not_updated = filter_not_updated(initial, updates).withColumn("ordinal", lit(1))
    return periods.unionByName(not_updated, allowMissingColumns=True).select(
        "activity_id",
        col("ordinal").cast("int").alias("version"),
        "state.*",
        col("fetched_at").alias("valid_from"),
        col("following").alias("valid_to"),
    )
