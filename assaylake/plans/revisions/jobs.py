"""Jobs that apply incremental updates, and jobs that reconstruct historical state.

The first run into an ``output_dir`` performs a full load of the tables these jobs maintain. Later runs write only
changes, unless the initial activity data or the panel has changed.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from assaylake import schemas
from assaylake.distributed.bloom import deduplicate_rows
from assaylake.operators import drugs, reports, revisions, silver, targets
from assaylake.plans.bioactivity.stages import GOLD
from assaylake.plans.inputs import load_response_tables
from assaylake.plans.track import Stage, Track
from assaylake.sources.bronze import write_by_target
from assaylake.sources.keyed_table import DELETED
from assaylake.sources.tables import read_table, read_tables, table_signature
from assaylake.sources.workspace import Workspace

_MEASURE_COLUMNS = ["standard_value", "pchembl_value"]


def refresh_bronze(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load bronze once, then overwrite it with current records. Labels with no current records keep their old rows."""
    workspace = Workspace(spark, output_dir)
    activities, updates, panel = read_tables(
        spark, data_dir, "activities", "activity_updates", "panel"
    )
    path = workspace.path("bronze")
    base_df, updated_df = (
        silver.bronze_rows(df, panel)
        for df in (activities, revisions.get_active_updates(updates))
    )

    def get_current_records(columns: list[str]) -> DataFrame:
        return revisions.filter_not_updated(
            base_df.select(columns).distinct(), updates
        ).unionByName(updated_df.select(columns))

    initial_df = base_df.select(*schemas.BRONZE.names, lit(1).alias("run"))
    Track(
        workspace,
        {"first_extraction": Stage(lambda: write_by_target(initial_df, path))},
    ).run()
    bronze_df = write_by_target(
        get_current_records(schemas.BRONZE.names).withColumn("run", lit(2)), path
    )
    replaced_labels = reports.count_by_target(get_current_records(revisions.GOLD_KEYS))
    workspace.report(
        "labels_kept",
        reports.count_by_target(bronze_df).join(
            replaced_labels, "diana_objetivo", "anti"
        ),
    )
    return bronze_df.select(
        "diana_objetivo", "activity_id", "molecule_chembl_id", *_MEASURE_COLUMNS, "run"
    )


def upsert_activities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert updates into the stored activity table in a single commit and return its active records.

    Withdrawals are stored as tombstone versions, so a late-arriving older version cannot restore the record.
    """
    workspace = Workspace(spark, output_dir)
    activities, updates = read_tables(spark, data_dir, "activities", "activity_updates")
    table = workspace.keyed_table("current_activities", updates.schema, ["activity_id"])

    def run_initial_load() -> None:
        table.replace(revisions.as_versions(deduplicate_rows(activities, table.keys)))

    _load_once(
        workspace, "current_activities", run_initial_load, data_dir, "activities"
    )
    table.commit(
        table.newer_rows(
            revisions.get_latest_updates(updates), revisions.RECENCY_COLUMNS
        )
    )
    columns = [
        "target_chembl_id",
        "molecule_chembl_id",
        "molecule_pref_name",
        *_MEASURE_COLUMNS,
        "data_validity_comment",
    ]
    return (
        table.read()
        .filter(~col("withdrawn"))
        .select("activity_id", *columns, "update_id")
    )


def merge_gold_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    table: str | None = None,
) -> DataFrame:
    """Merge activity updates into the gold SQL table and store a change log of inserts, updates and deletes.

    Only the updated records are cleaned and compared. ``table`` is then fully rewritten from the stored rows.
    """
    workspace = Workspace(spark, output_dir)
    activities, updates, panel = read_tables(
        spark, data_dir, "activities", "activity_updates", "panel"
    )

    def build_gold_rows(df: DataFrame) -> DataFrame:
        return (
            silver.silver_rows(df, panel)
            .select(*silver.SILVER_RECORD_COLUMNS)
            .distinct()
        )

    initial_df = build_gold_rows(activities)
    gold_table = workspace.keyed_table(
        "current_gold", initial_df.schema, revisions.GOLD_KEYS
    )
    _load_once(
        workspace,
        "current_gold",
        lambda: gold_table.replace(initial_df),
        data_dir,
        "activities",
        "panel",
    )
    version = gold_table.version() + 1
    old = gold_table.lookup(updates.select("activity_id").distinct())
    new = build_gold_rows(revisions.get_active_updates(updates))
    changes = workspace.store(
        f"gold_changes/version={version}", revisions.gold_changes(old, new)
    )
    gold_table.commit(
        changes.select(*revisions.GOLD_KEYS, "new.*", isnull("new").alias(DELETED)),
        version,
    )
    workspace.replace_table(
        GOLD, gold_table.read().select(*silver.SILVER_COLUMNS), table
    )
    return changes.select(
        *revisions.GOLD_KEYS,
        "change",
        *[col(f"{side}.pchembl").alias(f"{side}_pchembl") for side in ("old", "new")],
        *[
            col(f"{side}.nivel_potencia").alias(f"{side}_nivel")
            for side in ("old", "new")
        ],
    )


def refresh_multitarget(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the profiles of updated molecules and return those entering or leaving the multi-target list."""
    workspace = Workspace(spark, output_dir)
    activities, updates, panel = read_tables(
        spark, data_dir, "activities", "activity_updates", "panel"
    )

    def build_profile_inputs(df: DataFrame) -> DataFrame:
        return (
            silver.silver_rows(df, panel)
            .select(*revisions.GOLD_KEYS, "id_farmaco", "pchembl")
            .distinct()
        )

    def run_initial_load() -> None:
        table.replace(
            revisions.build_recurrence_profiles(
                workspace.store("profiled_rows", initial_df)
            )
        )

    initial_df = build_profile_inputs(activities)
    table = workspace.keyed_table(
        "molecule_profiles",
        revisions.build_recurrence_profiles(initial_df).schema,
        ["id_farmaco"],
    )
    _load_once(
        workspace,
        "molecule_profiles",
        run_initial_load,
        data_dir,
        "activities",
        "panel",
    )
    old_profiles = table.read()
    base_df = workspace.load("profiled_rows", initial_df.schema)
    new_profiles = revisions.recompute_affected_profiles(
        base_df, build_profile_inputs(revisions.get_active_updates(updates)), updates
    )
    table.commit(new_profiles.withColumn(DELETED, col("num_apariciones") == 0))
    return revisions.compute_membership_changes(old_profiles, table.read())


def activity_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store every record version with its validity interval (SCD Type 2), so past analyses can be reproduced."""
    history = revisions.build_record_history(
        *read_tables(spark, data_dir, "activities", "activity_updates")
    )
    return Workspace(spark, output_dir).replace_table("activity_history", history)


def target_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the targets that entered, left or changed rank in each disease's top 100 between its last two fetches."""
    return targets.compute_rank_changes(
        read_table(spark, data_dir, "association_responses")
    )


def drug_landscape_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-in-time drug landscape of the top targets as of each past disease fetch."""
    return drugs.build_landscape_as_of(*load_response_tables(spark, data_dir))


def _load_once(
    workspace: Workspace,
    name: str,
    load_fn: Callable[[], None],
    data_dir: str,
    *tables: str,
) -> None:
    """Call ``load_fn`` unless it has already completed for the current files of ``tables``."""
    Track(
        workspace,
        {
            name: Stage(
                load_fn, inputs=table_signature(workspace.spark, data_dir, *tables)
            )
        },
    ).run()
