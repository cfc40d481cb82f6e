"""Tests for incremental table updates with multiple batches, late-arriving data and duplicates."""

import random

import pytest

from assaylake.operators import revisions, silver
from assaylake.plans.bioactivity.jobs import build_silver, load_gold
from assaylake.plans.revisions import jobs
from assaylake.sources.workspace import Workspace
from tests.builders import PANEL, activity, update, values, write_tables
from tests.compare import run_reference_sql


def test_late_stale_update_does_not_overwrite_or_restore_record(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        activities=[activity(1), activity(2), activity(3), activity(3)],
        activity_updates=[
            update(10, 20, activity(1, pchembl=None)),
            update(11, 20, activity(2), withdrawn=True),
        ],
    )

    def run_upsert() -> list:
        return values(
            jobs.upsert_activities(spark, data_dir, tmp_path / "out"),
            "activity_id",
            "pchembl_value",
        )

    assert run_upsert() == [(1, None), (3, "6.0")]
    write_tables(
        tmp_path / "data",
        activity_updates=[
            update(12 + n, 10, activity(n, pchembl="9")) for n in (1, 2, 4)
        ],
    )
    assert run_upsert() == run_upsert() == [(1, None), (3, "6.0"), (4, "9")]


def get_shuffle_write_bytes(spark) -> int:
    """Return the total shuffle bytes written by the session's tasks so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_upsert_shuffles_only_duplicated_or_updated_records(spark, tmp_path, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    # Use random hex names so that shuffle compression cannot shrink them.
    names = [random.Random(seed).randbytes(500).hex() for seed in range(2000)]
    records = [activity(i, molecule_pref_name=name) for i, name in enumerate(names)]
    updates = [
        update(1, 0, activity(0), withdrawn=True),
        update(2, 0, activity(1, molecule_pref_name="revised")),
    ]
    data_dir = write_tables(
        tmp_path / "data", activities=records, activity_updates=updates
    )
    write_tables(tmp_path / "data", activities=records[:20])
    bytes_before = get_shuffle_write_bytes(spark)
    merged_names = values(
        jobs.upsert_activities(spark, data_dir, tmp_path / "out"), "molecule_pref_name"
    )
    assert merged_names == sorted(["revised", *names[2:]])
    assert 0 < get_shuffle_write_bytes(spark) - bytes_before < sum(map(len, names)) / 10


def test_gold_merge_matches_full_recompute_and_is_idempotent(spark, odd_dir, tmp_path):
    assert jobs.merge_gold_changes(spark, odd_dir, tmp_path).count() > 0
    assert jobs.merge_gold_changes(spark, odd_dir, tmp_path).count() == 0
    schema = build_silver(spark, odd_dir).schema
    table = Workspace(spark, tmp_path).keyed_table(
        "current_gold", schema, revisions.GOLD_KEYS
    )
    expected = [
        tuple(map(row.get, silver.SILVER_RECORD_COLUMNS))
        for row in run_reference_sql("current_gold", odd_dir)
    ]
    assert values(table.read()) == sorted(expected, key=repr)


def test_merge_deletes_withdrawn_record_from_gold_table(spark, tmp_path):
    withdrawal = [update(1, 0, activity(2), withdrawn=True)]
    records = [activity(1, "A"), activity(2, "B")]
    data_dir = write_tables(
        tmp_path / "data", panel=PANEL, activities=records, activity_updates=withdrawal
    )
    gold_table = Workspace(spark, tmp_path / "out").table_name("gold")
    load_gold(spark, data_dir, tmp_path / "out")
    assert values(spark.table(gold_table), "id_farmaco") == ["A", "B"]
    jobs.merge_gold_changes(spark, data_dir, tmp_path / "out")
    assert values(spark.table(gold_table), "id_farmaco") == ["A"]


def test_refresh_rewrites_only_affected_profiles_and_retracts_old_contributions(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "data",
        panel=PANEL,
        activities=[
            activity(1, "A"),
            activity(2, "A"),
            activity(3, "B"),
            activity(4, "C"),
            activity(5, "C"),
        ],
        activity_updates=[update(1, 0, activity(2, "B", pchembl="8"))],
    )
    assert values(jobs.refresh_multitarget(spark, data_dir, tmp_path / "out")) == [
        ("A", 2, 1, 6.0, "left"),
        ("B", 1, 2, 7.0, "entered"),
        ("C", 2, 2, 6.0, "stayed"),
    ]
    [changes_dir] = (tmp_path / "out" / "molecule_profiles").glob("*-changes")
    assert values(spark.read.parquet(str(changes_dir)), "id_farmaco") == ["A", "B"]

    paths_before = set((tmp_path / "out" / "profiled_rows").iterdir())
    write_tables(
        tmp_path / "data",
        activity_updates=[update(2, 5, activity(2, "C", pchembl="9"))],
    )
    assert values(jobs.refresh_multitarget(spark, data_dir, tmp_path / "out")) == [
        ("B", 2, 1, 6.0, "left"),
        ("C", 2, 3, pytest.approx(7.0), "stayed"),
    ]
    assert set((tmp_path / "out" / "profiled_rows").iterdir()) == paths_before


def test_label_with_no_remaining_records_is_reported_as_kept(spark, odd_dir, tmp_path):
    jobs.refresh_bronze(spark, odd_dir, tmp_path)
    assert values(
        spark.read.parquet(str(tmp_path / "reports" / "labels_kept")), "diana_objetivo"
    ) == ["GONE"]


def test_refresh_keeps_latest_rows_of_fully_withdrawn_label(spark, tmp_path):
    updates = [update(1, 0, activity(1, pchembl="8"))]
    data_dir = write_tables(
        tmp_path / "data",
        panel=PANEL,
        activities=[activity(1)],
        activity_updates=updates,
    )
    jobs.refresh_bronze(spark, data_dir, tmp_path / "out")
    write_tables(
        tmp_path / "data", activity_updates=[update(2, 5, activity(1), withdrawn=True)]
    )
    assert values(
        jobs.refresh_bronze(spark, data_dir, tmp_path / "out"), "pchembl_value", "run"
    ) == [("8", 2)]
    assert values(
        spark.read.parquet(str(tmp_path / "out" / "reports" / "labels_kept"))
    ) == [("MAPT", 1)]
