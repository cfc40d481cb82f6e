"""Test that every job with a reference SQL query returns exactly that query's result."""

import pytest

from assaylake.plans.catalog import get_all_jobs
from assaylake.plans.sql import has_sql
from assaylake.schemas import TABLES
from tests.builders import PANEL, write_tables
from tests.compare import assert_matches_sql

JOBS = {name: job for name, job in get_all_jobs().items() if has_sql(name)}
END_TO_END = [name for name, job in JOBS.items() if job.__module__.endswith(".jobs")]


@pytest.mark.parametrize("name", END_TO_END)
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    assert assert_matches_sql(JOBS[name](spark, sample_dir), name, sample_dir) > 0


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_on_edge_cases_with_hot_keys_and_non_default_config(
    spark, odd_dir, tiny_tasks, configure, name
):
    configure("spark.sql.ansi.enabled", "false")
    configure("spark.sql.session.timeZone", "Pacific/Auckland")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.shuffle.partitions", "3")
    assert assert_matches_sql(JOBS[name](spark, odd_dir), name, odd_dir) > 0


@pytest.mark.parametrize(
    "name",
    [
        "run_bioactivity_track",
        "run_target_track",
        "source_quality_report",
        "genetic_support_vs_phase",
        "molecule_identity_groups",
        "similar_diseases",
        "stream_gold_counts",
    ],
)
def test_matches_sql_on_empty_tables(spark, tmp_path, name):
    data_dir = write_tables(tmp_path, **dict.fromkeys(TABLES, ()) | {"panel": PANEL})
    assert_matches_sql(JOBS[name](spark, data_dir), name, data_dir)
