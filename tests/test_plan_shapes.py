"""Tests for the physical plan properties that determine performance at scale."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from assaylake.operators import genes, targets
from assaylake.plans.catalog import get_all_jobs
from assaylake.runtime import repartition_if_small
from assaylake.sources.tables import read_table
from tests.builders import activity, make_df, write_tables

JOBS = get_all_jobs()


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def steps(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("build_silver_strict", 0),
        ("filter_multitarget", 1),
        ("scan_evidence_scores", 1),
        ("top_n_targets", 1),
        ("sort_targets", 1),
        ("reclassify_by_datatype", 1),
        ("harmonize_units", 1),
        ("target_rank_changes", 2),
        ("off_panel_liabilities", 3),
    ],
)
def test_jobs_run_in_jvm_with_expected_shuffle_count(spark, sample_dir, name, shuffles):
    plan = get_query_plan(JOBS[name](spark, sample_dir))
    assert steps(plan, "Exchange") == shuffles
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop|SinglePartition", plan
    )


def test_filter_multitarget_prunes_columns_and_pushes_down_filters(spark, sample_dir):
    plan = get_query_plan(JOBS["filter_multitarget"](spark, sample_dir))
    assert "EqualTo(standard_type,IC50), EqualTo(standard_units,nM)" in plan
    assert re.search(r"ReadSchema: struct<(activity_id.*)>", plan)[1].count(":") == 8
    assert steps(plan, "BroadcastHashJoin") == 1


def test_sample_activities_pushes_down_target_and_id_ranges(spark, tmp_path, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")
    data_dir = write_tables(
        tmp_path, activities=[activity(i, target=f"T{i % 3}") for i in range(60)]
    )
    targets_df = make_df(spark, [("T1",)], "target_chembl_id string")
    plan = get_query_plan(
        genes.sample_activities(read_table(spark, data_dir, "activities"), targets_df)
    )
    pushed_filters = re.search("PushedFilters: .*IC50.*", plan)[0]
    for bound in (
        "GreaterThanOrEqual(target_chembl_id,T1)",
        "LessThanOrEqual(target_chembl_id,T1)",
    ):
        assert bound in pushed_filters
    assert (
        "GreaterThanOrEqual(activity_id,1)" in pushed_filters
        and "LessThanOrEqual(activity_id,28)" in pushed_filters
    )


def test_bodies_are_parsed_once_and_old_responses_dropped_before_the_shuffle(
    spark, sample_dir
):
    plan = get_query_plan(
        targets.links(read_table(spark, sample_dir, "association_responses"))
    )
    assert plan.count("from_json(") == 1
    assert "datasourceScores" not in plan
    assert plan.index("1, Partial") < plan.index("hashpartitioning(request_key")


def test_small_aggregate_is_repartitioned_across_all_cores(spark, configure):
    num_cores = spark.sparkContext.defaultParallelism
    configure("spark.sql.shuffle.partitions", str(num_cores))
    keys_df = spark.range(10_000).select((col("id") % 5000).alias("key")).distinct()
    assert (
        len(
            set(
                repartition_if_small(keys_df, "key")
                .select(spark_partition_id())
                .collect()
            )
        )
        == num_cores
    )
