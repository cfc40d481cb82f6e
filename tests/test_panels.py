"""Tests for disease shortlists: correctness against brute force, and join size. All ids and potencies are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import DataFrame

from assaylake.distributed.skew import ROWS_PER_TASK_SETTING, pair_join
from assaylake.operators import panels
from assaylake.runtime import materialize
from tests.builders import make_df, values


def run_shortlists(
    spark, members: list[tuple], hits: list[tuple], size: int = panels.SHORTLIST_SIZE
) -> DataFrame:
    members_df = materialize(
        make_df(spark, members, "disease_id string, target_chembl_id string")
    )
    hits_df = materialize(
        make_df(
            spark, hits, "id_farmaco string, target_chembl_id string, pchembl double"
        )
    )
    return panels.build_shortlists(members_df, hits_df, size)


def brute_force_shortlists(
    members: list[tuple], hits: list[tuple], size: int
) -> list[tuple]:
    potencies, rows = defaultdict(dict), []
    for molecule, target, pchembl in sorted(
        hit for hit in hits if None not in hit and hit[2] >= 7
    ):
        potencies[molecule][target] = pchembl
    for disease in {disease for disease, _ in members} - {None}:
        panel = {
            target for member_disease, target in members if member_disease == disease
        }
        candidates = sorted(
            (
                -len(shared_targets),
                -min(map(potency_by_target.get, shared_targets)),
                molecule,
                str(shared_targets),
            )
            for molecule, potency_by_target in potencies.items()
            if len(shared_targets := sorted(panel & potency_by_target.keys())) >= 2
        )
        for rank, (
            neg_target_count,
            neg_min_potency,
            molecule,
            target_list,
        ) in enumerate(candidates[:size], 1):
            rows.append(
                (
                    disease,
                    rank,
                    molecule,
                    -neg_target_count,
                    target_list,
                    -neg_min_potency,
                    len(candidates),
                )
            )
    return sorted(rows, key=repr)


@pytest.mark.parametrize(("size", "as_if_huge"), [(1, False), (10, False), (3, True)])
def test_shortlists_are_exact_with_ties_duplicates_nulls_and_promiscuous_molecules(
    spark, configure, size, as_if_huge
):
    if as_if_huge:
        configure(ROWS_PER_TASK_SETTING, "12")
        configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = random.Random(size)
    targets = [f"T{n}" for n in range(24)]
    target_counts = [
        1,
        2,
        2,
        2,
        3,
        3,
        5,
        panels.MAX_COMBINED_TARGETS,
        panels.MAX_COMBINED_TARGETS + 1,
        20,
    ]
    members = [
        (f"D{n}", target)
        for n in range(60)
        for target in rng.sample(targets, rng.choice([1, 2, 3, 6, 12, 24]))
    ]
    hits = [
        (f"M{n}", target, rng.choice([7.0, 7.5, 8.0, 9.0]))
        for n in range(150)
        for target in rng.sample(targets, rng.choice(target_counts))
    ]
    members += [
        *members[:40],
        (None, "T1"),
        (None, "T2"),
        ("D1", None),
        ("D60", "T98"),
        ("D60", "T99"),
    ]
    hits += [
        *hits[:40],
        ("M1", None, 9.0),
        ("M2", "T1", None),
        ("M3", "T1", 6.99),
        ("M4", "T99", 9.0),
    ]
    assert values(run_shortlists(spark, members, hits, size)) == brute_force_shortlists(
        members, hits, size
    )


def test_shortlists_are_empty_without_panels_or_hits(spark):
    assert run_shortlists(spark, [], [("M", "T1", 8.0), ("M", "T2", 8.0)]).isEmpty()
    assert run_shortlists(spark, [("D", "T1"), ("D", "T2")], []).isEmpty()


def test_joined_rows_per_disease_do_not_grow_with_molecule_count(spark, monkeypatch):
    joined_dfs = []

    def spy_pair_join(*args) -> DataFrame:
        joined_dfs.append(pair_join(*args))
        return joined_dfs[-1]

    def count_joined_rows(input_size: int) -> int:
        joined_dfs.clear()
        members = [
            (f"D{n}", target)
            for n in range(input_size)
            for target in ("A", "B", f"T{n}")
        ]
        hits = [
            (f"M{n}", target, 8.0)
            for n in range(input_size)
            for target in ("A", "B", f"T{n}")
        ]
        assert set(values(run_shortlists(spark, members, hits), "candidates")) == {
            input_size
        }
        return sum(df.count() for df in joined_dfs)

    monkeypatch.setattr(panels, "pair_join", spy_pair_join)
    assert count_joined_rows(200) <= 4 * count_joined_rows(50)
