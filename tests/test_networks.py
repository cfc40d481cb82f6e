"""Tests for the iterative graph jobs, using long chains to expose any iteration limit."""

from assaylake.plans.networks import jobs
from tests.builders import (
    activity,
    association_body,
    drug,
    drug_body,
    entry,
    response,
    values,
    write_tables,
)

CHAIN_LENGTH = 25


def test_pruning_removes_entire_chain_and_keeps_dense_core(spark, tmp_path):
    core_edges = [
        (f"core{molecule}", f"C{target}")
        for molecule in range(5)
        for target in range(3)
    ]
    # Each target of the chain has exactly five molecules, one shared with each neighbour. The first has only four.
    chain_edges = [
        (f"link{step}", target)
        for step in range(CHAIN_LENGTH)
        for target in (f"T{step}", f"T{step + 1}", "C0")
    ]
    for step in range(CHAIN_LENGTH + 1):
        unshared_ids = range(4 if step == CHAIN_LENGTH else 3)
        chain_edges += [
            (f"own{step}.{i}", target)
            for i in unshared_ids
            for target in (f"T{step}", "C1", "C2")
        ]
    rows = [activity(i, *edge) for i, edge in enumerate(core_edges + chain_edges)]
    result_df = jobs.dense_activity_core(spark, write_tables(tmp_path, activities=rows))
    assert values(result_df) == [(*edge, 3, 5, 6.0) for edge in core_edges]


def test_distances_propagate_along_chain_and_break_ties_by_smallest_source(
    spark, tmp_path
):
    length = CHAIN_LENGTH - 1
    responses = [
        response(
            step,
            f"G{step}",
            0,
            drug_body([drug(f"d{step}", 1), drug(f"D{step + 1}", 1)]),
        )
        for step in [*range(length + 1), 99]
    ]
    genes = [
        {"diana_objetivo": gene, "ensembl_id": gene}
        for gene in (f"G{length}", "G0", "drugless")
    ]
    result_df = jobs.panel_drug_distance(
        spark, write_tables(tmp_path, drug_responses=responses, gene_panel=genes)
    )
    expected = [
        (f"G{step}", *min((step, "G0"), (length - step, f"G{length}")))
        for step in range(length + 1)
    ]
    assert values(result_df) == sorted([*expected, ("drugless", 0, "drugless")])


def test_all_weights_are_zero_without_linked_panel_gene(spark, tmp_path):
    responses = [
        response(1, "X", 0, association_body([entry("X", 0.5), entry("unscored", 0.0)]))
    ]
    genes = [{"diana_objetivo": "A", "ensembl_id": "unscored"}]
    data_dir = write_tables(tmp_path, association_responses=responses, gene_panel=genes)
    assert values(jobs.propagate_panel_evidence(spark, data_dir)) == [
        ("disease", "X", 0.0),
        ("target", "X", 0.0),
    ]
