"""Tests for disease and drug jobs, using small synthetic responses with hand-calculated expected results."""

from assaylake.operators.targets import CLINICAL, GENETIC, UNDER_INVESTIGATION
from tests.builders import (
    PANEL,
    activity,
    association_body,
    drug,
    drug_body,
    entry,
    read_export,
    with_sequential_ids,
    response,
    stored,
    values,
)


def diseases(**entries: list | None) -> list[dict]:
    return [
        response(index, disease, 0, association_body(entries[disease]))
        for index, disease in enumerate(entries)
    ]


def make_drug_responses(**drugs: list | None) -> list[dict]:
    return [
        response(index, gene, 0, drug_body(drugs[gene]))
        for index, gene in enumerate(drugs)
    ]


def make_gene_rows(**ids: str) -> list[dict]:
    return [
        {"diana_objetivo": label, "ensembl_id": gene} for label, gene in ids.items()
    ]


def make_activities(*specs: tuple) -> list[dict]:
    return with_sequential_ids([activity(0, *spec) for spec in specs])


def test_panel_gene_outside_top_targets_scores_zero_regardless_of_panel_size(
    run, output
):
    entries = [
        entry("G0", 0.62774),
        entry("G0", 0.6),
        *[entry(f"other{n}", 0.7) for n in range(23)],
        entry("G1", 0.5),
    ]
    panel = make_gene_rows(**{f"L{index}": f"G{index}" for index in range(10_001)})
    result = run(
        "panel_evidence",
        association_responses=diseases(D1=entries, D2=None),
        gene_panel=panel,
    )
    assert [row for row in result if row[-1]] == [("D1", "L0", "G0", 0.6277)]
    assert len(result) == len(read_export(output, "panel_evidence")) == 2 * 10_001


def test_rank_changes_compare_the_last_two_usable_fetches(run):
    rankings = {0: "GZ", 10: "ABCD", 20: "BACE"}
    responses = [
        response(
            n, "D1", n, association_body([entry(gene, 0.5) for gene in rankings[n]])
        )
        for n in rankings
    ]
    result = run(
        "target_rank_changes",
        association_responses=[*responses, responses[-1], response(30, "D1", 30, None)],
    )
    assert [(row[1:4], row[-1]) for row in result] == [
        (("A", 1, 2), "down"),
        (("B", 2, 1), "up"),
        (("C", 3, 3), "same"),
        (("D", 4, None), "left"),
        (("E", None, 4), "entered"),
    ]


def test_as_of_landscape_excludes_later_drug_responses(run):
    drug_responses = [
        response(n, "G1", 10 * n, drug_body([drug("X", n)] * n)) for n in (1, 2, 3)
    ]
    association = response(
        1, "D1", 20, association_body([entry("G1", 0.9), entry("G2", 0.5)])
    )
    assert run(
        "drug_landscape_as_of",
        association_responses=[association],
        drug_responses=drug_responses,
    ) == [
        (1, 1, "D1", "G1", 2, 2, 2),
        (1, 2, "D1", "G2", None, None, None),
    ]


def test_dossier_joins_evidence_drugs_and_activities(run, table):
    assert run(
        "target_dossier",
        association_responses=diseases(
            D1=[entry("G1", 0.4), entry("G1", 0.6)],
            D2=[entry("G1", 0.2), entry("G2", 0)],
        ),
        drug_responses=make_drug_responses(
            G1=[drug("X", 2), drug("x", 3), drug(None, None)]
        ),
        target_dictionary=[
            {"pos": n, "target_chembl_id": f"T{n}", "target_gene_name": "sg1"}
            for n in (1, 2)
        ],
        activities=make_activities(
            ("A", "T1", "6"), ("A", "T2", "7.5"), ("B", "T2", "5"), ("C", "T3", "9")
        ),
    ) == [
        ("G1", "SG1", 2, 0.6, 2, 3, 2, 1, 7.5),
        ("G2", "SG2", 1, 0, 0, None, 0, 0, None),
    ]
    assert table("target_dossier").count() == 2


def test_molecule_export_is_ordered_by_target_evidence(run, output):
    low_evidence_specs = [
        ("A", "T1", "5"),
        ("A", "T1", "6"),
        ("A", "T9", "8"),
        ("A", "T2", "4"),
    ]
    assert run(
        "rank_molecules_by_evidence",
        association_responses=diseases(
            D1=[entry("G1", 0.2), entry("G2", 0.5)], D2=[entry("G1", 0.4)]
        ),
        gene_panel=make_gene_rows(MAPT="G1", GSK3B="G2"),
        panel=PANEL,
        activities=make_activities(
            *low_evidence_specs, ("B", "T1", "5"), ("B", "T2", "7"), ("C", "T2", "9")
        ),
    ) == [("A", 2, 0.3, 6), ("B", 2, 0.8, 5)]
    assert [
        row["id_farmaco"] for row in read_export(output, "molecules_by_evidence")
    ] == ["B", "A"]


def test_molecules_are_ranked_per_disease_panel(spark, run, output):
    responses = diseases(
        D1=[entry(f"G{n}", 0.5) for n in (1, 2, 3, 404)],
        D2=[entry(f"G{n}", 0.5) for n in (1, 2, 2)],
    )
    three_target_specs = [("A", "T1", "9"), ("A", "T2", "8.5"), ("A", "T3", "7")]
    two_target_specs = [
        ("B", "T1", "8"),
        ("B", "T2", "5"),
        ("B", "T2", "8"),
        ("C", "T1", "9"),
        ("C", "T2", "6.99"),
    ]
    assert run(
        "mine_disease_panels",
        association_responses=responses,
        target_dictionary=[
            {"pos": n, "target_chembl_id": f"T{n}", "target_gene_name": f"sg{n}"}
            for n in (1, 2, 3)
        ],
        activities=make_activities(*three_target_specs, *two_target_specs),
    ) == [
        ("D1", 1, "A", 3, "['T1', 'T2', 'T3']", 7, 2),
        ("D1", 2, "B", 2, "['T1', 'T2']", 8, 2),
        ("D2", 1, "A", 2, "['T1', 'T2']", 8.5, 2),
        ("D2", 2, "B", 2, "['T1', 'T2']", 8, 2),
    ]
    assert stored(spark, output, "disease_panels").count() == 5
    assert values(stored(spark, output, "reports/unresolved_symbols")) == [("SG404", 1)]
    assert [
        row["id_farmaco"] for row in read_export(output, "disease_shortlists")
    ] == list("ABAB")


def test_coverage_counts_zero_scores_and_ignores_nulls(run):
    entries = [
        entry("G1", 0.5, {"europepmc": 0.0}, literature=0.2, known_drug=None),
        entry("G2", 0.5),
    ]
    entries.append(entry("G3", None))
    responses = diseases(
        D1=entries,
        D2=[entry("G1", 0.5, literature=0.6, animal_model=0.1), entry("G2", 0.1)],
    )
    assert run("evidence_coverage", association_responses=responses) == [
        ("datasource", "europepmc", 1, 1, 1, 0.25, 0, 1),
        ("datatype", "animal_model", 1, 1, 1, 0.25, 0.1, 0),
        ("datatype", "literature", 2, 2, 1, 0.5, 0.4, 1),
    ]


def test_datatype_only_clinical_evidence_reclassifies_target(run):
    unchanged = [
        entry("G2", 0.5, {"gene_burden": 0.5}, genetic_association=0.4),
        entry("G3", 0.5, literature=0.4004),
    ]
    responses = diseases(D1=[entry("G1", 0.5, known_drug=0.9942), *unchanged])
    assert run("reclassify_by_datatype", association_responses=responses) == [
        ("D1", "G1", "SG1", UNDER_INVESTIGATION, CLINICAL)
    ]


def test_phase_distribution_is_computed_per_category(run):
    trials = [
        drug("X", 2, "Terminated"),
        drug("X", 2, "terminated"),
        drug("Y", 2),
        drug(None, None, "Suspended"),
    ]
    responses = diseases(D1=[entry("G1", 0.5, {"gene_burden": 0.5}), entry("G2", 0.5)])
    assert run(
        "drug_phase_by_category",
        association_responses=responses,
        drug_responses=make_drug_responses(G1=trials),
    ) == [
        (GENETIC, 2, 3, 1, 2, 1, 0.333333, 0.75),
        (GENETIC, None, 1, 1, 0, 1, 1, 0.25),
    ]


def test_phase_odds_ratios_exclude_targets_without_drug_responses(run):
    genetic_scores = {
        "G1": 0.9,
        "G2": 0.4,
        "G3": 0.31,
        "G4": 0.3,
        "G5": None,
        "unknown": 0.9,
    }
    responses = diseases(
        D1=[
            entry(gene, 0.5, genetic_association=score)
            for gene, score in genetic_scores.items()
        ]
    )
    drugs = make_drug_responses(
        G1=[drug("X", 4)], G2=[drug("X", 1)], G3=[], G4=[drug("X", 2)], G5=None
    )
    assert run(
        "genetic_support_vs_phase",
        association_responses=responses,
        drug_responses=drugs,
    ) == [
        (1, 2, 1, 1, 1, 2),
        (2, 1, 2, 1, 1, 0.5),
        (3, 1, 2, 0, 2, None),
        (4, 1, 2, 0, 2, None),
    ]
    assert run("undrugged_genetic_targets") == [("D1", "G3", "SG3", 0.31, 0.5, 1)]


def test_drug_names_are_case_insensitive_and_approval_applies_across_targets(run):
    drugs = make_drug_responses(
        G1=[drug("x", 4), drug("Y", 4), drug("", 4)],
        G2=[drug("X", 1), drug("X", 2), drug("Y ", 3)],
    )
    assert run("multitarget_drugs", drug_responses=drugs) == [("X", 2, 3, 4, 1, "G2")]
    responses = diseases(
        D1=[entry("G1", 0.25), entry("G2", 0.5000009)], D2=[entry("G2", 0.125)]
    )
    assert run("rank_drugs_for_disease", association_responses=responses) == [
        ("D1", 1, "X", 2, 750_000),
        ("D1", 2, "Y", 1, 250_000),
        ("D2", 1, "X", 1, 125_000),
    ]


def test_tied_targets_share_top_rank(run):
    responses = diseases(
        D1=[entry("G1", 0.6), entry("G2", 0.6)],
        D2=[entry("G1", 0.2), entry("G2", 0.6), entry("G3", 0)],
    )
    assert run("target_disease_breadth", association_responses=responses) == [
        ("G1", 2, 1, "D1", 0.6, 0.4, 0.75),
        ("G2", 2, 2, "D1", 0.6, 0.6, 0.5),
        ("G3", 1, 0, "D2", 0, 0, None),
    ]


def test_similar_diseases_require_minimum_jaccard_and_three_shared_targets(run):
    gene_sets = {"D1": "ABCD", "D2": "ABCEF", "D3": "ABCGHI", "D4": "XY", "D5": "XY"}
    responses = diseases(
        **{
            disease: [entry(gene, 0.5) for gene in genes]
            for disease, genes in gene_sets.items()
        }
    )
    assert run("similar_diseases", association_responses=responses) == [
        ("D1", "D2", 3, 0.5)
    ]


def test_scans_keep_last_score_per_id_and_latest_usable_drug_response(run):
    scores = [
        {"id": name, "score": score}
        for name, score in [("b", 0.1), ("a", 0.2), (None, 1), ("b", 0.3)]
    ]
    responses = diseases(D1=[{**entry("G1", 0.5), "datatypeScores": scores}])
    assert run("scan_evidence_scores", association_responses=responses) == [
        ("D1", 0, "datatype", "a", "G1", 1, 0.2),
        ("D1", 0, "datatype", "b", "G1", 0, 0.3),
    ]
    drug_responses = [
        *make_drug_responses(G1=[drug("X", 4, ""), {"status": " "}]),
        response(9, "G1", 5, "<html>"),
    ]
    assert run("scan_known_drugs", drug_responses=drug_responses) == [
        ("G1", 0, "X", "Small molecule", None, 4, "Unknown"),
        ("G1", 1, None, None, None, None, " "),
    ]
