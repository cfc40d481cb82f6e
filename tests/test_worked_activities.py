"""Tests for activity jobs, using small synthetic datasets with hand-calculated expected results."""

import pytest

from assaylake import schemas
from tests.builders import (
    PANEL,
    activity,
    at,
    read_export,
    with_sequential_ids,
    stored,
    update,
    values,
)

TARGET_DICTIONARY = [
    {"pos": 2, "target_chembl_id": "T1", "target_gene_name": "MAPT"},
    {"pos": 1, "target_chembl_id": "T5", "target_gene_name": "Mapt"},
    {"pos": 3, "target_chembl_id": "T1", "target_gene_name": "mapt"},
    {"pos": 4, "target_chembl_id": "T2", "target_gene_name": "ACHE"},
]


def measured(*specs: tuple) -> list[dict]:
    """Build activity records from (molecule, target, potency) tuples with an optional dict of extra columns."""
    return with_sequential_ids(
        [activity(0, *spec[:3], **dict(*spec[3:])) for spec in specs]
    )


def make_assay_activities(*specs: tuple) -> list[dict]:
    """Build activity records for a single target from (assay, molecule, potency) tuples."""
    return measured(
        *[
            (molecule, "T1", potency, {"assay_chembl_id": assay})
            for assay, molecule, potency in specs
        ]
    )


def test_bronze_keeps_raw_exact_matches_and_reports_labels_without_data(
    spark, run, output
):
    rows = [activity(1, "", pchembl=">7")] * 2 + [
        activity(2, standard_type="ic50"),
        activity(3, target="T7"),
    ]
    expected = [("MAPT", 1, "", None, "100.0", ">7", None, None)] * 2
    assert (
        run("extract_bronze", activities=rows, panel=PANEL)
        == run("extract_bronze")
        == expected
    )
    assert values(stored(spark, output, "reports/bronze_rows")) == [
        ("ACHE", 0, 0),
        ("GSK3B", 0, 0),
        ("MAPT", 2, 2),
    ]


def test_mining_by_rows_includes_molecules_measured_twice_on_one_target(run):
    replicates = [(5.63, 6.04), (5.43, 6.06), (5.43, 5.51), (5.31, 5.04)]
    replicates += [(4.73, 4.99), (4.62, 4.76), (4.96, 4.78), (4.66, 4.98)]
    specs = [
        (f"M{index}", "T1", str(potency))
        for index, pair in enumerate(replicates)
        for potency in pair
    ]
    specs += [("M8", "T1", "4.5"), ("M9", "T1", "4.6"), *[("M8", "T1", None)] * 8]
    bands = [
        row[-1] for row in run("build_silver", activities=measured(*specs), panel=PANEL)
    ]
    assert sorted(bands) == ["Baja"] * 10 + ["Media"] * 8
    means = [5.835, 5.745, 5.47, 5.175, 4.86, 4.69, 4.87, 4.82]
    assert run("mine_multitarget") == [
        (f"M{n}", 2, "['MAPT']", means[n], "Sin nombre", n + 1) for n in range(8)
    ]


def test_strict_silver_keeps_exponents_and_drops_negative_values(run):
    rows = with_sequential_ids(
        [
            activity(0, standard_value=text)
            for text in (">30", "1e-02", "-5.2", "7.", "1,250")
        ]
    )
    assert run("build_silver_strict", activities=rows, panel=PANEL) == [
        ("MAPT", 0, "M1", 30, 6, "Media", False),
        ("MAPT", 1, "M1", 0.01, 6, "Media", True),
    ]


def test_gene_names_resolve_to_first_case_insensitive_match_without_trimming(run):
    lookups = [
        {"lookup_id": index, "gene_name": name}
        for index, name in enumerate(["maPT", "MAPT ", None, "ache"])
    ]
    assert run(
        "resolve_target", gene_lookups=lookups, target_dictionary=TARGET_DICTIONARY
    ) == [
        (0, "maPT", "T5", 2),
        (1, "MAPT ", None, 0),
        (2, None, None, 0),
        (3, "ache", "T2", 1),
    ]


def test_history_skips_unchanged_and_superseded_versions(run, table):
    updates = [
        update(1, 10, activity(1, molecule_pref_name="not tracked")),
        update(2, 20, activity(1, pchembl="9")),
        update(3, 20, activity(1, pchembl="7")),
        update(0, 30, activity(1, pchembl="7"), withdrawn=True),
    ]
    result = run(
        "activity_history",
        activities=[activity(1), activity(2)] * 2,
        activity_updates=updates,
    )
    assert [(*row[:3], *row[5:]) for row in result] == [
        (1, 1, False, "6.0", None, at(20)),
        (1, 2, False, "7", at(20), at(30)),
        (1, 3, True, "7", at(30), None),
        (2, 1, False, "6.0", None, None),
    ]
    assert table("activity_history").count() == 4


def test_curation_takes_median_of_unflagged_measurements(run, table):
    flags = {
        "standard_relation": ">",
        "data_validity_comment": "odd",
        "assay_variant_mutation": "V1A",
    }
    specs = [
        ("M1", "T1", "9", {column: value})
        for column, value in {**flags, "potential_duplicate": 1}.items()
    ]
    specs += [
        ("M1", "T1", potency, {"document_chembl_id": "D1"}) for potency in ("5", "6")
    ]
    rows = measured(*specs, ("M2", "T1", "7", {"standard_relation": None}))
    assert run("curate_potency", activities=rows * 2) == [
        ("M1", "T1", 2, 4, 5.5, 5, 6, 1)
    ]
    assert table("curated_potency").count() == 1


def test_units_are_converted_and_checked_against_reported_potency(run):
    cases = [
        ("1", "uM", "6.01"),
        ("1e2", "pM", "9"),
        ("2", "mM", "n.d."),
        (">30", "nM", "7"),
        ("5", "NM", "7"),
    ]
    rows = [
        activity(0, pchembl=potency, standard_value=value, standard_units=units)
        for value, units, potency in cases
    ]
    assert run("harmonize_units", activities=with_sequential_ids(rows)) == [
        (0, "uM", 1000, 6.01, "agrees"),
        (1, "pM", 0.1, 9, "conflicts"),
        (2, "mM", 2e6, None, "missing"),
    ]


def test_column_profile_distinguishes_null_from_empty_and_counts_code_points(run):
    rows = [activity(100, name) for name in (None, "", " ", "😀😀", "😀😀")]
    profile = {
        row[0]: row[1:] for row in run("profile_activity_columns", activities=rows)
    }
    assert len(profile) == 49
    assert profile["molecule_chembl_id"] == (5, 1, 1, 3, 2)
    assert profile["activity_id"] == (5, 0, 0, 1, 3)
    assert profile["ligand_efficiency.lle"] == (5, 5, 0, 0, None)


def test_panel_audit_finds_mismatched_and_unlisted_ids(run):
    rows = [activity(1, target_pref_name="b")] * 3 + [
        activity(2, target_pref_name="a"),
        activity(3),
    ]
    assert run(
        "audit_panel_labels",
        activities=rows,
        panel=PANEL,
        target_dictionary=TARGET_DICTIONARY,
    ) == [
        ("ACHE", "T9", "unlisted", "T2", 0, None),
        ("GSK3B", "T2", "mismatch", None, 0, None),
        ("MAPT", "T1", "confirmed", "T5", 3, "a"),
    ]


def test_citations_are_traced_to_the_earliest_dated_document(run):
    cases = [
        ("D0", None, "100", 1),
        ("D1", "2010", "100.0", 0),
        ("D1", "2010", "100", 0),
        ("D2", "2015", "100.00", 0),
    ]
    columns = [
        "document_chembl_id",
        "document_year",
        "standard_value",
        "potential_duplicate",
    ]
    rows = with_sequential_ids(
        [
            activity(0, **dict(zip(columns, case)))
            for case in [*cases, ("D3", "2016", "101", 0)]
        ]
    )
    assert run("find_repeated_citations", activities=rows) == [
        (0, "M1", "T1", 100, 1, True),
        (3, "M1", "T1", 100, 1, False),
    ]


def test_outliers_require_three_replicates_and_tenfold_deviation_from_median(run):
    specs = [("M1", "T1", potency) for potency in ("5.1", "6", "6.2", "7.09")] + [
        ("M2", "T1", "3"),
        ("M2", "T1", "9"),
    ]
    assert run("find_replicate_outliers", activities=measured(*specs)) == [
        (0, "M1", "T1", 5.1, 4, 6.1, -1)
    ]


def test_source_report_rolls_up_by_source_and_journal(run):
    flagged = activity(
        1,
        pchembl="",
        src_id=1,
        document_journal="J",
        standard_relation=">",
        potential_duplicate=1,
    )
    rows = [
        flagged,
        flagged,
        activity(2, src_id=1, data_validity_comment="odd", standard_relation=None),
    ]
    assert run("source_quality_report", activities=rows) == [
        ("all", None, None, 2, 1, 1, 1, 1, 1),
        ("journal", 1, "J", 1, 1, 1, 0, 1, 1),
        ("journal", 1, None, 1, 0, 0, 1, 0, 0),
        ("source", 1, None, 2, 1, 1, 1, 1, 1),
    ]


def test_distinct_target_mining_groups_salts_by_parent_molecule(run):
    rows = measured(
        ("M1", "T2", "8"),
        ("M1", "T2", "7"),
        ("salt", "T1", "6", {"parent_molecule_chembl_id": "M1"}),
    )
    assert run("mine_distinct_targets", activities=rows, panel=PANEL) == [
        ("parent", "M1", 2, "['MAPT', 'GSK3B']", 3, 2, 7)
    ]


def test_potency_matrix_has_band_code_and_column_per_panel_entry(spark, run, output):
    rows = measured(
        ("M1", "T1", "4"), ("M1", "T1", "5"), ("M1", "T2", "7"), ("M2", "T2", "4.9")
    )
    assert run("potency_matrix", activities=rows, panel=PANEL) == [
        ("M1", "MA-", 2, 7, 5),
        ("M2", "-B-", 1, 4.9, 4.9),
    ]
    matrix_df = stored(spark, output, "potency_matrix")
    assert matrix_df.columns == ["id_farmaco", "MAPT", "GSK3B", "ACHE"]
    assert values(matrix_df) == [("M1", 5, 7, None), ("M2", None, 4.9, None)]


def test_band_cube_counts_distinct_molecules_per_group(run):
    assert run(
        "potency_band_cube",
        activities=measured(("M1", "T1", "5"), ("M1", "T1", "8")),
        panel=PANEL,
    ) == [
        ("all", None, None, 2, 1, 6.5),
        ("band", None, "Media", 1, 1, 5),
        ("band", None, "Muy Alta", 1, 1, 8),
        ("cell", "MAPT", "Media", 1, 1, 5),
        ("cell", "MAPT", "Muy Alta", 1, 1, 8),
        ("target", "MAPT", None, 2, 1, 6.5),
    ]


def test_frequent_sets_count_only_hits(run):
    dual_target_hits = [
        (molecule, target, "5") for molecule in ("M1", "M2") for target in ("T1", "T2")
    ]
    rows = measured(
        *dual_target_hits, ("M3", "T1", "6"), ("M3", "T2", "4"), ("M4", "T9", "6")
    )
    assert run("frequent_target_sets", activities=rows, panel=PANEL) == [
        ("GSK3B|MAPT", 2, 2, 0.5, 1.333333)
    ]


def test_potency_ties_break_by_most_measurements_then_lowest_id(run):
    rows = measured(
        ("A", "T1", "8"),
        ("B", "T1", "5"),
        ("B", "T1", "8"),
        ("B", "T2", "8"),
        ("A", "T3", "6"),
    )
    assert run("top_molecules_per_target", activities=rows)[:2] == [
        ("T1", 1, "B", 8, 2, 2),
        ("T1", 2, "A", 8, 0, 1),
    ]
    assert run("molecule_selectivity") == [
        ("A", 2, "T1", 8, "T3", 6, 100, 1),
        ("B", 2, "T1", 8, "T2", 8, 1, 2),
    ]


def test_potent_molecules_are_classified_by_off_panel_activity(run):
    on_panel = [(molecule, "T1", "7") for molecule in "ABC"] + [("D", "T1", "6.9")]
    rows = measured(
        *on_panel,
        ("A", "T6", "7"),
        ("A", "T5", "7"),
        ("B", "T5", "6"),
        ("D", "T5", "9"),
    )
    assert run("off_panel_liabilities", activities=rows, panel=PANEL) == [
        ("A", 7, 2, "T5", 7, "liability"),
        ("B", 7, 1, "T5", 6, "clear"),
        ("C", 7, 0, None, None, "untested"),
    ]


def test_target_overlap_requires_three_shared_molecules(run):
    specs = [(f"M{n}", "T1", str(6 + n)) for n in range(4)] + [
        (f"M{n}", "T2", str(9 - n)) for n in range(3)
    ]
    rows = measured(*specs, ("M0", "T3", "5"), ("M1", "T3", "6"))
    assert run("target_pair_overlap", activities=rows) == [("T1", "T2", 3, 2, 0.75, -1)]


def test_efficiency_pareto_front_keeps_ties_and_skips_unparseable_values(run):
    points = [
        ("8", "-1"),
        ("7", "2"),
        ("7", "2.0"),
        ("7", "1"),
        ("6", "2"),
        ("9", "+5"),
    ]
    rows = measured(
        *[
            ("M1", "T1", potency, {"ligand_efficiency": {"lle": lle}})
            for potency, lle in points
        ]
    )
    assert [row[0] for row in run("ligand_efficiency_front", activities=rows)] == [
        0,
        1,
        2,
    ]


def test_yearly_trend_tracks_cumulative_molecules_and_running_max_potency(run):
    cases = [
        ("A", "6", "2010.0"),
        ("A", "6", " 2011 "),
        ("B", "5", "2011"),
        ("C", "7", "2013"),
        ("D", "9", "2e3"),
    ]
    rows = measured(
        *[
            (molecule, "T1", potency, {"document_year": year})
            for molecule, potency, year in cases
        ]
    )
    assert run("potency_trend_by_year", activities=rows) == [
        ("T1", 2010, 1, 6, 1, 1, 6, True),
        ("T1", 2011, 2, 5.5, 1, 2, 6, False),
        ("T1", 2013, 1, 7, 1, 3, 7, True),
    ]


def test_mutation_shift_requires_wild_type_and_mutant_measurements(run):
    mutant = {"assay_variant_mutation": "V1A"}
    wild_type = [
        ("A", "T1", "7"),
        ("A", "T1", "7.2", {"assay_variant_mutation": ""}),
        ("B", "T1", "6"),
    ]
    rows = measured(
        *wild_type,
        ("A", "T1", "6.1", mutant),
        ("B", "T1", "6.5", mutant),
        ("C", "T1", "2", mutant),
    )
    assert run("mutation_potency_shift", activities=rows) == [
        ("T1", "V1A", 2, -0.25, 1, "A")
    ]


def test_species_concordance_matches_targets_by_gene(run):
    human = {"target_organism": "human"}
    rat = {"target_organism": "rat"}
    specs = [
        ("A", "T1", "7.1", human),
        ("A", "T5", "6.1", rat),
        ("B", "T1", "5", human),
        ("B", "T5", "5.5", rat),
    ]
    rows = measured(*specs, ("C", "T5", "9", rat))
    assert run(
        "species_concordance", activities=rows, target_dictionary=TARGET_DICTIONARY
    ) == [("mapt", "rat", 2, 0.75, 1)]


def test_assay_agreement_requires_five_shared_molecules_and_networks_require_one(run):
    specs = [("A1", f"M{n}", "6") for n in range(5)] + [
        ("A2", f"M{n}", str(6 + n / 4)) for n in range(5)
    ]
    rows = make_assay_activities(
        *specs,
        *[("A3", f"M{n}", "6") for n in range(1, 6)],
        ("A4", "M5", "6"),
        ("A0", "M9", "6"),
    )
    assert run("assay_agreement", activities=rows) == [("T1", "A1", "A2", 5, 0.5, 1, 1)]
    assert run("assay_networks") == [
        ("T1", "A0", "A0", 1, 1),
        *[("T1", f"A{n}", "A1", 4, 6) for n in range(1, 5)],
    ]


def test_positive_assay_bias_is_corrected_downwards(run):
    # By symmetry the biases are b and -b, and each iteration sets b to (1 + b) / 3.
    bias = (1 - 3**-9) / 2
    rows = make_assay_activities(
        ("high", "shared", "7"),
        ("low", "shared", "5"),
        ("high", "A", "8"),
        ("low", "B", "4"),
    )
    assert run("adjust_assay_bias", activities=rows) == [
        ("T1", "A", 1, 8, pytest.approx(8 - bias)),
        ("T1", "B", 1, 4, pytest.approx(4 + bias)),
        ("T1", "shared", 2, 6, 6),
    ]


def test_activity_cliff_requires_similar_structure_and_hundredfold_potency_difference(
    run,
):
    cases = [
        ("A", "8.1", "abcdefghijk"),
        ("B", "6.1", "abcdefghijx"),
        ("C", "6.2", "abcdefghijk"),
        ("D", "3", "abcde"),
    ]
    columns = [
        {"assay_chembl_id": "A1", "canonical_smiles": smiles} for _, _, smiles in cases
    ]
    rows = measured(
        *[
            (molecule, "T1", potency, extra)
            for (molecule, potency, _), extra in zip(cases, columns)
        ]
    )
    assert run("activity_cliffs", activities=rows) == [("A1", "A", "B", 0.777778, 2)]


def test_identity_groups_link_parents_and_identical_structures_transitively(run):
    cases = [
        ("C", "A", "CCO"),
        ("D", "D", "CCO"),
        ("B", "D", ""),
        ("E", None, ""),
        ("F", "", "cco"),
    ]
    rows = [
        activity(0, name, parent_molecule_chembl_id=parent, canonical_smiles=smiles)
        for name, parent, smiles in cases
    ]
    expected = [*[(name, "A", 4) for name in "ABCD"], ("E", "E", 1), ("F", "F", 1)]
    assert (
        run("molecule_identity_groups", activities=with_sequential_ids(rows))
        == expected
    )


def test_archive_import_keeps_all_columns_and_infers_schema_from_all_values(
    spark, run, output
):
    efficiency = "{'bei': '9.10', 'le': '-0.25', 'lle': None, 'sei': 'x'}"
    files = {
        "a.csv": f'activity_id,ligand_efficiency,n\n7,"{efficiency}",1\n',
        "b.csv": "n,void\n.5,\n",
        "c.bak": "z",
    }
    rows = [{"file_name": name, "content": content} for name, content in files.items()]
    assert run("import_raw_files", raw_exports=rows) == [
        ("a.csv", 7, None, None, None, None, 9.1, -0.25, None, None),
        ("b.csv", *[None] * 9),
    ]
    assert {"n", "void", *schemas.ACTIVITY.names} < set(
        stored(spark, output, "imported").columns
    )
    assert run("infer_raw_schema") == [
        ("activity_id", 1, 1, "bigint"),
        ("ligand_efficiency", 1, 1, "string"),
        ("n", 2, 2, "double"),
        ("void", 1, 0, "empty"),
    ]


def test_activity_export_has_all_columns_and_serializes_nested_values(run, output):
    rows = [
        activity(
            1,
            assay_description=' "a",\nb\\',
            canonical_smiles="",
            ligand_efficiency={"bei": "9.10"},
        )
    ]
    efficiency = "{'bei': '9.10', 'le': None, 'lle': None, 'sei': None}"
    expected = [(1, ' "a",\nb\\', None, None, "100.0", efficiency)]
    assert (
        run("export_activities_csv", activities=rows)
        == run("export_activities_csv")
        == expected
    )
    assert [list(row) for row in read_export(output, "activities")] == [
        schemas.ACTIVITY.names
    ]
