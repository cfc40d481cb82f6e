"""Test jobs with no reference SQL against brute-force results: sketches, searches, scaffolds and panel selection."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from assaylake.functions.structures import ring_scaffold
from assaylake.operators import sketches
from assaylake.operators.chemistry import LARGE_ASSAY_THRESHOLD
from assaylake.plans.chemistry import jobs as chemistry
from assaylake.plans.networks.jobs import select_target_panel
from assaylake.plans.potency import jobs as potency
from tests.builders import activity, make_df, values, write_tables
from tests.compare import assert_matches_sql, run_sql, run_reference_sql


def test_approx_molecule_counts_are_within_tolerance_at_every_rollup_level(
    spark, any_dir
):
    molecules = defaultdict(list)
    for row in run_reference_sql("measurements", any_dir):
        target = row["target_chembl_id"]
        band = row["nivel_potencia"]
        for group in (
            ("cell", target, band),
            ("target", target, None),
            ("all", None, None),
        ):
            molecules[group].append(row["id_farmaco"])
    actual = {
        row[:3]: row[3:]
        for row in values(potency.approx_molecule_counts(spark, any_dir))
    }
    assert actual == {
        group: (len(ids), pytest.approx(len(set(ids)), rel=0.03, abs=1))
        for group, ids in molecules.items()
    }


def test_sketches_from_separate_batches_can_be_merged(spark):
    def build_sketches(start_id: int):
        df = spark.range(start_id, start_id + 200_000).select(
            col("id").alias("activity_id")
        )
        constants = {
            "target_chembl_id": lit("T"),
            "nivel_potencia": lit("Media"),
            "pchembl": lit(6.0),
        }
        return sketches.molecule_sketches(
            df.withColumns({"id_farmaco": F.hex("activity_id"), **constants})
        )

    union_df = build_sketches(0).union(build_sketches(100_000))
    assert max(map(len, values(union_df, "sketch"))) < 20_000
    [(measurements, molecules)] = set(
        values(
            sketches.estimate_distinct_molecules(union_df), "measurements", "molecules"
        )
    )
    assert (measurements, molecules) == (400_000, pytest.approx(300_000, rel=0.03))


def test_approx_quantiles_are_within_rank_error_bound(spark, any_dir):
    potencies = defaultdict(list)
    for row in run_reference_sql("measurements", any_dir):
        potencies[row["target_chembl_id"]].append(row["pchembl"])
    actual = potency.approx_potency_quantiles(spark, any_dir).collect()
    assert len(actual) == len(potencies)
    for row in actual:
        ordered = sorted(potencies[row.target_chembl_id])
        assert (row.measurements, row.min_pchembl, row.max_pchembl) == (
            len(ordered),
            ordered[0],
            ordered[-1],
        )
        for name, quantile in sketches.QUANTILES.items():
            ranks = range(
                bisect_left(ordered, row[name]) + 1,
                bisect_right(ordered, row[name]) + 1,
            )
            assert (
                min(abs(rank - quantile * len(ordered)) for rank in ranks)
                <= 0.002 * len(ordered) + 1
            )


def test_frequent_molecules_are_exact_within_sketch_capacity(spark, any_dir):
    counts = Counter(
        (row["diana_objetivo"], row["id_farmaco"])
        for row in run_reference_sql("silver_rows", any_dir)
    )
    totals = Counter(label for label, _ in counts.elements())
    expected = [
        (*key, count, totals[key[0]])
        for key, count in counts.items()
        if count >= max(2, totals[key[0]] / 200)
    ]
    assert values(potency.approx_frequent_molecules(spark, any_dir)) == sorted(
        expected, key=repr
    )


def test_frequent_molecules_are_detected_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    row_id = col("id")
    molecule = (
        when(row_id % 200 == 0, "on the limit")
        .when(row_id % 401 == 1, "rare")
        .otherwise(F.hex(row_id))
    )
    silver_df = spark.range(400_000).select(
        lit("L").alias("diana_objetivo"), molecule.alias("id_farmaco")
    )
    assert values(sketches.find_frequent_molecules(silver_df)) == [
        ("L", "on the limit", pytest.approx(2000, abs=400), 400_000)
    ]


def test_analog_search_has_no_false_positives_and_high_recall(spark, any_dir):
    structures = run_sql(
        "SELECT molecule_chembl_id AS id, min(canonical_smiles) AS text FROM activities"
        " WHERE molecule_chembl_id <> '' AND length(canonical_smiles) >= 4 GROUP BY id",
        any_dir,
    ).to_pylist()
    sets = {
        row["id"]: {row["text"][i : i + 4] for i in range(len(row["text"]) - 3)}
        for row in structures
    }
    leads = {
        row["id_farmaco"]
        for row in run_reference_sql("silver_rows", any_dir)
        if row["pchembl"] >= 7
    } & set(sets)
    expected = set()
    for lead in leads:
        for analog, fragments in sets.items():
            shared_count = len(sets[lead] & fragments)
            similarity = shared_count / (
                len(sets[lead]) + len(fragments) - shared_count
            )
            if analog != lead and similarity >= 0.8:
                expected.add((lead, analog, similarity))
    actual = values(chemistry.approx_analog_search(spark, any_dir))
    assert set(actual) <= expected
    assert len(actual) == len(set(actual)) >= 0.97 * len(expected) > 0


def test_activity_cliffs_match_sql_for_large_assay(spark, tmp_path):
    rng = random.Random(3)
    fragments = ["c1ccccc1", "C(=O)N", "N1CCOCC1", "S(=O)(=O)", "c1ncccn1", "C#C"]
    potencies = [f"{step / 20}" for step in range(50, 200)] + [
        "0.1",
        "4.0000004",
        "50",
        "9" * 30,
    ]
    rows = [
        activity(
            i,
            f"M{i}",
            pchembl=potencies[i % len(potencies)],
            assay_chembl_id="A",
            canonical_smiles="".join(rng.choices(fragments, k=5)),
        )
        for i in range(2 * LARGE_ASSAY_THRESHOLD)
    ]
    data_dir = write_tables(tmp_path, activities=rows)
    assert (
        assert_matches_sql(
            chemistry.activity_cliffs(spark, data_dir), "activity_cliffs", data_dir
        )
        > 1000
    )


def test_scaffolds_ignore_smiles_notation_side_chains_and_salts_but_not_rings(spark):
    families = {
        (1, 6, "benzene"): [
            "c1ccccc1",
            "Cc1ccc(Cl)cc1C(=O)[O-].[Na+]",
            "c%10cc(Br)ccc%10",
        ],
        (1, 6, "pyridine"): ["c1ccncc1", "n1ccccc1CC"],
        (1, 6, "cyclohexane"): ["C1CCCCC1", "O=C1CC[C@H](N)CC1"],
        (1, 6, "cyclohexene"): ["C1=CCCCC1", "C=1CCCCC1", "C1CCCCC=1"],
        (2, 10, "decalin"): ["C1CCC2CCCCC2C1"],
        (2, 10, "bicyclopentyl"): ["C1CCC(C1)C1CCCC1"],
        (2, 13, "benzyl, para"): ["c1ccccc1Cc1ccncc1", "n1ccc(cc1)C(O)c2ccccc2.C1CC1"],
        (2, 13, "benzyl, meta"): ["c1ccccc1Cc1cnccc1"],
        (None, None, "no scaffold"): [
            "CCO",
            "C1CC",
            "C(C1CC1",
            "1CC1",
            "n.d.",
            "",
            None,
        ],
    }
    df = make_df(
        spark,
        [(smiles,) for variants in families.values() for smiles in variants],
        "smiles string",
    )
    scaffold_by_smiles = dict(
        df.select("smiles", ring_scaffold(col("smiles"))).collect()
    )
    for (rings, atoms, _), variants in families.items():
        [scaffold] = {scaffold_by_smiles[smiles] for smiles in variants}
        assert (scaffold.rings, scaffold.atoms) == (rings, atoms)
    assert len(set(scaffold_by_smiles.values())) == len(families)


def test_scaffold_series_are_ranked_by_size_then_potency(spark, tmp_path):
    molecules = [
        ("A", "T1", "5", "Cc1ccccc1"),
        ("A", "T1", "6", "Cc1ccccc1"),
        ("B", "T1", "7", "c1ccccc1O"),
        ("C", "T1", "9", "C1CC1"),
        ("D", "T1", "8", None),
        ("B", "T2", "4", "c1ccccc1O"),
    ]
    rows = [
        activity(i, *row[:3], canonical_smiles=row[3])
        for i, row in enumerate(molecules)
    ]
    result_df = chemistry.scaffold_series(
        spark, write_tables(tmp_path, activities=rows)
    )
    assert values(
        result_df,
        "target_chembl_id",
        "rank",
        "atoms",
        "molecules",
        "potencia_media",
        "lead_id",
    ) == [
        ("T1", 1, 6, 2, 6.5, "B"),
        ("T1", 2, 3, 1, 9.0, "C"),
        ("T1", 3, None, 1, 8.0, "D"),
        ("T2", 1, 6, 1, 4.0, "B"),
    ]


def test_target_panel_matches_greedy_set_cover(spark, any_dir):
    coverage = defaultdict(set)
    for link in run_reference_sql("links", any_dir):
        if link["score"] > 0.3:
            coverage[link["target_id"]].add(link["disease_id"])
    expected, covered = [], set()
    while len(expected) < 10 and any(
        diseases - covered for diseases in coverage.values()
    ):
        best = min(
            coverage, key=lambda target: (-len(coverage[target] - covered), target)
        )
        expected.append(
            (
                len(expected) + 1,
                best,
                len(coverage[best] - covered),
                len(coverage[best] | covered),
            )
        )
        covered |= coverage[best]
    assert sorted(values(select_target_panel(spark, any_dir))) == expected
