"""Model tests, evaluated on held-out examples. The malformed values are synthetic."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from assaylake.models import structure
from assaylake.models.additive import AdditiveModel
from assaylake.operators.targets import DATATYPES
from assaylake.plans.learning import jobs
from tests.builders import (
    PANEL,
    activity,
    association_body,
    entry,
    make_df,
    response,
    values,
    write_tables,
)
from tests.compare import run_reference_sql


def run_reference_sql_as_pandas(name: str, data_dir: str) -> pd.DataFrame:
    return pd.DataFrame(run_reference_sql(name, data_dir))


def is_held_out(ids: pd.Series) -> pd.Series:
    return ids.str.endswith(("0", "5"))


def relative_rmse(
    predictions: pd.DataFrame, training: pd.DataFrame, group_col: str
) -> float:
    """Return the RMSE relative to a baseline that predicts each group's training mean."""
    baseline = (
        predictions[group_col]
        .map(training.groupby(group_col).pchembl.mean())
        .fillna(training.pchembl.mean())
    )
    return np.linalg.norm(predictions.predicted - predictions.actual) / np.linalg.norm(
        baseline - predictions.actual
    )


def area_under_roc(scored: pd.DataFrame) -> float:
    positives = scored.actual.sum()
    return (scored.probability.rank()[scored.actual].mean() - (positives + 1) / 2) / (
        len(scored) - positives
    )


def to_dict_by_key(table: pd.DataFrame, keys: list[str], column: str) -> dict:
    return table.set_index(keys, verify_integrity=True)[column].to_dict()


def test_potency_model_beats_baseline_and_saved_model_scores_new_rows(
    spark, sample_dir, tmp_path
):
    keys = ["diana_objetivo", "id_farmaco"]
    examples = (
        run_reference_sql_as_pandas("silver_rows", sample_dir)
        .dropna(subset="smiles")
        .groupby(keys)
        .pchembl.median()
        .reset_index()
    )
    held_out = is_held_out(examples.id_farmaco)
    predictions = jobs.predict_potency(spark, sample_dir, tmp_path).toPandas()
    assert to_dict_by_key(predictions, keys, "actual") == pytest.approx(
        to_dict_by_key(examples[held_out], keys, "pchembl")
    )
    assert relative_rmse(predictions, examples[~held_out], "diana_objetivo") < 0.75

    structures = ["c1ccccc1CCO", "C", None]
    unseen_df = make_df(
        spark,
        [("UNSEEN", smiles) for smiles in structures],
        "diana_objetivo string, smiles string",
    )
    scored_df = PipelineModel.load(str(tmp_path / "models" / "potency")).transform(
        unseen_df
    )
    assert all(3 < predicted < 10 for predicted in values(scored_df, "predicted"))
    report = spark.read.parquet(str(tmp_path / "reports" / "potency_quality")).first()
    assert report.rmse == pytest.approx(
        np.sqrt(np.mean((predictions.predicted - predictions.actual) ** 2))
    )


@pytest.mark.parametrize("job", [jobs.predict_potency, jobs.complete_potency_matrix])
@pytest.mark.parametrize("garbled", ["1e-05", "9" * 400], ids=["exponent", "infinite"])
def test_predictions_are_robust_to_malformed_training_value(
    spark, tmp_path, job, garbled
):
    cells = [
        ("M0", "T1", "7"),
        ("M0", "T2", "6"),
        ("M1", "T1", "5"),
        ("M2", "T2", garbled),
    ]
    rows = [
        activity(i, *cell, canonical_smiles="CCCCO") for i, cell in enumerate(cells)
    ]
    predicted = values(
        job(spark, write_tables(tmp_path, activities=rows, panel=PANEL)), "predicted"
    )
    assert predicted and all(5 <= value <= 7.5 for value in predicted)


def test_held_out_values_do_not_leak_into_matrix_model(spark, tmp_path):
    def get_predictions(held_out_potency: str) -> list:
        rows = [
            activity(1, "M0", "T1", "7"),
            activity(2, "M1", "T1", "5"),
            activity(3, "M0", "T2", held_out_potency),
        ]
        data_dir = write_tables(tmp_path / held_out_potency, activities=rows)
        return values(jobs.complete_potency_matrix(spark, data_dir), "predicted")

    assert get_predictions("3") == pytest.approx(get_predictions("11"))


def test_matrix_model_predicts_missing_cell_from_other_targets(
    spark, sample_dir, tmp_path, tiny_tasks
):
    keys = ["id_farmaco", "target_chembl_id"]
    cells = (
        run_reference_sql_as_pandas("measurements", sample_dir)
        .groupby(keys)
        .pchembl.median()
        .reset_index()
    )
    targets = cells.groupby("id_farmaco").target_chembl_id
    is_last = (targets.transform("size") >= 2) & (
        cells.target_chembl_id == targets.transform("max")
    )
    held_out = is_held_out(cells.id_farmaco) & is_last
    predictions = jobs.complete_potency_matrix(spark, sample_dir, tmp_path).toPandas()
    assert to_dict_by_key(predictions, keys, "actual") == pytest.approx(
        to_dict_by_key(cells[held_out], keys, "pchembl")
    )
    assert relative_rmse(predictions, cells[~held_out], "target_chembl_id") < 0.75

    unseen_df = make_df(
        spark, [("new", "new")], "id_farmaco string, target_chembl_id string"
    )
    scored_df = AdditiveModel.load(
        spark, str(tmp_path / "models" / "matrix")
    ).transform(unseen_df)
    train_pchembl = cells[~held_out].pchembl
    robust_mean = np.average(
        train_pchembl,
        weights=1 / (1 + ((train_pchembl - train_pchembl.median()) / 4) ** 2),
    )
    assert values(scored_df, "predicted") == [pytest.approx(robust_mean, abs=1e-3)]


def test_older_publications_predict_newer_hits(spark, sample_dir):
    keys = ["diana_objetivo", "id_farmaco"]
    rows = (
        run_reference_sql_as_pandas("silver_rows", sample_dir)
        .dropna(subset="smiles")
        .query("anio > 0")
    )
    unseen = rows[~rows.id_farmaco.isin(rows.query("anio < 2020").id_farmaco)]
    predictions = jobs.predict_future_hits(spark, sample_dir).toPandas()
    assert (
        to_dict_by_key(predictions, keys, "actual")
        == (unseen.groupby(keys).pchembl.max() >= 7).to_dict()
    )
    assert area_under_roc(predictions) > 0.7


def test_non_clinical_evidence_predicts_clinical_targets(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    responses = run_reference_sql_as_pandas("drug_answers", data_dir).query("age == 1")
    examples = responses[
        responses.target_id.isin(
            run_reference_sql_as_pandas("links", data_dir).target_id
        )
        & is_held_out(responses.target_id)
    ]
    predictions = jobs.predict_clinical_targets(spark, data_dir).toPandas()
    assert to_dict_by_key(predictions, ["target_id"], "actual") == dict(
        zip(examples.target_id, examples.max_phase >= 2)
    )
    assert area_under_roc(predictions) > 0.6


def test_recommendations_rank_targets_by_preferred_substructure(spark, tmp_path):
    preferred_rings = {"T2": "c1ccncc1Br", "T9": "C1CCOC1S(=O)"}
    rows = [
        activity(
            0,
            smiles,
            target,
            "8" if preferred_rings.get(target) == ring else "5",
            canonical_smiles=smiles,
        )
        for ring in preferred_rings.values()
        for smiles in ("C" * size + ring for size in range(1, 25))
        for target in ("T1", "T2", "T9")
    ]
    rows += [
        activity(1, f"for {target}", "T1", "7.5", canonical_smiles="N" + ring)
        for target, ring in preferred_rings.items()
    ]
    rows += [
        activity(2, "weak", "T1", "5", canonical_smiles="CCCC"),
        activity(3, "unwritten", "T2", "9"),
    ]
    target_alias = {"panel_pos": 7, "diana_objetivo": "MAPT2", "target_chembl_id": "T1"}
    activities = [{**row, "activity_id": i} for i, row in enumerate(rows)]
    labels_by_molecule = defaultdict(list)
    result_df = jobs.recommend_next_assays(
        spark,
        write_tables(tmp_path, activities=activities, panel=[*PANEL, target_alias]),
    )
    for molecule, _, label in values(result_df, "id_farmaco", "rank", "diana_objetivo"):
        labels_by_molecule[molecule].append(label)
    assert sorted(labels_by_molecule.pop("unwritten")) == ["ACHE", "MAPT"]
    assert labels_by_molecule == {
        "for T2": ["GSK3B", "ACHE"],
        "for T9": ["ACHE", "GSK3B"],
    }


def test_recommendations_match_pipeline_without_vectorizing_each_untested_pair(spark):
    # Synthetic SMILES. The long one has enough fragments to cause feature hash collisions.
    long_smiles = "".join(
        np.random.default_rng(0).choice(list("CNOSPFcno()=12é😀"), 2000)
    )
    smiles_by_name = {
        "short": "CCOc1ccccc1",
        "long": long_smiles,
        "tiny": "CO",
        "unwritten": None,
    }
    rows = [("A", name, 7.5, 7.5, smiles) for name, smiles in smiles_by_name.items()]
    rows += [
        ("B", "weak", 4.0, 4.0, long_smiles[:900]),
        ("C", "weak", 6.0, 6.0, "CCOc1ccncc1"),
    ]
    examples_df = make_df(
        spark,
        rows,
        "diana_objetivo string, id_farmaco string, actual double, best double, smiles string",
    )
    model = structure.fit_potency(examples_df)
    pairs = [
        (label, name, smiles)
        for label in "ABC"
        for name, smiles in smiles_by_name.items()
    ]
    scored_df = model.transform(
        make_df(spark, pairs, "diana_objetivo string, id_farmaco string, smiles string")
    )
    predicted = {
        (row.id_farmaco, row.diana_objetivo): row.predicted
        for row in scored_df.collect()
    }
    expected = {
        key: value + (7.5 - predicted[key[0], "A"]) / 2
        for key, value in predicted.items()
        if key[1] != "A"
    }

    result_df = structure.recommend_targets(examples_df, model, 3)
    assert {
        (row.id_farmaco, row.diana_objetivo): row.predicted_pchembl
        for row in result_df.collect()
    } == expected
    plan_above_join = (
        result_df._jdf.queryExecution().optimizedPlan().toString().partition("Join")[0]
    )
    assert "UDF(" not in plan_above_join


def test_clusters_reduce_variance_and_centroid_distances_are_exact(spark, any_dir):
    links = run_reference_sql_as_pandas("links", any_dir)
    clustered = links.merge(
        jobs.cluster_evidence_profiles(spark, any_dir).toPandas(), validate="1:1"
    )
    profiles = clustered[list(DATATYPES)]
    assert len(clustered) == len(links)
    assert set(clustered.cluster) == {0, 1, 2, 3}
    assert clustered.groupby(list(DATATYPES)).cluster.nunique().max() == 1
    centroids = profiles.groupby(clustered.cluster).transform("mean")
    assert np.allclose(clustered.distance, np.linalg.norm(profiles - centroids, axis=1))
    assert (clustered.distance**2).sum() < 0.75 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize("rare", [[], [1e-9, 2e-9], [1e-9, 2e-9, 3e-9, 0.9]])
def test_no_empty_clusters_given_enough_distinct_profiles(spark, tmp_path, rare):
    entries = [
        entry(f"G{i}", 0.5, literature=score)
        for i, score in enumerate([0.0] * 50 + rare)
    ]
    data_dir = write_tables(
        tmp_path, association_responses=[response(1, "D", 0, association_body(entries))]
    )
    assert len(
        set(values(jobs.cluster_evidence_profiles(spark, data_dir), "cluster"))
    ) == min(4, 1 + len(rare))


def test_evidence_weights_match_least_squares_fit(spark, any_dir):
    links = run_reference_sql_as_pandas("links", any_dir)
    weights, [residual], *_ = np.linalg.lstsq(
        np.c_[np.ones(len(links)), links[list(DATATYPES)]], links.score
    )
    r_squared = 1 - residual / ((links.score - links.score.mean()) ** 2).sum()
    assert {
        row[0]: row[1:] for row in values(jobs.fit_evidence_weights(spark, any_dir))
    } == {
        term: pytest.approx((weight, len(links), r_squared))
        for term, weight in zip(["intercept", *DATATYPES], weights)
    }


@pytest.mark.parametrize("flaw", ["collinear", "constant_input", "constant_score"])
def test_evidence_weights_are_null_without_a_unique_fit(spark, tmp_path, flaw):
    scores = np.random.default_rng(0).random((40, 8))
    degenerate_cases = {
        "collinear": (1, scores[:, 2:4].mean(1)),
        "constant_input": (1, 0.1),
        "constant_score": (0, 0.1),
    }
    column, value = degenerate_cases[flaw]
    scores[:, column] = value
    entries = [
        entry(f"G{i}", row[0], **dict(zip(DATATYPES, row[1:])))
        for i, row in enumerate(scores)
    ]
    data_dir = write_tables(
        tmp_path, association_responses=[response(1, "D", 0, association_body(entries))]
    )
    assert (
        values(
            jobs.fit_evidence_weights(spark, data_dir), "weight", "links", "r_squared"
        )
        == [(None, 40, None)] * 8
    )
