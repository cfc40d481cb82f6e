"""Model training jobs. Each predictor is saved under ``models/`` and evaluated on held-out examples."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from assaylake.distributed.ranking import first_per_group
from assaylake.models import additive, evaluation, evidence, structure
from assaylake.operators import silver
from assaylake.plans.inputs import (
    load_all_measurements,
    load_response_tables,
    load_panel_silver,
)
from assaylake.runtime import broadcast_if_small, materialize
from assaylake.sources.tables import read_table, read_tables
from assaylake.sources.workspace import Workspace


def predict_potency(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the potency of held-out molecules for each panel label from structure alone."""
    workspace = Workspace(spark, output_dir)
    examples = materialize(
        structure.build_potency_examples(
            load_panel_silver(spark, data_dir).dropna(subset="smiles")
        )
    )
    is_held_out = evaluation.is_held_out("id_farmaco")
    model = _save_and_reload_model(
        workspace, "potency", structure.fit_potency(examples.filter(~is_held_out))
    )
    predictions = model.transform(examples.filter(is_held_out)).select(
        *structure.EXAMPLE_KEYS, "actual", "predicted"
    )
    return _evaluate(workspace, "potency", predictions)


def predict_future_hits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_future_year: int = 2020,
) -> DataFrame:
    """Train on older publications and predict the probability that each molecule first published later is potent."""
    workspace = Workspace(spark, output_dir)
    examples = materialize(
        structure.build_hit_examples(
            load_panel_silver(spark, data_dir), first_future_year
        )
    )
    train_examples = examples.filter("is_past")
    model = _save_and_reload_model(
        workspace, "future_hits", structure.fit_hits(train_examples)
    )
    test_examples = examples.filter(~col("is_past")).join(
        train_examples.select("id_farmaco"), "id_farmaco", "anti"
    )
    predictions = model.transform(test_examples).select(
        *structure.EXAMPLE_KEYS, "actual", evaluation.positive_probability()
    )
    return _evaluate(workspace, "future_hits", predictions)


def complete_potency_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict held-out cells of the molecule-by-target matrix from additive molecule and target effects."""
    workspace = Workspace(spark, output_dir)
    cells = materialize(
        additive.build_potency_cells(load_all_measurements(spark, data_dir))
    )
    model = additive.AdditiveModel.fit(cells.filter(~col("held_out"))).save(
        workspace.path("models", "matrix")
    )
    return _evaluate(
        workspace, "matrix", model.transform(cells.filter("held_out").drop("held_out"))
    )


def recommend_next_assays(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, size: int = 3
) -> DataFrame:
    """Recommend the untested panel targets with the highest predicted potency for each potent molecule.

    A target with multiple labels is recommended once, under its first label in panel order.
    """
    workspace = Workspace(spark, output_dir)
    activities, panel = read_tables(spark, data_dir, "activities", "panel")
    measurements = silver.silver_rows(
        activities, first_per_group(panel, ["target_chembl_id"], ["panel_pos"])
    )
    examples = materialize(structure.build_potency_examples(measurements))
    model = _save_and_reload_model(
        workspace, "next_assays", structure.fit_potency(examples)
    )
    return workspace.store(
        "next_assays", structure.recommend_targets(examples, model, size)
    )


def predict_clinical_targets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict from non-clinical evidence how likely held-out targets are to have a drug in phase 2 or later."""
    workspace = Workspace(spark, output_dir)
    association_responses, drug_responses = load_response_tables(spark, data_dir)
    examples = materialize(
        evidence.build_clinical_examples(
            evidence.build_link_profiles(association_responses), drug_responses
        )
    )
    is_held_out = evaluation.is_held_out("target_id")
    model = _save_and_reload_model(
        workspace,
        "clinical_targets",
        evidence.fit_clinical(examples.filter(~is_held_out)),
    )
    predictions = model.transform(examples.filter(is_held_out)).select(
        "target_id", "actual", evaluation.positive_probability()
    )
    return _evaluate(workspace, "clinical_targets", predictions)


def cluster_evidence_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group disease-target links into four clusters by evidence, for comparison with the four rule-based categories."""
    profiles = materialize(
        evidence.build_link_profiles(
            read_table(spark, data_dir, "association_responses")
        )
    )
    assignments = evidence.assign_clusters(profiles)
    centres = Workspace(spark, output_dir).store(
        "models/evidence_clusters", evidence.compute_cluster_centres(assignments)
    )
    assignments_with_centres = assignments.join(broadcast_if_small(centres), "cluster")
    return assignments_with_centres.select(
        "disease_id",
        "target_id",
        "cluster",
        evidence.centre_distance().alias("distance"),
    )


def fit_evidence_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each datatype's weight in the overall association score using least squares."""
    return evidence.estimate_evidence_weights(
        evidence.build_link_profiles(
            read_table(spark, data_dir, "association_responses")
        )
    )


def _save_and_reload_model(
    workspace: Workspace, model_name: str, model: PipelineModel
) -> PipelineModel:
    """Overwrite the saved model and reload it, so that evaluation uses the same artifact consumers will load."""
    path = workspace.path("models", model_name)
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def _evaluate(
    workspace: Workspace, model_name: str, predictions: DataFrame
) -> DataFrame:
    """Store held-out predictions and report their evaluation metrics."""
    stored_predictions = workspace.store(f"predictions/{model_name}", predictions)
    compute_metrics = (
        evaluation.regression_quality
        if "predicted" in predictions.columns
        else evaluation.classification_quality
    )
    workspace.report(f"{model_name}_quality", compute_metrics(stored_predictions))
    return stored_predictions
