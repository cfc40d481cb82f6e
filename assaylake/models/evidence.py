"""Models built on the evidence profiles of disease-target links. A profile has seven scores, one per datatype."""

from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    lit,
    log,
    sqrt,
    when,
    zeroifnull,
)

from assaylake.functions.scores import score_or_zero
from assaylake.operators import drugs, targets
from assaylake.operators.targets import DATATYPES
from assaylake.runtime import materialize

CLINICAL_PHASE = 2
CLUSTERS, CLUSTERING_STARTS = 4, 3

# Exclude known-drug evidence from the features to avoid label leakage.
NON_CLINICAL_DATATYPES = tuple(
    datatype for datatype in DATATYPES if datatype != "known_drug"
)
CLINICAL_FEATURES = [
    "log_links",
    *[f"{stat}_{name}" for stat in ("mean", "max") for name in NON_CLINICAL_DATATYPES],
]

_COLLINEARITY_TOLERANCE = 1e-11


def build_link_profiles(responses: DataFrame) -> DataFrame:
    """Return each link with its overall ``score`` and one column per datatype. Missing scores default to 0."""
    score_columns = [
        score_or_zero(col("datatype"), datatype).alias(datatype)
        for datatype in DATATYPES
    ]
    return targets.links(responses, "datatype").select(
        "disease_id", "target_id", "score", *score_columns
    )


def build_clinical_examples(
    profiles: DataFrame, drug_responses: DataFrame
) -> DataFrame:
    """Build non-clinical features and a reached-phase-2 label for each linked target with an ok drug response."""
    features = profiles.groupBy("target_id").agg(
        log(count("*")).alias("log_links"),
        *[
            avg(datatype).alias(f"mean_{datatype}")
            for datatype in NON_CLINICAL_DATATYPES
        ],
        *[
            F.max(datatype).alias(f"max_{datatype}")
            for datatype in NON_CLINICAL_DATATYPES
        ],
    )
    reached_phase = zeroifnull(drugs.highest_phase()) >= CLINICAL_PHASE
    labels = drugs.get_latest_drug_lists(drug_responses, ["trial_phase"]).select(
        "target_id", reached_phase.alias("actual")
    )
    return features.join(labels, "target_id")


def fit_clinical(examples: DataFrame) -> PipelineModel:
    """Fit a lightly regularized logistic regression of ``actual`` on :data:`CLINICAL_FEATURES`."""
    # Add one all-zero pseudo-example per class so the fit is defined even for empty or single-class training data.
    priors = examples.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("double").alias("label")
    )
    training = examples.select(
        *CLINICAL_FEATURES, col("actual").cast("double").alias("label")
    )
    assembler = VectorAssembler(inputCols=CLINICAL_FEATURES, outputCol="features")
    pipeline = Pipeline(
        stages=[assembler, LogisticRegression(regParam=0.01, maxIter=25)]
    )
    return pipeline.fit(
        training.unionByName(priors, allowMissingColumns=True).fillna(0.0)
    )


def assign_clusters(profiles: DataFrame, num_clusters: int = CLUSTERS) -> DataFrame:
    """Add a k-means ``cluster`` to materialized profiles, filling empty clusters by splitting others where possible."""
    if profiles.isEmpty():
        return profiles.withColumn("cluster", lit(0))
    features = VectorAssembler(
        inputCols=list(DATATYPES), outputCol="features"
    ).transform(profiles)
    # K-means can converge to a poor local optimum, so keep the lowest-cost model from several initializations.
    kmeans = KMeans(k=num_clusters, maxIter=20, tol=1e-3, predictionCol="cluster")
    candidates = (
        kmeans.setSeed(seed).fit(features) for seed in range(1, CLUSTERING_STARTS + 1)
    )
    best_model = min(candidates, key=lambda model: model.summary.trainingCost)
    clustered = materialize(best_model.transform(features).drop("features"))

    profile = array(*DATATYPES)
    non_empty_clusters = {
        row.cluster for row in clustered.select("cluster").distinct().collect()
    }
    for empty_cluster in sorted(set(range(num_clusters)) - non_empty_clusters):
        bounds = clustered.groupBy("cluster").agg(
            F.min(profile).alias("low"), F.max(profile).alias("high")
        )
        cluster_to_split = (
            bounds.filter(col("low") != col("high")).orderBy("cluster").first()
        )
        if cluster_to_split is None:
            break
        new_cluster = when(
            profile == lit(cluster_to_split.high), empty_cluster
        ).otherwise(col("cluster"))
        clustered = clustered.withColumn("cluster", new_cluster)
    return clustered


def compute_cluster_centres(clustered: DataFrame) -> DataFrame:
    """Return the number of ``links`` and the mean profile (centroid) of each cluster."""
    means = [avg(datatype).alias(f"mean_{datatype}") for datatype in DATATYPES]
    return clustered.groupBy("cluster").agg(count("*").alias("links"), *means)


def centre_distance() -> Column:
    """Return the Euclidean distance between a profile and the centroid joined to it."""
    return sqrt(
        sum((col(datatype) - col(f"mean_{datatype}")) ** 2 for datatype in DATATYPES)
    )


def estimate_evidence_weights(profiles: DataFrame) -> DataFrame:
    """Regress the overall score on the datatype scores by least squares.

    Weights are null if the features are collinear or any column is constant. Means and covariances are aggregated in
    a single pass, leaving only seven normal equations to solve.
    """
    columns = [*DATATYPES, "score"]
    moments = profiles.agg(
        count("*").alias("links"),
        array(*[F.min(column) < F.max(column) for column in columns]).alias("varies"),
        array(*[avg(column) for column in columns]).alias("means"),
        array(
            *[covar_pop(a, b) for a, b in combinations_with_replacement(columns, 2)]
        ).alias("covariances"),
    ).first()

    terms = ["intercept", *DATATYPES]
    solution = (
        _solve_least_squares(np.array(moments.means), moments.covariances)
        if all(moments.varies)
        else None
    )
    weights, r_squared = solution or ([None] * len(terms), None)
    weights_table = pa.table({"term": terms, "weight": pa.array(weights, pa.float64())})
    return profiles.sparkSession.createDataFrame(weights_table).withColumns(
        {
            "links": lit(moments.links).cast("long"),
            "r_squared": lit(r_squared).cast("double"),
        }
    )


def _solve_least_squares(
    means: np.ndarray, upper_triangle: list[float]
) -> tuple[list[float], float] | None:
    """Regress the last variable on the others.

    Return ``([intercept, *slopes], r_squared)``, or ``None`` if the features are collinear.
    """
    covariance = np.zeros((len(means), len(means)))
    covariance[np.triu_indices(len(means))] = upper_triangle
    covariance += np.triu(covariance, 1).T
    stddev = np.sqrt(np.diag(covariance))
    correlation = covariance / np.outer(stddev, stddev)
    feature_corr = correlation[:-1, :-1]
    label_corr = correlation[:-1, -1]
    if np.linalg.eigvalsh(feature_corr)[0] < _COLLINEARITY_TOLERANCE:
        return None
    standardized_slopes = np.linalg.solve(feature_corr, label_corr)
    slopes = standardized_slopes * stddev[-1] / stddev[:-1]
    return [means[-1] - slopes @ means[:-1], *slopes], float(
        standardized_slopes @ label_corr
    )
