"""Predict potency from molecular structure with a single linear model for the whole panel.

Each SMILES fragment has one weight shared across target labels and one weight per label, so labels with few
examples borrow strength from the others. A fitted model is a Spark ML pipeline that scores any DataFrame with
``diana_objetivo`` and ``smiles`` columns.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrow_udf,
    col,
    collect_set,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    median,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from assaylake.arrays import sizes_to_offsets, distinct, parent_indices
from assaylake.distributed.ranking import top_per_group
from assaylake.distributed.skew import with_median_input
from assaylake.functions.potency import ACTIVE, POTENT, robust_weight, median_potency
from assaylake.functions.structures import OVERLAPPING_FRAGMENTS
from assaylake.runtime import (
    broadcast_if_small,
    evaluate_once,
    materialize,
    register_pickle_by_value,
    repartition_if_small,
)

register_pickle_by_value(__name__)

EXAMPLE_KEYS = ["diana_objetivo", "id_farmaco"]
NUM_FEATURES = 1 << 16
MAX_ITERATIONS = 30
REWEIGHTING_ITERATIONS = 2

# Ridge penalties are divided by the example count, so regularization weakens as the training set grows.
POTENCY_PENALTY, HIT_PENALTY = 30.0, 10.0

_MIN_EXAMPLES_PER_TASK = 50_000
_PACKED_FEATURE_DTYPE = np.min_scalar_type(NUM_FEATURES - 1)
_FRAGMENTS_SQL = f"""
    SELECT *, array_distinct(transform(regexp_extract_all(nvl(smiles, ''), '{OVERLAPPING_FRAGMENTS}', 1),
                                       fragment -> hash(fragment))) AS fragments
    FROM __THIS__
"""
_TERMS_SQL = """
    SELECT *, hash(diana_objetivo) AS label_term,
           concat(array(label_term), fragments, transform(fragments, fragment -> fragment ^ label_term)) AS terms
    FROM __THIS__
"""


def build_potency_examples(silver: DataFrame) -> DataFrame:
    """Return the median potency (``actual``), maximum potency and minimum SMILES per target label and molecule."""
    df = with_median_input(
        silver.select(*EXAMPLE_KEYS, "pchembl", "smiles"), EXAMPLE_KEYS, col("pchembl")
    )
    return df.groupBy(*EXAMPLE_KEYS).agg(
        median("median_input").alias("actual"),
        F.max("pchembl").alias("best"),
        F.min("smiles").alias("smiles"),
    )


def build_hit_examples(silver: DataFrame, first_future_year: int) -> DataFrame:
    """Flag whether any dated measurement was potent, per target label, molecule and time split (``is_past``)."""
    is_past = (col("anio") < first_future_year).alias("is_past")
    return (
        silver.where(isnotnull("smiles") & (col("anio") > 0))
        .groupBy(*EXAMPLE_KEYS, is_past)
        .agg(
            (F.max("pchembl") >= POTENT).alias("actual"),
            F.min("smiles").alias("smiles"),
        )
    )


def fit_potency(examples: DataFrame) -> PipelineModel:
    """Fit a ridge regression on ``actual`` with Cauchy loss. The model's output column is ``predicted``.

    Uses iteratively reweighted least squares: starting from the median, each iteration weights the examples
    by their residuals from the previous one.
    """
    train_df = _build_training_set(examples, prior=(ACTIVE, POTENT))
    predicted = lit(train_df.agg(median_potency(col("actual"))).first()[0])
    for _ in range(REWEIGHTING_ITERATIONS):
        weighted_df = evaluate_once(
            train_df, weight=robust_weight(col("actual") - predicted)
        )
        estimator = LinearRegression(
            predictionCol="predicted", weightCol="weight", solver="l-bfgs"
        )
        model = _fit(
            estimator,
            materialize(weighted_df.where(col("weight") > 0)),
            POTENCY_PENALTY,
        )
        predicted = _predict_from_packed(model, col("packed"))
    return PipelineModel([*_build_feature_stages(), model])


def fit_hits(examples: DataFrame) -> PipelineModel:
    """Fit a regularized logistic regression on the boolean ``actual`` column."""
    train_df = _build_training_set(examples, prior=(0.0, 1.0))
    return PipelineModel(
        [*_build_feature_stages(), _fit(LogisticRegression(), train_df, HIT_PENALTY)]
    )


def _build_feature_stages() -> list[Transformer]:
    return [
        SQLTransformer(statement=_FRAGMENTS_SQL),
        SQLTransformer(statement=_TERMS_SQL),
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=NUM_FEATURES,
            binary=True,
        ),
    ]


def _build_training_set(examples: DataFrame, prior: tuple[float, float]) -> DataFrame:
    # Add two featureless prior examples so the fit is defined even when the training data is empty or constant.
    priors = examples.sparkSession.range(1, numPartitions=1).select(
        lit(""), lit(""), explode(lit(list(prior)))
    )
    labelled_df = repartition_if_small(examples, *EXAMPLE_KEYS).select(
        "diana_objetivo", "smiles", col("actual").cast("double")
    )
    fragments_df = SQLTransformer(statement=_FRAGMENTS_SQL).transform(
        labelled_df.union(priors)
    )
    return materialize(
        fragments_df.select(_packed_features().alias("packed"), "actual")
    )


def _fit(estimator: Estimator, train_df: DataFrame, penalty: float) -> Transformer:
    num_examples = train_df.count()
    estimator.setParams(
        labelCol="actual",
        regParam=penalty / num_examples,
        standardization=False,
        maxIter=MAX_ITERATIONS,
    )
    # Each partition sends a full gradient per iteration, so the overhead of small partitions outweighs the parallelism.
    return estimator.fit(
        _with_feature_vectors(train_df).coalesce(
            1 + num_examples // _MIN_EXAMPLES_PER_TASK
        )
    )


def recommend_targets(
    examples: DataFrame, model: PipelineModel, limit: int
) -> DataFrame:
    """Return the untested target labels with the highest predicted potency for each potent molecule.

    Predictions are adjusted by the molecule's mean residual on its tested labels, shrunk towards zero.
    Labels without any examples are never recommended, since there is no data for them.
    """
    labels = broadcast_if_small(
        materialize(examples.select("diana_objetivo").distinct())
    )
    potent_molecule_examples = examples.join(
        examples.where(col("best") >= POTENT).select("id_farmaco"), "id_farmaco", "semi"
    )
    fragmenter = model.stages[0]
    predicted = _predict_from_packed(model.stages[-1], _packed_features())
    tested = fragmenter.transform(
        repartition_if_small(potent_molecule_examples, "id_farmaco")
    ).withColumn("predicted", predicted)
    molecules = tested.groupBy("id_farmaco").agg(
        F.min("smiles").alias("smiles"),
        F.max("best").alias("best_pchembl"),
        (F.sum(col("actual") - col("predicted")) / (count("*") + 1)).alias("surplus"),
        collect_set("diana_objetivo").alias("tested"),
    )
    # Extract fragments before the join so it runs once per molecule rather than once per molecule-label pair.
    untested = fragmenter.transform(molecules).join(
        labels, ~array_contains("tested", col("diana_objetivo"))
    )
    scored = untested.withColumn("predicted_pchembl", predicted + col("surplus"))
    ranked = top_per_group(
        scored, ["id_farmaco"], [desc("predicted_pchembl"), "diana_objetivo"], limit
    )
    return ranked.select(
        "id_farmaco", "rank", "diana_objetivo", "predicted_pchembl", "best_pchembl"
    )


def _packed_features() -> Column:
    """Encode the pipeline's features for ``fragments`` and the target label as a binary column of sorted indices.

    Packed features are computed per Arrow batch and are much cheaper than vectors to build, store and read.
    """

    @arrow_udf("binary")
    def pack_features(fragments: pa.Array, label_terms: pa.Array) -> pa.Array:
        fragment_hashes = fragments.flatten().to_numpy()
        label_hashes = label_terms.to_numpy()
        row_indices = parent_indices(fragments.value_lengths().to_numpy())
        terms = np.concatenate(
            [label_hashes, fragment_hashes, fragment_hashes ^ label_hashes[row_indices]]
        )
        row_feature_keys = distinct(
            np.concatenate([np.arange(len(label_hashes)), row_indices, row_indices])
            << 32
            | _hash_terms(terms)
        )
        offsets = (
            np.searchsorted(row_feature_keys, np.arange(len(label_hashes) + 1) << 32)
            * _PACKED_FEATURE_DTYPE.itemsize
        )
        buffers = [
            None,
            pa.py_buffer(offsets.astype(np.int32)),
            pa.py_buffer(row_feature_keys.astype(_PACKED_FEATURE_DTYPE)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(label_hashes), buffers)

    return pack_features("fragments", F.hash("diana_objetivo"))


def _unpack_features(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened feature indices of all rows and the feature count per row."""
    sizes = pc.binary_length(packed).to_numpy() // _PACKED_FEATURE_DTYPE.itemsize
    return np.frombuffer(b"".join(packed.to_pylist()), _PACKED_FEATURE_DTYPE), sizes


def _predict_from_packed(model: LinearRegressionModel, packed: Column) -> Column:
    """Compute the predictions of ``model`` directly from the ``packed`` features."""
    weights = model.coefficients.toArray()
    intercept = model.intercept

    @arrow_udf("double")
    def predict(batch: pa.Array) -> pa.Array:
        feature_indices, sizes = _unpack_features(batch)
        return pa.array(
            np.bincount(parent_indices(sizes), weights.take(feature_indices))
            + intercept
        )

    return predict(packed)


def _with_feature_vectors(df: DataFrame) -> DataFrame:
    """Replace the ``packed`` column with a ``features`` column of sparse vectors."""
    vector_type = to_arrow_type(VectorUDT())

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            feature_indices, sizes = _unpack_features(batch["packed"])
            indices_and_values = feature_indices.astype(np.int32), np.ones(
                len(feature_indices)
            )
            field_arrays = [
                np.zeros(len(sizes), np.int8),
                np.full(len(sizes), NUM_FEATURES, np.int32),
            ]
            field_arrays += [
                pa.ListArray.from_arrays(sizes_to_offsets(sizes), array)
                for array in indices_and_values
            ]
            vectors = pa.StructArray.from_arrays(
                field_arrays, [field.name for field in vector_type]
            ).cast(vector_type)
            passthrough_columns = {
                name: batch[name] for name in batch.schema.names if name != "packed"
            }
            yield pa.record_batch(passthrough_columns | {"features": vectors})

    return df.mapInArrow(
        convert_batches,
        StructType([*df.drop("packed").schema, StructField("features", VectorUDT())]),
    )


def _hash_terms(terms: np.ndarray) -> np.ndarray:
    """Map each 32-bit term to the same feature index as ``HashingTF`` (MurmurHash3 with seed 42)."""
    hashes = terms.view(np.uint32) * 0xCC9E2D51
    hashes = (hashes << 15 | hashes >> 17) * 0x1B873593 ^ 42
    hashes = ((hashes << 13 | hashes >> 19) * 5 + 0xE6546B64) ^ terms.itemsize
    hashes = (hashes ^ hashes >> 16) * 0x85EBCA6B
    hashes = (hashes ^ hashes >> 13) * 0xC2B2AE35
    return (hashes ^ hashes >> 16) & (NUM_FEATURES - 1)
