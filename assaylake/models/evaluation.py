"""Holdout splitting and model evaluation metrics."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, sqrt, stddev_pop


def is_held_out(id_column: str) -> Column:
    """Flag about 20% of ids as held out, using the last digit so the split is deterministic."""
    return col(id_column).endswith("0") | col(id_column).endswith("5")


def positive_probability() -> Column:
    """Extract the positive-class probability from a fitted classifier's output."""
    return vector_to_array(col("probability"))[1].alias("probability")


def regression_quality(scored: DataFrame) -> DataFrame:
    """Return one row of error metrics for ``predicted`` against ``actual``.

    The standard deviation of ``actual`` is included as the RMSE of a constant baseline.
    """
    error = col("predicted") - col("actual")
    return scored.agg(
        count("*").alias("examples"),
        sqrt(avg(error * error)).alias("rmse"),
        avg(F.abs(error)).alias("mean_absolute_error"),
        stddev_pop("actual").alias("actual_stddev"),
    )


def classification_quality(scored: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC and Brier score of ``probability`` against the boolean ``actual``."""
    labelled = scored.select(col("actual").cast("double").alias("label"), "probability")
    has_both_classes = labelled.select("label").distinct().count() == 2
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(labelled)
        if has_both_classes
        else None
    )
    return labelled.agg(
        count("*").alias("examples"),
        avg("label").alias("positive_share"),
        lit(auc).cast("double").alias("area_under_roc"),
        avg((col("probability") - col("label")) ** 2).alias("brier_score"),
    )
