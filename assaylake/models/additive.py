"""Predict the potency of untested molecule-target pairs as a global mean plus molecule and target effects."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nanvl, zeroifnull

from assaylake.distributed.skew import (
    HotKeys,
    skew_join,
    with_group_stats,
    with_median_input,
)
from assaylake.functions.potency import robust_weight, median_potency
from assaylake.models.evaluation import is_held_out
from assaylake.operators.silver import deduplicate_measurements
from assaylake.runtime import materialize
from assaylake.schemas import TARGET

MOLECULE = "id_farmaco"

# Regularization pseudo-counts: each effect is shrunk as if it had this many extra cells with zero effect.
SHRINKAGE = {TARGET: 2.0, MOLECULE: 0.3}
ITERATIONS = 3


def build_potency_cells(measurements: DataFrame) -> DataFrame:
    """Return one cell per molecule-target pair, with its median potency as ``actual``.

    For each molecule in the holdout split with at least two cells, one cell is flagged ``held_out``.
    """
    median_inputs = with_median_input(
        deduplicate_measurements(measurements), [MOLECULE, TARGET], col("pchembl")
    )
    cells = median_inputs.groupBy(MOLECULE, TARGET).agg(
        F.median("median_input").alias("actual")
    )
    cells_with_stats = with_group_stats(
        cells, [MOLECULE], cells=count("*"), last_target=F.max(TARGET)
    )
    held_out = (
        is_held_out(MOLECULE)
        & (col("cells") >= 2)
        & (col(TARGET) == col("last_target"))
    )
    return cells_with_stats.select(*cells.columns, held_out.alias("held_out"))


@dataclass(frozen=True)
class AdditiveModel:
    """An additive potency model.

    ``effects`` holds one ``effect`` per ``factor`` and ``id``; the ``mean`` factor has a single row.
    """

    effects: DataFrame

    @classmethod
    def fit(cls, cells: DataFrame) -> AdditiveModel:
        """Fit materialized ``cells`` under Cauchy loss by backfitting each factor to the other's residuals."""
        cells, actual = cells.select(MOLECULE, TARGET, "actual"), col("actual")
        median = cells.agg(median_potency(actual)).first()[0]
        total, weight = cells.agg(*_weighted_sums(actual - median, lit(0.0))).first()
        mean = median + (total / weight if weight else 0.0)
        hot_keys = {factor: HotKeys.find(cells, [factor]) for factor in SHRINKAGE}
        state = cells.withColumns(
            {f"{factor}_effect": lit(0.0) for factor in SHRINKAGE}
        )
        for _ in range(ITERATIONS):
            for factor, other in ((TARGET, MOLECULE), (MOLECULE, TARGET)):
                total, weight = _weighted_sums(
                    actual - mean - col(f"{other}_effect"), col(f"{factor}_effect")
                )
                state = hot_keys[factor].with_stats(state, total=total, weight=weight)
                effect = col("total") / (col("weight") + SHRINKAGE[factor])
                state = state.withColumn(f"{factor}_effect", effect).drop(
                    "total", "weight"
                )
        state = materialize(state)
        effects = cells.sparkSession.range(1).select(lit("mean"), lit(""), lit(mean))
        for factor in SHRINKAGE:
            effects = effects.union(
                state.groupBy(lit(factor), factor).agg(F.max(f"{factor}_effect"))
            )
        return cls(effects.toDF("factor", "id", "effect"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> AdditiveModel:
        """Load a saved model."""
        return cls(
            spark.read.schema("id string, effect double, factor string").parquet(path)
        )

    def save(self, path: str) -> AdditiveModel:
        """Overwrite the model at ``path`` and return it reloaded from storage."""
        self.effects.write.parquet(path, mode="overwrite", partitionBy="factor")
        return self.load(self.effects.sparkSession, path)

    def transform(self, pairs: DataFrame) -> DataFrame:
        """Add a ``predicted`` column. Molecules and targets not seen in training have an effect of 0."""
        mean = self.effects.filter(col("factor") == "mean").first().effect
        scored = pairs.withColumn("predicted", lit(mean))
        for factor in SHRINKAGE:
            effects = self.effects.filter(col("factor") == factor).select(
                col("id").alias(factor), "effect"
            )
            scored = skew_join(scored, effects, [factor], "left")
            scored = scored.withColumn(
                "predicted", col("predicted") + zeroifnull("effect")
            ).drop("effect")
        return scored.select(*pairs.columns, "predicted")


def _weighted_sums(value: Column, estimate: Column) -> tuple[Column, Column]:
    """Return weighted-sum and total-weight aggregates, downweighting values far from the previous ``estimate``."""
    weight = robust_weight(value - estimate)
    return F.sum(nanvl(weight * value, lit(0.0))), F.sum(weight)
