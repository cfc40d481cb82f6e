"""Row counts and previews for validating a pipeline run."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, desc, lit

PREVIEW_ROWS = 10


def count_rows(df: DataFrame) -> DataFrame:
    """Return a single-row DataFrame with the row count in ``total``."""
    return df.agg(count("*").alias("total"))


def count_by_target(df: DataFrame, count_col: str = "total") -> DataFrame:
    """Count rows (not distinct molecules) for each target label in the input."""
    return df.groupBy("diana_objetivo").agg(count("*").alias(count_col))


def count_with_total(df: DataFrame) -> DataFrame:
    """Count rows per target label, with the grand total under a null label."""
    return df.rollup("diana_objetivo").agg(count("*").alias("total"))


def count_per_panel_entry(panel: DataFrame, **layers: DataFrame) -> DataFrame:
    """Count rows per panel label in each named layer, using 0 for labels with no data."""
    counts = panel.select("diana_objetivo")
    for name, df in layers.items():
        counts = counts.join(count_by_target(df, name), "diana_objetivo", "left")
    return counts.fillna(0)


def count_categories(classified: DataFrame) -> DataFrame:
    """Count targets per evidence category, most frequent first."""
    counts = classified.groupBy("category").agg(count("*").alias("targets"))
    return counts.orderBy(desc("targets"), "category")


def preview(
    df: DataFrame, order_by: Sequence[Column | str], size: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``size`` rows according to ``order_by``, without a full sort."""
    return df.orderBy(*order_by).limit(size)


def headline(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Preview a materialized DataFrame, adding its full row count as a ``total`` column."""
    return preview(df, order_by).withColumn("total", lit(df.count()).cast("long"))


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
