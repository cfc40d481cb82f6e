"""Per-group and global ranking."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from assaylake.runtime import get_shared_folder

# monotonically_increasing_id stores the row offset in this many low bits, and the partition ID in the upper bits.
_ROW_OFFSET_BITS = 33


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies limits up to 1,000 before the shuffle, so a hot group shuffles only ``limit`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order_by, 1, "_place").drop("_place")


def with_global_rank(
    df: DataFrame, order_by: Sequence[Column | str], rank_col: str = "rank"
) -> DataFrame:
    """Sort and number rows from 1 without moving them to a single partition. ``order_by`` must be a total order.

    Each range partition numbers its own rows. Only the partition sizes are collected, to compute the offsets.
    """
    get_shared_folder(df.sparkSession)
    sorted_df = (
        df.orderBy(*order_by)
        .withColumn("_place", monotonically_increasing_id())
        .checkpoint()
    )
    partition_id = shiftright("_place", _ROW_OFFSET_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    offset = get(from_json(lit(str(list(offsets))), "array<bigint>"), partition_id)
    return sorted_df.withColumn(
        rank_col, offset + col("_place") % (1 << _ROW_OFFSET_BITS)
    ).drop("_place")
