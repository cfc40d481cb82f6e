"""Skew-tolerant joins, group statistics, medians and ordered windows.

Aggregates and top-k filters need no skew handling, since Spark partially evaluates them before the shuffle. Joins
and windows do: they send all rows of a key to one task, and adaptive query execution splits neither a window nor a
join that follows an aggregate. :class:`HotKeys` detects the hot keys and uses a separate plan for only those.
The detected keys affect the plan, never the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    isnotnull,
    isnull,
    last,
    lead,
    least,
    lit,
    log1p,
    max_by,
    min_by,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    row_number,
    sequence,
    signum,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from assaylake.runtime import (
    input_bytes,
    is_broadcastable,
    materialize,
    materialize_unless_scan,
)

# A key is hot if its row count exceeds the average per core, clamped to this range. The setting overrides that limit.
ROWS_PER_TASK_SETTING = "spark.assaylake.rowsPerTask"
MIN_ROWS_PER_TASK = 100_000
MAX_ROWS_PER_TASK = 2_000_000
PAIRED_ROWS_PER_TASK = 3_000

# Caps the size of hot key broadcasts. A key outside the top 10,000 holds under 0.01% of the rows.
MAX_HOT_KEYS = 10_000
MAX_SPLITS = 10_000
TIME_SLICES = 200
HISTOGRAM_RESOLUTION = 250_000

# Conservative estimates of the stored row size in intermediate and raw tables, respectively.
_NARROW_ROW_BYTES, _WIDE_ROW_BYTES = 16, 128
_SAMPLED_ROWS_PER_TASK = 200


def get_max_rows_per_task(rows: DataFrame) -> int:
    """Return the maximum number of ``rows`` that a single task should process."""
    spark = rows.sparkSession
    rows_per_core = (
        input_bytes(rows) // _WIDE_ROW_BYTES // spark.sparkContext.defaultParallelism
    )
    default = min(max(rows_per_core, MIN_ROWS_PER_TASK), MAX_ROWS_PER_TASK)
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(default)))


def _fits_one_task(rows: DataFrame) -> bool:
    return input_bytes(rows) <= get_max_rows_per_task(rows) * _WIDE_ROW_BYTES


@dataclass(frozen=True)
class HotKeys:
    """The most frequent values of ``keys``, each with an id and the number of tasks to split it across.

    ``table`` is ``None`` if no key is hot, in which case every method falls back to the standard plan.
    """

    keys: list[str]
    table: DataFrame | None

    @classmethod
    def find(
        cls, rows: DataFrame, keys: Sequence[str], max_rows: int | None = None
    ) -> HotKeys:
        """Estimate from a sample which keys have more than ``max_rows`` rows. Small inputs are skipped."""
        max_rows = max_rows or get_max_rows_per_task(rows)
        if input_bytes(rows) <= max_rows * _NARROW_ROW_BYTES:
            return cls(list(keys), None)
        fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / max_rows)
        top_keys = (
            rows.select(*[col(key).alias(f"_hot_{key}") for key in keys])
            .sample(fraction, seed=1)
            .groupBy(*[f"_hot_{key}" for key in keys])
            .agg(
                least(ceil(count("*") / (fraction * max_rows)), lit(MAX_SPLITS)).alias(
                    "_splits"
                )
            )
            .filter(col("_splits") > 1)
            .orderBy(desc("_splits"))
            .limit(MAX_HOT_KEYS)
        )
        table = materialize(top_keys.withColumn("_hot", monotonically_increasing_id()))
        return cls(list(keys), None if table.isEmpty() else table)

    def join(self, rows: DataFrame, other: DataFrame, how: str = "inner") -> DataFrame:
        """Run an inner, left, semi or anti join, salting hot ``rows`` and replicating their matches in ``other``.

        The salt is a hash of the row and its partition ID, so even identical rows are spread out, and a retried
        task assigns each row the same salt.
        """
        rows, other, keys = self._salted(rows, other)
        return rows.join(other, keys, how).drop("_salt")

    def hash_join(
        self, rows: DataFrame, other: DataFrame, num_partitions: int
    ) -> DataFrame:
        """Run an inner :meth:`join` as a shuffle hash join, which sorts neither side.

        Each of the ``num_partitions`` partitions of ``other`` must fit in memory.
        """
        rows, other, keys = self._salted(rows, other)
        build_side = other.repartition(num_partitions, *keys).hint("shuffle_hash")
        return (
            rows.repartition(num_partitions, *keys).join(build_side, keys).drop("_salt")
        )

    def with_stats(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        """Add group aggregates to each row. Aggregates of hot groups are broadcast, so their rows are not shuffled."""
        window = Window.partitionBy(*self.keys)
        window_exprs = {
            name: aggregate.over(window) for name, aggregate in aggregates.items()
        }
        if self.table is None:
            return rows.withColumns(window_exprs)
        tagged = self._tag(materialize_unless_scan(rows)).drop("_splits")
        cold_rows = tagged.filter(isnull("_hot"))
        hot_rows = tagged.filter(isnotnull("_hot"))
        stats = hot_rows.groupBy("_hot").agg(
            *[aggregate.alias(name) for name, aggregate in aggregates.items()]
        )
        hot_rows = hot_rows.drop(*aggregates).join(broadcast(stats), "_hot")
        return cold_rows.withColumns(window_exprs).unionByName(hot_rows).drop("_hot")

    def with_median_input(self, rows: DataFrame, value: Column) -> DataFrame:
        """Add ``median_input``, a column whose median in each group is exactly that of ``value``.

        Spark's ``median`` keeps a count for every distinct value in a group. For a hot group, a histogram first
        locates the narrow range that contains the median. Clamping the values to that range reduces their
        cardinality without changing the median.
        """
        if self.table is None:
            return rows.withColumn("median_input", value)
        tagged = self._tag(materialize_unless_scan(rows))
        # Symmetric log bins are uniform near zero and widen with magnitude, so the value range need not be known.
        bins = tagged.filter(isnotnull("_hot") & value.isNotNull()).groupBy(
            "_hot",
            floor(signum(value) * log1p(F.abs(value)) * HISTOGRAM_RESOLUTION).alias(
                "bin"
            ),
        )
        window = Window.partitionBy("_hot")
        cumulative_count = F.sum("rows").over(window.orderBy("bin"))
        midpoint = F.sum("rows").over(window) / 2
        median_bounds = (
            bins.agg(
                count("*").alias("rows"),
                F.min(value).alias("_low"),
                F.max(value).alias("_high"),
            )
            .withColumn(
                "is_middle",
                midpoint.between(cumulative_count - col("rows"), cumulative_count),
            )
            .filter("is_middle")
            .groupBy("_hot")
            .agg(F.min("_low").alias("_low"), F.max("_high").alias("_high"))
        )
        low, high = col("_low"), col("_high")
        clamped = when(value < low, low).when(value > high, high).otherwise(value)
        return tagged.join(broadcast(median_bounds), "_hot", "left").select(
            *rows.columns, clamped.alias("median_input")
        )

    def with_neighbours(
        self, rows: DataFrame, order_by: Sequence[str], value_col: str
    ) -> DataFrame:
        """Add row number, lag and lead columns per group. The first ``order_by`` column must be numeric and non-null.

        ``ordinal`` numbers the rows from 1, ``previous`` is the last non-null ``value_col`` before the row, and
        ``following`` is the next row's ``value_col``. A hot group is range-partitioned into slices that are
        processed in parallel, and each slice is then adjusted using a one-row summary of the others.
        """
        if self.table is None:
            return _walk(rows, self.keys, order_by, value_col)
        sliced = self._slice(materialize_unless_scan(rows), order_by[0])
        sort_key = struct(*order_by)
        slice_window = Window.partitionBy("_hot").orderBy("_slice")
        preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
        slice_boundaries = (
            sliced.filter(isnotnull("_hot"))
            .groupBy("_hot", "_slice")
            .agg(
                count("*").alias("rows"),
                min_by(value_col, sort_key).alias("first"),
                max_by(value_col, when(isnotnull(value_col), sort_key)).alias("last"),
            )
            .select(
                "_hot",
                "_slice",
                F.sum("rows").over(preceding_window).alias("_offset"),
                last("last", ignorenulls=True).over(preceding_window).alias("_before"),
                lead("first").over(slice_window).alias("_after"),
                col("rows").alias("_rows"),
            )
        )
        windowed = _walk(sliced, [*self.keys, "_slice"], order_by, value_col)
        is_last_in_slice = col("ordinal") == col("_rows")
        return windowed.join(
            broadcast(slice_boundaries), ["_hot", "_slice"], "left"
        ).select(
            *rows.columns,
            (col("ordinal") + coalesce("_offset", lit(0))).alias("ordinal"),
            coalesce("previous", "_before").alias("previous"),
            when(is_last_in_slice, col("_after"))
            .otherwise(col("following"))
            .alias("following"),
        )

    def _salted(
        self, rows: DataFrame, other: DataFrame
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        """Return both sides of a join and the join keys, salted if any key is hot."""
        if self.table is None:
            return rows, other, self.keys
        num_splits = coalesce("_splits", lit(1))
        salt = pmod(xxhash64(spark_partition_id(), *rows.columns), num_splits)
        salted = self._tag(rows).select(*rows.columns, salt.alias("_salt"))
        replicated = self._tag(other).select(
            *other.columns, explode(sequence(lit(0), num_splits - 1)).alias("_salt")
        )
        return salted, replicated, [*self.keys, "_salt"]

    def _tag(self, rows: DataFrame) -> DataFrame:
        """Add ``_hot`` and ``_splits``, both null unless the key is hot. Null can be a hot key too."""
        join_condition = [col(key).eqNullSafe(col(f"_hot_{key}")) for key in self.keys]
        return rows.join(broadcast(self.table), join_condition, "left").select(
            *rows.columns, "_hot", "_splits"
        )

    def _slice(self, rows: DataFrame, order_col: str) -> DataFrame:
        """Add ``_slice``, which splits each hot group into ranges of ``order_col`` with similar row counts."""
        tagged = self._tag(rows)
        quantiles = [step / TIME_SLICES for step in range(1, TIME_SLICES)]
        # The split points are approximate, so materialize them to ensure that every consumer sees the same values.
        split_points = materialize(
            tagged.filter(isnotnull("_hot"))
            .groupBy("_hot")
            .agg(
                array_distinct(
                    percentile_approx(order_col, quantiles, 5 * TIME_SLICES)
                ).alias("_cuts")
            )
        )
        slice_index = array_size(
            F.filter("_cuts", lambda split_point: split_point < col(order_col))
        )
        return tagged.join(broadcast(split_points), "_hot", "left").select(
            *rows.columns, "_hot", slice_index.alias("_slice")
        )


def _walk(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumns(
        {
            "ordinal": row_number().over(window).cast("long"),
            "previous": last(value_col, ignorenulls=True).over(preceding_window),
            "following": lead(value_col).over(window),
        }
    )


def detect_hot_keys(rows: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, HotKeys]:
    """Return ``rows`` and its hot keys, materializing large inputs first so sampling does not recompute them."""
    if _fits_one_task(rows):
        return rows, HotKeys(list(keys), None)
    rows = materialize_unless_scan(rows)
    return rows, HotKeys.find(rows, keys)


def skew_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys``, handling key skew in ``rows``.

    ``other`` is materialized to measure its actual size. If it is small enough it is broadcast, and ``rows`` is not
    shuffled at all; otherwise see :meth:`HotKeys.join`.
    """
    if _fits_one_task(rows):
        return rows.join(other, list(keys), how)
    other = materialize_unless_scan(other)
    if is_broadcastable(other):
        return rows.join(broadcast(other), list(keys), how)
    rows, hot_keys = detect_hot_keys(rows, keys)
    return hot_keys.join(rows, other, how)


def with_group_stats(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row. See :meth:`HotKeys.with_stats`."""
    rows, hot_keys = detect_hot_keys(rows, keys)
    return hot_keys.with_stats(rows, **aggregates)


def with_median_input(rows: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Add ``median_input`` for an exact per-group median in bounded memory. See :meth:`HotKeys.with_median_input`."""
    rows, hot_keys = detect_hot_keys(rows, keys)
    return hot_keys.with_median_input(rows, value)


def pair_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], hash_partitions: int = 0
) -> DataFrame:
    """Run a many-to-many join on materialized ``rows``. Cost is quadratic per key, so the hot key limit is far lower.

    If ``hash_partitions`` is set, use :meth:`HotKeys.hash_join` with that many partitions.
    """
    hot_keys = HotKeys.find(
        rows, keys, min(get_max_rows_per_task(rows), PAIRED_ROWS_PER_TASK)
    )
    return (
        hot_keys.hash_join(rows, other, hash_partitions)
        if hash_partitions
        else hot_keys.join(rows, other)
    )
