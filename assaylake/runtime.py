"""Spark runtime utilities: shared scratch space, input size estimates and shipping code to executors."""

import sys
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, inline, struct, xxhash64

LOOKUP_BYTES = 1 << 20
BYTES_PER_SPLIT = 4 << 20


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="assaylake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path for this application under the shared directory."""
    return f"{get_shared_folder(spark)}/assaylake/{spark.sparkContext.applicationId}/{uuid.uuid4().hex}"


@contextmanager
def default_settings(spark: SparkSession, wanted: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the config values in ``wanted`` that are not already set on the session."""
    applied_defaults = {
        key: value for key, value in wanted.items() if spark.conf.get(key, None) is None
    }
    for key, value in applied_defaults.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in applied_defaults:
            spark.conf.unset(key)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared directory as Parquet and read them back.

    This truncates lineage, survives executor loss, and gives the optimizer accurate size statistics. The upstream
    shuffle files are no longer needed, so Spark may clean them up without waiting for garbage collection.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    with default_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_unless_scan(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for cheap reuse, unless the plan is only a scan with optional projections and filters."""
    node = rows._jdf.queryExecution().analyzed()
    while node.nodeName() in ("Project", "Filter"):
        node = node.child()
    return rows if node.children().isEmpty() else materialize(rows)


def input_bytes(rows: DataFrame) -> int:
    """Return the total stored size in bytes of the sources of ``rows``. Unknown sizes are treated as very large."""
    leaf_nodes = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaf_nodes.apply(i).stats().sizeInBytes()) for i in range(leaf_nodes.size())
    )


def input_file_count(rows: DataFrame) -> int:
    """Return the number of input files for ``rows`` without transferring their names from the JVM."""
    return len(rows._jdf.inputFiles())


def is_broadcastable(df: DataFrame) -> bool:
    """Whether the files of a stored table are within ``spark.sql.autoBroadcastJoinThreshold``."""
    return input_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def is_broadcast_by_spark(rows: DataFrame) -> bool:
    """Return whether the optimizer's size estimate for ``rows``, after column pruning, fits the broadcast threshold."""
    estimated_bytes = int(
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return estimated_bytes <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def broadcast_if_small(
    lookup_df: DataFrame, max_bytes: int = LOOKUP_BYTES
) -> DataFrame:
    """Add a broadcast hint if the lookup table's files fit in ``max_bytes``; otherwise let Spark choose the join."""
    return broadcast(lookup_df) if input_bytes(lookup_df) <= max_bytes else lookup_df


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_small(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``rows`` before expensive per-row work if the input is too small to produce a split per core."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if input_bytes(rows) >= parallelism * BYTES_PER_SPLIT:
        return rows
    # After an aggregate on the same keys, a plain repartition would be optimized away and the partitions coalesced.
    return rows.repartition(parallelism, xxhash64(*keys))


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters do not re-evaluate them.

    Predicate pushdown inlines projected expressions into the filter, recomputing them for each reference. Wrapping
    them in a single-row generator prevents this, because Spark cannot push such a filter below the generator.
    """
    return rows.select(
        "*",
        inline(array(struct(*[expr.alias(name) for name, expr in columns.items()]))),
    )


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that use it, so it does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
