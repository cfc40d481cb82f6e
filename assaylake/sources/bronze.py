"""The bronze layer: raw activity records, partitioned by panel label."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set
from pyspark.sql.types import StructType

from assaylake import schemas
from assaylake.runtime import input_bytes
from assaylake.sources import filesystem

# Rebalance inputs of at least this size before writing. Otherwise every task would write a file to every partition.
REBALANCE_BYTES = 1 << 28


def write_by_target(
    rows: DataFrame, path: str, *, written: Observation | None = None
) -> DataFrame:
    """Overwrite only the partitions present in ``rows`` and return the full bronze table.

    If given, the ``written`` observation collects the written partition values in its ``labels`` metric.
    """
    filesystem.make_folder(rows.sparkSession, path)
    if input_bytes(rows) >= REBALANCE_BYTES:
        rows = rows.hint("rebalance", "diana_objetivo")
    if written is not None:
        rows = rows.observe(written, collect_set("diana_objetivo").alias("labels"))
    writer = rows.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", partitionBy="diana_objetivo")
    return read_bronze(rows.sparkSession, path, rows.schema)


def read_bronze(
    spark: SparkSession, path: str, schema: StructType = schemas.BRONZE
) -> DataFrame:
    """Read the bronze table. Filtering on ``diana_objetivo`` enables partition pruning."""
    return spark.read.schema(schema).parquet(path)
