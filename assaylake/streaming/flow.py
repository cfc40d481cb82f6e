"""Streaming sources, exactly-once sinks, and flow execution."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from assaylake.runtime import default_settings, input_file_count
from assaylake.sources import filesystem
from assaylake.sources.raw_archive import source_file_name
from assaylake.sources.tables import read_table, table_path
from assaylake.sources.workspace import Workspace

MIN_BATCHES = 3
MAX_FILES_PER_BATCH = 2000

# State grows with the data, so use RocksDB to keep it off the JVM heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class RewrittenInputError(RuntimeError):
    """Raised when a file has changed after a stream ingested it, leaving the stream's result stale."""


@dataclass(frozen=True)
class Flow:
    """A streaming query that is ready to start, with a ``result`` callable that reads its current output."""

    workspace: Workspace
    name: str
    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the query with a trigger such as ``processingTime="1 minute"``.

        Configs that are not set on the session get defaults that apply to this query only.
        """
        spark = self.workspace.spark
        # AQE cannot coalesce state store partitions, so match the partition count to the number of cores.
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
        with default_settings(spark, _STATE_DEFAULTS | shuffle_conf):
            checkpoint = self.workspace.path("checkpoints", self.name)
            return self.writer.trigger(**trigger).start(checkpointLocation=checkpoint)

    def drain(self) -> DataFrame:
        """Process all data that has arrived since the last run, stop, and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()


def stream_table(
    workspace: Workspace, data_dir: str, name: str, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Stream ``columns`` of an input table directly from its location, using the declared schema.

    A backlog of several files is split across micro-batches. New rows must arrive as new files.
    """
    spark = workspace.spark
    table = read_table(spark, data_dir, name).select(*columns)
    path = table_path(data_dir, name)
    _check_files_unchanged(workspace, name, filesystem.list_files(spark, path))
    files_per_batch = min(
        max(input_file_count(table) // MIN_BATCHES, 1), MAX_FILES_PER_BATCH
    )
    # The file source only accepts directories and globs, so pass a single file as a glob that matches only that file.
    source_path = (
        path if filesystem.is_folder(spark, path) else f"{path[:-1]}[{path[-1]}]"
    )
    return (
        _file_stream_reader(spark, files_per_batch)
        .schema(table.schema)
        .parquet(source_path)
    )


def stream_raw_folder(workspace: Workspace, folder: str) -> DataFrame:
    """Stream the CSV files in ``folder``, one row per file, with the schema of the ``raw_exports`` table."""
    _check_files_unchanged(
        workspace,
        "raw_folder",
        filesystem.list_files(workspace.spark, folder, pattern="*.csv"),
    )
    files = _file_stream_reader(workspace.spark, MAX_FILES_PER_BATCH).text(
        folder, wholetext=True, pathGlobFilter="*.csv"
    )
    return files.select(source_file_name(), col("value").alias("content"))


def stage_batch(workspace: Workspace, name: str, df: DataFrame) -> DataFrame:
    """Write ``df`` to staging for reuse within a micro-batch, overwriting the previous batch's data."""
    return workspace.store(f"staging/{name}", df)


def deduplicate_stream(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate a stream on ``keys``, assuming that rows with equal keys are identical.

    Spark shuffles all duplicates of a row to one task before dropping them, so deduplicate each Arrow batch first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "row", [np.arange(batch.num_rows)]
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(keys)


def append_flow(workspace: Workspace, name: str, stream: DataFrame) -> Flow:
    """Append ``stream`` to the dataset ``name``. The file sink's commit log ensures exactly-once writes."""
    writer = stream.writeStream.format("parquet").option("path", workspace.path(name))
    return Flow(workspace, name, writer, lambda: workspace.load(name, stream.schema))


def upsert_flow(
    workspace: Workspace, name: str, aggregate: DataFrame, keys: list[str]
) -> Flow:
    """Upsert the changed rows of ``aggregate`` into the keyed table ``name`` after each micro-batch."""
    table = workspace.keyed_table(name, aggregate.schema, keys)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        if table.version() == batch_id:
            # A replayed batch still has to be computed, or its state would not be saved.
            batch.write.format("noop").mode("append").save()
        else:
            table.commit(batch, batch_id)

    return Flow(
        workspace,
        name,
        aggregate.writeStream.outputMode("update").foreachBatch(upsert_batch),
        table.read,
    )


def _file_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Create a reader with a high ``maxFileAge``. By default, Spark skips files over a week older than the newest."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def _check_files_unchanged(workspace: Workspace, name: str, files: DataFrame) -> None:
    """Record file sizes and modification times, and raise if any changed. Spark tracks source files by path only."""
    if workspace.is_scratch:
        return
    path = workspace.path("streamed_files", name)
    filesystem.make_folder(workspace.spark, path)
    seen_files = workspace.spark.read.schema(files.schema).parquet(path)
    unseen_files = files.join(seen_files, files.columns, "anti")
    if rewritten := unseen_files.join(seen_files, "path", "semi").first():
        hint = "Land new rows as new files, or start again in a new output folder."
        raise RewrittenInputError(
            f"{rewritten.path} has changed since it was streamed. {hint}"
        )
    unseen_files.write.parquet(path, mode="append")
