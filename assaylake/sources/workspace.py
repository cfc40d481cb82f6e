"""A job's output directory: its data layers, exports, tables and reports."""

import logging
import re
import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from assaylake.runtime import new_scratch_path
from assaylake.sources import csv_files, filesystem, sql_tables
from assaylake.sources.keyed_table import KeyedTable

MAX_LOGGED_ROWS = 30

log = logging.getLogger("assaylake")


class Workspace:
    """Manages all of a job's output under ``output_dir``, which defaults to a new shared scratch directory."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.root = (
            str(output_dir).rstrip("/") if output_dir else new_scratch_path(spark)
        )
        self.is_scratch = not output_dir

    def path(self, *parts: str) -> str:
        """Return a path inside the workspace."""
        return "/".join([self.root, *parts])

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the Parquet dataset ``name`` and read it back."""
        df.write.parquet(self.path(name), mode="overwrite")
        return self.load(name, df.schema)

    def load(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read the Parquet dataset ``name``."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(name))

    def export(self, name: str, df: DataFrame) -> str:
        """Overwrite the CSV export ``exports/<name>`` and return its path."""
        path = self.path("exports", name)
        csv_files.write_csv(df, path)
        return path

    def table_name(self, name: str, custom_name: str | None = None) -> str:
        """Return a table's catalog name: ``custom_name`` if given, otherwise one unique to this workspace."""
        root = filesystem.qualify_path(self.spark, self.root)
        slug = re.sub(r"\W", "_", root.rpartition("/")[2][:32].lower(), flags=re.ASCII)
        return custom_name or f"{name}_{slug}_{zlib.crc32(root.encode()):08x}"

    def table_path(self, name: str, custom_name: str | None = None) -> str:
        """Return a table's storage location."""
        if custom_name and not re.fullmatch(r"\w+(\.\w+)*", custom_name):
            raise ValueError(f"{custom_name!r} is not a plain table name.")
        return self.path("tables", (custom_name or name).lower())

    def replace_table(
        self, name: str, df: DataFrame, custom_name: str | None = None
    ) -> DataFrame:
        """Overwrite and return this workspace's SQL table ``name``, or the table ``custom_name`` if given."""
        table = sql_tables.replace_table(
            df, self.table_name(name, custom_name), self.table_path(name, custom_name)
        )
        log.info("Replaced the table %s.", self.table_name(name, custom_name))
        return table

    def keyed_table(
        self, name: str, schema: StructType, keys: Sequence[str]
    ) -> KeyedTable:
        """Open the table ``name``, which supports upserts on ``keys``."""
        return KeyedTable(self.spark, self.path(name), schema, list(keys))

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Write the full report to ``reports/<name>``, log its first rows, and return it."""
        stored = self.store(f"reports/{name}", df)
        if log.isEnabledFor(logging.INFO):
            lines = [str(row.asDict()) for row in stored.take(MAX_LOGGED_ROWS)] or [
                "(no rows)"
            ]
            log.info("%s\n  %s", self.path("reports", name), "\n  ".join(lines))
        return stored
