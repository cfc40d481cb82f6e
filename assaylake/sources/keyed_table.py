"""A merge-on-read Parquet table that supports upserts and deletes by key without rewriting unchanged rows.

Each commit is a directory of changed rows that becomes visible only once Spark writes the ``_SUCCESS`` marker,
so commits are atomic. Reads merge the changes into the latest snapshot. Concurrent writers are not
supported.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnull, lit, struct
from pyspark.sql.types import BooleanType, StructType

from assaylake.distributed.bloom import bloom_anti_join, bloom_semi_join
from assaylake.distributed.ranking import first_per_group
from assaylake.runtime import input_bytes, is_broadcast_by_spark
from assaylake.schemas import LONG, record
from assaylake.sources import filesystem

DELETED = "_deleted"

# Compact changes into a new snapshot after COMMITS_PER_SNAPSHOT commits if they have reached CHANGED_SHARE of the
# current snapshot's size. Always compact at MAX_COMMITS_PER_SNAPSHOT, since too many directories slow down reads.
COMMITS_PER_SNAPSHOT = 16
CHANGED_SHARE = 0.25
MAX_COMMITS_PER_SNAPSHOT = 256

_METADATA_SCHEMA = record(_deleted=BooleanType(), _version=LONG)


@dataclass(frozen=True)
class KeyedTable:
    """A table at ``path`` with the given ``schema``, where ``keys`` form a unique, non-null primary key."""

    spark: SparkSession
    path: str
    schema: StructType
    keys: list[str]

    def version(self) -> int | None:
        """Return the latest committed version, or ``None`` if there are no commits."""
        folders = self._live_folders()
        return _parse_version(folders[-1]) if folders else None

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table at version ``as_of``, defaulting to the latest."""
        snapshot, *changes = self._parts(as_of)
        if not changes or is_broadcast_by_spark(
            changed_keys := changes[0].select(*self.keys)
        ):
            return self._overlay(snapshot, *changes)
        # The merge requires a shuffle, so use a Bloom filter to limit it to rows that may have changed.
        merged = self._overlay(
            bloom_semi_join(snapshot, changed_keys, self.keys), *changes
        )
        return bloom_anti_join(snapshot, changed_keys, self.keys).unionByName(merged)

    def lookup(self, wanted: DataFrame) -> DataFrame:
        """Return the stored rows that match ``wanted``, joining on whichever key columns it contains."""
        join_keys = [key for key in self.keys if key in wanted.columns]
        return self._overlay(
            *[
                part.join(wanted.select(*join_keys), join_keys, "semi")
                for part in self._parts()
            ]
        )

    def newer_rows(self, rows: DataFrame, recency_cols: Sequence[str]) -> DataFrame:
        """Return the ``rows`` that have a new key or are newer than the stored row by ``recency_cols``."""
        stored = self.lookup(rows).select(
            *self.keys, struct(*recency_cols).alias("_stored")
        )
        is_newer = isnull("_stored") | (struct(*recency_cols) > col("_stored"))
        return (
            rows.join(stored, self.keys, "left").filter(is_newer).select(*rows.columns)
        )

    def commit(self, changes: DataFrame, version: int | None = None) -> None:
        """Upsert one row per key, or delete it where the optional ``_deleted`` column is true.

        A ``version`` at or below the latest one is skipped, so replaying a micro-batch is idempotent.
        """
        latest_version = self.version()
        if version is None:
            version = 0 if latest_version is None else latest_version + 1
        if latest_version is not None and version <= latest_version:
            return
        is_deleted = col(DELETED) if DELETED in changes.columns else lit(False)
        if latest_version is None:
            self.replace(changes.filter(~is_deleted), version)
            return
        version_col = lit(version).cast("long").alias("_version")
        self._write(
            changes.select(*self.schema.names, is_deleted.alias(DELETED), version_col),
            version,
            "changes",
        )
        if self._needs_snapshot():
            self._write(self.read(), version, "snapshot")

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Commit ``rows`` as a full snapshot, unless the table is already at or past ``version``."""
        latest_version = self.version()
        if version is None:
            version = 0 if latest_version is None else latest_version + 1
        if latest_version is None or version > latest_version:
            self._write(rows.select(*self.schema.names), version, "snapshot")

    def _needs_snapshot(self) -> bool:
        commits = len(self._live_folders()) - 1
        if commits < COMMITS_PER_SNAPSHOT:
            return False
        snapshot_bytes, changed_bytes = map(input_bytes, self._parts())
        return (
            commits >= MAX_COMMITS_PER_SNAPSHOT
            or changed_bytes >= CHANGED_SHARE * snapshot_bytes
        )

    def _write(self, rows: DataFrame, version: int, kind: str) -> None:
        rows.write.options(**filesystem.SUCCESS_MARKER_OPTIONS).parquet(
            f"{self.path}/{version:012d}-{kind}", mode="overwrite"
        )

    def _live_folders(self, as_of: int | None = None) -> list[str]:
        """Return the directory names of the latest complete snapshot and the completed commits after it."""
        folders = []
        for name in filesystem.list_names_descending(self.spark, self.path):
            in_version_range = as_of is None or _parse_version(name) <= as_of
            if in_version_range and filesystem.is_complete(
                self.spark, f"{self.path}/{name}"
            ):
                folders.insert(0, name)
                if name.endswith("snapshot"):
                    break
        return folders

    def _parts(self, as_of: int | None = None) -> list[DataFrame]:
        """Return the snapshot DataFrame, followed by a DataFrame of later changes if there are any."""
        paths = [f"{self.path}/{name}" for name in self._live_folders(as_of)]
        if not paths:
            null_cols = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return [self.spark.range(0).select(*null_cols).limit(0)]
        parts = [self.spark.read.schema(self.schema).parquet(paths[0])]
        if paths[1:]:
            parts.append(
                self.spark.read.schema(
                    StructType([*self.schema, *_METADATA_SCHEMA])
                ).parquet(*paths[1:])
            )
        return parts

    def _overlay(
        self, snapshot: DataFrame, changes: DataFrame | None = None
    ) -> DataFrame:
        columns = self.schema.names
        if changes is None:
            return snapshot.select(*columns)
        upserts = first_per_group(changes, self.keys, [desc("_version")]).filter(
            ~col(DELETED)
        )
        unchanged = snapshot.join(changes.select(*self.keys), self.keys, "anti")
        return unchanged.select(*columns).unionByName(upserts.select(*columns))


def _parse_version(folder_name: str) -> int:
    return int(folder_name.partition("-")[0])
