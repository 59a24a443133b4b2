"""Streaming sink tables with exactly-once semantics.

Micro-batch ``n`` publishes its rows as version ``n + 1``; version 0 holds optional seed data. On restart, Spark replays
the uncommitted batch with the same id and input. Readers use one write attempt per version number, and each batch
depends only on earlier versions, so a replay never loses or duplicates data.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from corate.plans.joins import lookup_join
from corate.sources import filesystem
from corate.sources.layout import cluster_for_write, key_pushdown_filter
from corate.sources.tables import create_small_df
from corate.sources.versions import Version, VersionedFolder


@dataclass(frozen=True)
class AppendTable:
    """An append-only table."""

    folder: VersionedFolder
    schema: str

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append a micro-batch's rows."""
        with self.folder.publish(batch_id + 1) as staged_version:
            staged_version.write("rows", df.to(StructType.fromDDL(self.schema)))

    def read(self, before_batch: int | None = None) -> DataFrame:
        return _read_versions(
            self.folder, _list_versions(self.folder, before_batch), self.schema
        )


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table, stored as a changelog and resolved to the latest row per key.

    Each batch writes only its changed rows. Every ``compact_every``-th version is a full snapshot instead, so readers
    never merge more than that many versions; the interval must not change for the life of the table. Snapshots are
    clustered by key, so a small batch reads only the buckets containing its keys.
    """

    folder: VersionedFolder
    schema: str
    keys: Sequence[str]
    compact_every: int = 32

    def seed(self, df: DataFrame) -> DataFrame:
        """Write the seed data if no version is published yet, and return the stored seed data."""
        if not self.folder.exists():
            self._publish(0, df)
        return self._log(before_batch=0).drop("_version")

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Insert or replace a micro-batch's rows. ``df`` must have one row per key."""
        version_number = batch_id + 1
        if version_number % self.compact_every == 0:
            df = self._latest(
                self._log(before_batch=batch_id).unionByName(
                    self._numbered(version_number, df)
                )
            )
        self._publish(version_number, df)

    def add(self, batch_id: int, increments: DataFrame) -> None:
        """Add materialized increments, one row per key, to a table whose non-key columns are all running totals."""
        sum_exprs = [
            F.sum(column).alias(column)
            for column in increments.columns
            if column not in self.keys
        ]
        combined = self.previous(batch_id, increments).unionByName(increments)
        self.upsert(batch_id, combined.groupBy(*self.keys).agg(*sum_exprs))

    def previous(self, batch_id: int, keys_df: DataFrame) -> DataFrame:
        """Return the pre-batch rows for the keys in ``keys_df``, which must be materialized with one row per key."""
        pruned_log = self._log(before_batch=batch_id).where(
            key_pushdown_filter(keys_df, self.keys[0])
        )
        return self._latest(
            lookup_join(pruned_log, keys_df.select(*self.keys), self.keys, "semi")
        )

    def read(self) -> DataFrame:
        return self._latest(self._log())

    def superseded(self) -> list[str]:
        """Return version URIs not needed for reads or to replay the last batch; a retention policy may remove them."""
        versions = self.folder.versions()
        required_versions = self._since_compaction(versions[:-1])
        return [
            version.uri for version in versions[:-1] if version not in required_versions
        ]

    def _since_compaction(self, versions: list[Version]) -> list[Version]:
        start = max(
            (
                version.number
                for version in versions
                if version.number % self.compact_every == 0
            ),
            default=0,
        )
        return [version for version in versions if version.number >= start]

    def _log(self, before_batch: int | None = None) -> DataFrame:
        versions = self._since_compaction(_list_versions(self.folder, before_batch))
        return _read_versions(self.folder, versions, f"{self.schema}, _version bigint")

    def _latest(self, changelog: DataFrame) -> DataFrame:
        columns = StructType.fromDDL(self.schema).names
        latest_values = [
            F.max_by(column, "_version").alias(column)
            for column in columns
            if column not in self.keys
        ]
        return changelog.groupBy(*self.keys).agg(*latest_values).select(*columns)

    def _numbered(self, version_number: int, df: DataFrame) -> DataFrame:
        return df.to(StructType.fromDDL(self.schema)).withColumn(
            "_version", F.lit(version_number).cast("bigint")
        )

    def _publish(self, version_number: int, df: DataFrame) -> None:
        with self.folder.publish(version_number) as staged_version:
            is_snapshot = version_number % self.compact_every == 0
            sorted_df = (
                cluster_for_write(df, *self.keys)
                if is_snapshot
                else df.sortWithinPartitions(*self.keys)
            )
            staged_version.write("rows", self._numbered(version_number, sorted_df))


def _list_versions(folder: VersionedFolder, before_batch: int | None) -> list[Version]:
    return [
        version
        for version in folder.versions()
        if before_batch is None or version.number <= before_batch
    ]


def _read_versions(
    folder: VersionedFolder, versions: Sequence[Version], schema: str
) -> DataFrame:
    if not versions:
        return create_small_df(folder.spark, [], schema)
    paths = [filesystem.escape_glob(version.path("rows")) for version in versions]
    return folder.spark.read.schema(schema).parquet(*paths)
