"""Atomic, versioned publishing of tables on a plain filesystem.

Each version of a result is stored in a numbered sub-folder::

    model/neighborhood/v0000000001-<random>/{user_means,similarity,...,_PUBLISHED}

A writer populates a new sub-folder and commits it by creating an empty ``_PUBLISHED`` marker; readers use the highest
published version. As a result, multi-table updates are atomic, a job can read the version it is about to replace, and
a killed job leaves only an uncommitted folder that readers ignore. Published data is never overwritten or deleted: a
``_WITHDRAWN`` marker rolls a version back, and ``superseded`` lists the folders a retention policy may remove.
"""

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from corate.errors import NotPublishedError
from corate.plans.parallel import run_concurrently
from corate.plans.scratch import read_materialized, write_table
from corate.sources import filesystem

_PUBLISHED_MARKER = "_PUBLISHED"
_WITHDRAWN_MARKER = "_WITHDRAWN"
_METADATA_FILE = "_notes.json"


@dataclass(frozen=True)
class Version:
    """A single version of a set of tables, stored in a numbered folder."""

    spark: SparkSession
    number: int
    uri: str

    def path(self, table: str) -> str:
        return filesystem.join_uri(self.uri, table)

    def has(self, table: str) -> bool:
        return filesystem.exists(self.spark, self.path(table))

    def read(self, table: str, schema: str | StructType) -> DataFrame:
        return read_materialized(self.spark, self.path(table), schema)

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and read it back, truncating the lineage for downstream steps."""
        write_table(df, self.path(table))
        return self.read(table, df.schema)

    def write_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Call ``write`` concurrently for independent tables."""
        return run_concurrently(
            self.spark, *[partial(self.write, name, df) for name, df in tables.items()]
        )

    def read_notes(self) -> dict:
        return json.loads(filesystem.read_text(self.spark, self.path(_METADATA_FILE)))

    def write_notes(self, **metadata) -> None:
        """Write scalar metadata, such as hyperparameters, as JSON alongside the tables."""
        filesystem.create_text(
            self.spark, self.path(_METADATA_FILE), json.dumps(metadata)
        )


@dataclass(frozen=True)
class VersionedFolder:
    """All versions of one result. Supports a single writer and any number of concurrent readers."""

    spark: SparkSession
    uri: str

    def versions(self) -> list[Version]:
        """List published versions, oldest first, with only one write attempt per version number."""
        return [
            version
            for version, marker in self._last_markers().values()
            if marker == _PUBLISHED_MARKER
        ]

    def exists(self) -> bool:
        return bool(self.versions())

    def current(self) -> Version:
        """Return the latest published version, or raise ``NotPublishedError`` if there is none."""
        versions = self.versions()
        if not versions:
            raise NotPublishedError(
                f"nothing is published under {self.uri}; run the job that builds it first"
            )
        return versions[-1]

    def superseded(self, keep: int = 1) -> list[str]:
        """Return the URIs of all published versions except the latest ``keep``."""
        return [version.uri for version in self.versions()[:-keep]]

    def withdraw(self) -> Version:
        """Roll back to the previous version and return it, or raise ``NotPublishedError`` if there is none."""
        if len(versions := self.versions()) < 2:
            raise NotPublishedError(
                f"there is no earlier version under {self.uri} to go back to"
            )
        filesystem.create_text(self.spark, versions[-1].path(_WITHDRAWN_MARKER))
        return versions[-2]

    @contextmanager
    def publish(self, version_number: int | None = None) -> Iterator[Version]:
        """Yield an empty staged version, publishing it on success and removing it if the block raises."""
        if version_number is None:
            version_number = max(self._last_markers(), default=0) + 1
        folder = filesystem.OwnedFolder(self.spark, self.uri, f"v{version_number:010d}")
        staged_version = Version(self.spark, version_number, folder.uri)
        try:
            yield staged_version
        except BaseException:
            folder.remove()
            raise
        filesystem.create_text(self.spark, staged_version.path(_PUBLISHED_MARKER))

    def ensure(self, build: Callable[[Version], object]) -> Version:
        """Return the current version, calling ``build`` to populate an initial one if none is published."""
        if not self.exists():
            with self.publish() as staged_version:
                build(staged_version)
        return self.current()

    def _last_markers(self) -> dict[int, tuple[Version, str]]:
        by_number = {}
        for path in sorted(
            filesystem.glob_paths(
                self.spark,
                self.uri,
                f"v[0-9]*-*/{{{_PUBLISHED_MARKER},{_WITHDRAWN_MARKER}}}",
            )
        ):
            *_, folder_name, marker = path.split("/")
            number = int(folder_name[1:].partition("-")[0])
            by_number[number] = (
                Version(self.spark, number, filesystem.join_uri(self.uri, folder_name)),
                marker,
            )
        return by_number
