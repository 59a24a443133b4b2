"""Directory layout under a storage root."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from corate.sources import filesystem
from corate.sources.versions import VersionedFolder


def _folder_property(relative_path: str, doc: str) -> property:
    return property(lambda storage: storage.folder(relative_path), doc=doc)


@dataclass(frozen=True)
class Storage:
    """A storage root: a local folder or any Hadoop-compatible URI."""

    spark: SparkSession
    root: str

    ratings = _folder_property("tables/ratings", "The stored ratings table.")
    quarantine = _folder_property(
        "quarantine", "Import lines that do not fit the schema; one version per import."
    )
    neighborhood_model = _folder_property(
        "model/neighborhood", "The serving item-to-item model."
    )
    centered_ratings = _folder_property(
        "model/centered",
        "Centred ratings, saved for an evaluation while there is no model.",
    )
    neighbor_lists = _folder_property(
        "model/neighbor_lists", "Neighbour lists published for other systems."
    )
    factor_model = _folder_property(
        "model/factors", "The serving matrix factorisation."
    )
    evaluation = _folder_property(
        "eval", "The hold-out set and the model built without it."
    )
    export = _folder_property(
        "export", "The neighbourhood model in its CSV exchange format."
    )
    request_lists = _folder_property(
        "out/requests", "Neighbourhood answers to a table of requests, as CSV."
    )
    factor_request_lists = _folder_property(
        "out/factor_requests", "Factor model answers to a table of requests, as CSV."
    )
    all_user_lists = _folder_property(
        "out/all_users", "Every user's neighbourhood list."
    )
    factor_all_user_lists = _folder_property(
        "out/factor_all_users", "Every user's factor model list."
    )
    publication_ledger = _folder_property(
        "tables/published", "The published lists and the requests that they answer."
    )
    titled_lists = _folder_property(
        "out/titled", "Every user's list with titles, from the full refresh."
    )

    @property
    def input_folder(self) -> str:
        """Landing folder where upstream systems write Parquet tables for the CLI to read."""
        return self.path("input")

    @property
    def rating_files(self) -> str:
        """Folder of CSV files for the initial load of the ratings table."""
        return self.path("input", "ratings")

    @property
    def import_files(self) -> str:
        """Folder of incremental CSV files to merge into the ratings table."""
        return self.path("input", "imports")

    @property
    def published_lists(self) -> str:
        """Folder of CSV files containing only the latest recommendations for each requesting user."""
        return self.path("out", "current")

    def path(self, *segments: object) -> str:
        return filesystem.join_uri(self.root, *segments)

    def folder(self, *segments: object) -> VersionedFolder:
        return VersionedFolder(self.spark, self.path(*segments))

    def user_list(self, user_id: int) -> str:
        """Return the output folder for the one CSV file written by a single-user request."""
        return self.path("out", user_id)

    def sample(self, size: int) -> VersionedFolder:
        return self.folder("samples", f"ratings_{size}")
