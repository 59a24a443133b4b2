"""Jobs that load and update the ratings table. Each run publishes a complete new version of the table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from corate.functions.draws import DEFAULT_SEED
from corate.operators import changes, imports
from corate.operators.splits import sample_exact
from corate.plans.parallel import repartition_if_small
from corate.plans.scratch import materialize
from corate.sources import schemas
from corate.sources.csv import read_lines
from corate.sources.lists import publish_csv
from corate.sources.storage import Storage

DEFAULT_SAMPLE_SIZE = 10_000_000


def ingest_files(
    storage: Storage,
    path: str,
    header: bool = True,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Run ``ingest_lines`` on a CSV file or a folder of CSV files."""
    return ingest_lines(storage, read_lines(storage.spark, path), header, columns)


def ingest_lines(
    storage: Storage,
    lines_df: DataFrame,
    header: bool = True,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Overwrite the ratings table with the valid lines and quarantine the rest.

    Returns the new table, including each row's ``file_name`` and ``line_no``, or only ``columns`` if given.
    """
    valid_df = validate_lines(storage, lines_df, header)
    with storage.ratings.publish() as draft:
        ratings_df = draft.write("rows", valid_df)
    return ratings_df.select(*columns) if columns else ratings_df


def validate_lines(
    storage: Storage, lines_df: DataFrame, header: bool = True
) -> DataFrame:
    """Parse lines once, quarantine invalid ones with their file, line number and reason, and return the valid ones."""
    parsed_df = materialize(
        imports.parse_lines(
            repartition_if_small(lines_df, "file_name", "line_no"), header
        )
    )
    with storage.quarantine.publish() as draft:
        draft.write("rows", imports.rejected_lines(parsed_df))
    return imports.valid_lines(parsed_df)


def read_quarantine(storage: Storage) -> DataFrame:
    """Read the lines rejected by the latest import."""
    return storage.quarantine.current().read("rows", schemas.REJECTED_LINES)


def read_ratings(storage: Storage) -> DataFrame:
    """The stored table as ``user_id, item_id, rating``, without withdrawn ratings."""
    return changes.current_rows(_read_timestamped_ratings(storage))


def merge_events(
    storage: Storage, events_df: DataFrame, snapshot_df: DataFrame | None = None
) -> DataFrame:
    """Apply events to the ratings table, bootstrapping it from ``snapshot_df`` if it does not exist."""
    return _replace(
        storage,
        changes.merge_events(read_stored_or_snapshot(storage, snapshot_df), events_df),
    )


def upsert_rating_lines(
    storage: Storage, lines_df: DataFrame, snapshot_df: DataFrame | None = None
) -> DataFrame:
    """Upsert import lines into the ratings table, bootstrapping it from ``snapshot_df`` if it does not exist."""
    return _replace(
        storage,
        changes.merge_imports(
            read_stored_or_snapshot(storage, snapshot_df),
            validate_lines(storage, lines_df),
        ),
    )


def read_stored_or_snapshot(
    storage: Storage, snapshot_df: DataFrame | None
) -> DataFrame:
    """Return the merge target: the stored ratings table, or ``snapshot_df`` if given and no table exists yet."""
    return (
        _read_timestamped_ratings(storage)
        if snapshot_df is None or storage.ratings.exists()
        else snapshot_df
    )


def sample_ratings(
    storage: Storage,
    ratings_df: DataFrame,
    size: int = DEFAULT_SAMPLE_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write exactly ``size`` random rows as CSV under ``samples/ratings_<size>``, as a smaller training dataset."""
    return publish_csv(storage.sample(size), sample_exact(ratings_df, size, seed))


def _read_timestamped_ratings(storage: Storage) -> DataFrame:
    return storage.ratings.current().read("rows", schemas.TIMESTAMPED_RATINGS)


def _replace(storage: Storage, merged_df: DataFrame) -> DataFrame:
    with storage.ratings.publish() as draft:
        return changes.current_rows(draft.write("rows", merged_df))
