"""CLI subcommands for routine operations on a storage root.

Each registered function is a subcommand: its name, first docstring line and keyword parameters define the command
name, help text and arguments.
"""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from corate.cli.modes import Listing, Report, load_or_ingest_ratings
from corate.jobs import (
    evaluation,
    exchange,
    factors,
    ingest,
    neighborhood,
    promotion,
    publishing,
)
from corate.jobs.full_refresh import import_and_recommend
from corate.operators.factor_search import Approximation
from corate.operators.neighbors import N_NEIGHBORS
from corate.operators.ratings import quality_report, unseen_items
from corate.operators.requests import DEFAULT_LIMIT
from corate.operators.splits import HOLDOUT_RATE, TRAIN_SHARE, VALIDATION_SHARE
from corate.queries.index import discover_queries
from corate.sources import lists
from corate.sources.csv import read_lines, stream_lines
from corate.sources.storage import Storage
from corate.sources.tables import read_table, stream_table
from corate.streaming.catalog import ItemCatalog
from corate.streaming.ratings import CurrentRatings, FileIngest, ItemActivity, UserMeans
from corate.streaming.serving import (
    PredictionErrorMonitor,
    RequestServer,
    SimilarItemRecommender,
)

# Maps each command function to the ``argparse`` settings of its arguments.
COMMAND_REGISTRY: dict[Callable[..., Report], dict[str, dict]] = {}

STREAMING_JOBS = {
    job.name: job
    for job in (
        FileIngest,
        CurrentRatings,
        UserMeans,
        ItemActivity,
        ItemCatalog,
        RequestServer,
        PredictionErrorMonitor,
        SimilarItemRecommender,
    )
}

_MODEL_ARGUMENT = {
    "--model": {"choices": ["neighborhood", "factors"], "default": "neighborhood"}
}
_RUN_ARGUMENT = {
    "run": {"help": "a name for this run; give it again to continue after a stop"}
}


def _register_command(arguments: dict[str, dict] | None = None) -> Callable:
    def decorator(function: Callable[..., Report]) -> Callable[..., Report]:
        COMMAND_REGISTRY[function] = arguments or {}
        return function

    return decorator


def _read_input_table(storage: Storage, table_name: str) -> DataFrame:
    return read_table(storage.spark, storage.input_folder, table_name)


@_register_command(
    {
        "--no-header": {
            "dest": "header",
            "action": "store_false",
            "help": "the files have no header line",
        }
    }
)
def load(storage: Storage, header: bool) -> Report:
    """Overwrite the ratings table with the CSV files in input/ratings, quarantining invalid lines."""
    n_valid = ingest.ingest_files(storage, storage.rating_files, header).count()
    return f"{n_valid} ratings loaded, {ingest.read_quarantine(storage).count()} lines quarantined"


@_register_command()
def check(storage: Storage) -> Report:
    """Count duplicates, out-of-range ratings and other data quality issues in the ratings table."""
    return quality_report(load_or_ingest_ratings(storage))


@_register_command(
    {"size": {"type": int, "nargs": "?", "default": ingest.DEFAULT_SAMPLE_SIZE}}
)
def sample(storage: Storage, size: int) -> Report:
    """Write an exact-size random sample of the ratings as CSV."""
    ingest.sample_ratings(storage, load_or_ingest_ratings(storage), size)
    return storage.sample(size).current().uri


@_register_command()
def merge_files(storage: Storage) -> Report:
    """Upsert the CSV files in input/imports into the ratings table."""
    lines_df = read_lines(storage.spark, storage.import_files)
    return (
        ingest.upsert_rating_lines(storage, lines_df, load_or_ingest_ratings(storage))
        .groupBy("origin")
        .count()
    )


@_register_command()
def merge_events(storage: Storage) -> Report:
    """Apply the rating events to the ratings table."""
    merged_df = ingest.merge_events(
        storage,
        _read_input_table(storage, "rating_events"),
        load_or_ingest_ratings(storage),
    )
    return merged_df.groupBy("origin").count()


@_register_command(
    _MODEL_ARGUMENT
    | {
        "--holdout-rate": {
            "type": float,
            "default": HOLDOUT_RATE,
            "help": "for the neighbourhood model",
        },
        "--train-share": {
            "type": float,
            "default": TRAIN_SHARE,
            "help": "for the factor model",
        },
        "--validation-share": {
            "type": float,
            "default": VALIDATION_SHARE,
            "help": "of what train leaves",
        },
    }
)
def evaluate(
    storage: Storage,
    model: str,
    holdout_rate: float,
    train_share: float,
    validation_share: float,
) -> Report:
    """Evaluate a model with custom split ratios. The best factor model from the grid search is saved."""
    if model == "factors":
        return factors.evaluate(
            storage, load_or_ingest_ratings(storage), train_share, validation_share
        )
    centered_df = neighborhood.load_or_center_ratings(
        storage, load_or_ingest_ratings(storage)
    )
    return evaluation.prepare(storage, centered_df, rate=holdout_rate).summary()


@_register_command(
    {
        "cutoff": {
            "type": datetime.fromisoformat,
            "help": "later events test the models; UTC unless it says so",
        }
    }
)
def promote(storage: Storage, cutoff: datetime) -> Report:
    """Rebuild the neighbourhood model with the pre-cutoff rating events, and publish it only if it does not regress."""
    cutoff = cutoff.replace(tzinfo=cutoff.tzinfo or UTC)
    return promotion.promote(
        storage,
        load_or_ingest_ratings(storage),
        _read_input_table(storage, "rating_events"),
        cutoff,
    )


@_register_command()
def roll_back(storage: Storage) -> Report:
    """Roll back to the most recently replaced neighbourhood model."""
    return promotion.roll_back(storage).version.uri


@_register_command()
def preview(storage: Storage) -> Report:
    """Show the schema and sample rows of each neighbourhood model artefact."""
    return neighborhood.preview(neighborhood.load(storage))


@_register_command(_MODEL_ARGUMENT)
def refresh(storage: Storage, model: str) -> Report:
    """Incrementally update a saved model with the rating events, without a full rebuild."""
    events_df = _read_input_table(storage, "rating_events")
    if model == "neighborhood":
        return neighborhood.describe(neighborhood.refresh(storage, events_df))
    merged_df = ingest.merge_events(storage, events_df, load_or_ingest_ratings(storage))
    return factors.warm_refresh(storage, merged_df).groupBy("entity", "is_new").count()


@_register_command()
def fold_in(storage: Storage) -> Report:
    """Compute factors for new users in the rating events, leaving existing factors unchanged."""
    new_users_df = factors.fold_in_users(
        storage, _read_input_table(storage, "rating_events")
    ).where("entity = 'user'")
    return f"{new_users_df.count()} users added"


@_register_command(_RUN_ARGUMENT | {"--iterations": {"type": int, "default": 20}})
def train(storage: Storage, run: str, iterations: int) -> Report:
    """Train one factor model, checkpointing every iteration, and show its learning curve."""
    return factors.train_resumably(
        storage, run, load_or_ingest_ratings(storage), iterations=iterations
    )


@_register_command(_RUN_ARGUMENT)
def full_refresh(storage: Storage, run: str) -> Report:
    """Merge input/imports, rebuild the neighbourhood model and publish recommendations with titles for all users."""
    lines_df = read_lines(storage.spark, storage.import_files)
    import_and_recommend(
        storage,
        run,
        lines_df,
        _read_input_table(storage, "item_pages"),
        load_or_ingest_ratings(storage),
    )
    return storage.titled_lists.current().uri


@_register_command(
    {
        "item_id": {"type": int},
        "--limit": {"type": int, "default": N_NEIGHBORS},
        "--threshold": {"type": float},
    }
)
def similar(
    storage: Storage, item_id: int, limit: int, threshold: float | None
) -> Report:
    """Show the items most similar to a given item."""
    return Listing(neighborhood.get_similar_items(storage, item_id, limit, threshold))


@_register_command({"user_id": {"type": int}})
def unseen(storage: Storage, user_id: int) -> Report:
    """Preview the items a user has not rated, ordered by item ID."""
    return unseen_items(load_or_ingest_ratings(storage), user_id).orderBy("item_id")


@_register_command(
    {
        "user_id": {"type": int},
        "item_ids": {"type": int, "nargs": "+"},
        "--limit": {"type": int, "default": factors.REQUEST_LIST_LENGTH},
    }
)
def rank(storage: Storage, user_id: int, item_ids: list[int], limit: int) -> Report:
    """Rank the given items for a user with the factor model."""
    return Listing(
        factors.rank_for_user(storage, user_id, item_ids, limit).orderBy("item_rank")
    )


@_register_command()
def publish(storage: Storage) -> Report:
    """Process recommendation requests and update out/current, which holds only each user's latest list."""
    publishing.publish_lists(storage, _read_input_table(storage, "recommend_requests"))
    return storage.published_lists


@_register_command(_MODEL_ARGUMENT)
def answer(storage: Storage, model: str) -> Report:
    """Process the recommendation requests table and write the results as CSV."""
    requests_df = _read_input_table(storage, "recommend_requests")
    if model == "neighborhood":
        neighborhood.answer_requests(storage, requests_df)
        return storage.request_lists.current().uri
    factors.answer_requests(storage, requests_df)
    return storage.factor_request_lists.current().uri


@_register_command(
    _MODEL_ARGUMENT
    | {
        "--limit": {"type": int, "default": DEFAULT_LIMIT},
        "--approximate": {
            "action": "store_true",
            "help": "let the factor model search shortlists only",
        },
        "--least-recall": {
            "type": float,
            "default": Approximation.least_recall,
            "help": "of approximate lists",
        },
        "--shortlist": {
            "type": int,
            "default": Approximation.shortlist,
            "help": "the length to start from",
        },
        "--max-tastes": {
            "type": int,
            "default": Approximation.max_tastes,
            "help": "the most shortlists",
        },
    }
)
def recommend_all(
    storage: Storage, model: str, limit: int, approximate: bool, **options
) -> Report:
    """Recompute and overwrite the stored recommendations for all users."""
    if model == "neighborhood":
        neighborhood.recommend_to_all(storage, neighborhood.load(storage), limit)
        return storage.all_user_lists.current().uri
    factors.recommend_to_all(
        storage, limit, exact=not approximate, options=Approximation(**options)
    )
    return storage.factor_all_user_lists.current().uri


@_register_command(_MODEL_ARGUMENT | {"user_id": {"type": int}})
def show_list(storage: Storage, model: str, user_id: int) -> Report:
    """Show a user's recommendations from the latest recommend-all run."""
    folder = (
        storage.all_user_lists
        if model == "neighborhood"
        else storage.factor_all_user_lists
    )
    return Listing(lists.read_user_list(folder, user_id).orderBy("item_rank"))


@_register_command()
def export_model(storage: Storage) -> Report:
    """Export the neighbourhood model as three CSV folders."""
    return exchange.export_model(storage, neighborhood.load(storage).artifacts())


@_register_command({"folder": {"help": "what export-model wrote"}})
def import_model(storage: Storage, folder: str) -> Report:
    """Replace the neighbourhood model with an exported one."""
    return neighborhood.describe(exchange.import_model(storage, folder))


@_register_command(
    {
        "name": {"choices": STREAMING_JOBS},
        "--every": {
            "help": "keep running with a batch this often, such as '5 minutes'"
        },
        "--files-per-batch": {
            "type": int,
            "help": "work off a backlog in batches of this many files",
        },
    }
)
def stream(
    storage: Storage, name: str, every: str | None, files_per_batch: int | None
) -> Report:
    """Start or resume a streaming job. By default, it stops once all available input is processed."""
    job = (
        UserMeans(storage, load_or_ingest_ratings(storage))
        if name == UserMeans.name
        else STREAMING_JOBS[name](storage)
    )
    if name == FileIngest.name:
        source_df = stream_lines(storage.spark, storage.import_files, files_per_batch)
    else:
        source_df = stream_table(
            storage.spark, storage.input_folder, job.input_table, files_per_batch
        )
    job.start(source_df, every).awaitTermination()
    return job.result()


@_register_command(
    {
        "name": {
            "choices": discover_queries(),
            "metavar": "name",
            "help": "see 'corate queries'",
        }
    }
)
def query(storage: Storage, name: str) -> Report:
    """Run a built-in query on the tables in input/, and publish its result under reports/."""
    with storage.folder("reports", name).publish() as draft:
        return draft.write(
            "rows", discover_queries()[name](storage.spark, storage.input_folder)
        )
