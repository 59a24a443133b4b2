"""Holdout evaluation of the saved neighbourhood model. Writes under ``eval/`` and never modifies the serving model."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.jobs.neighborhood import SavedModel, write_matrix_from_cells
from corate.operators import evaluate
from corate.operators.evaluate import HoldoutSummary
from corate.operators.ratings import RATING_COLUMNS, user_means
from corate.operators.similarity import cells_from_centered
from corate.operators.splits import HOLDOUT_RATE, holdout_split
from corate.plans.scratch import materialize
from corate.sources import schemas
from corate.sources.storage import Storage

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Evaluation:
    """A holdout set and the model trained on the remaining ratings."""

    held_out: DataFrame
    model: SavedModel

    def outcomes(self) -> DataFrame:
        """Return each held-out rating with its predicted score, or the reason it could not be scored."""
        return evaluate.holdout_outcomes(self.model, self.held_out)

    def summary(self) -> HoldoutSummary:
        """Compute coverage and error metrics across all users."""
        return evaluate.summarize(self.outcomes())

    def user_error(self, user_id: int) -> HoldoutSummary:
        """Compute one user's error, raising if the predictions do not cover that user's held-out ratings."""
        return evaluate.strict_user_error(self.model, self.held_out, user_id)


def prepare(
    storage: Storage,
    centered_df: DataFrame,
    only_user: int | None = None,
    rate: float = HOLDOUT_RATE,
) -> Evaluation:
    """Split the saved mean-centred ratings into training and holdout sets, and save a model of the training set.

    If ``only_user`` is given, only that user's ratings are held out. The holdout fraction starts at ``rate`` and
    increases per user until at least one rating is selected. User means are recomputed, but the training ratings keep
    their pre-split centring.
    """
    is_held_out = (
        F.col("held_out")
        if only_user is None
        else F.col("held_out") & (F.col("user_id") == only_user)
    )
    split_df = holdout_split(centered_df, rate)
    holdout_df = split_df.where(is_held_out).select(
        *RATING_COLUMNS, "normalized_rating"
    )
    train_df = split_df.where(~is_held_out).select(*holdout_df.columns)
    with storage.evaluation.publish() as draft:
        train_df, _ = draft.write_all(centered_ratings=train_df, holdout=holdout_df)
        means_df = draft.write("user_means", user_means(train_df))
        write_matrix_from_cells(
            draft, draft.write("cells", cells_from_centered(train_df, means_df))
        )
    return load(storage)


def load(storage: Storage) -> Evaluation:
    """Load the latest evaluation saved by ``prepare``."""
    version = storage.evaluation.current()
    return Evaluation(
        version.read("holdout", schemas.CENTERED_RATINGS), SavedModel.read(version)
    )


def load_or_prepare(storage: Storage, centered_df: DataFrame) -> Evaluation:
    """Load the saved evaluation, or prepare one if none exists."""
    return (
        load(storage) if storage.evaluation.exists() else prepare(storage, centered_df)
    )


def report(evaluation: Evaluation) -> DataFrame:
    """Return the outcome for each held-out rating, and log the counts and mean absolute error."""
    outcomes_df = materialize(evaluation.outcomes())
    log.info("%s", evaluate.summarize(outcomes_df))
    return outcomes_df
