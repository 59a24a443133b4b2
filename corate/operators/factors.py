"""Explicit-feedback matrix factorisation by alternating least squares (Zhou et al., 2008).

A prediction is the dot product of a user's and an item's factors. The objective sums, over the ratings, the squared
error plus lambda times the squared norms of both factor vectors. Each iteration fits the items, then the users.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import pairwise, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corate.functions.draws import DEFAULT_SEED, fast_hash_fraction
from corate.functions.metrics import absolute_error, mae
from corate.functions.vectors import dot
from corate.kernels.least_squares import Spec
from corate.operators.ratings import (
    RATING_COLUMNS,
    USER_ITEM_KEY,
    drop_incomplete_ratings,
    distinct_pairs,
    mean_rating,
)
from corate.operators.splits import Split
from corate.plans.joins import lookup_join
from corate.plans.parallel import run_concurrently
from corate.plans.ranking import top_k
from corate.plans.scratch import materialize, ensure_materialized
from corate.plans.shards import ShardedRatings

DEFAULT_SPEC = Spec()
DEFAULT_ITERATIONS = 10
# Default hyperparameter grid for model selection.
GRID_RANKS = (8, 12)
GRID_LAMBDAS = (0.1, 10.0)
GRID_ITERATIONS = (10, 20)


@dataclass(frozen=True)
class FactorModel:
    """User factors (``user_id, factors``), item factors (``item_id, factors``) and their hyperparameters."""

    user_factors: DataFrame
    item_factors: DataFrame
    spec: Spec
    iterations: int

    def materialized(self) -> "FactorModel":
        """Return the model with both factor tables materialized, for reuse across queries."""
        user_factors, item_factors = run_concurrently(
            self.user_factors.sparkSession,
            lambda: ensure_materialized(self.user_factors),
            lambda: ensure_materialized(self.item_factors),
        )
        return replace(self, user_factors=user_factors, item_factors=item_factors)


class FitMetrics(NamedTuple):
    """Training and validation metrics for one model. The defaults describe a fit with no ratings."""

    objective: float = 0.0
    train_mae: float | None = None
    n_validation: int = 0
    validation_mae: float | None = None


class Trial(NamedTuple):
    """Hyperparameters and validation result of one grid search trial."""

    grid_no: int
    factor_rank: int
    reg_lambda: float
    iterations: int
    n_validation: int
    validation_mae: float | None


@dataclass(frozen=True)
class Fitting:
    """Sharded ratings prepared for fitting one or more models."""

    shards: ShardedRatings
    mean_rating: float
    seed: int

    @classmethod
    def of(
        cls,
        train: DataFrame,
        specs: Sequence[Spec],
        validation: DataFrame | None = None,
        seed: int = DEFAULT_SEED,
    ) -> "Fitting":
        """Shard the ratings, collapsing duplicate training rows into one weighted row.

        Scorable validation rows get weight 0, so they are evaluated but do not affect the fit.
        """
        train = drop_incomplete_ratings(train)
        n_rows, mean = train.agg(F.count("*"), F.avg("rating")).first()
        weighted_ratings = train.groupBy(*RATING_COLUMNS).agg(
            F.count("*").alias("weight")
        )
        if validation is not None:
            n_rows += validation.count()
            for key in USER_ITEM_KEY:
                validation = lookup_join(
                    validation, train.select(key).distinct(), key, "semi"
                )
            weighted_ratings = weighted_ratings.unionByName(
                validation.withColumn("weight", F.lit(0))
            )
        return cls(
            ShardedRatings.of(weighted_ratings, n_rows, specs), mean or 0.0, seed
        )

    def start(
        self,
        item_factors: DataFrame | None = None,
        user_factors: DataFrame | None = None,
    ) -> DataFrame:
        """Return the initial factor vectors.

        Items without supplied factors are initialised with noise determined by their id and the seed, except for the
        first factor, which encodes the mean rating. This converges in about half as many iterations as pure noise.
        """

        def initial_value(dim: Column) -> Column:
            noise = fast_hash_fraction("id", dim, F.lit(self.seed)) - 0.5
            return (
                F.when(dim == 0, math.sqrt(abs(self.mean_rating)))
                .otherwise(noise)
                .cast("float")
            )

        dims = F.lit([dim for spec in self.shards.specs for dim in range(spec.rank)])
        return self.shards.start(
            F.transform(dims, initial_value), item_factors, user_factors
        )

    def model(self, vectors: DataFrame, iterations: int, index: int = 0) -> FactorModel:
        """Extract the model at position ``index`` from materialized vectors."""
        specs = self.shards.specs
        offset = sum(spec.rank for spec in specs[:index])
        model_vectors = vectors.withColumn(
            "factors", F.slice("factors", offset + 1, specs[index].rank)
        )
        shards = replace(self.shards, specs=(specs[index],))
        return FactorModel(
            shards.user_factors(model_vectors),
            shards.item_factors(model_vectors),
            specs[index],
            iterations,
        )

    def errors(self, *states: DataFrame) -> list[FitMetrics]:
        """Evaluate every model in a few materialized states in a single pass by concatenating their factors."""
        shards = replace(self.shards, specs=self.shards.specs * len(states))
        # Materializing this small result releases the shuffle files from the pass.
        metrics_df = materialize(shards.errors(_concat_factors(states)))
        metrics_by_model = {
            index: FitMetrics(*values) for index, *values in metrics_df.collect()
        }
        return [
            metrics_by_model.get(index, FitMetrics())
            for index in range(len(shards.specs))
        ]


def fit(
    ratings: DataFrame,
    spec: Spec = DEFAULT_SPEC,
    iterations: int = DEFAULT_ITERATIONS,
    seed: int = DEFAULT_SEED,
) -> FactorModel:
    """Fit one model from scratch."""
    fitting = Fitting.of(ratings, [spec], seed=seed)
    return fitting.model(
        fitting.shards.iterate(fitting.start(), iterations), iterations
    )


def refit(
    model: FactorModel,
    ratings: DataFrame,
    iterations: int = 3,
    seed: int = DEFAULT_SEED,
) -> FactorModel:
    """Warm-start a fit on updated ratings. New users and items are added, and those without ratings are dropped."""
    fitting = Fitting.of(ratings, [model.spec], seed=seed)
    vectors = fitting.shards.iterate(
        fitting.start(model.item_factors, model.user_factors), iterations
    )
    return fitting.model(vectors, model.iterations + iterations)


def fold_in(model: FactorModel, ratings: DataFrame) -> DataFrame:
    """Compute ``user_id, factors`` from ratings of items in the model, holding the item factors fixed."""
    fitting = Fitting.of(
        lookup_join(ratings, model.item_factors.select("item_id"), "item_id", "semi"),
        [model.spec],
    )
    return fitting.shards.user_factors(fitting.start(model.item_factors))


def grid_search(
    split: Split,
    ranks: Sequence[int] = GRID_RANKS,
    lambdas: Sequence[float] = GRID_LAMBDAS,
    iteration_counts: Sequence[int] = GRID_ITERATIONS,
    seed: int = DEFAULT_SEED,
) -> tuple[list[Trial], Trial, FactorModel]:
    """Fit every combination on train; return all trials, the first with the lowest validation error, and its model.

    All ranks and lambdas share each pass over the ratings, and shorter fits are intermediate states of longer ones, so
    the whole grid takes as many passes as its longest fit.
    """
    specs = [
        Spec(rank, float(reg_lambda)) for rank, reg_lambda in product(ranks, lambdas)
    ]
    fitting = Fitting.of(split.train, specs, split.validation, seed)
    states, metrics = {0: fitting.start()}, {}
    for prev_n_iter, n_iter in pairwise([0, *sorted(set(iteration_counts))]):
        states[n_iter] = fitting.shards.iterate(
            states[prev_n_iter], n_iter - prev_n_iter
        )
        metrics[n_iter] = dict(zip(specs, fitting.errors(states[n_iter])))
    trials = [
        Trial(
            grid_no,
            *spec,
            n_iter,
            metrics[n_iter][spec].n_validation,
            metrics[n_iter][spec].validation_mae,
        )
        for grid_no, (spec, n_iter) in enumerate(
            product(specs, iteration_counts), start=1
        )
    ]
    best = min(
        trials,
        key=lambda trial: (
            math.inf if trial.validation_mae is None else trial.validation_mae
        ),
    )
    index = specs.index(Spec(best.factor_rank, best.reg_lambda))
    return trials, best, fitting.model(states[best.iterations], best.iterations, index)


def score_rows(
    model: FactorModel, df: DataFrame, output_col: str = "predicted_score"
) -> DataFrame:
    """Add a prediction column to user-item rows. It is null if the user or item is not in the model."""
    user_factors = model.user_factors.withColumnRenamed("factors", "_user_factors")
    item_factors = model.item_factors.withColumnRenamed("factors", "_item_factors")
    joined = lookup_join(
        lookup_join(df, user_factors, "user_id", "left"),
        item_factors,
        "item_id",
        "left",
    )
    return joined.select(
        *df.columns,
        dot("_user_factors", "_item_factors", model.spec.rank).alias(output_col),
    )


def predict_selected(model: FactorModel, pairs: DataFrame) -> DataFrame:
    """Score each distinct pair whose user and item are in the model, including pairs that are already rated."""
    return score_rows(model, distinct_pairs(pairs)).where(
        F.isnotnull("predicted_score")
    )


def rank_selected(model: FactorModel, pairs: DataFrame, limit: int) -> DataFrame:
    """Return each user's top ``limit`` pairs from ``predict_selected``, breaking ties by ascending item id."""
    sort_order = [F.desc("predicted_score"), "item_id"]
    ranked = top_k(
        predict_selected(model, pairs), ["user_id"], sort_order, limit, "item_rank"
    )
    return ranked.select("user_id", "item_rank", "item_id", "predicted_score")


def prediction_errors(model: FactorModel, ratings: DataFrame) -> DataFrame:
    """Return each rating with its prediction and absolute error, both null if it cannot be scored."""
    return score_rows(model, ratings).select(
        *RATING_COLUMNS,
        F.isnotnull("predicted_score").alias("is_scored"),
        "predicted_score",
        absolute_error().alias("abs_error"),
    )


def compare_to_baseline(model: FactorModel, split: Split) -> DataFrame:
    """Return one row comparing the model's MAE on scorable test rows with the baseline's MAE on all test rows.

    The baseline always predicts the mean rating of ``split.known``.
    """
    baseline = mean_rating(split.known)
    metrics = score_rows(model, split.test).agg(
        F.count("*").alias("n_test"),
        F.count("predicted_score").alias("n_scored"),
        baseline.alias("baseline_mean"),
        mae(baseline).alias("baseline_mae"),
        mae().alias("test_mae"),
    )
    return metrics.select(
        F.lit(model.spec.rank).alias("factor_rank"),
        F.lit(model.spec.reg_lambda).alias("reg_lambda"),
        F.lit(model.iterations).alias("iterations"),
        "*",
        F.expr(
            "round(try_divide(100 * (baseline_mae - test_mae), baseline_mae), 2) AS improvement_pct"
        ),
    )


def _concat_factors(states: Sequence[DataFrame]) -> DataFrame:
    """Concatenate each vector's factors across all states, in state order."""
    if len(states) == 1:
        return states[0]
    unioned = reduce(
        DataFrame.unionByName,
        [state.withColumn("state", F.lit(i)) for i, state in enumerate(states)],
    )
    ordered_factors = F.sort_array(F.collect_list(F.struct("state", "factors")))[
        "factors"
    ]
    vectors = unioned.groupBy("shard", "id", "is_user").agg(
        F.flatten(ordered_factors).alias("factors")
    )
    return vectors.withColumn("is_primary", F.lit(False))
