"""Tests for fitting, saving and searching factor models."""

import numpy as np
import pytest
from corate.operators import factors
from corate.operators.factors import FactorModel, Fitting, Spec
from corate.plans.scratch import materialize
from corate.sources import schemas
from corate.sources.tables import read_table, create_small_df
from tests import odd_tables
from tests.brute_force import to_factor_dict
from tests.support import rows

ALL_RATINGS = odd_tables.get_non_null_ratings()


def collect_factors(model):
    return to_factor_dict(model.user_factors.collect()), to_factor_dict(
        model.item_factors.collect()
    )


def create_factor_model(spark, user_matrix, item_matrix):
    """Build a materialized model from the given factor matrices, using row indices as IDs."""
    factor_dfs = [
        materialize(create_small_df(spark, list(enumerate(matrix.tolist())), schema))
        for matrix, schema in (
            (user_matrix, schemas.USER_FACTORS),
            (item_matrix, schemas.ITEM_FACTORS),
        )
    ]
    return FactorModel(*factor_dfs, Spec(user_matrix.shape[1]), iterations=0)


def test_fit_is_deterministic_per_seed(odd_ratings):
    first, rerun, other = (
        rows(factors.fit(odd_ratings, iterations=1, seed=seed).item_factors)
        for seed in (1, 1, 2)
    )
    assert first == rerun != other


def test_extreme_ratings_produce_finite_factors(spark):
    extreme_rows = [
        (1, 1, 2**31 - 1),
        (1, 2, -(2**31)),
        (2, 1, 2**31 - 1),
        (3, 3, 0),
        (4, 2, 5),
    ]
    for vectors in collect_factors(
        factors.fit(create_small_df(spark, extreme_rows, schemas.RATINGS), iterations=3)
    ):
        assert np.isfinite(list(vectors.values())).all()
