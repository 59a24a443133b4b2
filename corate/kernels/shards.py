"""Task-level kernels for the two stages of an alternating least squares (ALS) iteration; see ``corate.plans.shards``."""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa

from corate.kernels.arrays import flatten_lists, list_lengths, to_lists
from corate.kernels.bundles import deserialize_bundles, serialize_bundle
from corate.kernels.least_squares import (
    Spec,
    build_normal_equations,
    solve,
    spans,
    iter_chunks,
)


def pack(rows: pa.Table) -> pa.Table:
    """Serialize a shard's ratings into one bundle of arrays, sorted so the result is independent of input order."""
    rows = rows.sort_by(
        [(name, "ascending") for name in ("user_id", "item_id", "rating")]
    )
    user_ids, first_row, n_ratings = np.unique(
        rows["user_id"].to_numpy(), return_index=True, return_counts=True
    )
    item_ids, item_codes = np.unique(rows["item_id"].to_numpy(), return_inverse=True)
    arrays = {
        "user_ids": user_ids,
        "n_ratings": n_ratings.astype(np.int32),
        "is_split": rows["is_split"].to_numpy()[first_row],
        "item_ids": item_ids,
        "item": item_codes.astype(np.int32),
        "by_item": np.argsort(item_codes, kind="stable").astype(np.int32),
        "rating": rows["rating"].to_numpy().astype(np.float32),
        "weight": rows["weight"].to_numpy().astype(np.float32),
    }
    row = pa.table(
        {
            "shard": rows["shard"][:1],
            **{name: to_lists(array[None]) for name, array in arrays.items()},
        }
    )
    return row.select(["shard", "user_ids", "item_ids"]).append_column(
        "bundle", pa.array([serialize_bundle(row)])
    )


class Shard:
    """A packed shard and the factor vectors routed to it. Ratings with weight 0 are held out for validation."""

    def __init__(self, packed: pa.Table, vectors: pa.Table, specs: Sequence[Spec]):
        unpacked = deserialize_bundles(packed["bundle"])
        arrays = {
            name: flatten_lists(unpacked[name])
            for name in unpacked.column_names
            if name != "shard"
        }
        self.number = packed["shard"][0]
        self.specs = specs
        self.user_ids = arrays["user_ids"]
        self.n_ratings = arrays["n_ratings"]
        self.is_split = arrays["is_split"]
        self.item_ids = arrays["item_ids"]
        self.item = arrays["item"]
        self.by_item = arrays["by_item"]
        self.rating = arrays["rating"]
        self.weight = arrays["weight"]
        self.user = np.repeat(np.arange(len(self.user_ids)), self.n_ratings)

        ids, is_user, is_primary = (
            vectors[name].to_numpy() for name in ("id", "is_user", "is_primary")
        )
        factors = flatten_lists(vectors["factors"]).reshape(len(vectors), -1)
        self.item_factors = factors[~is_user][np.argsort(ids[~is_user])]
        self._given_users = np.searchsorted(self.user_ids, ids[is_user])
        self._given_factors = factors[is_user]
        self._given_is_primary = is_primary[is_user]

    @cached_property
    def user_factors(self) -> np.ndarray:
        """User factors solved from the item factors. User vectors routed to this shard override the local solution."""
        factor_chunks = []
        for rows, lengths in iter_chunks(self.n_ratings, self.specs):
            observations = self._observations(rows, self.item, self.item_factors)
            factor_chunks.append(
                solve(
                    build_normal_equations(observations, lengths, self.specs),
                    self.specs,
                )
            )
        factors = np.concatenate(factor_chunks)
        factors[self._given_users] = self._given_factors
        return factors

    def item_shares(self) -> pa.Table:
        """Return this shard's partial aggregates for each of its items."""
        return self._shares(
            self.item_ids,
            np.bincount(self.item),
            self.by_item,
            self.user,
            self.user_factors,
        )

    def split_user_shares(self) -> pa.Table:
        """Return this shard's partial aggregates for users whose ratings span multiple shards."""
        ids = self.user_ids[self.is_split]
        lengths = self.n_ratings[self.is_split]
        return self._shares(
            ids,
            lengths,
            np.flatnonzero(self.is_split[self.user]),
            self.item,
            self.item_factors,
        )

    def users(self) -> pa.Table:
        """Return the factors of the users for which this is the primary shard."""
        is_primary = np.ones(len(self.user_ids), dtype=bool)
        is_primary[self._given_users] = self._given_is_primary
        return pa.table(
            {
                "user_id": self.user_ids[is_primary],
                "factors": to_lists(self.user_factors[is_primary]),
            }
        )

    def errors(self) -> pa.Table:
        """Return this shard's partial sums of the objective and the training and validation errors for each model."""
        weight = self.weight.astype(np.float64)
        held_out = self.weight == 0
        metrics = []
        for spec, factor_slice in zip(
            self.specs, spans([spec.rank for spec in self.specs])
        ):
            users = self.user_factors[self.user, factor_slice]
            items = self.item_factors[self.item, factor_slice]
            error = np.abs(_rowwise_dot(users, items) - self.rating)
            penalty = spec.reg_lambda * (
                _rowwise_dot(users, users) + _rowwise_dot(items, items)
            )
            metrics.append(
                {
                    "model": len(metrics),
                    "objective": weight @ (error * error + penalty),
                    "n_train": weight.sum(),
                    "train_error": weight @ error,
                    "n_validation": held_out.sum(),
                    "validation_error": error[held_out].sum(),
                }
            )
        return pa.Table.from_pylist(metrics)

    def _observations(
        self,
        rows: slice | np.ndarray,
        factor_indices: np.ndarray,
        fixed_factors: np.ndarray,
    ) -> np.ndarray:
        return np.column_stack(
            [self.weight[rows], self.rating[rows], fixed_factors[factor_indices[rows]]]
        )

    def _fitted(
        self, rows: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Drop held-out (zero-weight) rows, keeping at least one row per group so the shard still receives its factors."""
        group_indices = np.repeat(np.arange(len(lengths)), lengths)
        keep_mask = self.weight[rows] > 0
        counts = np.bincount(group_indices[keep_mask], minlength=len(lengths))
        keep_mask[(np.cumsum(lengths) - 1)[counts == 0]] = True
        return rows[keep_mask], counts.clip(min=1)

    def _shares(
        self,
        ids: np.ndarray,
        lengths: np.ndarray,
        rows: np.ndarray,
        factor_indices: np.ndarray,
        fixed_factors: np.ndarray,
    ) -> pa.Table:
        """Encode each id's ``rows`` as raw observations or pre-aggregated normal equations, whichever is smaller."""
        is_summed = lengths * (2 + fixed_factors.shape[1]) > sum(
            spec.n_terms for spec in self.specs
        )
        summed_row_mask = np.repeat(is_summed, lengths)
        summed_rows = rows[summed_row_mask]
        raw_rows, raw_lengths = self._fitted(
            rows[~summed_row_mask], lengths[~is_summed]
        )
        terms = [
            to_lists(
                self._observations(raw_rows, factor_indices, fixed_factors), raw_lengths
            )
        ]
        for chunk, group_lengths in iter_chunks(lengths[is_summed], self.specs):
            equations = build_normal_equations(
                self._observations(summed_rows[chunk], factor_indices, fixed_factors),
                group_lengths,
                self.specs,
            )
            terms.append(to_lists(equations.T.astype(np.float32, order="C")))
        order = np.argsort(is_summed, kind="stable")
        key_columns = {"shard": pa.repeat(self.number, len(ids)), "id": ids[order]}
        return pa.table(
            {
                **key_columns,
                "is_summed": is_summed[order],
                "terms": pa.chunked_array(terms),
            }
        )


def solve_and_route_factors(partials: pa.Table, specs: Sequence[Spec]) -> pa.Table:
    """Sum each id's partial aggregates, solve for its factors, and route them to every contributing shard."""
    partials = partials.sort_by([("id", "ascending"), ("shard", "ascending")])
    ids, n_partials = np.unique(partials["id"].to_numpy(), return_counts=True)
    factor_chunks = [
        solve(
            np.add.reduceat(
                _to_equations(partials[rows], specs),
                np.cumsum(lengths) - lengths,
                axis=1,
            ),
            specs,
        )
        for rows, lengths in iter_chunks(n_partials, specs)
    ]
    target_shards = to_lists(partials["shard"].to_numpy()[:, None], n_partials)
    return pa.table(
        {
            "shards": target_shards,
            "id": ids,
            "factors": to_lists(np.concatenate(factor_chunks)),
        }
    )


def _to_equations(partials: pa.Table, specs: Sequence[Spec]) -> np.ndarray:
    is_summed = partials["is_summed"].to_numpy()
    n_terms = sum(spec.n_terms for spec in specs)
    width = 2 + sum(spec.rank for spec in specs)
    raw_terms = partials["terms"].filter(~is_summed)
    observations = flatten_lists(raw_terms).reshape(-1, width)
    lengths = list_lengths(raw_terms) // width
    equations = np.empty((n_terms, len(partials)))
    equations[:, is_summed] = (
        flatten_lists(partials["terms"].filter(is_summed)).reshape(-1, n_terms).T
    )
    equations[:, ~is_summed] = build_normal_equations(observations, lengths, specs)
    return equations


def _rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right, dtype=np.float64)
