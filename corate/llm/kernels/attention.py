"""A small causal self-attention language model with backpropagation, implemented in NumPy.

Each text is split into overlapping windows. The first ``overlap`` tokens of a window only provide context, and the next
token is predicted at every later position, so each token is scored exactly once and always with context. With a single
head, the key projection is fused into the query projection and the value projection into the feed-forward layer.

The softmax is factorized. Tokens are assigned round-robin, by descending frequency, to the cells of a square grid. The
network predicts the row, then the column given the row, and corpus counts give the token's probability within its cell.
This yields a normalized distribution over the whole vocabulary at the cost of two small softmaxes. Both use cell bigram
frequencies from the corpus as priors, so the network only has to learn what the wider context adds.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np

from corate.llm.kernels import ragged

Weights = dict[str, np.ndarray]

# Logits are clipped to this magnitude during training, so the softmax does not need to subtract the maximum.
_MAX_LOGIT = np.float32(30)
# Total pseudocount added to each cell's bigram counts, distributed in proportion to cell frequency.
_SMOOTHING_PAIRS = 50
_WINDOWS_PER_SCORING_STEP = 80
_WINDOWS_PER_TRAINING_STEP = 32
_STEPS_PER_CHUNK = 16
_CACHE_LINE_BYTES = 64


@dataclass(frozen=True)
class ModelShape:
    """Model dimensions: embedding width, context length, window overlap and side length of the softmax grid."""

    width: int = 32
    context: int = 32
    overlap: int = 8
    side: int = 32

    @property
    def stride(self) -> int:
        return self.context - self.overlap


class Vocabulary(NamedTuple):
    """Token statistics derived from corpus counts. The last id is the boundary token that starts and ends a text.

    Each token has a cell and a probability within that cell (``log_shares``). Priors for the next token's row are
    indexed by cell, and priors for its column by cell and row. Shares and priors are log probabilities.
    """

    cells: np.ndarray
    log_shares: np.ndarray
    cell_counts: np.ndarray
    row_priors: np.ndarray
    column_priors: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray, side: int) -> "Vocabulary":
        if len(counts) < side * side:
            raise ValueError("the square has more cells than the vocabulary has tokens")
        cells = np.empty(len(counts), np.intp)
        cells[np.argsort(-counts, kind="stable")] = np.arange(len(counts)) % (
            side * side
        )
        cell_counts = np.bincount(cells, counts + 0.5)
        log_shares = np.log((counts + 0.5) / cell_counts[cells]).astype(np.float32)
        return cls(
            cells,
            log_shares,
            cell_counts,
            *_priors(np.zeros(side**4), cell_counts, side),
        )

    def pair_numbering(self) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return a function that maps token ids and text offsets to a cell bigram id for each token and end of text."""
        cells, n_cells = self.cells, len(self.cell_counts)

        def encode_bigrams(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
            delimited = np.insert(cells.take(ids), offsets, cells[-1])
            return delimited[:-1] * n_cells + delimited[1:]

        return encode_bigrams

    def with_pairs(self, pair_counts: np.ndarray) -> "Vocabulary":
        """Return a copy with priors estimated from the counts of the bigram ids from ``pair_numbering``."""
        row_priors, column_priors = _priors(
            pair_counts, self.cell_counts, side=self.row_priors.shape[1]
        )
        return self._replace(row_priors=row_priors, column_priors=column_priors)


class _StepIndices(NamedTuple):
    """Index arrays for one training step. They do not depend on the weights, so they are precomputed in bulk."""

    tokens: np.ndarray
    # For each scored position: the target's row, the indices into the prior tables, and those of the two target logits.
    rows: np.ndarray
    row_priors: np.ndarray
    column_priors: np.ndarray
    chosen: np.ndarray
    padding: np.ndarray
    # The distinct token ids and their first positions, then the positions of all repeats and their indices in ``used``.
    used: np.ndarray
    firsts: np.ndarray
    repeats: np.ndarray
    repeated: np.ndarray


class AttentionModel:
    def __init__(
        self, shape: ModelShape, vocabulary: Vocabulary, weights: Weights | None = None
    ):
        self.shape, self.vocabulary = shape, vocabulary
        self.weights = weights or self._initial_weights()
        distances = np.arange(shape.overlap, shape.context)[:, None] - np.arange(
            shape.context
        )
        self._visible = distances >= 0
        self.distances = np.maximum(distances, 0)

    def mask(self) -> np.ndarray:
        """Return the causal attention mask of the scored positions: a learned factor per distance, 0 for future tokens."""
        return np.exp(self.weights["distances"]).take(self.distances) * self._visible

    def narrowed(
        self, ids: np.ndarray
    ) -> tuple["AttentionModel", np.ndarray, np.ndarray]:
        """Restrict the vocabulary to the tokens in ``ids`` and the boundary token.

        Returns the restricted model, the remapped ids and a boolean mask of the retained tokens.
        """
        is_kept = np.zeros(len(self.vocabulary.cells), bool)
        is_kept[ids] = is_kept[-1] = True
        cells = self.vocabulary.cells[is_kept]
        log_shares = self.vocabulary.log_shares[is_kept]
        weights = self.weights | {"embeddings": self.weights["embeddings"][is_kept]}
        model = AttentionModel(
            self.shape,
            self.vocabulary._replace(cells=cells, log_shares=log_shares),
            weights,
        )
        return model, (is_kept.cumsum() - 1).astype(ids.dtype)[ids], is_kept

    def train(
        self, ids: np.ndarray, offsets: np.ndarray, rate: float, seed: int
    ) -> None:
        """Run one epoch of Adam over the shuffled windows, linearly decaying the learning rate to a tenth of ``rate``."""
        windows, is_valid = self.windows(ids, offsets)
        order = np.random.default_rng(seed).permutation(len(windows))
        batches = np.array_split(order, -(-len(order) // _WINDOWS_PER_TRAINING_STEP))
        optimizer = _AdamOptimizer(self.weights, len(batches[0]) * self.shape.context)
        self.weights = optimizer.weights
        networks = {
            size: _Network(self, size, optimizer.gradient)
            for size in set(map(len, batches))
        }
        for t, step in enumerate(self._prepared(windows, is_valid, batches), 1):
            step_size = (
                rate
                * (1 - 0.9 * (t - 1) / len(batches))
                * (1 - 0.99**t) ** 0.5
                / (1 - 0.9**t)
            )
            networks[len(step.tokens)].gradients(step)
            optimizer.step(step.used, step_size)

    def windows(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split texts into windows of ``context + 1`` tokens.

        Also returns a mask over each window's last ``stride`` tokens: true for text and end of text, false for padding.
        """
        prefix_len = self.shape.overlap + 1
        stride = self.shape.stride
        lengths = np.diff(offsets)
        n_windows = lengths // stride + 1
        padded_offsets = ragged.lengths_to_offsets(prefix_len + n_windows * stride)
        padded = np.full(padded_offsets[-1], len(self.vocabulary.cells) - 1, np.int32)
        padded[ragged.concat_ranges(padded_offsets[:-1] + prefix_len, lengths)] = ids
        window_starts = ragged.concat_ranges(0, n_windows) * stride
        all_windows = np.lib.stride_tricks.sliding_window_view(
            padded, prefix_len + stride
        )
        is_valid = (
            np.arange(stride)
            <= (np.repeat(lengths, n_windows) - window_starts)[:, None]
        )
        return (
            all_windows[np.repeat(padded_offsets[:-1], n_windows) + window_starts],
            is_valid,
        )

    def gradients(
        self, windows: np.ndarray, is_valid: np.ndarray
    ) -> dict[str, tuple[np.ndarray | slice, np.ndarray]]:
        """Return the gradient of the mean loss over non-padding tokens, as ``(affected rows, values)`` per weight array."""
        [step] = self._prepared(windows, is_valid, [np.arange(len(windows))])
        dense, d_embeddings = _Network(self, len(windows)).gradients(step)
        return {"embeddings": (step.used, d_embeddings)} | {
            name: (slice(None), values) for name, values in dense.items()
        }

    def _prepared(
        self, windows: np.ndarray, is_valid: np.ndarray, batches: list[np.ndarray]
    ) -> Iterator[_StepIndices]:
        """Yield a ``_StepIndices`` for each mini-batch of window indices."""
        side = self.shape.side
        for chunk in (
            np.stack(chunk)
            for _, group in groupby(batches, len)
            for chunk in batched(group, _STEPS_PER_CHUNK)
        ):
            tokens, is_padding = windows.take(chunk, axis=0), ~is_valid.take(
                chunk, axis=0
            ).reshape(len(chunk), -1)
            cells = self.vocabulary.cells.take(tokens[..., self.shape.overlap :])
            inputs = cells[..., :-1].reshape(len(chunk), -1)
            targets = cells[..., 1:].reshape(len(chunk), -1)
            columns = targets // side
            rows = targets - columns * side
            logit_indices = np.hstack([rows, columns])
            logit_indices += side * np.arange(logit_indices.shape[1])
            tokens = tokens[..., :-1].astype(np.int64)
            per_step = zip(
                tokens,
                rows,
                inputs,
                inputs * side + rows,
                logit_indices,
                (row.nonzero()[0] for row in is_padding),
            )
            occurrences = _iter_first_and_repeat_indices(tokens.reshape(len(chunk), -1))
            yield from [
                _StepIndices(*indices, *token_indices)
                for indices, token_indices in zip(per_step, occurrences)
            ]

    def _initial_weights(self) -> Weights:
        """Initialize the weights so that predictions depend only on the vocabulary's counts."""
        width = self.shape.width
        side = self.shape.side
        normal = np.random.default_rng(0).normal
        weights = {
            "embeddings": normal(0, 0.3, (len(self.vocabulary.cells), width)),
            "queries": normal(0, 1 / width, (width, width)),
            "distances": -np.log1p(np.arange(self.shape.context)),
            "current": normal(0, width**-0.5, (width, width)),
            "attended": normal(0, width**-0.5, (width, width)),
            "rows": np.zeros((width, side)),
            "gates": np.ones((side, width)),
            "columns": np.zeros((width, side)),
        }
        return {
            name: np.ascontiguousarray(values, np.float32)
            for name, values in weights.items()
        }


class _AdamOptimizer:
    """Adam over a flat buffer that holds the dense weights and the embedding rows used by the current step.

    ``weights`` holds copies that are updated in place. The first and second moments omit the ``1 - beta`` factors, so
    they are scaled by 10 and 100, which cancels out in the update.
    """

    def __init__(self, weights: Weights, max_used_rows: int):
        embeddings = weights["embeddings"]
        self._arrays = [_allocate_flat_buffer(weights, max_used_rows) for _ in range(4)]
        self.gradient = self._arrays[-1]
        self._width = embeddings.shape[1]
        self._n_dense = len(self.gradient) - max_used_rows * self._width
        tables = [
            _aligned_copy(embeddings),
            *_aligned_zeros((2, *embeddings.shape), embeddings.dtype),
        ]
        views = [_get_buffer_views(buffer, weights) for buffer in self._arrays]
        self._tables = [
            (_as_opaque_rows(table), _as_opaque_rows(rows))
            for table, (_, rows) in zip(tables, views)
        ]
        self.weights = weights | views[0][0] | {"embeddings": tables[0]}
        for name, values in views[0][0].items():
            values[:] = weights[name]

    def step(self, used_ids: np.ndarray, step_size: float) -> None:
        """Update the weights in place. Overwrites the gradient buffer."""
        for table, rows in self._tables:
            _take_into(table, used_ids, rows[: len(used_ids)])
        params, exp_avg, exp_avg_sq, grad = [
            buffer[: self._n_dense + len(used_ids) * self._width]
            for buffer in self._arrays
        ]
        exp_avg *= 0.9
        exp_avg += grad
        exp_avg_sq *= 0.99
        exp_avg_sq += np.square(grad, out=grad)
        update = np.sqrt(exp_avg_sq, out=grad)
        update += 1e-5
        np.divide(exp_avg, update, out=update)
        update *= step_size
        params -= update
        for table, rows in self._tables:
            table.put(used_ids, rows)


class _RowSums:
    """Computes row sums of a narrow matrix with matmul, which is faster than reducing and broadcasting."""

    def __init__(self, n_rows: int, size: int, dtype: np.dtype):
        # NumPy only dispatches matmul to BLAS if the inner dimension is at least 2, so pad the sums with a row of zeros.
        padded = _aligned_zeros((2, n_rows), dtype)
        self._numbers = padded[0]
        self._padded = padded.T
        self._ones = _aligned_copy(np.ones((2, size), dtype))

    def of(self, values: np.ndarray) -> np.ndarray:
        return np.matmul(values, self._ones[0], out=self._numbers)

    def normalize(self, values: np.ndarray, scratch: np.ndarray) -> None:
        """Normalize each row in place to sum to 1."""
        self.of(values)
        values /= np.matmul(self._padded, self._ones, out=scratch)


class _Network:
    """The forward and backward pass for a fixed number of windows.

    The arrays are small, so memory traffic costs more than arithmetic. Buffers are preallocated and reused as soon as
    their contents are no longer needed, which keeps a step's working set in the CPU cache.
    """

    def __init__(
        self, model: AttentionModel, n_windows: int, gradient: np.ndarray | None = None
    ):
        self._model = model
        shape = model.shape
        dtype = model.weights["embeddings"].dtype
        n_scored = n_windows * shape.stride
        n_positions = n_windows * shape.context
        gradient = (
            _allocate_flat_buffer(model.weights, n_positions)
            if gradient is None
            else gradient
        )
        self._dense, self._of_used = _get_buffer_views(gradient, model.weights)
        self._transposed = {
            name: _aligned_copy(values.T) for name, values in self._dense.items()
        }
        self._by_window = n_windows, shape.stride, shape.width
        self._layers = list(_aligned_zeros((6, n_scored, shape.width), dtype))
        self._embedded = _aligned_zeros((n_windows, shape.context, shape.width), dtype)
        self._keys = _aligned_zeros((n_windows, shape.width, shape.context), dtype)
        self._attention = _aligned_zeros(
            (n_windows, shape.stride, shape.context), dtype
        )
        scratch = _aligned_zeros(
            (3 * n_scored * max(shape.side, shape.context),), dtype
        )
        self._outputs = scratch[: 3 * n_scored * shape.side].reshape(
            3, n_scored, shape.side
        )
        self._scores = list(
            scratch[: 2 * self._attention.size].reshape(2, *self._attention.shape)
        )
        self._ones = {
            size: _aligned_copy(np.ones((size, size), dtype))
            for size in (shape.side, shape.context)
        }
        self._counting = _aligned_copy(self._ones[shape.side])
        self._choices, self._zeros = _aligned_copy(
            np.eye(shape.side, dtype=dtype)
        ), np.zeros(self._by_window[1:], dtype)
        priors = model.vocabulary.row_priors, model.vocabulary.column_priors
        self._priors = [table.astype(dtype, copy=False) for table in priors]
        # ``np.add.at`` costs the same per complex element as per real one, so view pairs of floats as complex numbers.
        self._unit = dtype if shape.width % 2 else np.result_type(dtype, np.complex64)
        self._places = np.arange(self._of_used.view(self._unit).size).reshape(
            len(self._of_used), -1
        )

    def gradients(self, step: _StepIndices) -> tuple[Weights, np.ndarray]:
        """Return the gradients of the dense weights and the used embedding rows, as views of the ``gradient`` buffer."""
        shape = self._model.shape
        batch_shape = self._by_window
        dense = self._dense
        current, queries, attended, hidden, gates, gated = self._layers
        embedded = self._embedded
        keys = self._keys
        attention = self._attention
        self._forward(step)

        d_rows, d_columns, scratch = self._outputs
        n_valid = len(hidden) - len(step.padding)
        self._counting.fill(n_valid)
        for exp_logits in d_rows, d_columns:
            exp_logits /= np.matmul(exp_logits, self._counting, out=scratch)
        np.subtract.at(
            self._outputs.ravel(), step.chosen, scratch.dtype.type(1 / n_valid)
        )
        self._outputs[:2, step.padding] = 0
        np.matmul(hidden.T, d_rows, out=dense["rows"])
        np.matmul(gated.T, d_columns, out=dense["columns"])

        d_gated = self._back_through("columns", d_columns, gated)
        d_hidden = np.multiply(d_gated, gates, out=gates)
        np.matmul(
            _take_into(self._choices, step.rows, scratch).T,
            np.multiply(d_gated, hidden, out=gated),
            out=dense["gates"],
        )
        d_hidden += self._back_through("rows", d_rows, gated)
        d_hidden *= hidden > 0
        np.matmul(current.T, d_hidden, out=dense["current"])
        np.matmul(attended.T, d_hidden, out=dense["attended"])

        d_attended = self._back_through("attended", d_hidden, gated).reshape(
            batch_shape
        )
        d_current = self._back_through("current", d_hidden, hidden)
        d_scores, correction = self._scores
        np.matmul(d_attended, keys, out=d_scores)
        d_scores *= attention
        d_scores -= np.multiply(
            self._spread_totals(d_scores, correction), attention, out=correction
        )
        d_queries = np.matmul(
            d_scores, embedded, out=gates.reshape(batch_shape)
        ).reshape(gates.shape)
        np.matmul(current.T, d_queries, out=dense["queries"])
        dense["distances"][:] = np.bincount(
            self._model.distances.ravel(), d_scores.sum(axis=0).ravel(), shape.context
        )

        d_current += self._back_through("queries", d_queries, attended)
        d_embedded = np.matmul(attention.mT, d_attended, out=embedded)
        buffer = keys.reshape(embedded.shape)
        d_embedded += np.matmul(d_scores.mT, queries.reshape(batch_shape), out=buffer)
        buffer[:, : shape.overlap], buffer[:, shape.overlap :] = 0, d_current.reshape(
            batch_shape
        )
        d_embedded = np.add(d_embedded, buffer, out=d_embedded).reshape(-1, shape.width)
        d_embeddings = _take_into(
            d_embedded, step.firsts, self._of_used[: len(step.firsts)]
        )
        d_repeats = _take_into(
            d_embedded,
            step.repeats,
            buffer.reshape(d_embedded.shape)[: len(step.repeats)],
        )
        scatter_indices = self._places.take(step.repeated, axis=0)
        np.add.at(
            d_embeddings.view(self._unit).ravel(),
            scatter_indices.ravel(),
            d_repeats.view(self._unit).ravel(),
        )
        return dense, d_embeddings

    def _forward(self, step: _StepIndices) -> None:
        """Compute the activations, and write the exponentiated row and column logits to the first two output buffers."""
        w = self._model.weights
        shape = self._model.shape
        batch_shape = self._by_window
        current, queries, attended, hidden, gates, gated = self._layers
        embedded = _take_into(w["embeddings"], step.tokens, self._embedded)
        self._keys[:], current.reshape(batch_shape)[:] = (
            embedded.mT,
            embedded[:, shape.overlap :],
        )
        np.matmul(current, w["queries"], out=queries)
        attention = _clipped_exp_inplace(
            np.matmul(queries.reshape(batch_shape), self._keys, out=self._attention)
        )
        attention *= self._model.mask()
        attention /= self._spread_totals(attention, self._scores[0])
        np.matmul(attention, embedded, out=attended.reshape(batch_shape))
        np.matmul(current, w["current"], out=hidden)
        hidden += np.matmul(attended, w["attended"], out=gated)
        np.maximum(
            hidden.reshape(batch_shape), self._zeros, out=hidden.reshape(batch_shape)
        )
        np.multiply(_take_into(w["gates"], step.rows, gates), hidden, out=gated)

        row_logits, column_logits, scratch = self._outputs
        np.matmul(hidden, w["rows"], out=row_logits)
        row_logits += _take_into(self._priors[0], step.row_priors, scratch)
        np.matmul(gated, w["columns"], out=column_logits)
        column_logits += _take_into(self._priors[1], step.column_priors, scratch)
        _clipped_exp_inplace(self._outputs[:2])

    def _spread_totals(self, values: np.ndarray, out: np.ndarray) -> np.ndarray:
        """Sum over the last axis and repeat the result along it, which is faster to use than a broadcast sum."""
        size = values.shape[-1]
        np.matmul(values.reshape(-1, size), self._ones[size], out=out.reshape(-1, size))
        return out

    def _back_through(
        self, name: str, gradient: np.ndarray, out: np.ndarray
    ) -> np.ndarray:
        """Backpropagate through a weight matrix. Multiplying by a transposed copy is faster than using a view."""
        self._transposed[name][:] = self._model.weights[name].T
        return np.matmul(gradient, self._transposed[name], out=out)


class Scorer:
    """An inference-only forward pass, optimized for scoring large amounts of text.

    Per-token projections are precomputed for the whole vocabulary. Logits use base e because NumPy vectorizes ``exp``
    on far more CPUs than ``exp2``. All steps reuse the same three scratch buffers.
    """

    def __init__(self, model: AttentionModel):
        self._model = model
        self._mask = model.mask()
        shape = model.shape
        w = model.weights
        tables = {
            name: w["embeddings"] @ w[name]
            for name in ("attended", "queries", "current")
        }
        tables |= {name: w[name] for name in ("embeddings", "rows", "gates", "columns")}
        tables |= {
            "row_priors": model.vocabulary.row_priors,
            "column_priors": model.vocabulary.column_priors,
        }
        tables = {name: _aligned_copy(table) for name, table in tables.items()}
        buffer_size = (
            _WINDOWS_PER_SCORING_STEP
            * shape.context
            * max(shape.width, shape.context, shape.side)
        )

        @cache
        def get_workspace(precision: type) -> tuple[Weights, list[np.ndarray]]:
            cast_tables = {
                name: table.astype(precision, copy=False)
                for name, table in tables.items()
            }
            return cast_tables, list(
                _aligned_zeros((3, buffer_size), np.dtype(precision))
            )

        self._arrays = get_workspace
        self._totals = cache(_RowSums)
        self._columns, self._rows = np.divmod(model.vocabulary.cells, shape.side)

    def log_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each text's tokens, followed by that of its end-of-text token."""
        windows, is_valid = self._model.windows(ids, offsets)
        log_probs = np.empty(is_valid.shape)
        for start in range(0, len(windows), _WINDOWS_PER_SCORING_STEP):
            batch = slice(start, start + _WINDOWS_PER_SCORING_STEP)
            try:
                with np.errstate(all="raise"):
                    log_probs[batch] = self._score(
                        windows[batch].astype(np.intp), np.float32
                    )
            except FloatingPointError:
                log_probs[batch] = self._score(
                    windows[batch].astype(np.intp), np.float64
                )
        return log_probs[is_valid]

    def _score(self, windows: np.ndarray, precision: type) -> np.ndarray:
        shape, vocabulary, (tables, buffers) = (
            self._model.shape,
            self._model.vocabulary,
            self._arrays(precision),
        )
        tokens = windows[:, :-1].copy()
        current = windows[:, shape.overlap : -1].copy()
        targets = windows[:, shape.overlap + 1 :].ravel()

        def view_buffer(buffer_index: int, *dims: int) -> np.ndarray:
            return np.ndarray(dims, precision, buffers[buffer_index])

        def gather(name: str, indices: np.ndarray, buffer_index: int) -> np.ndarray:
            return _take_into(
                tables[name],
                indices,
                view_buffer(buffer_index, *indices.shape, tables[name].shape[1]),
            )

        keys = gather("embeddings", tokens, 1).mT
        attention = np.matmul(
            gather("queries", current, 0),
            keys,
            out=view_buffer(2, *current.shape, shape.context),
        )
        np.exp(attention, out=attention)
        attention *= self._mask
        attention_2d = attention.reshape(-1, shape.context)
        self._totals(*attention_2d.shape, attention_2d.dtype).normalize(
            attention_2d, view_buffer(0, *attention_2d.shape)
        )
        hidden = np.matmul(
            attention,
            gather("attended", tokens, 0),
            out=view_buffer(1, *current.shape, shape.width),
        )
        hidden += gather("current", current, 0)
        hidden, zeros = hidden.reshape(-1, shape.width), view_buffer(
            0, len(targets), shape.width
        )
        zeros.view(np.uint8).fill(0)
        np.maximum(hidden, zeros, out=hidden)

        starts = np.arange(0, len(targets) * shape.side, shape.side)
        logits = view_buffer(2, len(targets), shape.side)

        def compute_softmax_terms(
            name: str, priors: np.ndarray, labels: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            np.add(np.matmul(hidden, tables[name], out=logits), priors, out=logits)
            label_logits = logits.take(starts + labels)
            return (
                label_logits,
                self._totals(*logits.shape, logits.dtype)
                .of(np.exp(logits, out=logits))
                .copy(),
            )

        rows = self._rows.take(targets)
        input_cells = vocabulary.cells.take(current.ravel())
        row_logits, row_normalizers = compute_softmax_terms(
            "rows", gather("row_priors", input_cells, 0), rows
        )
        hidden *= gather("gates", rows, 0)
        priors = gather("column_priors", input_cells * shape.side + rows, 0)
        column_logits, column_normalizers = compute_softmax_terms(
            "columns", priors, self._columns.take(targets)
        )
        target_logits = row_logits + column_logits
        normalizers = row_normalizers * column_normalizers
        return (
            vocabulary.log_shares.take(targets) + target_logits - np.log(normalizers)
        ).reshape(current.shape)


def _priors(
    pair_counts: np.ndarray, cell_counts: np.ndarray, side: int
) -> list[np.ndarray]:
    """Return the smoothed priors ``log P(row | previous cell)`` and ``log P(column | previous cell, row)``."""
    smoothed = (
        pair_counts.reshape(-1, side * side)
        + _SMOOTHING_PAIRS * cell_counts / cell_counts.sum()
    )
    by_row = smoothed.reshape(-1, side, side).mT
    count_tables = by_row.sum(axis=2), by_row.reshape(-1, side)
    return [
        np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32, order="C")
        for counts in count_tables
    ]


def _clipped_exp_inplace(logits: np.ndarray) -> np.ndarray:
    """Clip and exponentiate logits in place. Checking the range first is faster than always clipping."""
    if max(logits.max(), -logits.min()) > _MAX_LOGIT:
        logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits)
    return np.exp(logits, out=logits)


def _iter_first_and_repeat_indices(
    tokens: np.ndarray,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the ``used``, ``firsts``, ``repeats`` and ``repeated`` fields of ``_StepIndices`` for each row of tokens."""
    size = tokens.shape[1]
    bits = tokens.shape[1].bit_length()
    keys = tokens << bits | np.arange(size)
    sorted_keys = np.sort(keys.astype(np.min_scalar_type(keys.max())))
    ids = (sorted_keys >> bits).astype(np.intp)
    positions = (sorted_keys & (1 << bits) - 1).astype(np.intp)
    is_first = np.ones(tokens.shape, bool)
    repeat_counts = np.arange(1, size)
    np.not_equal(ids[:, 1:], ids[:, :-1], out=is_first[:, 1:])
    for row_ids, row_positions, is_new, is_repeat in zip(
        ids, positions, is_first, ~is_first
    ):
        firsts = is_new.nonzero()[0]
        repeats = is_repeat.nonzero()[0]
        yield row_ids[firsts], row_positions[firsts], row_positions[
            repeats
        ], repeats - repeat_counts[: len(repeats)]


def _allocate_flat_buffer(weights: Weights, n_rows: int) -> np.ndarray:
    """Allocate a flat buffer for the dense (non-embedding) weights, followed by ``n_rows`` embedding rows."""
    embeddings = weights["embeddings"]
    n_dense = sum(values.size for values in weights.values()) - embeddings.size
    return _aligned_zeros((n_dense + n_rows * embeddings.shape[1],), embeddings.dtype)


def _get_buffer_views(
    buffer: np.ndarray, weights: Weights
) -> tuple[Weights, np.ndarray]:
    """Return views of the dense weights and the embedding rows in a buffer from ``_allocate_flat_buffer``."""
    dense = {name: values for name, values in weights.items() if name != "embeddings"}
    *parts, rows = np.split(
        buffer, np.cumsum([values.size for values in dense.values()])
    )
    views = {
        name: part.reshape(values.shape)
        for (name, values), part in zip(dense.items(), parts)
    }
    return views, rows.reshape(-1, weights["embeddings"].shape[1])


def _take_into(table: np.ndarray, indices: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Gather rows into ``out``. Uses ``mode="clip"`` because the default mode writes to a temporary copy first."""
    return table.take(indices, axis=0, out=out, mode="clip")


def _aligned_zeros(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate a zeroed array aligned to a cache line, so that SIMD loads do not span two lines.

    The array uses NumPy's built-in dtype instance, because ``np.add.at`` takes a much slower path with an unpickled one.
    """
    raw = np.zeros(math.prod(shape) * dtype.itemsize + _CACHE_LINE_BYTES, np.uint8)
    return np.ndarray(shape, dtype.type, raw, -raw.ctypes.data % _CACHE_LINE_BYTES)


def _aligned_copy(values: np.ndarray) -> np.ndarray:
    copy = _aligned_zeros(values.shape, values.dtype)
    copy[:] = values
    return copy


def _as_opaque_rows(matrix: np.ndarray) -> np.ndarray:
    """View each row as a single void-dtype element, which NumPy copies faster than a row of numbers."""
    return matrix.view(f"V{matrix.shape[1] * matrix.itemsize}")
