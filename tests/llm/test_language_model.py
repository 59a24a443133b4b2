import math
import pickle
import tracemalloc
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from corate.llm import language_model, queries, word_baseline
from corate.llm.kernels.attention import (
    AttentionModel,
    Scorer,
    ModelShape,
    Vocabulary,
    _Network,
)
from corate.sources.tables import create_small_df
from tests.llm.made_up import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import rows

TINY_SHAPE = ModelShape(width=6, context=5, overlap=2, side=3)


def reference_baseline(
    texts: dict[int, str | None], examples: list[str | None]
) -> list[tuple]:
    def tokenize(text: str | None) -> list:
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for text in examples for token in tokenize(text))
    result, total = [], counts.total()
    for doc_id, text in sorted(texts.items()):
        token_counts = [counts[token] for token in tokenize(text)]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        result.append(
            (
                doc_id,
                len(token_counts),
                sum(map(bool, token_counts)),
                total,
                pytest.approx(score, abs=1e-7),
            )
        )
    return result


def create_random_model() -> AttentionModel:
    rng = np.random.default_rng(1)
    model = AttentionModel(
        TINY_SHAPE, Vocabulary.from_counts(np.arange(12), TINY_SHAPE.side)
    )
    model.weights = {
        name: rng.normal(0, 0.5, values.shape) for name, values in model.weights.items()
    }
    return model


def log_probabilities(model: AttentionModel, ids: list[int]) -> np.ndarray:
    return Scorer(model).log_probabilities(np.array(ids), np.array([0, len(ids)]))


def test_sample_baseline_matches_reference_and_model_generalises(
    spark, sample_dir, sample_texts
):
    actual = rows(queries.language_model_scores(spark, sample_dir))
    held_out_ids = {
        doc_id for doc_id in sample_texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    examples = [
        text for doc_id, text in sample_texts.items() if doc_id not in held_out_ids
    ]
    assert {row[0] for row in actual if row[1]} == held_out_ids
    assert [(row[0], *row[2:6]) for row in actual] == reference_baseline(
        sample_texts, examples
    )
    # Subword frequencies alone give a perplexity above 300.
    assert np.median([row[-1] for row in actual if row[1]]) < 150


@pytest.mark.parametrize("max_words", [0, 20, 10**6])
def test_baseline_is_exact_regardless_of_broadcast_limit(spark, monkeypatch, max_words):
    monkeypatch.setattr(word_baseline, "MAX_BROADCAST_WORDS", max_words)
    examples = [
        generate_text(50, n, vocabulary=2**n) for n in range(12)
    ] + EDGE_CASE_TEXTS[:5] * 2
    texts = dict(
        enumerate(EDGE_CASE_TEXTS + [generate_text(200, 20, vocabulary=500).upper()])
    )
    docs = create_documents_df(spark, [*texts.items(), (3, "a"), (None, "no id")])
    result_df = word_baseline.word_frequency_scores(
        docs, create_documents_df(spark, enumerate(examples))
    )
    assert rows(result_df) == reference_baseline(texts, examples)


def test_shard_averaged_model_learns_word_order_and_scores_edge_case_rows(
    spark, monkeypatch, word_tokenizer
):
    monkeypatch.setattr(language_model, "_FAN_IN", 2)
    examples = create_documents_df(
        spark, [(n, "one two three four five " * (200 + n)) for n in range(40)]
    )
    config = language_model.TrainingConfig(
        share=2, passes=2, shard_tokens=15_000, rate=0.05
    )
    model = language_model.train(
        language_model.tokenize(examples, word_tokenizer), training=config
    )
    ordered = "one two three four five " * 4
    shuffled = "two one five four three " * 4
    docs = create_documents_df(
        spark,
        [*enumerate(EDGE_CASE_TEXTS), (20, ordered), (20, ordered), (None, shuffled)],
    )
    actual = rows(
        language_model.score(language_model.tokenize(docs, word_tokenizer), model)
    )
    assert all(-math.inf < row[2] < 0 for row in actual) and [
        row[1] for row in actual[:3]
    ] == [1, 1, 1]
    assert actual[-3] == actual[-2] and actual[-2][2] > actual[-1][2] + 20


def test_training_uses_every_example_when_shards_outnumber_passes(spark):
    rng = np.random.default_rng(3)
    # Each text has two subwords unique to it, so their embeddings change only if training uses that text.
    texts = [
        (n, (2 * n + rng.integers(2, size=600)).astype(np.uint8).tobytes())
        for n in range(24)
    ]
    examples = language_model.Tokenized(
        create_small_df(spark, texts, "doc_id bigint, ids binary"), n_ids=60
    )
    model = language_model.train(
        examples, TINY_SHAPE, language_model.TrainingConfig(shard_tokens=1000)
    )
    is_updated = (
        model.weights["embeddings"]
        != AttentionModel(TINY_SHAPE, model.vocabulary).weights["embeddings"]
    )
    assert np.flatnonzero(is_updated[:-1].any(axis=1)).tolist() == list(range(48))


def test_zero_learning_rate_gives_bigram_priors_from_all_examples(
    spark, word_tokenizer
):
    examples = language_model.tokenize(
        create_documents_df(
            spark, enumerate([*EDGE_CASE_TEXTS, *[generate_text(300, 1)] * 2])
        ),
        word_tokenizer,
    )
    model = language_model.train(
        examples, TINY_SHAPE, language_model.TrainingConfig(passes=1, rate=0)
    )
    cells = model.vocabulary.cells
    n_cells = TINY_SHAPE.side**2
    bigram_counts = np.zeros((n_cells, n_cells))
    for _, ids in examples.frame.collect():
        for prev_id, next_id in pairwise([-1, *np.frombuffer(ids, examples.dtype), -1]):
            bigram_counts[cells[prev_id], cells[next_id]] += 1
    smoothed = (
        bigram_counts
        + 50 * model.vocabulary.cell_counts / model.vocabulary.cell_counts.sum()
    )
    probs = smoothed / smoothed.sum(axis=1, keepdims=True)
    token_ids = [5, 320, 77, 320, 9000]
    expected = (
        np.log(probs[cells[[-1, *token_ids]], cells[[*token_ids, -1]]])
        + model.vocabulary.log_shares[[*token_ids, -1]]
    )
    assert log_probabilities(model, token_ids) == pytest.approx(expected, abs=1e-4)


def test_empty_tables(spark, word_tokenizer):
    empty_docs, docs = create_documents_df(spark, []), create_documents_df(
        spark, [(1, "a b")]
    )
    assert rows(word_baseline.word_frequency_scores(docs, empty_docs)) == [
        (1, 3, 0, 0, 0.0)
    ]
    assert word_baseline.word_frequency_scores(empty_docs, docs).isEmpty()
    empty_docs, docs = (
        language_model.tokenize(df, word_tokenizer) for df in (empty_docs, docs)
    )
    uniform_model = language_model.train(empty_docs)
    assert rows(language_model.score(docs, uniform_model), "perplexity") == [
        (pytest.approx(docs.n_ids + 1, rel=1e-4),)
    ]
    assert language_model.score(empty_docs, uniform_model).isEmpty()


def test_probabilities_sum_to_one_and_ignore_future_tokens():
    model = create_random_model()
    ids = [3, 1, 4, 1, 5, 9, 2, 6]
    sequence_log_probs = log_probabilities(model, ids)
    assert len(sequence_log_probs) == len(ids) + 1
    for position in range(len(ids)):
        next_log_probs = [
            log_probabilities(model, [*ids[:position], token])[position]
            for token in range(12)
        ]
        assert np.exp(next_log_probs).sum() == pytest.approx(1, abs=1e-5)
        assert next_log_probs[ids[position]] == pytest.approx(
            sequence_log_probs[position], abs=1e-5
        )
    batch_log_probs = Scorer(model).log_probabilities(
        np.array([7, 7, *ids]), np.array([0, 2, 2, 10])
    )
    assert batch_log_probs[4:] == pytest.approx(sequence_log_probs, abs=1e-5)


def test_first_token_in_window_attends_only_to_overlap():
    model = create_random_model()
    baseline, inside_overlap, outside_overlap = (
        log_probabilities(model, [0, 0, *pair, 0, 0, 0])[6]
        for pair in [(0, 0), (0, 1), (1, 0)]
    )
    assert baseline == outside_overlap != inside_overlap


def test_softmax_is_stable_for_logits_that_would_overflow_float32():
    model = create_random_model()
    model.weights |= {
        "rows": 300 * model.weights["rows"],
        "queries": 100 * model.weights["queries"],
    }
    next_log_probs = [
        log_probabilities(model, [3, 1, 4, token])[3] for token in range(12)
    ]
    assert np.isfinite(next_log_probs).all() and min(next_log_probs) < -90
    assert np.exp(next_log_probs).sum() == pytest.approx(1, abs=1e-4)


def test_gradients_match_finite_differences():
    model = create_random_model()
    ids = [3, 1, 4, 1, 5, 9, 2]
    rng = np.random.default_rng(2)
    for name, (indices, gradient) in model.gradients(
        *model.windows(np.array(ids), np.array([0, len(ids)]))
    ).items():
        direction = rng.normal(size=model.weights[name].shape)
        initial_weights = model.weights[name]
        losses = []
        for step in 1e-3, -1e-3, 0:
            model.weights[name] = initial_weights + step * direction
            losses.append(-log_probabilities(model, ids).mean(dtype=float))
        assert (losses[0] - losses[1]) / 2e-3 == pytest.approx(
            (gradient * direction[indices]).sum(), abs=1e-3
        ), name


def test_training_matches_reference_adam():
    trained = create_random_model()
    reference = create_random_model()
    ids = np.random.default_rng(4).integers(11, size=2000)
    offsets = np.array([0, 0, 700, 2000])
    trained.train(ids, offsets, rate=0.02, seed=5)
    windows, mask = reference.windows(ids, offsets)
    batches = np.array_split(
        np.random.default_rng(5).permutation(len(windows)), math.ceil(len(windows) / 32)
    )
    moments = {
        name: np.zeros((2, *values.shape)) for name, values in reference.weights.items()
    }
    for step, batch in enumerate(batches, 1):
        step_size = (
            0.02
            * (1 - 0.9 * (step - 1) / len(batches))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, (indices, gradient) in reference.gradients(
            windows[batch], mask[batch]
        ).items():
            exp_avg, exp_avg_sq = moments[name]
            exp_avg[indices], exp_avg_sq[indices] = (
                0.9 * exp_avg[indices] + 0.1 * gradient,
                0.99 * exp_avg_sq[indices] + 0.01 * gradient**2,
            )
            reference.weights[name][indices] -= (
                step_size * exp_avg[indices] / (np.sqrt(exp_avg_sq[indices]) + 1e-6)
            )
    for name, values in reference.weights.items():
        assert trained.weights[name] == pytest.approx(values, abs=1e-9), name


def test_training_step_does_not_allocate_layer_buffers():
    model = AttentionModel(
        ModelShape(), Vocabulary.from_counts(np.arange(2000), ModelShape().side)
    )
    [batch] = model._prepared(
        *model.windows(np.arange(767), np.array([0, 767])), [np.arange(32)]
    )
    network = _Network(model, 32)
    tracemalloc.start()
    try:
        network.gradients(batch)
        assert tracemalloc.get_traced_memory()[1] < 400_000
    finally:
        tracemalloc.stop()


def test_training_with_pruned_vocabulary_matches_full_model():
    full_model = create_random_model()
    ids = np.random.default_rng(6).choice([1, 4, 5, 9], 500)
    offsets = np.array([0, 200, 500])
    pruned_model, remapped_ids, has_token = full_model.narrowed(ids)
    full_model.train(ids, offsets, rate=0.02, seed=5)
    pruned_model.train(remapped_ids, offsets, rate=0.02, seed=5)
    assert np.flatnonzero(has_token).tolist() == [1, 4, 5, 9, 11]
    for name, values in (
        full_model.weights | {"embeddings": full_model.weights["embeddings"][has_token]}
    ).items():
        assert pruned_model.weights[name] == pytest.approx(values, abs=1e-12), name


def test_scoring_step_does_not_allocate_layer_buffers():
    scorer = Scorer(
        AttentionModel(
            ModelShape(), Vocabulary.from_counts(np.arange(2000), ModelShape().side)
        )
    )
    batch = np.arange(959), np.array([0, 959])
    scorer.log_probabilities(*batch)
    tracemalloc.start()
    try:
        scorer.log_probabilities(*batch)
        assert tracemalloc.get_traced_memory()[1] < 300_000
    finally:
        tracemalloc.stop()


def test_unpickled_weights_keep_training_on_numpy_fast_paths():
    model = create_random_model()
    model.weights = pickle.loads(pickle.dumps(model.weights))
    _, gradient = model.gradients(*model.windows(np.arange(10), np.array([0, 10])))[
        "embeddings"
    ]
    assert gradient.dtype is np.dtype(np.float64)
