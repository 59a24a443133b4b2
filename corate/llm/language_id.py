"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily parsed into phrases, each the longest match in a language's reference text plus one byte. The
reference's suffix automaton finds these matches with one transition per byte. A phrase costs the bits needed to encode
a reference position and a byte, so the cost per byte is a cross-entropy estimate that is comparable across references
of any size. The language with the lowest cost is predicted. The text is marked ``explained`` if that cost is closer to
the cost of the language's own texts than to the cost of noise.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corate.llm import corpus
from corate.llm.kernels import ragged
from corate.llm.kernels.automaton import SuffixAutomaton
from corate.plans.ranking import top_k

UNDETERMINED = "und"
# Limits the broadcast size: an automaton has at most three 8-byte transitions per reference byte.
MAX_REFERENCE_BYTES = 32 << 20
# Texts are split into lanes of this size for vectorized parsing. Lane boundaries end phrases equally in all languages.
LANE_BYTES = 256
# Softmax temperature for converting costs to probabilities, since raw phrase counts give overconfident scores.
_TEMPERATURE = 12
_PADDING, _UNKNOWN, _N_SPECIAL = 0, 1, 2
_PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double, bytes_per_phrase double, explained boolean"


class LanguageModel:
    """Language classifier backed by the broadcast suffix automata built by ``learn_languages``."""

    def __init__(self, references: DataFrame, n_docs: dict[str, int]):
        rows = sorted(references.collect())
        self.languages = [row.lang for row in rows]
        automata = [row.asDict() | {"n_docs": n_docs[row.lang]} for row in rows]
        self._automata = references.sparkSession.sparkContext.broadcast(automata)

    def predict(self, text: Column) -> Column:
        """Return a struct of ``lang_pred``, ``score`` (0 to 1), ``bits_per_byte``, ``bytes_per_phrase``, ``explained``.

        ``explained`` is true if the phrase count is at most the language's rejection threshold scaled to the text's
        length, plus the square root of that limit to allow for sampling noise in short texts.

        Texts are never truncated. If a text is null or has no letters, or the model has no languages, the result is
        ``und`` with a score of 0 and null metrics. Ties are broken by training frequency, then by language order.
        """
        automata_broadcast = self._automata

        @F.arrow_udf(_PREDICTION_SCHEMA)
        def cross_parse(texts: pa.Array) -> pa.Array:
            batches = ragged.split_batches_by_bytes(
                [pa.record_batch({"text": texts})], "text", ragged.LONG_SLICE_BYTES
            )
            return pa.concat_arrays(
                [_predict(batch["text"], automata_broadcast.value) for batch in batches]
            )

        return cross_parse(F.coalesce(text.cast("string"), F.lit("")))


def learn_languages(
    labeled_df: DataFrame, docs_per_language: int = 160, reference_bytes: int = 1 << 17
) -> LanguageModel:
    """Build a suffix automaton for each ``lang`` from a bounded sample of its rows.

    Up to ``docs_per_language`` distinct texts are sampled by hash, concatenated shortest first, and truncated to
    ``reference_bytes``. Rows with a null language or no letters are ignored, and empty input produces a model with no
    languages. Raises ``ValueError`` if the references could exceed ``MAX_REFERENCE_BYTES`` in total.
    """
    labeled_df = labeled_df.select(
        "doc_id", corpus.text_or_empty().alias("text"), F.col("lang").cast("string")
    )
    labeled_df = labeled_df.where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    max_languages = MAX_REFERENCE_BYTES // reference_bytes
    n_docs = dict(
        labeled_df.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(max_languages + 1)
        .collect()
    )
    if len(n_docs) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages need a smaller reference_bytes"
        )
    doc_count_map = F.create_map(
        *[F.lit(value) for entry in n_docs.items() for value in entry]
    ).cast("map<string,bigint>")
    candidates_df = labeled_df.where(
        F.pmod(F.xxhash64("doc_id", "text"), doc_count_map[F.col("lang")])
        < 4 * docs_per_language
    )
    sample_df = top_k(
        candidates_df.select("lang", "text").distinct(),
        ["lang"],
        [F.xxhash64("text")],
        docs_per_language,
        "rank",
    )
    schema = "lang string, n_bytes bigint, n_states bigint, symbols binary, cells binary, targets binary, level double"

    def build_reference(texts: pa.Table) -> pa.Table:
        return _build_language_reference(texts, reference_bytes)

    return LanguageModel(
        sample_df.groupBy("lang").applyInArrow(build_reference, schema), n_docs
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and the ``LanguageModel.predict`` fields for every row, including null and duplicate IDs."""
    return docs.select("doc_id", model.predict(F.col("text")).alias("guess")).select(
        "doc_id", "guess.*"
    )


def keep_known_languages(
    docs: DataFrame,
    model: LanguageModel,
    allowed_languages: list[str] | None = None,
    min_bytes_per_phrase: float = 2.0,
) -> DataFrame:
    """Filter to rows in ``allowed_languages`` (default: all of the model's languages), preserving all columns.

    Texts with no letters are dropped, as are texts that fail the predicted language's rejection threshold, such as
    gibberish or an unknown language or script. A language trained on a single text has no effective threshold, so only
    ``min_bytes_per_phrase`` applies. A model with no languages drops only the texts with no letters.
    """
    if not model.languages:
        return docs.where(corpus.text_or_empty().rlike(r"\p{L}"))
    prediction = model.predict(F.col("text"))
    languages = model.languages if allowed_languages is None else allowed_languages
    is_known = prediction["explained"] & (
        prediction["bytes_per_phrase"] >= min_bytes_per_phrase
    )
    return docs.where(prediction["lang_pred"].isin(languages) & is_known)


def _normalize_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase UTF-8 bytes and offsets, collapsing each run of non-letter ASCII characters to one space."""
    data, offsets = ragged.unpack(pc.utf8_lower(texts))
    is_letter = (data >= 0x80) | (data - np.uint8(ord("a")) < 26)
    keep_mask = is_letter.copy()
    keep_mask[1:] |= is_letter[:-1]
    text_starts = offsets[:-1][np.diff(offsets) > 0]
    keep_mask[text_starts] = is_letter[text_starts]
    normalized = np.where(is_letter, data, np.uint8(ord(" ")))
    return normalized[keep_mask], offsets - np.searchsorted(
        np.flatnonzero(~keep_mask), offsets
    )


def _build_language_reference(sample: pa.Table, reference_bytes: int) -> pa.Table:
    """Build a single-row table with one language's automaton and rejection threshold."""
    data, offsets = _normalize_letters(sample["text"].combine_chunks())
    texts = sorted(
        (text.tobytes() for text in np.split(data, offsets[1:-1])),
        key=lambda text: (len(text), text),
    )
    fields = _build_automaton(texts, reference_bytes) | {
        "level": _compute_rejection_threshold(texts, reference_bytes)
    }
    return pa.Table.from_pylist([{"lang": sample["lang"][0].as_py()} | fields])


def _compute_rejection_threshold(texts: list[bytes], reference_bytes: int) -> float:
    """Return the midpoint between the phrases-per-byte rates of held-out texts and byte-shuffled copies of them.

    Every fourth text is held out and parsed against a reference built from the rest. Medians make the threshold robust
    to junk and duplicates. With only one text there is no holdout set, so the returned threshold rejects nothing.
    """
    holdout = [np.frombuffer(text, np.uint8) for text in texts[1::4]]
    if not holdout:
        return 1.0
    automaton = _build_automaton(
        [text for i, text in enumerate(texts) if i % 4 != 1], reference_bytes
    )
    rng = np.random.default_rng(0)
    lengths = np.array([len(text) for text in holdout])
    rates = []
    for eval_texts in holdout, [rng.permutation(text) for text in holdout]:
        counts = _count_phrases(
            np.concatenate(eval_texts), ragged.lengths_to_offsets(lengths), [automaton]
        )
        rates.append(np.median(counts / lengths))
    return float(np.mean(rates))


def _build_automaton(texts: list[bytes], reference_bytes: int) -> dict:
    """Build the suffix automaton of the concatenated texts, serialized as a sparse state-by-symbol transition table."""
    reference = b" ".join(text.rstrip() for text in texts)[:reference_bytes]
    alphabet = sorted(set(reference))
    symbols = np.full(256, _UNKNOWN, np.uint8)
    symbols[0], symbols[alphabet] = _PADDING, np.arange(len(alphabet)) + _N_SPECIAL
    automaton = SuffixAutomaton()
    automaton.add(reference.translate(symbols.tobytes()))
    n_symbols = len(alphabet) + _N_SPECIAL
    transitions = [
        (state * n_symbols + symbol, target * n_symbols)
        for state, row in enumerate(automaton.moves)
        for symbol, target in row.items()
    ]
    cells, targets = np.array(transitions, np.int32).T
    arrays = {
        "symbols": symbols.tobytes(),
        "cells": cells.tobytes(),
        "targets": targets.tobytes(),
    }
    sizes = {"n_bytes": len(reference), "n_states": len(automaton.moves)}
    return sizes | arrays


def _count_mismatches(lanes: np.ndarray, automaton: dict) -> np.ndarray:
    """Count how often each lane (a column of bytes) has no valid transition and resets to the root state."""
    symbols = np.frombuffer(automaton["symbols"], np.uint8)
    n_symbols = int(symbols.max()) + 1
    transitions = np.zeros(automaton["n_states"] * n_symbols, np.int32)
    transitions[np.frombuffer(automaton["cells"], np.int32)] = np.frombuffer(
        automaton["targets"], np.int32
    )
    transitions[_PADDING::n_symbols] = n_symbols
    states, counts = np.zeros((2, lanes.shape[1]), np.int32)
    for input_bytes in lanes:
        states = transitions.take(states + symbols.take(input_bytes))
        counts += states == 0
    return counts


def _count_phrases(
    data: np.ndarray, offsets: np.ndarray, automata: list[dict]
) -> np.ndarray:
    """Count the phrases in each text, with one row per automaton. The trailing partial phrase counts as 0.5."""
    lane_offsets = ragged.lengths_to_offsets(-(-np.diff(offsets) // LANE_BYTES))
    padded = np.zeros(lane_offsets[-1] * LANE_BYTES, np.uint8)
    for padded_start, start, stop in zip(
        lane_offsets * LANE_BYTES, offsets, offsets[1:]
    ):
        padded[padded_start : padded_start + stop - start] = data[start:stop]
    lanes = np.ascontiguousarray(padded.reshape(-1, LANE_BYTES).T)
    return np.array(
        [
            ragged.list_sums(_count_mismatches(lanes, automaton), lane_offsets) + 0.5
            for automaton in automata
        ]
    )


def _predict(texts: pa.Array, automata: list[dict]) -> pa.StructArray:
    data, offsets = _normalize_letters(texts)
    n_bytes = np.diff(offsets)
    best_idx, (scores, n_bits, n_phrases, max_phrases) = np.zeros(
        len(texts), int
    ), np.ones((4, len(texts)))
    if automata:
        counts = _count_phrases(data, offsets, automata)
        costs = counts * (
            np.log2([[automaton["n_bytes"]] for automaton in automata]) + 8
        )
        logits = (
            np.log2([[automaton["n_docs"]] for automaton in automata]) - costs
        ) / _TEMPERATURE
        best_idx = logits.argmax(axis=0)
        text_idx = np.arange(len(texts))
        scores = 1 / np.exp2(logits - logits[best_idx, text_idx]).sum(axis=0)
        n_bits = costs[best_idx, text_idx]
        n_phrases = counts[best_idx, text_idx]
        max_phrases = (
            np.array([automaton["level"] for automaton in automata])[best_idx] * n_bytes
        )
    is_undetermined = ~pc.match_substring_regex(texts, r"\p{L}").to_numpy(
        zero_copy_only=False
    ) | (not automata)
    labels = pa.array([automaton["lang"] for automaton in automata] + [UNDETERMINED])
    to_nullable_array = partial(pa.array, mask=is_undetermined)
    fields = {
        "lang_pred": labels.take(np.where(is_undetermined, len(automata), best_idx)),
        "score": pa.array(np.where(is_undetermined, 0.0, scores)),
        "bits_per_byte": to_nullable_array(n_bits / np.maximum(n_bytes, 1)),
        "bytes_per_phrase": to_nullable_array(n_bytes / n_phrases),
        "explained": pa.array(
            ~is_undetermined & (n_phrases <= max_phrases + np.sqrt(max_phrases))
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
