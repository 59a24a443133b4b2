import random
import zlib
from functools import cache
from itertools import accumulate, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from corate.llm import packing, queries
from corate.llm.kernels.bins import (
    best_fit_decreasing,
    search_bin_completion,
    bin_count_lower_bound,
)
from corate.llm.subwords import Encoder
from tests.llm.made_up import EDGE_CASE_TEXTS, create_documents_df
from tests.support import rows


def reference_pieces(
    texts: dict[int, str | None], tokenizer_file: str, capacity: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    pieces = []
    for doc_id, text in sorted(texts.items()):
        ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece = ids[start : start + capacity]
            pieces.append((doc_id, piece_index, start, len(piece), piece.tobytes()))
    return pieces


def count_sequences(pieces: list[tuple], capacity: int) -> int:
    """Count the packed sequences, asserting that each is contiguous and within capacity."""
    placements = sorted(
        (sequence_id, offset, length) for *_, length, _, sequence_id, offset in pieces
    )
    for _, group in groupby(placements, lambda placement: placement[0]):
        _, offsets, lengths = zip(*group)
        assert [*offsets, sum(lengths)] == [0, *accumulate(lengths)] and sum(
            lengths
        ) <= capacity
    return len({sequence_id for sequence_id, _, _ in placements})


def test_sample_is_packed_into_minimum_number_of_sequences(
    spark, sample_dir, sample_texts, word_tokenizer
):
    actual = rows(queries.packed_pieces(spark, sample_dir))
    expected = reference_pieces(sample_texts, word_tokenizer, 2048)
    assert [row[:5] for row in actual] == [
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    ]
    assert count_sequences(actual, 2048) == bin_count_lower_bound(
        [piece[3] for piece in expected], 2048
    )


def test_edge_case_rows_round_trip_with_multiple_pools(spark, word_tokenizer):
    texts = dict(
        enumerate(EDGE_CASE_TEXTS + ["a " * n for n in [*range(40), 63, 64, 65] * 2])
    )
    docs = create_documents_df(
        spark, [*texts.items(), (3, "a"), (3, ""), (None, "no id")]
    )
    pieces_df = packing.pack_documents(
        docs, word_tokenizer, capacity=64, pool_pieces=200
    )
    actual = rows(pieces_df)
    assert [row[:5] for row in actual] == reference_pieces(texts, word_tokenizer, 64)
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(pieces_df).collect()
    }
    assert len(sequences) == count_sequences(actual, 64)
    for doc_id, _, _, length, ids, sequence_id, offset in actual:
        assert sequences[sequence_id].ids[4 * offset : 4 * (offset + length)] == ids
        assert doc_id in sequences[sequence_id].doc_ids


def test_empty_table_returns_no_rows(spark, word_tokenizer):
    assert packing.pack_documents(
        create_documents_df(spark, []), word_tokenizer
    ).isEmpty()


def solve_optimal_packing(lengths: list[int], capacity: int) -> int:
    """Return the minimum bin count by dynamic programming, minimising (bin count, last bin load) per subset."""
    best = [(1, 0)]
    for subset in range(1, 1 << len(lengths)):
        transitions = [
            (*best[subset ^ 1 << i], length)
            for i, length in enumerate(lengths)
            if subset >> i & 1
        ]
        best.append(
            min(
                (n, load + size) if load + size <= capacity else (n + 1, size)
                for n, load, size in transitions
            )
        )
    return best[-1][0]


def test_bin_completion_finds_optimum_when_best_fit_does_not():
    rng, n_improved = random.Random(6), 0
    for _ in range(600):
        low, high = rng.choice([(1, 60), (10, 30), (14, 28)])
        lengths = [rng.randint(low, high) for _ in range(rng.randint(1, 10))]
        bins = search_bin_completion(lengths, 60, 10**6)
        assert sorted(sum(bins, ())) == sorted(lengths) and max(map(sum, bins)) <= 60
        assert (
            bin_count_lower_bound(lengths, 60)
            <= len(bins)
            == solve_optimal_packing(lengths, 60)
        )
        n_improved += len(bins) < len(best_fit_decreasing(lengths, 60))
    assert n_improved >= 5


def test_bin_completion_returns_best_known_solution_at_step_limit():
    lengths = random.Random(7).choices(range(300, 900), k=1000)
    assert search_bin_completion(lengths, 2048, 10) == best_fit_decreasing(
        lengths, 2048
    )
    assert len(search_bin_completion(lengths, 2048, 3000)) < 0.99 * len(
        best_fit_decreasing(lengths, 2048)
    )


@cache
def encoder_of(path: str) -> Encoder:
    return Encoder(Path(path).read_text())


TEXT_FRAGMENTS = [*" \t\n\x0b\x1c\x85 .,!'sAéßµÿΣİJ\u030c7", "<|endoftext|>", "word"]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text(max_size=20) | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_encoding_with_word_cache_matches_tokenizer(
    word_tokenizer, byte_tokenizer, texts
):
    for path in word_tokenizer, byte_tokenizer:
        encoder = encoder_of(path)
        assert encoder.by_word == (path == word_tokenizer)
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            encoder.tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected
