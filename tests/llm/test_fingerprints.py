import re

import pytest
import xxhash
from pyspark.sql import functions as F

from corate.llm import fingerprints
from tests.llm.made_up import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import get_query_plan, rows


def brute_force_fingerprints(
    text: str | None, ngram_size: int, window_size: int
) -> list[tuple]:
    """Compute reference winnowing fingerprints using an incrementally updated rolling hash."""

    def rotate_left(value: int, bits: int) -> int:
        return (value << bits | value >> 64 - bits) % 2**64

    words = re.findall(fingerprints.WORD_PATTERN, (text or "").lower(), re.ASCII)
    word_hashes = [xxhash.xxh64_intdigest(word.encode(), seed=42) for word in words]
    rolling_hash = 0
    ngram_hashes = []
    for pos, word_hash in enumerate(word_hashes):
        rolling_hash = (
            rotate_left(rolling_hash, 1)
            ^ (
                rotate_left(word_hashes[pos - ngram_size], ngram_size)
                if pos >= ngram_size
                else 0
            )
            ^ word_hash
        )
        if pos + 1 >= min(ngram_size, len(word_hashes)):
            ngram_hashes.append(rolling_hash - 2**64 * (rolling_hash >> 63))
    windows = [
        range(pos, min(pos + window_size, len(ngram_hashes)))
        for pos in range(max(len(ngram_hashes) - window_size + 1, 1))
    ]
    selected_positions = {
        min(window, key=lambda pos: (ngram_hashes[pos], -pos))
        for window in windows
        if window
    }
    return [(ngram_hashes[pos], pos) for pos in sorted(selected_positions)]


@pytest.mark.parametrize("gram, window", [(4, 8), (1, 1), (7, 5)])
def test_fingerprints_match_brute_force(spark, capsys, gram, window):
    texts = (
        EDGE_CASE_TEXTS
        + [generate_text(n, n) for n in range(16)]
        + [generate_text(300, 1, vocabulary=2), generate_text(20_000, 2)]
    )
    input_rows = [
        *enumerate(texts),
        (99, "Two  Words"),
        (99, "two words"),
        (None, "no id"),
    ]
    result_df = fingerprints.fingerprint_documents(
        create_documents_df(spark, input_rows), gram, window
    )
    assert rows(result_df) == [
        (doc_id, brute_force_fingerprints(text, gram, window))
        for doc_id, text in input_rows
    ]
    assert not re.search("Python|Arrow", get_query_plan(result_df, capsys))


def test_shared_eleven_word_passage_always_contains_a_common_fingerprint(spark):
    texts = [
        f"{generate_text(n, 1000 + n)} {generate_text(11, n // 2)} {generate_text(20, 2000 + n)}"
        for n in range(100)
    ]
    actual = rows(
        fingerprints.fingerprint_documents(create_documents_df(spark, enumerate(texts)))
    )
    passage_fingerprints = [
        {(value, pos - n) for value, pos in doc_fingerprints if n <= pos <= n + 7}
        for n, doc_fingerprints in actual
    ]
    assert all(
        left & right
        for left, right in zip(passage_fingerprints[::2], passage_fingerprints[1::2])
    )


def test_jaccard_similarity_reflects_text_overlap(spark):
    pairs = [
        ("", None),
        ("a b", "A\nb"),
        ("a", ""),
        (generate_text(900, 1), f"{generate_text(600, 1)} {generate_text(300, 2)}"),
    ]
    columns = [
        fingerprints.jaccard_similarity(
            *(fingerprints.winnow(F.lit(text)) for text in pair)
        )
        for pair in pairs
    ]
    assert list(spark.range(1).select(*columns).first()) == [
        1,
        1,
        0,
        pytest.approx(0.5, abs=0.06),
    ]


def test_empty_input_returns_no_rows(spark):
    assert fingerprints.fingerprint_documents(create_documents_df(spark, [])).isEmpty()
