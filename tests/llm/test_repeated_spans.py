import hashlib
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from corate.llm import corpus, queries, repeated_spans
from corate.llm.kernels.automaton import SuffixAutomaton
from tests.llm.made_up import EDGE_CASE_TEXTS, create_documents_df, generate_text, words
from tests.support import rows


def brute_force_span_dedup(texts: dict[int, str | None], width: int) -> list[tuple]:
    """Remove repeated spans and return ``(doc_id, n_words, n_removed, remaining_words)`` for each document."""
    seen, result = set(), []
    for doc_id in sorted(texts):
        tokens, removed = (texts[doc_id] or "").encode().split(), set()
        for start in range(len(tokens) - width + 1):
            window = tuple(tokens[start : start + width])
            if window in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        result.append(
            (
                doc_id,
                len(tokens),
                len(removed),
                [t for i, t in enumerate(tokens) if i not in removed],
            )
        )
    return result


def generate_overlapping_texts() -> dict[int, str | None]:
    rng = random.Random(3)
    source_words = words(300, 0)
    texts = (
        [generate_text(200, seed, vocabulary=2) for seed in range(5)]
        + [generate_text(7, 1) + " " + "a b c " * 30]
        + EDGE_CASE_TEXTS * 2
    )
    for seed in range(120):
        start = rng.randrange(250)
        shared_span = "\n".join(
            source_words[start : start + rng.choice([10, 19, 20, 21, 60])]
        )
        texts.append(
            " ".join(
                [
                    generate_text(rng.randrange(30), 10 + seed),
                    shared_span,
                    generate_text(25, 5) * (seed % 3 == 0),
                ]
            )
        )
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


def test_sample_matches_brute_force(spark, sample_dir, sample_texts):
    expected = [
        (*row[:3], hashlib.sha256(b" ".join(row[3])).hexdigest())
        for row in brute_force_span_dedup(sample_texts, 20)
    ]
    assert rows(queries.repeated_span_removal(spark, sample_dir)) == expected


@pytest.mark.parametrize(
    "width, settings",
    [
        (20, {"PROBE_EVERY": 10**9}),
        (20, {"PROBE_EVERY": 2}),
        (
            20,
            {
                "PROBE_EVERY": 1,
                "BROADCAST_SHARD_WORDS": 40,
                "MAX_POPULAR_ANCHORS": 5,
                "MAX_COPIES_PER_REGION": 2,
            },
        ),
        (3, {"PROBE_EVERY": 4}),
    ],
)
def test_results_are_exact_regardless_of_broadcast_settings(
    spark, monkeypatch, width, settings
):
    for name, value in settings.items():
        monkeypatch.setattr(repeated_spans, name, value)
    texts = generate_overlapping_texts()
    cleaned_df = repeated_spans.remove_repeated_spans(
        create_documents_df(spark, texts.items()), width
    )
    actual = [
        (*row[:3], row[3].encode().split()) for row in rows(cleaned_df.drop("spans"))
    ]
    assert actual == brute_force_span_dedup(texts, width)


def test_frequent_passage_is_indexed_in_broadcast_automaton(spark):
    docs = create_documents_df(
        spark,
        [
            (n, f"{generate_text(9, n)} {generate_text(40, -1)} {generate_text(9, -n)}")
            for n in range(2, 1000)
        ],
    )
    _, automata = repeated_spans._build_frequent_passage_index(
        corpus.select_texts(docs), repeated_spans._Steps(20)
    )
    assert (
        max(
            SuffixAutomaton(**fields).match(generate_text(40, -1).encode().split())[0][
                -1
            ]
            for fields in automata
        )
        == 40
    )


def test_spans_are_maximal_and_remaining_text_is_unchanged(spark):
    docs = create_documents_df(
        spark,
        [(1, "a b c d"), *[(2, "é\n a  b c\td !")] * 2, (None, "a b c"), (3, None)],
    )
    assert rows(repeated_spans.remove_repeated_spans(docs, 3)) == [
        (1, 4, 0, [], "a b c d"),
        (2, 6, 4, [(1, 5)], "é\n  !"),
        (3, 0, 0, [], ""),
    ]


def test_empty_table_returns_no_rows(spark):
    assert repeated_spans.remove_repeated_spans(
        create_documents_df(spark, [])
    ).isEmpty()


def longest_matching_suffix_length(text: str, references: list[str]) -> int:
    return max(
        n
        for n in range(len(text) + 1)
        if any(text[len(text) - n :] in reference for reference in ["", *references])
    )


@given(st.lists(st.text("abc", max_size=12), max_size=5), st.text("abcd", max_size=12))
def test_automaton_matching_statistics_agree_with_brute_force(indexed_texts, query):
    automaton = SuffixAutomaton()
    for text_id, text in enumerate(indexed_texts):
        expected = [
            longest_matching_suffix_length(
                text[: i + 1], [*indexed_texts[:text_id], text[:i]]
            )
            for i in range(len(text))
        ]
        assert automaton.add(text, text_id) == expected
    for stop, (length, source_id) in enumerate(zip(*automaton.match(query)), 1):
        assert length == longest_matching_suffix_length(query[:stop], indexed_texts)
        assert not length or source_id == min(
            n
            for n, text in enumerate(indexed_texts)
            if query[stop - length : stop] in text
        )
