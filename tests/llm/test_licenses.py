import random
import re
from unittest.mock import Mock

import pytest

from corate.llm import licenses, queries
from tests.llm.made_up import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import get_query_plan, rows


def tokens(text: str | None) -> list[str]:
    return re.findall(
        "[0-9a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode()
    )


def find_license_mentions(text: str | None) -> list[tuple]:
    words = tokens(text)
    phrases = [(label, phrase.split()) for label, phrase in licenses.PHRASES]
    positions = range(len(words))
    return [
        (start, label)
        for start in positions
        for label, phrase in phrases
        if words[start : start + len(phrase)] == phrase
    ]


def test_sample_matches_reference_search(
    spark, sample_dir, sample_texts, capsys, monkeypatch
):
    monkeypatch.setattr(
        licenses, "materialize", materialize_spy := Mock(wraps=licenses.materialize)
    )
    findings_df = queries.license_findings(spark, sample_dir)
    [intermediate_df] = [call.args[0] for call in materialize_spy.call_args_list]
    assert not re.search(
        "Python|Arrow",
        get_query_plan(intermediate_df, capsys) + get_query_plan(findings_df, capsys),
    )
    assert "documents.parquet" not in get_query_plan(findings_df, capsys)
    actual = rows(findings_df)
    assert len(actual) == len(sample_texts) and any(row[2] for row in actual)
    for doc_id, *stats, base_labels, labels, score in actual:
        text = sample_texts[doc_id]
        starts = [start for start, _ in find_license_mentions(text)]
        assert stats == [
            len(tokens(text)),
            len(starts),
            min(starts, default=None),
            max(starts, default=None),
        ]
        assert base_labels == ",".join(
            sorted({label for _, label in find_license_mentions(text)})
        )
        assert base_labels in labels and ("gpl-3" in labels) == (
            "GNU General Public License, version 3" in text
        )
        assert score >= 0.85 if labels else score == 0


@pytest.mark.parametrize("percent", [40, 75, 100])
def test_candidate_filters_keep_all_matching_blocks(spark, percent):
    rng = random.Random(5)
    templates = [
        (f"label{n}", generate_text(rng.randint(1, 10), n, vocabulary=40))
        for n in range(12)
    ]
    texts = [
        generate_text(rng.randrange(90), 100 + n, vocabulary=rng.choice([20, 40, 80]))
        for n in range(60)
    ] + EDGE_CASE_TEXTS
    stride = max(len(text.split()) for _, text in templates)
    expected = []
    for doc_id, words in enumerate(map(tokens, texts)):
        for start in range(0, max(len(words) - stride, 1), stride):
            for template_id, (label, template) in enumerate(templates):
                template_words = set(template.split())
                n_shared = len(template_words & set(words[start : start + 2 * stride]))
                if 100 * n_shared >= percent * len(template_words):
                    expected.append(
                        (
                            doc_id,
                            start,
                            template_id,
                            label,
                            n_shared / len(template_words),
                        )
                    )
    assert (
        rows(
            licenses.find_matching_blocks(
                create_documents_df(spark, enumerate(texts)), templates, percent
            )
        )
        == expected
    )


def test_handles_reworded_and_wrapped_notices_and_edge_case_rows(spark):
    reworded = "# Permission is hereby given, free of charge, to any\n# person obtaining a copy of this software"
    quoted = "CC-BY-NC, é under the\nMIT license; cc by nc. Not under the mit licenseé"
    input_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, f"{generate_text(5000, 1)} {reworded}"),
        (21, quoted),
        (21, quoted),
        (None, quoted),
    ]
    expected = [
        (doc_id, len(tokens(text)), find_license_mentions(text), [], 0.0)
        for doc_id, text in input_rows
    ]
    expected[-4] = (*expected[-4][:3], ["mit"], 14 / 15)
    expected[-3:] = [(*row[:3], ["cc-by-nc", "mit"], 1.0) for row in expected[-3:]]
    assert (
        rows(licenses.scan_licenses(create_documents_df(spark, input_rows))) == expected
    )


def test_empty_table_returns_no_rows(spark):
    assert licenses.scan_licenses(create_documents_df(spark, [])).isEmpty()


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="templates need words"):
        licenses.find_matching_blocks(
            create_documents_df(spark, []), [("nothing", "...")]
        )
