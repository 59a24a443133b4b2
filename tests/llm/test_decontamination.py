"""Tests for benchmark decontamination. All benchmark questions here are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from corate.llm import corpus, decontamination, queries
from corate.llm.kernels.templates import NAME, NUMBER, UNIT, Canonicalizer
from corate.sources.tables import create_small_df
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows

QUESTION_TEMPLATE = "If {} walks {} {} to the lake and {} walks {} {} to the hill, how much further than {} does {} have to go?"
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    "Anna", 3, "miles", "Ben", 7, "miles", "Anna", "Ben"
)
SHORT_ITEM = "what is the capital of the moon"
BENCHMARK_ITEMS = [
    (1, BENCHMARK_ITEM),
    (1, BENCHMARK_ITEM),
    (5, BENCHMARK_ITEM),
    (None, SHORT_ITEM),
    (2, "too short"),
    (3, None),
    (4, ""),
    (6, "1 2 3 4 5 6 7 8 9"),
]


def create_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return with_conflicting_columns(
        create_small_df(spark, items, "item_id bigint, text string")
    )


def test_flags_exactly_the_contaminated_sample_documents(
    spark, sample_dir, sample_texts
):
    items = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    actual = dict(
        rows(queries.benchmark_leaks(spark, sample_dir), "doc_id", "contaminated")
    )
    assert any(actual.values())
    assert actual == {
        doc_id: any(item in text for item in items)
        for doc_id, text in sample_texts.items()
    }


def test_detects_template_variants_only_with_consistent_slot_values(spark):
    texts = [
        f"{generate_text(9000, 1)}\n{BENCHMARK_ITEM.upper().replace(' ', ' | ')}\n{generate_text(10, 2)}",
        "Homework: "
        + QUESTION_TEMPLATE.format(
            "Émile", "1,200.5", "km", "Zoe", "nine", "km", "Émile", "Zoe"
        ),
        QUESTION_TEMPLATE.format(
            "Carl", 4, "yards", "Dora", 4, "inches", "Emma", "Finn"
        ),
        "If it rains she walks to the lake and then to the hill.",
        "9 8 7 6 5 4 3 2 1 0 is too short",
        f"So, {SHORT_ITEM}?",
    ]
    no_match = (False, 0, None, 0.0, 0)
    assert rows(
        decontamination.find_contamination(
            create_documents_df(spark, enumerate(texts)), create_benchmark_df(spark)
        )
    ) == [
        (0, True, 2, 1, 1.0, 0),
        (1, True, 2, 1, 1.0, 5),
        (2, *no_match),
        (3, *no_match),
        (4, *no_match),
        (5, True, 1, None, 1.0, 0),
    ]


def test_detects_variants_of_slot_heavy_templates(spark):
    price_template = (
        "{} buys {} kg at ${} per kg and {} kg at ${} per kg. What is the total?"
    )
    mean_template = "{} are the scores, so find their mean without {}"

    def format_range(start: int, n: int) -> str:
        return ", ".join(map(str, range(start, start + n)))

    items = [
        (1, price_template.format("Anna", 3, 2, 5, 4)),
        (2, mean_template.format(format_range(0, 300), format_range(500, 9))),
    ]
    texts = [
        price_template.format("Omar", 7, 6, 9, 8),
        f"{generate_text(50, 1)} 11 12 {price_template.format('Omar', 7, 6, 9, 8).replace('kg', 'lb')} 13 {generate_text(50, 2)}",
        mean_template.format(format_range(1000, 320), format_range(2000, 20)),
        "Omar buys 7 kg at $7 per lb and 7 oz at €7 per g. What is the total?",
        "Omar sells 7 kg for $6 a kg or 9 kg for $8 a kg. What is the total?",
        format_range(1000, 400),
    ]
    result_df = decontamination.find_contamination(
        create_documents_df(spark, enumerate(texts)), create_benchmark_df(spark, items)
    )
    contaminated_rows = [(0, 1, 1.0), (1, 1, 1.0), (2, 2, 1.0)]
    clean_rows = [(doc_id, None, 0.0) for doc_id in (3, 4, 5)]
    assert (
        rows(result_df, "doc_id", "item_id", "coverage")
        == contaminated_rows + clean_rows
    )


@pytest.mark.parametrize("max_ids, filter_bits", [(1000, 21), (0, 1)])
def test_drop_contaminated_handles_edge_case_rows_independently(
    spark, monkeypatch, max_ids, filter_bits
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_IDS", max_ids)
    monkeypatch.setattr(decontamination, "FILTER_WORD_BITS", filter_bits)
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "fine"),
        (20, "fine"),
        (None, "fine"),
    ]
    docs = create_documents_df(
        spark,
        clean_rows
        + [
            (20, BENCHMARK_ITEM),
            (21, BENCHMARK_ITEM),
            (21, BENCHMARK_ITEM),
            (None, BENCHMARK_ITEM),
        ],
    )
    result_df = decontamination.drop_contaminated(docs, create_benchmark_df(spark))
    assert result_df.columns == docs.columns
    assert rows(result_df, "doc_id", "text") == clean_rows


def test_handles_empty_tables(spark):
    assert decontamination.find_contamination(
        create_documents_df(spark, []), create_benchmark_df(spark)
    ).isEmpty()
    result_df = decontamination.find_contamination(
        create_documents_df(spark, [(1, BENCHMARK_ITEM)]),
        create_benchmark_df(spark, []),
    )
    assert rows(result_df, "contaminated") == [(False,)]


def test_canonicalizer_assigns_slot_types():
    tokens = Canonicalizer().tokens(
        pa.array(["Ölaf paid $3.50 for 5km, twice 1", ".5 his 中文", None])
    )
    assert tokens.slot_types.tolist() == [
        NAME,
        0,
        UNIT,
        NUMBER,
        0,
        NUMBER,
        UNIT,
        NUMBER,
        NUMBER,
        NUMBER,
        0,
        0,
        0,
    ]
    assert tokens.offsets.tolist() == [0, 9, 13, 13]
