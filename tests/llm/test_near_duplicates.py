import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from corate.llm import corpus, near_duplicates, queries
from corate.llm.components import connected_components
from corate.llm.kernels import hyperminhash
from corate.sources.tables import create_small_df
from tests.llm.made_up import EDGE_CASE_TEXTS, create_documents_df, generate_text, words
from tests.support import rows, setting


def brute_force_clusters(
    texts: dict[int, str | None], threshold_percent: int = 75
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        tokens = (text or "").encode().lower().split()
        shingles[doc_id] = (
            {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
            if tokens
            else set()
        )
    component = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        n_shared = len(shingles[a] & shingles[b])
        if n_shared and 100 * n_shared >= threshold_percent * (
            len(shingles[a]) + len(shingles[b]) - n_shared
        ):
            low, high = sorted([component[a], component[b]])
            component = {
                doc_id: low if label == high else label
                for doc_id, label in component.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), label, label == doc_id)
        for doc_id, label in component.items()
    )


def generate_edit_chains() -> list[str]:
    """Generate chains of small edits so many pairs are near the threshold and some are linked only transitively."""
    rng, texts = random.Random(1), []
    for seed, length in enumerate([8, 12, 40, 60, 90, 150, 400]):
        variants = [words(length, seed)]
        for _ in range(30):
            variant = list(rng.choice(variants))
            for _ in range(rng.randint(1, 1 + length // 30)):
                variant[rng.randrange(length)] = f"edit{rng.random()}"
            variants.append(variant)
        texts += map(" ".join, variants)
    texts += [
        generate_text(80, 99) + " " + generate_text(3 + n % 25, 100 + n)
        for n in range(60)
    ]
    rng.shuffle(texts)
    return texts


def test_sample_matches_brute_force(spark, sample_dir, sample_texts):
    assert rows(
        queries.near_duplicate_groups(spark, sample_dir)
    ) == brute_force_clusters(sample_texts)


@pytest.mark.parametrize(
    "percent, crowd, tile_side, max_ids",
    [(75, 32, 512, 1000), (75, 1, 3, 0), (50, 999, 4, 1000)],
)
def test_borderline_and_edge_case_texts_match_brute_force(
    spark, monkeypatch, percent, crowd, tile_side, max_ids
):
    monkeypatch.setattr(near_duplicates, "CROWD", crowd)
    monkeypatch.setattr(near_duplicates, "TILE_SIDE", tile_side)
    monkeypatch.setattr(corpus, "MAX_BROADCAST_IDS", max_ids)
    exactly_at_threshold = ["a b c d e f g", "A  b\tc d e f g h"]
    ascii_case_folding_texts = ["É b", "é b", "é B"]
    texts = dict(
        enumerate(
            generate_edit_chains()
            + EDGE_CASE_TEXTS * 2
            + exactly_at_threshold
            + ascii_case_folding_texts,
            -50,
        )
    )
    result_df = near_duplicates.find_near_duplicates(
        create_documents_df(spark, texts.items()), percent
    )
    assert rows(result_df) == brute_force_clusters(texts, percent)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(50, 1)
    docs = create_documents_df(
        spark,
        [
            (7, text),
            (7, text),
            (9, text + " more"),
            (None, text),
            (3, "a"),
            (3, "b"),
            (4, None),
        ],
    )
    deduplicated_df = near_duplicates.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert rows(deduplicated_df, "doc_id", "text") == [(3, "b"), (4, None), (7, text)]


def test_empty_table_returns_no_rows(spark):
    assert near_duplicates.find_near_duplicates(
        create_documents_df(spark, [])
    ).isEmpty()


def test_connected_components_merges_chains_and_stars_across_partitions(spark):
    chain = random.Random(2).sample(range(100, 160), 60)
    edges = (
        list(zip(chain, chain[1:]))
        + [(999, leaf) for leaf in range(200, 260)]
        + [(5, 6), (6, 5)]
    )
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "16"):
        actual = rows(
            connected_components(
                create_small_df(
                    spark, edges, "doc_id bigint, other_id bigint"
                ).repartition(5)
            )
        )
    assert dict(actual) == dict.fromkeys(chain, 100) | dict.fromkeys(
        [999, *range(200, 260)], 200
    ) | {5: 5, 6: 5}


@pytest.mark.parametrize("n_shared", [0, 1500])
def test_jaccard_estimates_are_unbiased_after_collision_correction(n_shared):
    sketches = []
    for side in "ab":
        texts = [
            " ".join(f"{pair}.{i}{side * (i >= n_shared)}" for i in range(2000))
            for pair in range(300)
        ]
        sketches.append(
            hyperminhash.sketch(*hyperminhash.hash_shingles(pa.array(texts), 1))
        )
    estimates, _ = hyperminhash.estimate_jaccard(
        *sketches, np.full(300, 2000), np.full(300, 2000)
    )
    assert estimates.mean() == pytest.approx(
        n_shared / (4000 - n_shared), abs=0.006 if n_shared else 0.00015
    )
