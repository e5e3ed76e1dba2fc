from itertools import combinations

import numpy as np
import pytest

from shelflens.llm import near_dedup, queries
from shelflens.llm.near_dedup import find_near_duplicates
from shelflens.llm.sketches import ShingleSimilarity
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_docs_df,
    lower,
    prose,
    texts_by_id,
    with_conflicting_columns,
    split_words,
)


def reference_near_dedup(rows, shingle_words: int, threshold_pct: int) -> list[tuple]:
    def make_shingles(words):
        return {
            tuple(words[i : i + shingle_words])
            for i in range(max(len(words) - shingle_words + 1, bool(words)))
        }

    shingle_sets = {
        doc_id: make_shingles(split_words(lower(text)))
        for doc_id, text in texts_by_id(rows).items()
    }
    components = {doc_id: doc_id for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        passes_size_filter = 100 * min(len(left), len(right)) >= threshold_pct * max(
            len(left), len(right)
        )
        if left and passes_size_filter and components[left_id] != components[right_id]:
            if (100 + threshold_pct) * len(left & right) >= threshold_pct * (
                len(left) + len(right)
            ):
                min_label, max_label = sorted(
                    (components[left_id], components[right_id])
                )
                components = {
                    doc_id: min_label if label == max_label else label
                    for doc_id, label in components.items()
                }
    return [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in components.items()
    ]


def apply_edits(text: str, n_edits: int, seed: int) -> str:
    words = text.split()
    for position in np.random.default_rng(seed).choice(
        len(words), n_edits, replace=False
    ):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


@pytest.fixture
def rows_compared(monkeypatch) -> list[int]:
    """Record the number of rows that each pass sends to the comparison tasks."""
    counts = []
    original_link = near_dedup._NearDuplicateSearch._link

    def counting_link(search, tiles, estimate):
        counts.append(tiles.count())
        return original_link(search, tiles, estimate)

    monkeypatch.setattr(near_dedup._NearDuplicateSearch, "_link", counting_link)
    return counts


def test_query_matches_brute_force(spark, sample_dir, sample_texts):
    assert sorted(
        queries.near_dedup(spark, sample_dir).collect()
    ) == reference_near_dedup(sample_texts.items(), 3, 85)


def test_handles_edge_case_rows_and_pairs_at_threshold(spark):
    words = prose(1, 104).split()
    rows = [
        *EDGE_CASE_ROWS,
        (20, "ONE"),
        (21, apply_edits(LONG_TEXT, 500, seed=0)),
        (22, LONG_TEXT[: len(LONG_TEXT) * 3 // 4]),
        *(
            (30 + i, " ".join(part))
            for i, part in enumerate([words, words[:84], words[21:]])
        ),
    ]
    actual = sorted(
        find_near_duplicates(
            with_conflicting_columns(make_docs_df(spark, rows))
        ).collect()
    )
    assert actual == reference_near_dedup(rows, 5, 80)
    assert [row.component_id for row in actual if row.doc_id in (30, 31, 32)] == [
        30,
        30,
        32,
    ]
    assert find_near_duplicates(make_docs_df(spark, [])).collect() == []


def test_large_buckets_preserve_edges_across_blocks(spark, rows_compared):
    base_text = prose(2, 300)
    edit_chain = [prose(3, 300)]
    for step in range(60):
        edit_chain.append(apply_edits(edit_chain[-1], 7, seed=step))
    templated_texts = [f"{prose(4, 240)} {text[:400]}" for text in edit_chain]
    texts = [
        *(apply_edits(base_text, seed % 14, seed) for seed in range(150)),
        *edit_chain,
        *templated_texts,
    ]
    rows = list(enumerate(np.random.default_rng(0).permutation(texts).tolist()))
    result_df = find_near_duplicates(
        make_docs_df(spark, rows), ShingleSimilarity(3, 0.85), block_docs=3
    )
    assert sorted(result_df.collect()) == reference_near_dedup(rows, 3, 85)
    assert len(rows_compared) == 2


def test_large_buckets_of_duplicates_and_near_misses_scale_linearly(
    spark, rows_compared
):
    duplicates = [apply_edits(prose(2, 200), 1, seed) for seed in range(400)]
    near_misses = [f"{prose(4, 200)} {prose(100 + seed, 22)}" for seed in range(400)]
    result_df = find_near_duplicates(
        make_docs_df(spark, enumerate(duplicates + near_misses)),
        ShingleSimilarity(3, 0.85),
        block_docs=16,
    )
    assert dict(result_df.select("doc_id", "component_id").collect()) == {
        i: i * (i >= 400) for i in range(800)
    }
    assert sum(rows_compared) <= 3 * 800
