from collections import Counter, defaultdict

import numpy as np
import pytest

from shelflens.llm.mixing import MixTarget, mix_sources
from tests.llm.support import (
    EDGE_CASE_ROWS,
    texts_by_id,
    with_conflicting_columns,
    split_words,
)

SCHEMA = "doc_id bigint, text string, source string"
SIZES = np.array([100.0, 1000, 20_000])
N_SOURCES = np.array([2.0, 3, 1])


def entropy_and_repeats(temperature) -> tuple[float, float]:
    weights = SIZES**temperature.exponent / temperature.normalizer
    assert N_SOURCES @ weights == pytest.approx(1)
    return (
        -N_SOURCES @ (weights * np.log(weights)) / np.log(6),
        (weights * temperature.budget / SIZES).max(),
    )


def test_exponent_meets_target_entropy_unless_limited_by_max_repeats():
    def solve_for_target(**target_kwargs):
        return MixTarget(**target_kwargs).solve(SIZES, N_SOURCES)

    assert entropy_and_repeats(solve_for_target(entropy=0.8, max_repeats=100))[
        0
    ] == pytest.approx(0.8)
    entropy, repeats = entropy_and_repeats(solve_for_target(entropy=0.8, max_repeats=3))
    assert entropy < 0.8 and repeats == pytest.approx(3)
    assert entropy_and_repeats(
        solve_for_target(entropy=0.8, max_repeats=3, least_budget=0.01)
    ) == pytest.approx((0.8, 3))
    assert solve_for_target(
        entropy=0.8, max_repeats=3, least_budget=0.7
    ).budget == pytest.approx(0.7 * N_SOURCES @ SIZES)
    assert solve_for_target(entropy=0.1).exponent == 1
    with pytest.raises(ValueError, match="no mixture"):
        MixTarget(max_repeats=2, budget=3)


def test_mixture_meets_token_quotas_and_is_independent_of_partitioning(spark):
    sources = ["hot"] * 900 + ["small"] * 60 + [None] * 40
    docs_df = spark.createDataFrame(
        [
            (doc_id, "word " * (doc_id % 20), source)
            for doc_id, source in enumerate(sources)
        ],
        SCHEMA,
    )
    target = MixTarget(entropy=0.9, max_repeats=10)
    sampled_rows = sorted(mix_sources(docs_df, target).collect())
    assert sampled_rows == sorted(mix_sources(docs_df.repartition(7), target).collect())

    rows_by_source = defaultdict(list)
    token_budget = sum(doc_id % 20 + 1 for doc_id in range(1000))
    for row in sorted(sampled_rows, key=lambda row: row.position):
        rows_by_source[row.source].append(row)
    weights = np.array([rows[0].weight for rows in rows_by_source.values()])
    assert -weights @ np.log(weights) == pytest.approx(0.9 * np.log(3))
    for source, rows in rows_by_source.items():
        assert (
            abs(sum(row.n_tokens for row in rows) - rows[0].weight * token_budget) <= 10
        )
        sample_counts = Counter(row.doc_id for row in rows)
        assert (
            np.ptp(
                [
                    sample_counts[doc_id]
                    for doc_id, doc_source in enumerate(sources)
                    if doc_source == source
                ]
            )
            <= 1
        )
        epoch_blocks = [(row.epoch, row.block) for row in rows]
        assert (
            sum(prev != curr for prev, curr in zip(epoch_blocks, epoch_blocks[1:]))
            == len(set(epoch_blocks)) - 1
        )
    first_epoch_blocks, second_epoch_blocks = (
        [row.block for row in rows_by_source["small"] if row.epoch == epoch]
        for epoch in (0, 1)
    )
    assert first_epoch_blocks != second_epoch_blocks and sorted(
        first_epoch_blocks
    ) == sorted(second_epoch_blocks)


def test_single_source_samples_each_edge_case_document_once(spark):
    docs_df = with_conflicting_columns(
        spark.createDataFrame([(*row, None) for row in EDGE_CASE_ROWS], SCHEMA)
    )
    sampled_rows = (
        mix_sources(docs_df).select("doc_id", "n_tokens", "epoch", "weight").collect()
    )
    assert sorted(sampled_rows) == [
        (doc_id, len(split_words(text)) + 1, 0, 1)
        for doc_id, text in texts_by_id(EDGE_CASE_ROWS).items()
    ]
    assert mix_sources(docs_df.limit(0)).collect() == []
