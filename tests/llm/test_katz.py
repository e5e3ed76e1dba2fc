import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from shelflens.llm import queries
from shelflens.llm.katz import KatzModel, good_turing_discounts
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_docs_df,
    lower,
    with_conflicting_columns,
    split_words,
)

START, END = 0, 1


def tokenize(text: str | None) -> list:
    return [*split_words(lower(text)), END]


class ReferenceKatz:
    """Dictionary-based reference implementation of the textbook Katz backoff model."""

    def __init__(self, texts, order: int) -> None:
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, token in self.events(text):
                for start in range(order):
                    self.followers[context[start:]][token] += 1
        counts_of_counts = [Counter() for _ in range(order)]
        for context, token_counts in self.followers.items():
            counts_of_counts[len(context)].update(token_counts.values())
        self.discounts = [
            good_turing_discounts(histogram, 5) for histogram in counts_of_counts
        ]
        self.seen = cache(self._seen)

    def events(self, text):
        padded = [START] * (self.order - 1) + tokenize(text)
        return [
            (tuple(padded[i : i + self.order - 1]), token)
            for i, token in enumerate(tokenize(text))
        ]

    def _seen(self, context) -> tuple[dict, float]:
        counts = self.followers.get(context, Counter())
        discounted = {
            token: count * self.discounts[len(context)][min(count, 6)]
            for token, count in counts.items()
        }
        probs = {
            token: count / (counts.total() + (discounted == counts))
            for token, count in discounted.items()
        }
        normalizer = (
            1 - sum(self.chance(context[1:], token) for token in counts)
            if context
            else len(counts) + 1
        )
        return probs, (1 - sum(probs.values())) / normalizer

    def chance(self, context, token) -> float:
        probs, backoff_weight = self.seen(context)
        return probs.get(token) or backoff_weight * (
            self.chance(context[1:], token) if context else 1
        )

    def score(self, text) -> float:
        return sum(math.log10(self.chance(*ngram)) for ngram in self.events(text))


def zipf_text(seed: int) -> str:
    return " ".join(
        f"W{rank}" for rank in np.random.default_rng(seed).zipf(1.5, seed % 90)
    )


def test_query_matches_unigram_baseline_and_outperforms_it_on_held_out_docs(
    spark, sample_dir, sample_texts
):
    held_out_ids = {
        doc_id for doc_id in sample_texts if zlib.crc32(b"%d" % doc_id) % 5 == 1
    }
    counts = Counter(
        token
        for doc_id in sample_texts.keys() - held_out_ids
        for token in tokenize(sample_texts[doc_id])
    )
    total = counts.total()
    rows = queries.language_model_scores(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(sample_texts)
    for row in rows:
        token_counts = np.array(
            [counts[token] for token in tokenize(sample_texts[row.doc_id])]
        )
        assert row[1:5] == (
            row.doc_id in held_out_ids,
            len(token_counts),
            np.count_nonzero(token_counts),
            total,
        )
        assert row.base_score == pytest.approx(
            np.log10((token_counts + 0.5) / (total + 0.5 * (len(counts) + 1))).sum()
        )
    score, base_score = np.sum(
        [(row.score, row.base_score) for row in rows if row.held_out], axis=0
    )
    assert 0 > score > 0.95 * base_score


@pytest.mark.parametrize("order", [1, 3])
def test_sharded_model_matches_reference_on_edge_case_rows(spark, tmp_path, order):
    train_rows = [
        *EDGE_CASE_ROWS[:-1],
        *enumerate(map(zipf_text, range(100))),
        *[(0, "always followed alike")] * 8,
    ]
    KatzModel.fit(
        with_conflicting_columns(make_docs_df(spark, train_rows)),
        order,
        folder=str(tmp_path / "it's"),
        block_tokens=700,
    )
    eval_rows = [
        *EDGE_CASE_ROWS,
        *((seed, zipf_text(seed)) for seed in range(90, 120)),
        (0, "always followed otherwise"),
    ]
    actual = (
        KatzModel.load(spark, str(tmp_path / "it's"))
        .score(with_conflicting_columns(make_docs_df(spark, eval_rows)))
        .collect()
    )

    reference = ReferenceKatz([text for _, text in train_rows], order)
    expected = sorted(
        (str(doc_id), reference.score(text)) for doc_id, text in eval_rows
    )
    scores = sorted((str(row.doc_id), row.score) for row in actual)
    assert scores == [
        (doc_id, pytest.approx(score, rel=1e-9)) for doc_id, score in expected
    ]
    vocabulary = list(reference.followers[()])
    for context in [
        ("w1", "w1"),
        ("always", "followed"),
        (START, START),
        ("never", "seen"),
    ]:
        probs = [
            reference.chance(context[3 - order :], token)
            for token in vocabulary + ["unknown"] * (len(vocabulary) + 1)
        ]
        assert sum(probs) == pytest.approx(1)


def test_handles_empty_input(spark):
    model = KatzModel.fit(make_docs_df(spark, []))
    assert model.score(make_docs_df(spark, [])).collect() == []
    assert model.score(make_docs_df(spark, [(1, "two words")])).collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]


def test_discounted_mass_equals_singleton_mass():
    counts_of_counts = {1: 1000, 2: 300, 3: 150, 4: 90, 5: 60, 6: 42, 7: 500}
    discounts = good_turing_discounts(counts_of_counts, 5)
    assert (
        discounts[1] == pytest.approx((0.6 - 0.252) / (1 - 0.252))
        and discounts[-1] == 1
    )
    assert sum(
        counts_of_counts[count] * count * (1 - discounts[count])
        for count in range(1, 6)
    ) == pytest.approx(counts_of_counts[1])
