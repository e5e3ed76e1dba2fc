from collections import Counter

import numpy as np
import pytest

from shelflens.llm import queries
from shelflens.llm.isolation import IsolationForest, expected_path_length
from shelflens.llm.quality_rules import apply_quality_rules
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_docs_df,
    texts_by_id,
    with_conflicting_columns,
    split_words,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_quality_metrics(doc_id: int, text: str) -> tuple:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_query_matches_reference_metrics_and_filters_low_quality_docs(
    spark, sample_dir, sample_texts, sample_quality
):
    rows = sorted(
        queries.quality_verdicts(spark, sample_dir)
        .select(*BASE_COLUMNS, "kept")
        .collect()
    )
    assert [row[:-1] for row in rows] == [
        reference_quality_metrics(*document)
        for document in sorted(sample_texts.items())
    ]
    assert not any(row.kept for row in rows if row.base_failed)
    for label, min_recall in ((0, 0.9), (1, 0.98)):
        is_correct = [
            row.kept == label
            for row in rows
            if not row.base_failed and sample_quality.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) >= min_recall


@pytest.mark.parametrize(
    "labels", [[], [(6, 1), (2**63 - 1, 1), (4, 0), (None, 0), (1, None)]]
)
def test_edge_case_rows_fall_back_to_base_rules_when_a_class_is_missing(spark, labels):
    half_repeated = " ".join(map(str, [*range(15), *range(15), *range(100, 130)]))
    rows = [
        *EDGE_CASE_ROWS,
        (20, "a a a a"),
        (21, "a a"),
        (22, "x <b>\n \n \nx <b>\nx <b>\r\n"),
        (23, half_repeated),
    ]
    labels = spark.createDataFrame(labels, "doc_id bigint, quality int")
    actual = (
        apply_quality_rules(with_conflicting_columns(make_docs_df(spark, rows)), labels)
        .select(*BASE_COLUMNS, "kept")
        .collect()
    )
    expected = [
        reference_quality_metrics(*document) for document in texts_by_id(rows).items()
    ]
    assert sorted(actual) == [(*row, not row[-1]) for row in expected]
    assert apply_quality_rules(make_docs_df(spark, []), labels).collect() == []


def test_isolation_forest_detects_outliers_and_scores_identical_rows_as_neutral():
    points = np.random.default_rng(0).normal(size=(500, 3))
    forest = IsolationForest.grow(points, trees=100, rows_per_tree=100, seed=0)
    inlier_score, outlier_score = forest.anomaly(np.array([[0.0, 0, 0], [6, -6, 6]]))
    assert inlier_score < 0.45 and outlier_score > 0.65
    assert IsolationForest.grow(np.ones((9, 2)), 3, 64, 0).anomaly(
        np.ones((1, 2))
    ) == pytest.approx(0.5)
    assert [expected_path_length(n_rows) for n_rows in (0, 1, 2, 3)] == pytest.approx(
        [0, 0, 1, 5 / 3]
    )
