import zlib

import numpy as np
import pytest

from shelflens.llm import queries
from shelflens.llm.byte_network import (
    CHUNK_BYTES,
    FILTER_BYTES,
    ByteNetwork,
    chunk_texts,
)
from shelflens.llm.classifier import fit_classifier, quality_score
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_docs_df,
    prose,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def spam(seed: int, n_words: int) -> str:
    """Generate deliberately corrupted prose."""
    return prose(seed, n_words).replace(" ", "$$$ ")


def test_held_out_accuracy(spark, sample_dir, sample_quality):
    scored_rows = queries.quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in scored_rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in scored_rows
    )
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in scored_rows
            if row.held_out and sample_quality.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) >= 0.9


def test_handles_edge_cases_and_spam_after_clean_prefix(spark):
    examples = [
        (100 + seed, (prose if seed % 2 else spam)(seed, 100)) for seed in range(40)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id, _ in examples] + [
        (1, 1),
        (4, None),
        (5, 0),
        (5, 1),
        (None, 0),
        (999, 0),
    ]
    rows = [*EDGE_CASE_ROWS, *examples, (50, prose(0, 500) + spam(0, 5000))]
    docs_df = with_conflicting_columns(make_docs_df(spark, rows))
    labels = spark.createDataFrame(labels, LABELS_SCHEMA)
    network = fit_classifier(docs_df, labels, max_examples_per_class=15, steps=60)
    refit_network = fit_classifier(
        docs_df.repartition(3),
        labels.repartition(2),
        max_examples_per_class=15,
        steps=60,
    )
    assert all(map(np.array_equal, network, refit_network))

    scored_rows = docs_df.select("doc_id", quality_score(spark, network)).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert (
        scores[1] == scores[2]
        and scores[6] == scores[-(2**63)] > 0.7
        and scores[2**63 - 1] > 0.7 > scores[50]
    )


def test_training_chunks_cover_end_of_example(spark):
    rows = [
        (seed, prose(0, 300) + (prose if seed % 2 else spam)(seed, 30))
        for seed in range(40)
    ]
    labels_df = spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id, _ in rows], LABELS_SCHEMA
    )
    network = fit_classifier(
        make_docs_df(spark, rows), labels_df, steps=100, chunks_per_example=2
    )
    prose_score, spam_score = network.probabilities(
        [make_text(50, 100).encode() for make_text in (prose, spam)]
    )
    assert prose_score > 0.7 and spam_score < 0.3


@pytest.mark.parametrize("labels, expected", [([], 1), ([(4, 1)], 1), ([(4, 0)], 0)])
def test_score_is_constant_when_a_class_is_missing(spark, labels, expected):
    docs_df = make_docs_df(spark, EDGE_CASE_ROWS[:5])
    score_col = quality_score(
        spark, fit_classifier(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    )
    assert [value for (value,) in docs_df.select(score_col).collect()] == pytest.approx(
        [expected] * 5
    )
    assert make_docs_df(spark, []).select(score_col).collect() == []


@pytest.mark.parametrize("length", [0, 1, 127, 128, 129, 248, 249, 1000])
def test_chunks_cover_every_filter_window(length):
    text = np.random.default_rng(length).integers(0, 250, length, np.uint8).tobytes()
    chunks, counts = chunk_texts([b"before", text, b"after"])
    text_chunks = [chunk.tobytes() for chunk in chunks[1:-1]]
    assert counts.tolist() == [1, len(text_chunks), 1] and text_chunks
    assert all(
        any(text[i : i + FILTER_BYTES] in chunk for chunk in text_chunks)
        for i in range(length)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(rng.normal(0, 0.1, weights.shape) for weights in ByteNetwork.untrained(rng))
    )
    chunks = rng.integers(0, 250, (4, 1, CHUNK_BYTES), np.uint8)
    labels = np.array([0, 1, 1, 0])

    def compute_loss(model: ByteNetwork) -> float:
        probs = model.probabilities([text.tobytes() for text in chunks])
        return -np.log(np.where(labels, probs, 1 - probs)).mean()

    for name, weights, gradient in zip(
        network._fields, network, network.gradients(chunks, labels)
    ):
        delta = rng.normal(0, 1e-7, weights.shape)
        loss_plus, loss_minus = (
            compute_loss(network._replace(**{name: weights + sign * delta}))
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4, abs=1e-14
        )
