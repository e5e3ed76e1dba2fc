"""Filter documents with two fixed rules and isolation forest anomaly detection on their text statistics."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflens.functions.arrays import to_matrix
from shelflens.llm.calibration import find_best_threshold
from shelflens.llm.corpus import select_id_and_text, deduplicate_by_id
from shelflens.llm.isolation import IsolationForest
from shelflens.llm.labelled import sample_documents, get_valid_labels
from shelflens.llm.scratch import materialize
from shelflens.llm.words import (
    TokenizedTexts,
    factorize_rows,
    slice_text_batches,
    to_utf8_bytes,
)
from shelflens.operators.totals import map_vectors
from shelflens.runtime import map_batches

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_punctuation",
    "n_capitals",
    "n_short_words",
)

_WHITE_SPACE, _SYMBOLS = b" \t\n\v\f\r", b"#*$%&|<>"
_WINDOW_WORDS = 3

# Isolation forest features as (numerator, denominator). All are ratios, so length alone is not anomalous.
# Repetition is left to the fixed rule: most texts have none, so one repeated line would be isolated immediately.
_FEATURES = (
    ("word_chars", "n_words"),
    ("n_symbols", "n_words"),
    ("n_symbols", "n_punctuation"),
    ("n_punctuation", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_short_words", "n_words"),
)


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    trees: int = 200,
    rows_per_tree: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, the :func:`rule_statistics`, ``base_failed``, ``kept`` and ``anomaly`` for each document.

    ``base_failed`` flags documents with too few words or too many repeated words. Any other document
    is kept unless its anomaly score reaches a threshold, chosen to minimise errors on all documents that
    pass the fixed rules and have a label ``(doc_id, quality)``. The forest is trained on a sample of at
    most ``trees * rows_per_tree`` of these labelled documents. Unless they include both classes, only
    the fixed rules apply; with fewer than two such documents, ``anomaly`` is null.

    A null or empty text has no words and fails; long texts are not truncated. Rows with a null id are
    dropped, and duplicate ids are deduplicated by keeping the maximum text. Other columns are ignored,
    and empty input produces an empty result.
    """
    base_failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    features = F.array(
        *(
            F.col(numerator) / F.greatest(denominator, F.lit(1))
            for numerator, denominator in _FEATURES
        )
    )
    statistics = materialize(rule_statistics(docs), "rule-statistics")
    featurized = statistics.withColumns(
        {"base_failed": base_failed, "features": features}
    )
    examples = materialize(
        featurized.filter("NOT base_failed").join(get_valid_labels(labels), "doc_id"),
        "rule-examples",
    )

    sample = (
        sample_documents(examples, trees * rows_per_tree, seed)
        .select("doc_id", "features")
        .toArrow()
        .sort_by("doc_id")
    )
    if sample.num_rows < 2:
        return featurized.drop("features").selectExpr(
            "*", "NOT base_failed AS kept", "double(NULL) AS anomaly"
        )
    forest = IsolationForest.grow(
        to_matrix(sample["features"]), trees, rows_per_tree, seed
    )

    def add_anomaly_score(df: DataFrame) -> DataFrame:
        return map_vectors(
            df,
            "features",
            lambda matrix: [forest.anomaly(matrix)],
            {"anomaly": pa.float64()},
        )

    threshold = find_best_threshold(
        add_anomaly_score(examples),
        F.col("anomaly"),
        ~F.col("good"),
        step=0.0001,
        balanced=False,
    )
    is_anomalous = F.lit(False) if threshold is None else F.col("anomaly") >= threshold
    is_kept = ~(F.col("base_failed") | is_anomalous)
    return add_anomaly_score(featurized).select(
        "doc_id", *STATISTICS, "base_failed", is_kept.alias("kept"), "anomaly"
    )


def rule_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the counts listed in :data:`STATISTICS`. Words are delimited by ASCII whitespace.

    ``word_chars`` counts the code points in words, and ``n_symbols`` counts the characters ``#*$%&|<>``.
    ``n_dup_lines`` counts the non-blank lines that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by a trigram that occurs more than once in the text.
    Punctuation and capitals are ASCII only, and a short word consists solely of one to three letters.
    """
    schema = ", ".join(f"{name} bigint" for name in ("doc_id", *STATISTICS))
    return map_batches(
        deduplicate_by_id(select_id_and_text(docs)), _compute_statistics, schema
    )


def _compute_statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        texts, words = to_utf8_bytes(batch), TokenizedTexts.of(batch["text"])
        doc_indices = words.owners()
        byte_counts = np.stack(
            [
                np.bincount(np.frombuffer(text, np.uint8), minlength=256)
                for text in texts
            ]
        )
        n_spaces, n_symbols, n_punctuation, n_capitals = (
            byte_counts[:, list(characters)].sum(axis=1)
            for characters in (
                _WHITE_SPACE,
                _SYMBOLS,
                string.punctuation.encode(),
                string.ascii_uppercase.encode(),
            )
        )
        lines_by_doc = [
            [line for line in text.split(b"\n") if line.strip()] for text in texts
        ]
        is_short = pc.and_(
            pc.utf8_is_alpha(words.vocabulary),
            pc.less(pc.utf8_length(words.vocabulary), 4),
        )
        short_word_mask = is_short.to_numpy(zero_copy_only=False)[words.codes]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "word_chars": pc.utf8_length(batch["text"]).to_numpy() - n_spaces,
                "n_symbols": n_symbols,
                "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_by_doc],
                "n_repeat_words": np.bincount(
                    doc_indices[_repeated_window_mask(words.codes, doc_indices)],
                    minlength=len(texts),
                ),
                "n_punctuation": n_punctuation,
                "n_capitals": n_capitals,
                "n_short_words": np.bincount(
                    doc_indices[short_word_mask], minlength=len(texts)
                ),
            }
        )


def _repeated_window_mask(codes: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(
        doc_indices[: 1 - _WINDOW_WORDS] == doc_indices[_WINDOW_WORDS - 1 :]
    )
    window_ids = factorize_rows(
        [
            doc_indices[starts],
            *(codes[starts + offset] for offset in range(_WINDOW_WORDS)),
        ]
    )
    repeated_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    mask = np.zeros(len(codes), bool)
    mask[repeated_starts[:, None] + np.arange(_WINDOW_WORDS)] = True
    return mask
