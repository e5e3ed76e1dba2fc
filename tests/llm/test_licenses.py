import re

import numpy as np
import pytest

from shelflens.llm import queries
from shelflens.llm.licenses import (
    PHRASES,
    TEMPLATES,
    WORD_PATTERN,
    LicenseNotice,
    scan_licenses,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_docs_df,
    lower,
    texts_by_id,
    with_conflicting_columns,
)


def reference_license_matches(
    doc_id: int, text: str, templates=TEMPLATES, threshold_pct: int = 90
) -> tuple:
    words = re.findall(WORD_PATTERN, lower(text))
    stride = max(len(template.words) for template in templates)
    phrase_matches, best_scores = [], {}
    for label, phrase_words in ((phrase.label, phrase.words) for phrase in PHRASES):
        phrase_matches += [
            (i, label)
            for i in range(len(words))
            if words[i : i + len(phrase_words)] == phrase_words
        ]
    for label, template_words in (
        (template.label, set(template.words)) for template in templates
    ):
        for start in range(0, max(len(words) - stride, 1), stride):
            overlap = len(
                template_words.intersection(words[start : start + 2 * stride])
            )
            if 100 * overlap >= threshold_pct * len(template_words):
                best_scores[start, label] = max(
                    best_scores.get((start, label), 0), overlap / len(template_words)
                )
    return (
        doc_id,
        len(words),
        sorted(phrase_matches),
        sorted((*key, containment) for key, containment in best_scores.items()),
    )


def test_query_matches_brute_force(spark, sample_dir, sample_texts):
    expected = []
    for doc_id, n_words, phrase_matches, block_matches in (
        reference_license_matches(*document)
        for document in sorted(sample_texts.items())
    ):
        starts, phrase_labels = [start for start, _ in phrase_matches], {
            label for _, label in phrase_matches
        }
        labels = (
            ",".join(sorted(names))
            for names in (
                phrase_labels,
                phrase_labels | {label for _, label, _ in block_matches},
            )
        )
        score = max(
            [
                float(bool(phrase_matches)),
                *(containment for *_, containment in block_matches),
            ]
        )
        first = min(starts, default=None)
        last = max(starts, default=None)
        expected.append(
            (doc_id, n_words, len(phrase_matches), first, last, *labels, score)
        )
    assert sorted(queries.license_labels(spark, sample_dir).collect()) == expected
    assert any(row[5] != row[6] for row in expected)


def test_handles_edge_case_rows_and_notice_variants(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, LONG_TEXT + "\nUNDER\nthe M.I.T. or under_the_MIT_License"),
        (21, "cc-by-nc, CC BY NC and cc by ncé; under the mİt license"),
        (
            22,
            "Permission is hereby\ngranted, free of any charge, to a person obtaining this very software copy",
        ),
    ]
    actual = sorted(
        scan_licenses(with_conflicting_columns(make_docs_df(spark, rows))).collect()
    )
    assert actual == [
        reference_license_matches(*document) for document in texts_by_id(rows).items()
    ]
    assert [len(row.places) for row in actual if row.doc_id in (20, 21, 22)] == [
        1,
        2,
        0,
    ]
    assert scan_licenses(make_docs_df(spark, [])).collect() == []


@pytest.mark.parametrize("percent", [60, 75, 100])
def test_candidate_filters_do_not_drop_matching_blocks(spark, percent):
    rng = np.random.default_rng(percent)

    def make_text(n_words: int) -> str:
        return " ".join(f"t{rank}" for rank in rng.geometric(0.12, n_words))

    templates = [LicenseNotice(f"kind{i % 7}", make_text(1 + i)) for i in range(12)]
    rows = [(doc_id, make_text(doc_id % 60)) for doc_id in range(200)]
    result_df = scan_licenses(
        make_docs_df(spark, rows), templates, threshold=percent / 100
    )
    assert sorted(result_df.collect()) == [
        reference_license_matches(*row, templates, percent) for row in rows
    ]
