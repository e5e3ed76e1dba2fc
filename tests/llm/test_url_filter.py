"""Tests for URL filtering. All URLs are synthetic."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from shelflens.llm.queries import URL_RULES
from shelflens.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls, score_urls
from tests.llm.support import with_conflicting_columns


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "page_id bigint, url string")
    )


def test_applies_rules_to_edge_case_urls(spark):
    cases = [
        (
            "http://WWW.Example.NET/en/a?x=/de/#y",
            "www.example.net",
            "/en/a",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", BLOCK),
        (
            "x://net/\nÉ://example.com/de/",
            "net",
            "/\nÉ://example.com/de/",
            "net/",
            BLOCK,
        ),
        (
            "https://a.example.com/de/" + "x" * 20_000,
            "a.example.com",
            "/de/" + "x" * 20_000,
            "example.com/de/",
            BLOCK,
        ),
        ("https://É.org/fr/", "É.org", "/fr/", "org/fr/", ALLOW),
        ("http://example.net?/en/", "example.net", "", None, None),
        ("http://example.net:80/en/", "example.net:80", "/en/", None, None),
        ("http://internet/", "internet", "/", None, None),
        *((url, "", "", None, None) for url in ("example.net/en/", "", None)),
    ]
    rows = [
        *((page_id, case[0]) for page_id, case in enumerate(cases)),
        (0, cases[0][0]),
        (1, "a"),
        (None, "b"),
    ]
    actual = sorted(filter_urls(make_pages_df(spark, rows), URL_RULES).collect())
    assert [
        (row.host, row.path, row.rule, row.rule and row.verdict) for row in actual
    ] == [case[1:] for case in cases]
    assert all(
        row.verdict in (ALLOW, BLOCK) and math.isfinite(row.score) for row in actual
    )
    assert filter_urls(make_pages_df(spark, []), URL_RULES).collect() == []


def test_models_generalize_rules_to_unmatched_hosts(spark):
    rng = np.random.default_rng(0)
    topics = [
        "casino poker jackpot bonus slots".split(),
        "library science history garden recipes".split(),
    ]
    tlds = [("bad", "good")[i % 2] if i < 300 else "other" for i in range(400)]
    url_template = "http://{}-{}.{end}/{}/{}"
    urls = [
        url_template.format(*rng.choice(topics[i % 2], 4), end=tld)
        for i, tld in enumerate(tlds)
    ]
    rules = [
        UrlRule(BLOCK, "bad", "/"),
        UrlRule(ALLOW, "bad", "/"),
        UrlRule(ALLOW, "good", "/"),
    ]
    actual = filter_urls(make_pages_df(spark, enumerate(urls)), rules).collect()
    assert all(row.verdict == (BLOCK, ALLOW)[row.page_id % 2] for row in actual)
    blocklist_only_rows = filter_urls(
        make_pages_df(spark, enumerate(urls)), rules[:1], order=1
    ).collect()
    assert all(
        (row.verdict == BLOCK) == (row.rule is not None) for row in blocklist_only_rows
    )


@pytest.mark.parametrize("max_broadcast_grams", [1, 10_000])
def test_scores_match_reference_witten_bell_models(spark, max_broadcast_grams):
    rng = np.random.default_rng(1)
    rows = [
        (i, "".join(rng.choice(list("aab/0"), i % 12)), (True, False, None)[i % 3])
        for i in range(60)
    ]

    def extract_ngrams(url):
        return [(f"^^{url}"[i : i + 2], symbol) for i, symbol in enumerate(url + "$")]

    ngram_counts = defaultdict(Counter)
    for _, url, accepted in rows:
        for context, symbol in extract_ngrams(url):
            for start in range(3):
                ngram_counts[accepted, context[start:]][symbol] += 1

    def compute_prob(accepted, context, symbol):
        counts = ngram_counts[accepted, context]
        backoff_prob = (
            compute_prob(accepted, context[1:], symbol) if context else 1 / 62
        )
        return (
            (counts[symbol] + len(counts) * backoff_prob)
            / (counts.total() + len(counts))
            if counts
            else backoff_prob
        )

    def score(url):
        return np.mean(
            [
                math.log(compute_prob(True, *ngram) / compute_prob(False, *ngram))
                for ngram in extract_ngrams(url)
            ]
        )

    expected = {page_id: score(url) for page_id, url, _ in rows}
    urls_df = spark.createDataFrame(
        rows, "page_id bigint, url string, accepted boolean"
    )
    assert dict(score_urls(urls_df, 2, max_broadcast_grams).collect()) == pytest.approx(
        expected, abs=1e-8
    )
