from collections import defaultdict

import duckdb

from shelflens.llm import queries
from shelflens.llm.exact_dedup import find_exact_duplicates
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_docs_df,
    texts_by_id,
    with_conflicting_columns,
)


def reference_exact_dedup(rows) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in texts_by_id(rows).items():
        ids_by_text[text].append(doc_id)
    return sorted(
        (doc_id, max(ids), len(ids), doc_id == max(ids))
        for ids in ids_by_text.values()
        for doc_id in ids
    )


def test_query_matches_reference_sql(spark, sample_dir):
    documents = duckdb.read_parquet(f"{sample_dir}/documents.parquet")
    expected = documents.query("documents", queries.EXACT_DUPLICATES_SQL)
    result_df = queries.exact_dedup(spark, sample_dir)
    assert result_df.columns == expected.columns and sorted(
        result_df.collect()
    ) == sorted(expected.fetchall())


def test_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, LONG_TEXT),
        (21, LONG_TEXT[:-1] + "!"),
        (22, LONG_TEXT + " "),
    ]
    result_df = find_exact_duplicates(
        with_conflicting_columns(make_docs_df(spark, rows)), block_bytes=100_000
    )
    assert sorted(result_df.collect()) == reference_exact_dedup(rows)
    assert find_exact_duplicates(make_docs_df(spark, [])).collect() == []


def test_skewed_blocks_get_consistent_ids_and_block_order_matters(spark):
    variants = [
        "abcd",
        "cdab",
        "abab",
        "ab",
        "abc",
        "abcdab",
        "abcdabcd",
        "abcdabcda",
        "aéb",
        "aèb",
        "ab\0",
        "\0",
    ]
    rows = list(enumerate(["abcdabcd"] * 200 + variants * 9))
    result_df = find_exact_duplicates(
        make_docs_df(spark, rows).repartition(5), block_bytes=2, rows_per_salt=10
    )
    assert sorted(result_df.collect()) == reference_exact_dedup(rows)
