import math
import os
import zlib
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelflens.llm import queries
from shelflens.llm.packing import OpenBins, assemble_sequences, pack_documents
from shelflens.llm.tokenizing import TextEncoder, pack_ids
from tests.llm.support import EDGE_CASE_ROWS, make_docs_df, with_conflicting_columns


def reference_encoder(path: str):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def reference_chunks(rows, max_tokens: int) -> list[tuple]:
    encode = reference_encoder(queries.get_vocabulary_path())
    chunks = []
    for doc_id, text in rows:
        ids = [*encode(text), 0]
        for chunk_index, start in enumerate(range(0, len(ids), max_tokens)):
            chunks.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    len(chunk_ids := ids[start : start + max_tokens]),
                    pack_ids(chunk_ids),
                )
            )
    return chunks


def sequence_lengths(chunks) -> list[int]:
    lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    return list(lengths.values())


def test_query_packs_all_tokens_with_near_optimal_sequence_count(
    spark, sample_dir, sample_texts
):
    chunks = queries.packed_pieces(spark, sample_dir).collect()
    expected = [
        (*chunk, zlib.crc32(ids))
        for *chunk, ids in reference_chunks(sample_texts.items(), 2048)
    ]
    assert sorted(chunk[:5] for chunk in chunks) == sorted(expected)
    lengths = sequence_lengths(chunks)
    assert max(lengths) <= 2048 and len(lengths) <= math.ceil(
        1.005 * sum(lengths) / 2048
    )


def test_edge_case_rows_round_trip_across_multiple_partitions(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (8, "<|endoftext|>"),
        *((100 + i, "a " * (i % 300)) for i in range(4000)),
    ]
    docs_df = with_conflicting_columns(make_docs_df(spark, rows)).repartition(4)
    packed_df = pack_documents(
        docs_df,
        queries.get_vocabulary_path(),
        0,
        max_tokens=256,
        open_bins=8,
        min_task_bytes=600_000,
    )
    chunks = packed_df.collect()
    assert packed_df.rdd.getNumPartitions() == 2
    assert Counter(chunk[:5] for chunk in chunks) == Counter(
        reference_chunks(rows, 256)
    )
    assert max(sequence_lengths(chunks)) == 256
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert all(
        sequences[chunk.sequence_id].startswith(chunk.ids, 4 * chunk.offset)
        for chunk in chunks
    )
    assert (
        pack_documents(
            make_docs_df(spark, []), queries.get_vocabulary_path(), 0
        ).collect()
        == []
    )


def test_very_long_docs_are_not_coalesced_into_one_partition(spark):
    long_docs_df = spark.range(6, numPartitions=6).selectExpr(
        "id AS doc_id", "repeat('word ', 1000000) AS text"
    )
    assert (
        pack_documents(
            long_docs_df, queries.get_vocabulary_path(), 0
        ).rdd.getNumPartitions()
        == 6
    )


@given(st.lists(st.integers(1, 20)), st.integers(1, 4))
def test_bitset_best_fit_matches_linear_scan(lengths, max_open_bins):
    bins, fill_levels = OpenBins(20, max_open_bins), []
    for length in lengths:
        best_fill = max(
            (fill for fill in fill_levels if fill + length <= 20), default=0
        )
        assert bins.place(length)[1] == best_fill
        if best_fill:
            fill_levels.remove(best_fill)
        if best_fill + length < 20:
            fill_levels = [
                *sorted(fill_levels)[: max_open_bins - 1],
                best_fill + length,
            ]


@pytest.mark.parametrize("name", [queries.VOCABULARY_FILE, "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(name):
    path = Path(os.environ["TOKENIZER_DIR"], name)
    encoder = TextEncoder(path.read_text(encoding="utf-8"), max_words=50)
    reference = reference_encoder(str(path))

    @settings(deadline=None)
    @given(
        st.text(
            st.sampled_from(" \0\n\t\x1c\x85\u00a0's\u0301eΣİ1.")
            | st.characters(codec="utf-8")
        )
    )
    def assert_matches_reference(text):
        assert [
            list(ids) for _ in range(2) for ids in encoder(pa.array([text, ""]))
        ] == [reference(text), []] * 2

    assert_matches_reference()
