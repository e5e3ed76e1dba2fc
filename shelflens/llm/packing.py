"""Pack tokenized documents into training sequences by bounded-space best fit (Csirik and Johnson, 2001).

Each task tokenizes its documents and packs their pieces in a streaming pass, so there is no shuffle
and memory use does not grow with the input.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelflens.llm.corpus import select_id_and_text
from shelflens.llm.tokenizing import (
    ID_BYTES,
    TextEncoder,
    pack_ids,
    shared_encoder,
    broadcast_vocabulary,
)
from shelflens.llm.words import slice_text_batches
from shelflens.runtime import map_batches

_SEQUENCES_PER_TASK = 1 << 36
_PIECES_PER_BATCH = 256

_PACKED_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
    }
)


class _Piece(NamedTuple):
    doc_id: int | None
    piece: int
    start: int
    length: int
    ids: bytes


class OpenBins:
    """Best-fit packer with at most ``limit`` open bins. Bit ``f`` of a bitset marks a bin with exactly ``f`` free slots."""

    def __init__(self, capacity: int, limit: int, first_id: int = 0) -> None:
        self._capacity = capacity
        self._limit = limit
        self._next_id = first_id
        self._by_free: list[list[int]] = [[] for _ in range(capacity)]
        self._bitset = self._n_open = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the best-fitting bin and return ``(bin_id, offset)``.

        If no bin fits, open a new one, closing the fullest bin if the limit would be exceeded.
        """
        if fit_mask := self._bitset >> length:
            free_slots = length + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_slots)
        else:
            free_slots, bin_id = self._capacity, self._next_id
            self._next_id += 1
        if free_slots > length:
            if self._n_open == self._limit:
                self._take(_lowest_set_bit(self._bitset))
            self._by_free[free_slots - length].append(bin_id)
            self._bitset |= 1 << free_slots - length
            self._n_open += 1
        return bin_id, self._capacity - free_slots

    def _take(self, free_slots: int) -> int:
        bins = self._by_free[free_slots]
        if len(bins) == 1:
            self._bitset ^= 1 << free_slots
        self._n_open -= 1
        return bins.pop()


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def pack_documents(
    docs: DataFrame,
    vocabulary_path: str,
    end_id: int,
    max_tokens: int = 2048,
    open_bins: int = 4096,
    min_task_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenize and pack documents, returning ``(doc_id, piece, start, length, ids, sequence_id, offset)`` per piece.

    A document is encoded as the token ids of its full text followed by ``end_id``. It is split only if
    it exceeds ``max_tokens``, into full-length pieces and a remainder. ``ids`` holds the piece as
    little-endian unsigned 32-bit integers, ``start`` is its position in the document and ``offset`` its
    position in the sequence. Pieces are buffered ``open_bins`` at a time and placed longest first, with
    ties broken by the smaller id. Every task leaves some partially filled sequences, so partitions are
    coalesced to hold at least ``min_task_bytes`` of text on average.

    A null or empty text is encoded as just ``end_id``. Every row is packed, including rows with a null
    id and duplicate rows, because a mixture may repeat documents on purpose. Other columns are ignored,
    and empty input produces an empty result.
    """
    if min(max_tokens, open_bins, min_task_bytes) < 1:
        raise ValueError("max_tokens, open_bins and min_task_bytes must be at least 1")
    vocabulary = broadcast_vocabulary(docs.sparkSession, vocabulary_path)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _split_into_pieces(
            batches, shared_encoder(vocabulary.value), end_id, max_tokens
        )
        bins = OpenBins(
            max_tokens, open_bins, TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
        )
        while buffered := sorted(
            islice(pieces, open_bins), key=lambda piece: -piece.length
        ):
            packed = [(*piece, *bins.place(piece.length)) for piece in buffered]
            for start in range(0, len(packed), _PIECES_PER_BATCH):
                yield pa.record_batch(
                    list(zip(*packed[start : start + _PIECES_PER_BATCH])),
                    schema=_PACKED_PIECES_SCHEMA,
                )

    texts = select_id_and_text(docs)
    n_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    # Sort so that a task retried after executor loss produces the same sequences.
    texts = texts.coalesce(max(1, n_bytes // min_task_bytes)).sortWithinPartitions(
        "doc_id", "text"
    )
    return map_batches(texts, pack_partition, from_arrow_schema(_PACKED_PIECES_SCHEMA))


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into training sequences with document boundaries: ``(sequence_id, ids, doc_ids, offsets)``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("members")
    concat_ids_sql = (
        "reduce(members.ids, X'', (before, ids) -> concat(before, ids)) AS ids"
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.selectExpr(
        "sequence_id",
        concat_ids_sql,
        "members.doc_id AS doc_ids",
        "members.offset AS offsets",
    )


def _split_into_pieces(
    batches: Iterable[pa.RecordBatch], encode: TextEncoder, end_id: int, max_tokens: int
) -> Iterator[_Piece]:
    end_bytes = pack_ids([end_id])
    for batch in slice_text_batches(batches):
        for doc_id, token_ids in zip(
            batch["doc_id"].to_pylist(), encode(batch["text"])
        ):
            doc_bytes = pack_ids(token_ids) + end_bytes
            for piece_index, start in enumerate(
                range(0, len(doc_bytes) // ID_BYTES, max_tokens)
            ):
                piece_bytes = doc_bytes[
                    start * ID_BYTES : (start + max_tokens) * ID_BYTES
                ]
                yield _Piece(
                    doc_id,
                    piece_index,
                    start,
                    len(piece_bytes) // ID_BYTES,
                    piece_bytes,
                )
