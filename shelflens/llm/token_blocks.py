"""Store a corpus as blocks of dictionary-encoded words and look up their n-grams in key tables."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflens.llm.key_tables import (
    ColumnArrays,
    DistinctKeys,
    partition_by_shard,
    flatten_columns,
    lookup_keys,
)
from shelflens.llm.scratch import Workspace, write_bucketed
from shelflens.llm.words import (
    SLICE_BYTES,
    TokenizedTexts,
    lengths_to_offsets,
    extend_hashes,
    slice_text_batches,
)
from shelflens.runtime import map_batches, get_task_count

# Sentinel keys that mark the start and end of a text.
START, END = 1, 2

_BLOCKS_PER_TASK = 1 << 31
_BYTES_PER_TOKEN = 6
# Run lookups on one portion of the blocks at a time to limit shuffle disk usage.
_NUM_PORTIONS = 3
_REQUESTS_SCHEMA = "sender bigint, shard bigint, key array<bigint>"


@dataclass(frozen=True)
class Block:
    """Documents as one stream of ``codes`` indexing the hashes in ``words``, each delimited by START and END."""

    doc_ids: pa.ChunkedArray
    starts: np.ndarray
    codes: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> Block:
        rows = rows.sort_by("row")
        word_hashes = np.append(
            _unpack_arrays(rows["new_words"], np.int64), [START, END]
        )
        offsets = lengths_to_offsets(rows["n_tokens"].to_numpy() + 1)
        codes = np.full(offsets[-1], -1, np.int32)
        codes[offsets[:-1]], codes[offsets[1:] - 1] = (
            len(word_hashes) - 2,
            len(word_hashes) - 1,
        )
        codes[codes < 0] = _unpack_arrays(rows["codes"], np.int32)
        return cls(rows["doc_id"], offsets[:-1], codes, word_hashes)

    @property
    def is_token(self) -> np.ndarray:
        """Boolean mask that is true at every position except START markers."""
        return self.codes != len(self.words) - 2

    def ngrams(self, order: int) -> DistinctKeys:
        """Return the key of the n-gram ending at each position. Context is truncated at START for every order."""
        if order == 1:
            distinct = DistinctKeys.of(self.words)
            return DistinctKeys(distinct.keys, distinct.places[self.codes])
        hashes = token_hashes = self.words.view(np.uint64)[self.codes]
        for _ in range(order - 1):
            hashes = extend_hashes(np.roll(hashes, 1), token_hashes)
            hashes[self.starts] = START
        return DistinctKeys.of(hashes.view(np.int64))

    def sum_per_document(self, values: np.ndarray) -> np.ndarray:
        """Sum per-position values over each document's tokens."""
        return np.add.reduceat(np.where(self.is_token, values, 0), self.starts)


class TokenBlocks:
    """Groups ``(doc_id, text)`` rows into blocks of about ``block_tokens`` tokens; longer texts give larger blocks."""

    def __init__(
        self, docs: DataFrame, workspace: Workspace, block_tokens: int
    ) -> None:
        schema = (
            "sender bigint, portion bigint, row bigint, doc_id bigint, n_tokens bigint"
        )
        encode = partial(_encode_documents, block_bytes=block_tokens * _BYTES_PER_TOKEN)
        encoded_df = map_batches(
            docs, encode, f"{schema}, codes binary, new_words binary"
        )
        self._rows = write_bucketed(
            encoded_df,
            workspace.new_path(),
            "sender",
            get_task_count(docs.sparkSession),
        )
        tokens_per_portion = dict(
            self._rows.groupBy("portion").sum("n_tokens").collect()
        )
        self._portions = sorted(tokens_per_portion) or [0]
        self.n_tokens = sum(tokens_per_portion.values())
        self.shards = max(1, math.ceil(self.n_tokens / block_tokens))

    def map(self, func: Callable[[Block], pa.Table], schema: str) -> DataFrame:
        return self._rows.groupBy("sender").applyInArrow(
            lambda rows: func(Block.of(rows)), schema
        )

    def map_with_entries(
        self,
        func: Callable[[Block, list[ColumnArrays]], pa.Table],
        schema: str,
        tables: Sequence[DataFrame],
        shards: int,
        workspace: Workspace,
    ) -> DataFrame:
        """Apply ``func`` to each block and its entries in ``tables``, and store the result in ``workspace``.

        ``tables`` has one key table per n-gram order, starting at 1. ``entries[n - 1][column][i]`` is the
        value for the n-gram ending at position ``i``. Only each block's distinct keys and the lookup
        responses are shuffled, not the blocks or tables.
        """

        def build_requests(rows, *, order):
            requests = partition_by_shard(Block.of(rows).ngrams(order).keys, {}, shards)
            return requests.add_column(
                0, "sender", pa.repeat(rows["sender"][0], requests.num_rows)
            )

        def process_block(rows, responses):
            block, entries = Block.of(rows), []
            for order, columns in enumerate(value_columns, 1):
                order_responses = (
                    responses.filter(responses["order"].to_numpy() == order)
                    .sort_by("shard")
                    .select(columns)
                )
                key_indices = block.ngrams(order).places
                entries.append(
                    {
                        name: values[key_indices]
                        for name, values in flatten_columns(order_responses).items()
                    }
                )
            return func(block, entries)

        def lookup_ngrams(df: DataFrame, order: int) -> DataFrame:
            requests_df = df.groupBy("sender").applyInArrow(
                partial(build_requests, order=order), _REQUESTS_SCHEMA
            )
            return lookup_keys(
                requests_df, tables[order - 1], tasks_per_shard
            ).withColumn("order", F.lit(order))

        value_columns = [table.drop("shard", "key").columns for table in tables]
        tasks_per_shard = math.ceil(self.shards / len(self._portions) / shards)
        results = []
        for portion in self._portions:
            portion_df = self._rows.filter(F.col("portion") == portion)
            response_dfs = (
                lookup_ngrams(portion_df, order) for order in range(1, len(tables) + 1)
            )
            responses_df = reduce(
                lambda left, right: left.unionByName(right, allowMissingColumns=True),
                response_dfs,
            )
            cogrouped = portion_df.groupBy("sender").cogroup(
                responses_df.groupBy("sender")
            )
            results.append(
                workspace.store(cogrouped.applyInArrow(process_block, schema))
            )
        return reduce(DataFrame.unionByName, results)


def _encode_documents(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per document with its word codes and the hashes of the words it adds to the block's vocabulary."""
    partition_id = TaskContext.get().partitionId()
    for block_index, batch in enumerate(_coalesce_batches(batches, block_bytes)):
        tokenized = TokenizedTexts.of(batch["text"], lower=True)
        vocabulary_offsets = np.append(0, np.maximum.accumulate(tokenized.codes) + 1)[
            tokenized.bounds
        ]
        yield pa.record_batch(
            {
                "sender": np.full(
                    batch.num_rows, partition_id * _BLOCKS_PER_TASK + block_index
                ),
                "portion": np.full(
                    batch.num_rows, (partition_id + block_index) % _NUM_PORTIONS
                ),
                "row": np.arange(batch.num_rows),
                "doc_id": batch["doc_id"],
                "n_tokens": tokenized.counts + 1,
                "codes": _pack_arrays(tokenized.codes, tokenized.bounds),
                "new_words": _pack_arrays(
                    tokenized.vocabulary_hashes(), vocabulary_offsets
                ),
            }
        )


def _pack_arrays(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack slices of a numeric array as binary values to avoid per-element processing in the JVM."""
    byte_offsets = pa.py_buffer((offsets * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def _unpack_arrays(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in slice_text_batches(batches, min(block_bytes, SLICE_BYTES)):
        buffer.append(batch)
        buffered_bytes += batch["text"].nbytes
        if buffered_bytes >= block_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
