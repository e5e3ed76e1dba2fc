"""Split the texts of an Arrow batch into words, and dictionary-encode or hash the words and their n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

SLICE_BYTES = 1 << 20


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices with about ``max_bytes`` of ``text`` each. Individual texts are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 1
        _, starts, lengths = np.unique(
            (np.cumsum(sizes) - sizes) // max_bytes,
            return_index=True,
            return_counts=True,
        )
        yield from map(batch.slice, starts, lengths)


def to_utf8_bytes(batch: pa.RecordBatch) -> list[bytes]:
    return batch["text"].cast(pa.large_binary()).to_pylist()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs with the given lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its run, given the lengths of consecutive runs."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts split on ASCII whitespace and dictionary-encoded.

    The words of text ``i`` are ``codes[bounds[i]:bounds[i + 1]]``. Each code is an index into
    ``vocabulary``, which lists the distinct words in order of first appearance.
    """

    codes: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> TokenizedTexts:
        parts = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
        is_word = pc.binary_length(parts.values).to_numpy() > 0
        encoded = parts.values.filter(is_word).dictionary_encode()
        return cls(
            encoded.indices.to_numpy(),
            lengths_to_offsets(is_word)[parts.offsets.to_numpy()],
            encoded.dictionary,
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def vocabulary_hashes(self) -> np.ndarray:
        distinct_words = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
        )


def extend_hashes(runs: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Extend each 64-bit n-gram hash in ``runs`` with the corresponding word hash in ``words``."""
    # Uses the increment and finalizer of the SplitMix64 generator.
    mixed = runs * np.uint64(0x9E3779B97F4A7C15)
    mixed += words
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def factorize_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Assign a dense, zero-based id to each distinct row of the given non-negative integer columns."""

    def factorize(keys: np.ndarray) -> np.ndarray:
        return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)

    keys = np.zeros(1, np.int64)
    for column in columns:
        radix = int(column.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * radix >= 2**63:
            keys = factorize(keys)
        keys = keys * radix + column
    return factorize(keys)
