"""Bottom-k sketches of shingle sets (Broder, 1997) and pairwise comparison of a document block within one task."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from shelflens.functions.arrays import group_values
from shelflens.llm.corpus import to_exact_fraction
from shelflens.llm.words import (
    TokenizedTexts,
    lengths_to_offsets,
    extend_hashes,
    factorize_rows,
    positions_within_runs,
    find_run_starts,
    slice_text_batches,
)

SKETCH_SCHEMA = (
    "doc_id bigint, n_words bigint, size bigint, digest binary, sketch array<bigint>"
)
POSTINGS_SCHEMA = (
    "home bigint, shingle bigint, lowest bigint, highest bigint, doc_ids array<bigint>"
)

_UNUSED_SLOT = np.iinfo(np.int64).max


@dataclass(frozen=True)
class ShingleSimilarity:
    """Detects near-duplicates: texts whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased; a shorter text is a single
    shingle. A sketch keeps the ``sketch_size`` smallest hashes of a set. Sketch-based filters miss a
    pair exactly at the threshold with probability below ``miss_rate``, and never miss a pair whose
    union fits in one sketch.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 128
    miss_rate: float = 1e-9

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.least_common < 1:
            raise ValueError(
                "a shingle needs a word, and the sketch must be large enough for the miss rate"
            )

    @cached_property
    def share(self) -> Fraction:
        return to_exact_fraction(self.threshold)

    @cached_property
    def least_common(self) -> int:
        """Minimum overlap required in a full union sketch: the binomial quantile at ``miss_rate``."""
        k, cdf = self.sketch_size, 0
        for overlap in range(k):
            cdf += (
                math.comb(k, overlap)
                * self.share**overlap
                * (1 - self.share) ** (k - overlap)
            )
            if cdf > self.miss_rate:
                return overlap
        return k

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each document's shingle set ``size``, a 128-bit ``digest`` of the full set, and its sketch."""
        for batch in slice_text_batches(batches):
            tokenized = TokenizedTexts.of(batch["text"], lower=True)
            shingle_sets = self._hashed_sets(tokenized)
            sizes = np.fromiter(map(len, shingle_sets), np.int64)
            sketch_values = pa.array(
                np.concatenate([hashes[: self.sketch_size] for hashes in shingle_sets])
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": tokenized.counts,
                    "size": sizes,
                    "digest": list(map(xxh3_128_digest, shingle_sets)),
                    "sketch": group_values(
                        sketch_values, np.minimum(sizes, self.sketch_size)
                    ),
                }
            )

    def link_block(self, block: pa.Table, estimate: bool) -> pa.Table:
        """Return enough edges ``(a, b)`` to connect all near-duplicate rows ``(doc_id, component, text)`` of a block.

        Candidate pairs are pruned by set size and, if ``estimate`` is set, by union sketch. The rest are
        verified on the full sets, using exact shingle ids rather than hashes. Pairs already in the same
        connected component are skipped.
        """
        tokenized = TokenizedTexts.of(block["text"].combine_chunks(), lower=True)
        sketches = self._padded_sketches(tokenized) if estimate else None
        shingle_sets = self._per_text(
            tokenized,
            factorize_rows(self._shingle_columns(tokenized, tokenized.codes + 1)),
        )
        sizes = np.fromiter(map(len, shingle_sets), np.int64)
        bitsets = _shared_shingle_bitsets(np.concatenate(shingle_sets), sizes)

        components = block["component"].to_numpy().copy()
        edges = []
        for row in range(1, block.num_rows):
            is_similar_size = self._reaches(
                np.minimum(sizes[:row], sizes[row]), np.maximum(sizes[:row], sizes[row])
            )
            candidates = np.flatnonzero(
                is_similar_size & (components[:row] != components[row])
            )
            if estimate:
                candidates = candidates[
                    self._may_resemble(sketches[row], sketches[candidates])
                ]
            overlap = np.bitwise_count(bitsets[candidates] & bitsets[row]).sum(
                axis=1, dtype=np.int64
            )
            for match in candidates[
                self._reaches(overlap, sizes[row] + sizes[candidates] - overlap)
            ]:
                if components[match] != components[row]:
                    components[components == components[match]] = components[row]
                    edges.append((match, row))
        a, b = block["doc_id"].to_numpy()[np.array(edges, np.intp).reshape(-1, 2).T]
        return pa.table({"a": a, "b": b})

    def holders(self, block: pa.Table) -> pa.Table:
        """Build a block's postings: each shingle's min and max component, plus its doc ids if the two are equal."""
        shingle_sets = self._hashed_sets(
            TokenizedTexts.of(block["text"].combine_chunks(), lower=True)
        )
        shingles = np.concatenate(shingle_sets)
        sort_order = np.argsort(shingles)
        rows = np.repeat(np.arange(len(shingle_sets)), list(map(len, shingle_sets)))[
            sort_order
        ]
        starts = find_run_starts(shingles[sort_order])
        lengths = np.diff(starts, append=len(rows))
        doc_ids, components = (
            block[name].to_numpy()[rows] for name in ("doc_id", "component")
        )
        min_component = np.minimum.reduceat(components, starts)
        max_component = np.maximum.reduceat(components, starts)
        is_single_component = min_component == max_component
        return pa.table(
            {
                "home": pa.repeat(block["home"][0], len(starts)),
                "shingle": shingles[sort_order[starts]],
                "lowest": min_component,
                "highest": max_component,
                "doc_ids": group_values(
                    pa.array(doc_ids[is_single_component.repeat(lengths)]),
                    lengths * is_single_component,
                ),
            }
        )

    def _reaches(self, numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator * self.share.denominator >= denominator * self.share.numerator

    def _may_resemble(self, sketch: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Test each candidate's overlap with ``sketch``, using the pair's bottom-k values as a sample of the union."""
        merged = np.sort(
            np.hstack([np.broadcast_to(sketch, candidates.shape), candidates]), axis=1
        )
        is_filled = merged != _UNUSED_SLOT
        is_duplicate = np.zeros(merged.shape, bool)
        is_duplicate[:, 1:] = merged[:, 1:] == merged[:, :-1]
        ranks = np.cumsum(is_filled & ~is_duplicate, axis=1)
        overlap = np.count_nonzero(
            is_filled & is_duplicate & (ranks <= self.sketch_size), axis=1
        )
        is_whole_union = ranks[:, -1] < self.sketch_size
        return np.where(
            is_whole_union,
            self._reaches(overlap, ranks[:, -1]),
            overlap >= self.least_common,
        )

    def _padded_sketches(self, tokenized: TokenizedTexts) -> np.ndarray:
        sketches = np.full((len(tokenized.counts), self.sketch_size), _UNUSED_SLOT)
        for sketch, hashes in zip(sketches, self._hashed_sets(tokenized)):
            sketch[: len(hashes)] = hashes[: self.sketch_size]
        return sketches

    def _hashed_sets(self, tokenized: TokenizedTexts) -> list[np.ndarray]:
        hashes = reduce(
            extend_hashes,
            self._shingle_columns(
                tokenized, tokenized.vocabulary_hashes()[tokenized.codes]
            ),
        )
        return self._per_text(tokenized, hashes.view(np.int64))

    def _shingle_counts(self, tokenized: TokenizedTexts) -> np.ndarray:
        return np.maximum(
            tokenized.counts - self.shingle_words + 1, tokenized.counts > 0
        )

    def _shingle_columns(
        self, tokenized: TokenizedTexts, values: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield one column of word values per shingle position, zero-padded past the end of a short text."""
        counts = self._shingle_counts(tokenized)
        starts = tokenized.bounds[:-1].repeat(counts) + positions_within_runs(counts)
        ends = tokenized.bounds[1:].repeat(counts)
        for offset in range(self.shingle_words):
            yield values.take(starts + offset, mode="clip") * (starts + offset < ends)

    def _per_text(
        self, tokenized: TokenizedTexts, shingles: np.ndarray
    ) -> list[np.ndarray]:
        sorted_shingles = (
            np.sort(shingles[start:end])
            for start, end in pairwise(
                lengths_to_offsets(self._shingle_counts(tokenized))
            )
        )
        return [values[find_run_starts(values)] for values in sorted_shingles]


def _shared_shingle_bitsets(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Encode concatenated sets of the given ``sizes`` as bitsets, with one bit per shingle found in multiple sets."""
    is_shared = np.bincount(shingles) > 1
    rows = np.arange(len(sizes)).repeat(sizes)[is_shared[shingles]]
    word_index, bit_index = np.divmod(
        lengths_to_offsets(is_shared)[shingles[is_shared[shingles]]], 64
    )
    bitsets = np.zeros((len(sizes), np.count_nonzero(is_shared) // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitsets, (rows, word_index), np.uint64(1) << bit_index.astype(np.uint64)
    )
    return bitsets
