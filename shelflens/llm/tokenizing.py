"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shelflens.functions.arrays import group_values
from shelflens.llm.words import TokenizedTexts

ID_BYTES = 4
MAX_VOCABULARY_BYTES = 64 << 20
MAX_CACHED_WORDS = 1_300_000

_SLOT_BYTES, _SLOT_IDS = 22, 9
_PROBE_TEXT = " It's  a\ttest,\r\nof 12 'll Élan\x0b\x0ć ΟΔΟΣ .\n\n- 漢字 New York "


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast[str]:
    """Read a vocabulary file from any Spark-supported filesystem, validate it and broadcast it to the executors."""
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .filter(f"length <= {MAX_VOCABULARY_BYTES}")
        .take(2)
    )
    if len(files) != 1:
        raise ValueError(
            f"{path} must be one file of at most {MAX_VOCABULARY_BYTES} bytes"
        )
    definition = files[0].content.decode()
    Tokenizer.from_str(definition)
    return spark.sparkContext.broadcast(definition)


def pack_ids(ids: Sequence[int]) -> bytes:
    """Serialize token ids as little-endian unsigned 32-bit integers."""
    return np.asarray(ids, "<u4").tobytes()


class TextEncoder:
    """Encodes texts as token ids without truncation. Special token strings are treated as ordinary text.

    A tokenizer that drops whitespace encodes each word independently of its context. In that case
    token ids are cached per word, which is several times faster than tokenizing each occurrence. The
    cache is a fixed-size, direct-mapped hash table: a slot collision evicts the previous entry.
    """

    def __init__(self, definition: str, max_words: int = MAX_CACHED_WORDS) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        id_dtype = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        slot_dtype = [
            ("word", f"S{_SLOT_BYTES}"),
            ("n_bytes", "u1"),
            ("ids", id_dtype, _SLOT_IDS),
            ("n_ids", "u1"),
        ]
        self._slots = np.zeros(max_words, slot_dtype)
        self._drops_white_space = self._by_word(pa.array([_PROBE_TEXT]))[
            0
        ].tolist() == self._tokenize(_PROBE_TEXT.encode())

    def __call__(self, texts: pa.Array) -> list[Sequence[int]]:
        if self._drops_white_space:
            return self._by_word(texts)
        return [
            self._tokenize(text) for text in texts.cast(pa.large_binary()).to_pylist()
        ]

    def _tokenize(self, text: bytes) -> list[int]:
        return self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        ).ids

    def _by_word(self, texts: pa.Array) -> list[np.ndarray]:
        words = TokenizedTexts.of(texts)
        ids_per_word = self._vocabulary_ids(words).take(words.codes)
        return np.split(
            ids_per_word.values.to_numpy(),
            ids_per_word.offsets.to_numpy()[words.bounds[1:-1]],
        )

    def _vocabulary_ids(self, words: TokenizedTexts) -> pa.ListArray:
        word_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        prefixes = word_bytes.astype(f"S{_SLOT_BYTES}")
        n_bytes = pc.binary_length(words.vocabulary).to_numpy()
        slot_indices = words.vocabulary_hashes() % len(self._slots)
        entries = self._slots.take(slot_indices.astype(np.intp))
        is_hit = (entries["word"] == prefixes) & (entries["n_bytes"] == n_bytes)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)

        n_ids = entries["n_ids"][hits]
        cached_ids = group_values(
            pa.array(entries["ids"][hits][_filled_slot_mask(n_ids)], pa.uint32()),
            n_ids.astype(int),
        )
        computed_ids = pa.array(
            map(self._tokenize, word_bytes[misses]), pa.list_(pa.uint32())
        )

        n_ids = computed_ids.value_lengths().to_numpy()
        is_cacheable = (n_bytes[misses] <= _SLOT_BYTES) & (n_ids <= _SLOT_IDS)
        to_cache = misses[is_cacheable]
        new_entries = np.zeros(len(to_cache), self._slots.dtype)
        new_entries["word"], new_entries["n_bytes"], new_entries["n_ids"] = (
            prefixes[to_cache],
            n_bytes[to_cache],
            n_ids[is_cacheable],
        )
        new_entries["ids"][_filled_slot_mask(n_ids[is_cacheable])] = (
            computed_ids.filter(is_cacheable).flatten().to_numpy()
        )
        self._slots[slot_indices[to_cache]] = new_entries
        return pa.concat_arrays([cached_ids, computed_ids]).take(
            np.argsort(np.append(hits, misses), kind="stable")
        )


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> TextEncoder:
    """Return one encoder per Python worker so that its tasks share the word cache."""
    return TextEncoder(definition)


def _filled_slot_mask(n_ids: np.ndarray) -> np.ndarray:
    return np.arange(_SLOT_IDS) < n_ids[:, None]
