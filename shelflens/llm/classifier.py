"""Train a text quality classifier on labelled documents and score a corpus without a shuffle."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.functions.arrays import to_matrix
from shelflens.llm.byte_network import CHUNK_BYTES, ByteNetwork, chunk_texts, train
from shelflens.llm.corpus import select_id_and_text, deduplicate_by_id
from shelflens.llm.labelled import sample_documents, get_valid_labels
from shelflens.llm.scratch import materialize
from shelflens.llm.words import lengths_to_offsets, slice_text_batches, to_utf8_bytes
from shelflens.runtime import map_batches, ship_package

_MAX_LOG_ODDS = 40.0


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples_per_class: int = 4_000,
    steps: int = 500,
    seed: int = 0,
    chunks_per_example: int = 16,
) -> ByteNetwork:
    """Train a :class:`ByteNetwork` on the documents that have a label ``(doc_id, quality)``.

    Samples at most ``max_examples_per_class`` documents per class and takes ``chunks_per_example``
    evenly spaced 128-byte chunks from each, spanning the whole text. After training, the log-odds are
    adjusted to match the class priors of the full labelled set.

    With no negative examples every text scores 1; with only negative examples, 0. Rows without an id or
    label are ignored, and duplicate ids are deduplicated by keeping the lexicographically greatest text.
    """
    if max_examples_per_class < 1 or chunks_per_example < 1:
        raise ValueError(
            "max_examples_per_class and chunks_per_example must be at least 1"
        )
    docs = deduplicate_by_id(select_id_and_text(docs))
    labelled = materialize(
        get_valid_labels(labels).join(docs, "doc_id", "left_semi"), "labelled"
    )
    class_counts = dict(labelled.groupBy("good").count().collect())
    if len(class_counts) < 2:
        constant_model = ByteNetwork.untrained(np.random.default_rng(seed))
        return constant_model.shifted(
            -_MAX_LOG_ODDS if False in class_counts else _MAX_LOG_ODDS
        )

    bad, good = (
        sample_documents(labelled.filter(cond), max_examples_per_class, seed)
        for cond in ("NOT good", "good")
    )
    train_docs = docs.join(F.broadcast(bad.union(good)), "doc_id")
    sampler = partial(_sample_chunks, per_example=chunks_per_example)
    sample = (
        map_batches(train_docs, sampler, "doc_id bigint, good boolean, chunks binary")
        .toArrow()
        .sort_by("doc_id")
    )
    chunks = to_matrix(sample["chunks"]).reshape(-1, chunks_per_example, CHUNK_BYTES)
    is_good = sample["good"].to_numpy()
    return train(chunks[~is_good], chunks[is_good], steps, seed).shifted(
        math.log(class_counts[True] / class_counts[False])
    )


def quality_score(
    spark: SparkSession, network: ByteNetwork, text: Column | str = "text"
) -> Column:
    """Return the probability that a text is high quality, using its full content as the only input.

    Null is scored as an empty string. The result is a column expression, so it scores every row (including
    duplicates and rows without an id), works on an empty table, and cannot cause column name collisions.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        slices = slice_text_batches([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate(
                [
                    np.empty(0),
                    *(network.probabilities(to_utf8_bytes(part)) for part in slices),
                ]
            )
        )

    ship_package(spark)
    return score(F.coalesce(text, F.lit("")))


def _sample_chunks(
    batches: Iterator[pa.RecordBatch], per_example: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        chunks, counts = chunk_texts(to_utf8_bytes(batch))
        indices = (
            np.linspace(0, counts - 0.001, per_example, axis=1).astype(int)
            + lengths_to_offsets(counts)[:-1, None]
        )
        examples = pa.array(map(bytes, chunks[indices]), pa.binary())
        yield batch.select(["doc_id", "good"]).append_column("chunks", examples)
