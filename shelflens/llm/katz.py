"""Score texts with a backoff language model (Katz, 1987) trained on a full corpus.

The probability of an observed n-gram is its Good-Turing discounted count divided by its context count.
The leftover probability mass is distributed over unseen continuations in proportion to their probability
under the next lower order, and the context's backoff weight normalizes the total to one. No n-grams are
pruned. Each order is stored as a table partitioned by 64-bit n-gram hash, and no task holds more than
one shard of it.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.llm.corpus import select_id_and_text
from shelflens.llm.key_tables import (
    ColumnArrays,
    sum_by_key,
    partition_by_shard,
    table_schema,
)
from shelflens.llm.scratch import Workspace, read_bucketed, write_bucketed
from shelflens.llm.token_blocks import Block, TokenBlocks
from shelflens.runtime import scratch_path, get_task_count

_COUNTS_SCHEMA = "count array<bigint>"
_CONTEXT_SUMS_SCHEMA = f"{_COUNTS_SCHEMA}, spared array<double>, covered array<double>"
_CONTEXTS_SCHEMA = f"{_COUNTS_SCHEMA}, padded array<boolean>, backoff array<double>"
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


def good_turing_discounts(
    count_of_counts: Mapping[int, int], trusted_above: int
) -> list[float]:
    """Return discount factors for counts 0 to ``trusted_above + 1``. The last also applies to all higher counts.

    A count is not discounted if the n-grams are too sparse or too uniform to give a factor between 0 and 1.
    """
    n = [count_of_counts.get(count, 0) for count in range(trusted_above + 2)]
    factors = [1.0] * len(n)
    tail = (trusted_above + 1) * n[-1]
    for count in range(1, trusted_above + 1):
        if n[count] and n[1] > tail:
            factor = ((count + 1) * n[count + 1] * n[1] - tail * count * n[count]) / (
                count * n[count] * (n[1] - tail)
            )
            factors[count] = factor if 0 < factor < 1 else 1.0
    return factors


@dataclass(frozen=True)
class KatzEstimator:
    """The small set of global model parameters that every task needs, and the formulas that use them."""

    train_tokens: int
    vocabulary_size: int
    spared_tokens: float
    discounts: list[list[float]]

    @classmethod
    def of_words(
        cls, train_tokens: int, count_of_counts: Mapping[int, int], trusted_above: int
    ) -> KatzEstimator:
        factors = good_turing_discounts(count_of_counts, trusted_above)
        leftover = sum(
            count_of_counts.get(count, 0) * count * (1 - factor)
            for count, factor in enumerate(factors)
        )
        return cls(train_tokens, sum(count_of_counts.values()), leftover, [factors])

    def with_order(self, factors: list[float]) -> KatzEstimator:
        return replace(self, discounts=[*self.discounts, factors])

    def probabilities(self, entries: list[ColumnArrays]) -> np.ndarray:
        """Return each token's probability, given the table entries for the n-grams of order 1, 2, ... ending at it."""
        *lower_orders, highest_order = entries
        if lower_orders:
            context = {
                name: np.roll(values, 1) for name, values in lower_orders[-1].items()
            }
            total = np.maximum(context["count"] + context["padded"], 1)
            unseen_prob = np.where(
                context["count"] > 0, context["backoff"], 1.0
            ) * self.probabilities(lower_orders)
        else:
            total = self.train_tokens + (self.spared_tokens == 0)
            unseen_prob = (self.spared_tokens or 1) / total / (self.vocabulary_size + 1)
        counts = highest_order["count"]
        return np.where(
            counts > 0,
            self._factors(len(entries), counts) * counts / total,
            unseen_prob,
        )

    def context_sums(
        self, block: Block, entries: list[ColumnArrays], shards: int
    ) -> pa.Table:
        """Compute partial sums for each context of the highest-order n-grams.

        The sums are the context's ``count``, the count mass freed by discounting (``spared``), and the
        lower-order probability mass of its observed continuations (``covered``). Each n-gram occurrence
        contributes its own share, so the sums can be merged across blocks.
        """
        *lower_orders, highest_order = entries
        counts = highest_order["count"]
        leftover = 1 - self._factors(len(entries), counts)
        seen_mass = np.where(
            counts > 0, self.probabilities(lower_orders) / np.maximum(counts, 1), 0.0
        )
        contexts = block.ngrams(len(lower_orders))
        per_position = {
            "count": np.ones_like(counts),
            "spared": np.roll(leftover, -1),
            "covered": np.roll(seen_mass, -1),
        }
        return partition_by_shard(contexts.keys, contexts.sums(per_position), shards)

    def scores(self, block: Block, entries: list[ColumnArrays]) -> pa.Table:
        counts = entries[0]["count"]
        baseline_prob = (counts + 0.5) / (
            self.train_tokens + 0.5 * (self.vocabulary_size + 1)
        )
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "n_tokens": block.sum_per_document(np.ones_like(counts)),
                "n_known": block.sum_per_document(np.sign(counts)),
                "base_score": block.sum_per_document(np.log10(baseline_prob)),
                "score": block.sum_per_document(np.log10(self.probabilities(entries))),
            }
        )

    def _factors(self, order: int, counts: np.ndarray) -> np.ndarray:
        return np.take(self.discounts[order - 1], counts, mode="clip")


@dataclass(frozen=True)
class KatzModel:
    """A Katz backoff n-gram language model stored as sharded tables.

    Texts are tokenized on ASCII whitespace, with ASCII letters lowercased and an end-of-text token appended.
    Null is treated as an empty string, which has only the end token. Texts are never truncated. Every row
    is counted and scored, including duplicates and rows without an id, and equal texts get equal scores.
    Other columns are ignored. Scoring an empty table returns an empty result, and a model trained on one
    scores every text 0.
    """

    tables: list[DataFrame]
    estimator: KatzEstimator
    shards: int
    block_tokens: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 2,
        trusted_above: int = 5,
        folder: str | None = None,
        block_tokens: int = 1_000_000,
    ) -> KatzModel:
        """Count all n-grams up to ``order`` and save the model to a new ``folder`` (a scratch directory by default).

        Counts above ``trusted_above`` are not discounted. A context with no leftover mass gets one pseudo-count
        for unseen continuations, so no text has zero probability. The leftover unigram mass is divided evenly
        among ``vocabulary_size + 1`` out-of-vocabulary words. Each task holds about ``block_tokens`` tokens.
        """
        if order < 1 or trusted_above < 1:
            raise ValueError("order and trusted_above must be at least 1")
        spark = docs.sparkSession
        folder, buckets = folder or scratch_path(
            spark, "language-model"
        ), get_task_count(spark)
        with Workspace(spark, "ngram-counts") as workspace:
            blocks = TokenBlocks(select_id_and_text(docs), workspace, block_tokens)

            def build_counts(n: int) -> tuple[DataFrame, dict[int, int]]:
                sharded = blocks.map(
                    partial(_count_ngrams, order=n, shards=blocks.shards),
                    table_schema(_COUNTS_SCHEMA),
                )
                path = _table_path(folder, n) if n == order else workspace.new_path()
                table = write_bucketed(
                    sum_by_key(sharded, dict, _COUNTS_SCHEMA), path, "shard", buckets
                )
                return table, _count_of_counts(table, trusted_above + 2)

            counts, count_of_counts = build_counts(1)
            estimator, backoff_tables = (
                KatzEstimator.of_words(blocks.n_tokens, count_of_counts, trusted_above),
                [],
            )
            for n in range(2, order + 1):
                contexts, (counts, count_of_counts) = counts, build_counts(n)
                estimator = estimator.with_order(
                    good_turing_discounts(count_of_counts, trusted_above)
                )
                sums = blocks.map_with_entries(
                    partial(estimator.context_sums, shards=blocks.shards),
                    table_schema(_CONTEXT_SUMS_SCHEMA),
                    [*backoff_tables, contexts, counts],
                    blocks.shards,
                    workspace,
                )
                weights = sum_by_key(sums, _backoff_weights, _CONTEXTS_SCHEMA)
                backoff_tables.append(
                    write_bucketed(
                        weights, _table_path(folder, n - 1), "shard", buckets
                    )
                )

        layout = {
            "shards": blocks.shards,
            "buckets": buckets,
            "block_tokens": block_tokens,
        }
        summary = {"estimator": asdict(estimator), **layout}
        spark.range(1, numPartitions=1).select(F.lit(json.dumps(summary))).write.text(
            f"{folder}/summary"
        )
        return cls.load(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> KatzModel:
        summary = json.loads(spark.read.text(f"{folder}/summary").first()[0])
        estimator = KatzEstimator(**summary["estimator"])
        schemas = [_CONTEXTS_SCHEMA] * (len(estimator.discounts) - 1) + [_COUNTS_SCHEMA]
        tables = [
            read_bucketed(
                spark,
                _table_path(folder, n),
                table_schema(schema),
                "shard",
                summary["buckets"],
            )
            for n, schema in enumerate(schemas, 1)
        ]
        return cls(tables, estimator, summary["shards"], summary["block_tokens"])

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, n_tokens, n_known, base_score, score)``, where ``score`` is the text's log10 probability.

        ``base_score`` is the log10 probability under a baseline unigram model with add-0.5 smoothing.
        """
        spark = docs.sparkSession
        with Workspace(spark, "scored-tokens") as workspace:
            blocks = TokenBlocks(select_id_and_text(docs), workspace, self.block_tokens)
            results = Workspace(spark, "scores")
            return blocks.map_with_entries(
                self.estimator.scores, _SCORES_SCHEMA, self.tables, self.shards, results
            )


def _table_path(folder: str, order: int) -> str:
    return f"{folder}/order-{order}"


def _count_ngrams(block: Block, order: int, shards: int) -> pa.Table:
    ngrams = block.ngrams(order)
    return partition_by_shard(
        ngrams.keys, ngrams.sums({"count": block.is_token.astype(np.int64)}), shards
    )


def _count_of_counts(counts: DataFrame, max_count: int) -> dict[int, int]:
    """Return the number of n-grams with each count. The ``max_count`` entry includes all higher counts."""
    exploded = counts.select(F.explode("count").alias("n")).filter("n > 0")
    return dict(exploded.groupBy(F.least("n", F.lit(max_count))).count().collect())


def _backoff_weights(sums: ColumnArrays) -> ColumnArrays:
    padded = sums["spared"] == 0
    leftover_mass = (sums["spared"] + padded) / (sums["count"] + padded)
    unseen_mass = np.maximum(1 - sums["covered"], np.finfo(float).eps)
    return {
        "count": sums["count"],
        "padded": padded,
        "backoff": leftover_mass / unseen_mass,
    }
