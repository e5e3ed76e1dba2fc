"""Temperature sampling: rebalance the sources of a corpus and sample a mixture of a given size.

A source's weight is its share of the tokens raised to an exponent, then normalised. Exponent 1
keeps the original proportions and 0 gives uniform weights; bisection finds the exponent that meets
the target. Each source is then repeated for as many epochs as its token quota requires. Every epoch
is a new permutation of the source's document blocks, and the last epoch is truncated at the quota.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflens.llm.corpus import deduplicate_by_id
from shelflens.llm.scratch import materialize
from shelflens.operators.joins import join_lookup

MAX_BROADCAST_SOURCES = 100_000

_BISECTION_STEPS = 60


@dataclass(frozen=True)
class TemperatureWeighting:
    """Weighting for a mixture of ``budget`` tokens: a source of ``t`` tokens gets ``t ** exponent / normalizer``."""

    exponent: float
    normalizer: float
    budget: float


@dataclass(frozen=True)
class MixTarget:
    """Constraints on the balance, repetition and size of a mixture.

    ``entropy`` is the minimum normalised entropy of the weights, from 0 to 1 (uniform). ``max_repeats``
    caps the epochs per source. ``budget`` is the mixture size as a multiple of the corpus size.
    If the three constraints conflict, the size is reduced first, down to ``least_budget`` if that is
    set, and then the entropy is relaxed. This keeps a tiny source from being oversampled or from
    shrinking the mixture too far.
    """

    entropy: float = 0.95
    max_repeats: float = 4.0
    budget: float = 1.0
    least_budget: float | None = None

    def __post_init__(self) -> None:
        if not (
            0 <= self.entropy <= 1 and 0 < self._smallest <= self.budget < math.inf
        ):
            raise ValueError(
                "entropy must be from 0 to 1, and least_budget above 0 and at most a finite budget"
            )
        if self._smallest > self.max_repeats:
            raise ValueError(
                f"no mixture of {self._smallest} times the corpus keeps to {self.max_repeats} repeats"
            )

    @property
    def _smallest(self) -> float:
        return self.budget if self.least_budget is None else self.least_budget

    def solve(self, sizes: np.ndarray, n_sources: np.ndarray) -> TemperatureWeighting:
        """Compute the weighting for a corpus in which ``n_sources[i]`` sources have ``sizes[i]`` tokens each."""
        if not len(sizes):
            return TemperatureWeighting(exponent=1.0, normalizer=1.0, budget=0.0)

        def compute_weights(exponent: float) -> np.ndarray:
            return sizes**exponent / (n_sources @ sizes**exponent)

        def meets_entropy_target(exponent: float) -> bool:
            entropy = -n_sources @ (
                compute_weights(exponent) * np.log(compute_weights(exponent))
            )
            return entropy >= self.entropy * math.log(n_sources.sum())

        def compute_max_budget(exponent: float) -> float:
            return self.max_repeats * (sizes / compute_weights(exponent)).min()

        exponent = _bisect_feasible(meets_entropy_target, safe=0.0, wanted=1.0)
        total_tokens = n_sources @ sizes
        budget = np.clip(
            compute_max_budget(exponent),
            self._smallest * total_tokens,
            self.budget * total_tokens,
        )
        exponent = _bisect_feasible(
            lambda exponent: compute_max_budget(exponent) >= budget,
            safe=1.0,
            wanted=exponent,
        )
        return TemperatureWeighting(
            exponent, float(n_sources @ sizes**exponent), float(budget)
        )


def _bisect_feasible(
    is_feasible: Callable[[float], bool], safe: float, wanted: float
) -> float:
    """Return the value closest to ``wanted`` that satisfies a monotonic predicate known to hold at ``safe``."""
    if is_feasible(wanted):
        return wanted
    for _ in range(_BISECTION_STEPS):
        midpoint = (safe + wanted) / 2
        safe, wanted = (midpoint, wanted) if is_feasible(midpoint) else (safe, midpoint)
    return safe


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Sample a mixture with one row per document occurrence.

    Returns ``(doc_id, source, n_tokens, epoch, block, weight, position)``. Every source ends up within
    half a document of its quota, and no document repeats until all documents of its source have been
    sampled once. ``position`` ranges from 0 to 1 within each source, so sorting by it interleaves the
    sources in proportion to their weights. Sampling is deterministic given ``seed`` and the input rows;
    ties are broken by ``doc_id``. Only ids and counts are shuffled, and a source of n documents has
    about sqrt(n) blocks, so no window partition exceeds about sqrt(n) rows.

    ``tokens`` is the token count expression, by default the word count of the full text plus one
    end-of-document token. A document counts as at least one token, even if its text is null or empty.
    A null ``source`` is treated as a separate source. Rows with a null id are dropped, and duplicate
    ids are deduplicated by keeping the maximum source and size. Other columns are ignored, and empty
    input produces an empty result.
    """
    if tokens is None:
        tokens = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")) + 1
    doc_sizes = docs.select(
        "doc_id",
        "source",
        F.greatest(tokens.cast("bigint"), F.lit(1)).alias("n_tokens"),
    )
    # Hashing makes the join key null-safe and bounds the size of each broadcast row.
    source_key = F.unhex(F.sha2(F.to_json(F.array("source")), 256))
    doc_sizes = deduplicate_by_id(materialize(doc_sizes, "document-sizes")).withColumn(
        "source_key", source_key
    )
    quotas = _compute_quotas(doc_sizes, target)

    doc_blocks = join_lookup(
        doc_sizes, quotas, "source_key", MAX_BROADCAST_SOURCES
    ).withColumn("block", F.expr(f"int(pmod(xxhash64({seed}, doc_id), n_blocks))"))
    block_window = Window.partitionBy("source_key", "block", "epoch").orderBy(
        F.xxhash64(F.lit(seed), "epoch", "doc_id"), "doc_id"
    )
    doc_midpoint = (
        F.col("tokens_before")
        + F.sum("n_tokens").over(block_window)
        - F.col("n_tokens") / 2
    )
    return (
        doc_blocks.join(_schedule_blocks(doc_blocks, seed), ["source_key", "block"])
        .withColumn("position", doc_midpoint / F.col("quota"))
        .filter("position < 1")
        .select("doc_id", "source", "n_tokens", "epoch", "block", "weight", "position")
    )


def _compute_quotas(doc_sizes: DataFrame, target: MixTarget) -> DataFrame:
    """Compute the size, weight and token quota of each source.

    The collected histogram is small: sources totalling N tokens have fewer than sqrt(2N) distinct sizes.
    """
    agg_exprs = (
        F.sum("n_tokens").alias("source_tokens"),
        F.ceil(F.sqrt(F.count("*"))).alias("n_blocks"),
    )
    sources = materialize(doc_sizes.groupBy("source_key").agg(*agg_exprs), "sources")
    histogram = np.array(
        sorted(sources.groupBy("source_tokens").count().collect()), float
    ).reshape(-1, 2)
    weighting = target.solve(*histogram.T)
    weight = F.pow("source_tokens", weighting.exponent) / weighting.normalizer
    return sources.withColumns({"weight": weight, "quota": weight * weighting.budget})


def _schedule_blocks(doc_blocks: DataFrame, seed: int) -> DataFrame:
    """Return each (block, epoch) pair that starts within its source's quota, with its starting token offset."""
    epoch_window = Window.partitionBy("source_key", "epoch").orderBy(
        F.xxhash64(F.lit(seed), "source_key", "epoch", "block"), "block"
    )
    offset = (
        F.col("epoch") * F.col("source_tokens")
        + F.sum("block_tokens").over(epoch_window)
        - F.col("block_tokens")
    )
    return (
        doc_blocks.groupBy("source_key", "block", "source_tokens", "quota")
        .agg(F.sum("n_tokens").alias("block_tokens"))
        .withColumn("epoch", F.expr("explode(sequence(0, int(quota / source_tokens)))"))
        .withColumn("tokens_before", offset)
        .filter("tokens_before < quota")
        .select("source_key", "block", "epoch", "tokens_before")
    )
