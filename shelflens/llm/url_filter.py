"""Filter URLs by rules, falling back to a character n-gram classifier built from DataFrame functions.

One Markov model is trained on accepted URLs and one on rejected URLs. Each interpolates all orders
up to a limit with Witten-Bell smoothing, which gives more weight to well-observed contexts. A URL's
score is its per-character log-likelihood ratio under the two models, and the decision threshold is
calibrated on held-out labelled URLs.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflens.llm.calibration import find_best_threshold
from shelflens.llm.corpus import lower_ascii, deduplicate_by_id
from shelflens.llm.scratch import materialize
from shelflens.operators.joins import join_lookup

ALLOW, BLOCK = "allow", "block"
MAX_BROADCAST_NGRAMS = 1_000_000

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_START, _END, _OTHER = "\x02", "\x03", "\x1a"
# Printable ASCII without uppercase letters and with all digits mapped to 0, plus _END and _OTHER.
_ALPHABET_SIZE = 95 - 26 - 9 + 2
_CALIBRATION_FOLDS = 5
# Log ratios are summed as fixed-point integers so that scores do not depend on row order.
_UNITS_PER_NAT = 10**9


class UrlRule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def filter_urls(
    pages: DataFrame, rules: Sequence[UrlRule], order: int = 4
) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict, score)`` for each ``(page_id, url)`` row.

    The longest matching rule applies, with block rules winning ties. URLs that match a rule are the
    training data from which :func:`classify_urls` learns to classify the rest.

    A null URL, or one without ``://``, gets an empty host and path and is classified by the models,
    which never truncate a URL. Rows with a null id are dropped, and rows are deduplicated by id,
    keeping the greatest URL. Other columns are ignored, and empty input gives an empty result.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"the verdict of a rule is {ALLOW!r} or {BLOCK!r}")
    urls_df = (
        deduplicate_by_id(
            pages.selectExpr("page_id", "coalesce(string(url), '') AS url"), "page_id"
        )
        .withColumn(
            "host", lower_ascii(F.regexp_extract("url", _HOST_AND_PATH_PATTERN, 1))
        )
        .withColumn("path", F.regexp_extract("url", _HOST_AND_PATH_PATTERN, 2))
        .withColumn("fit", _match_longest_rule(F.col("host"), F.col("path"), rules))
        .select("page_id", "url", "host", "path", "fit.*")
    )
    urls_df = materialize(urls_df, "ruled-urls")
    predictions_df = classify_urls(urls_df, order)
    verdict = (
        F.when(F.coalesce("accepted", "predicted"), ALLOW)
        .otherwise(BLOCK)
        .alias("verdict")
    )
    return urls_df.join(predictions_df, "page_id").select(
        "page_id", "host", "path", "rule", verdict, "score"
    )


def classify_urls(urls: DataFrame, order: int = 4) -> DataFrame:
    """Return ``(page_id, score, predicted)`` for ``(page_id, url, accepted)`` rows.

    Ids must be unique, and ``accepted`` is null for unlabelled URLs. A fifth of the labelled URLs is
    held out to calibrate the threshold with balanced class weights; the rest is the training set. The
    threshold is 0 if the holdout set lacks a class. If the training set lacks one, the two models
    cannot be compared and every URL is predicted as accepted.
    """
    is_holdout = F.pmod(F.xxhash64("url"), F.lit(_CALIBRATION_FOLDS)) == 0
    examples_df = urls.withColumn("accepted", F.when(~is_holdout, F.col("accepted")))
    scores_df = materialize(score_urls(examples_df, order), "url-scores")
    if examples_df.select("accepted").dropna().distinct().count() < 2:
        return scores_df.withColumn("predicted", F.lit(True))
    holdout_df = (
        urls.filter(is_holdout)
        .select("page_id", "accepted")
        .dropna()
        .join(scores_df, "page_id")
    )
    threshold = find_best_threshold(
        holdout_df, F.col("score"), F.col("accepted"), step=0.001, balanced=True
    )
    return scores_df.withColumn("predicted", F.col("score") >= (threshold or 0.0))


def score_urls(
    urls: DataFrame, order: int = 4, max_broadcast_ngrams: int = MAX_BROADCAST_NGRAMS
) -> DataFrame:
    """Return ``(page_id, score)``: the accepted-to-rejected log-likelihood ratio in nats per character.

    ``order`` is the maximum context length. Scheme and case are ignored, and all digits map to 0.
    """
    if order < 0:
        raise ValueError(f"a context cannot have {order} characters")
    normalized_url = lower_ascii(F.coalesce("url", F.lit("")))
    for pattern, replacement in (
        (r"^[a-z][a-z0-9+.-]*://", ""),
        ("[1-9]", "0"),
        ("[^ -~]", _OTHER),
    ):
        normalized_url = F.regexp_replace(normalized_url, pattern, replacement)
    padded_url = F.concat(F.lit(_START * order), normalized_url, F.lit(_END)).cast(
        "binary"
    )
    ngrams_df = (
        urls.select("page_id", "accepted", padded_url.alias("symbols"))
        .withColumn("at", F.expr(f"explode(sequence(1, length(symbols) - {order}))"))
        .selectExpr(
            "page_id", "accepted", f"string(substr(symbols, at, {order + 1})) AS gram"
        )
    )
    counts_df = ngrams_df.groupBy("gram").agg(
        F.expr("count_if(accepted) AS n_yes"), F.expr("count_if(NOT accepted) AS n_no")
    )
    probabilities_df = _smoothed_probabilities(
        materialize(counts_df, "url-grams"), order
    )
    ratios_df = materialize(
        probabilities_df.selectExpr(
            "gram", f"bigint(ln(p_yes / p_no) * {_UNITS_PER_NAT}) AS ratio"
        ),
        "url-ratios",
    )
    scored_ngrams_df = join_lookup(
        ngrams_df.drop("accepted"), ratios_df, "gram", max_broadcast_ngrams
    )
    return scored_ngrams_df.groupBy("page_id").agg(
        F.expr(f"sum(ratio) / count(*) / {_UNITS_PER_NAT} AS score")
    )


def _smoothed_probabilities(counts_df: DataFrame, order: int) -> DataFrame:
    """Return ``(gram, p_yes, p_no)``: each model's probability of the last symbol given the previous ``order``.

    Skew is bounded: no window partition or join key has more rows than the alphabet size.
    """
    ngrams_df = counts_df.groupBy(F.expr(f"right(gram, {order + 1}) AS gram")).agg(
        F.sum("n_yes").alias("n_yes"), F.sum("n_no").alias("n_no")
    )
    if order:
        lower_order_df = _smoothed_probabilities(
            counts_df, order - 1
        ).withColumnRenamed("gram", "ending")
        ngrams_df = ngrams_df.join(lower_order_df, F.expr("substr(gram, 2) = ending"))
    else:
        ngrams_df = ngrams_df.withColumns(
            dict.fromkeys(("p_yes", "p_no"), F.lit(1 / _ALPHABET_SIZE))
        )
    context_window = Window.partitionBy(F.expr(f"left(gram, {order})"))

    def interpolate(count: Column, lower_order_prob: Column) -> Column:
        total = F.sum(count).over(context_window)
        n_distinct = F.count_if(count > 0).over(context_window)
        return F.when(
            total > 0, (count + n_distinct * lower_order_prob) / (total + n_distinct)
        ).otherwise(lower_order_prob)

    return ngrams_df.select(
        "gram",
        *(
            interpolate(F.col(f"n_{c}"), F.col(f"p_{c}")).alias(f"p_{c}")
            for c in ("yes", "no")
        ),
    )


def _match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        is_match = F.concat(F.lit("."), host).endswith(
            "." + rule.host
        ) & path.startswith(rule.path)
        name = F.lit(rule.host + rule.path)
        accepted = F.lit(rule.verdict == ALLOW)
        return F.when(
            is_match, F.struct(name.alias("rule"), accepted.alias("accepted"))
        )

    rules_by_priority = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict == ALLOW, rule),
    )
    return F.coalesce(
        *map(match_rule, rules_by_priority),
        F.lit(None).cast("struct<rule: string, accepted: boolean>"),
    )
